import random

import pytest
from pyspark.sql import functions as F

from codeweft.llm.fingerprints import (
    NUM_BINS,
    fingerprint_texts,
    fingerprint_similarity,
    extract_lz_phrases,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    collect_sorted,
    generate_words,
    table,
    with_extra_columns,
)

PAIRS_SCHEMA = "doc_id long, text string, other string"


def test_lz_phrases_are_shortest_unseen_substrings():
    assert extract_lz_phrases("aababcaé😀ab") == {"a", "ab", "abc", "aé", "😀"}


def test_similarity_approximates_jaccard_of_lz_phrases(spark):
    rng, pairs = random.Random(6), []
    for num_words in (3, 40, 500, 40_000):
        words = generate_words(rng, num_words)
        for num_shared in (0, num_words // 2, num_words * 9 // 10, num_words):
            other = words[:num_shared] + [
                f"{rng.getrandbits(24):X}" for _ in words[num_shared:]
            ]
            pairs.append((len(pairs), " ".join(words), " ".join(other)))
    fingerprints_df = fingerprint_texts(
        table(spark, PAIRS_SCHEMA, pairs), against=["other"]
    )
    similarity = fingerprint_similarity(
        F.col("fingerprint"), F.col("other_fingerprint")
    )
    for (_, text, other), row in zip(
        pairs, collect_sorted(fingerprints_df.withColumn("stored", similarity))
    ):
        phrases = extract_lz_phrases(text)
        other_phrases = extract_lz_phrases(other)
        assert row["near_other"] == pytest.approx(
            len(phrases & other_phrases) / len(phrases | other_phrases), abs=0.1
        )
        assert row["stored"] == pytest.approx(row["near_other"])
        assert (row["fingerprint"] == row["other_fingerprint"]) == (text == other)
        assert len(row["fingerprint"]) == 4 * NUM_BINS


def test_null_is_treated_as_empty_string(spark):
    pairs = [(1, None, ""), (2, "", "a"), (2, "", "a"), (None, "a", None)]
    docs_df = with_extra_columns(table(spark, PAIRS_SCHEMA, pairs), "Fingerprint")
    fingerprints_df = fingerprint_texts(docs_df, against=["other"])
    similarity_to_empty = fingerprint_similarity(
        F.col("fingerprint"), F.lit("0000" * NUM_BINS)
    )
    rows = collect_sorted(fingerprints_df.withColumn("stored", similarity_to_empty))
    assert [(row["near_other"], row["stored"]) for row in rows] == [
        (1, 1),
        (0, 1),
        (0, 1),
        (0, 0),
    ]
    assert rows[0]["fingerprint"] == rows[0]["other_fingerprint"] == "0000" * NUM_BINS
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_texts(documents(spark, [])).isEmpty()
