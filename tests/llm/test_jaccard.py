import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from codeweft.llm import frames, jaccard, queries, queries_sql
from codeweft.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from codeweft.llm.segments import SegmentIndex, Segments, TileJoin, build_shingle_sets
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_sorted,
    generate_words,
    find_connected_components,
    table,
    with_extra_columns,
)
from tests.support import to_multiset, run_sql

DOCS_SCHEMA = "doc_id long, text string"


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def find_similar_pairs(
    shingle_sets: list[set], threshold: Fraction
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def generate_near_duplicate_texts(seed: int, families: int, copies: int) -> list[str]:
    """Generate groups of texts that straddle the similarity threshold and band boundaries.

    A third of the groups start with the same boilerplate prefix.
    """
    rng, texts = random.Random(seed), []
    boilerplate = generate_words(rng, 40)
    for family in range(families):
        num_words = rng.choice([1, 4, 8, 12, 20, 36, 68, 100, 132, 260])
        base = boilerplate * (family % 3 == 0) + generate_words(rng, num_words)
        for _ in range(copies):
            words = base[: rng.randint(len(base) * 3 // 4, len(base))]
            for _ in range(rng.randint(0, 1 + len(words) // 50)):
                words.insert(rng.randint(0, len(words)), rng.choice(["x", "y"]))
            texts.append(" ".join(words))
    return texts


def test_counts_distinct_shingles():
    texts = [
        "A b\tc\nd\x0be\x0cf\r",
        "a " * 50,
        "É é",
        "a\xa0b c d e f",
        " \n",
        "",
        None,
    ]
    assert build_shingle_sets(pa.array(texts), 5)[1].tolist() == [2, 1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.75", "0.9", "1"])
@pytest.mark.parametrize("width", [1, 5])
def test_candidate_filter_has_no_false_negatives(threshold, width):
    texts = generate_near_duplicate_texts(width, families=40, copies=8)
    ratio = Fraction(threshold)
    tokens, sizes = build_shingle_sets(pa.array(texts), width)
    pairs = find_similar_pairs([get_shingles(text, width) for text in texts], ratio)
    zeros = np.zeros(len(texts), np.int64)
    index = SegmentIndex(Segments(tokens, sizes, ratio), zeros)
    for pair in pairs:
        smaller, larger = sorted(pair, key=sizes.__getitem__)
        assert smaller in index.candidates(larger)

    join = TileJoin(tokens, sizes, zeros, zeros, np.arange(len(texts)), ratio)
    assert sorted(zip(*np.sort(join.pairs()[:2], axis=0))) == pairs
    nodes, roots = range(len(texts)), join.roots()
    assert pairs and find_connected_components(
        nodes, enumerate(roots)
    ) == find_connected_components(nodes, pairs)


def test_shared_boilerplate_produces_no_index_probes():
    rng = random.Random(2)
    boilerplate = generate_words(rng, 100)
    texts = [" ".join(boilerplate + generate_words(rng, 200)) for _ in range(300)]
    segments = Segments(*build_shingle_sets(pa.array(texts), 5), Fraction(3, 4))
    assert len(SegmentIndex(segments, np.zeros(len(texts), np.int64)).probes()) == 0


@pytest.mark.parametrize(
    ("threshold", "block_tokens"), [("0.75", 600), ("0.45", 100_000)]
)
def test_components_match_brute_force(spark, many_partitions, threshold, block_tokens):
    rng = random.Random(3)
    words = generate_words(rng, 60_000)
    texts = generate_near_duplicate_texts(
        4, families=60, copies=6
    ) + generate_near_duplicate_texts(7, families=2, copies=120)
    texts += [" ".join(words[step * 9 : step * 9 + 80]) for step in range(25)]
    texts += [" ".join(words[:end]) for end in (60_000, 45_001, 33_000)]
    texts += [texts[20]] * 250 + ["One", "ONE ", "one two", "", "", " ", None, None]
    docs = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    docs += [docs[0], (docs[1][0], texts[200]), (None, texts[20]), (None, texts[20])]
    docs += [(2**63 - 1, texts[20]), (-(2**63), texts[20])]

    shingle_sets = [get_shingles(text, 5) for _, text in docs]
    ids = [doc_id for doc_id, _ in docs]
    edges = [
        (ids[i], ids[j])
        for i, j in find_similar_pairs(shingle_sets, Fraction(threshold))
    ]
    expected = find_connected_components(
        set(ids) - {None}, [edge for edge in edges if None not in edge]
    )

    components_df = jaccard_components(
        with_extra_columns(table(spark, DOCS_SCHEMA, docs)),
        float(threshold),
        block_tokens=block_tokens,
    )
    assert to_multiset(components_df) == Counter(
        (doc_id, len(shingles), expected.get(doc_id))
        for doc_id, shingles in zip(ids, shingle_sets)
    )


@pytest.mark.parametrize(
    ("threshold", "block_tokens"), [("0.75", 600), ("0.45", 100_000)]
)
def test_join_pairs_and_link_counts_match_brute_force(spark, threshold, block_tokens):
    rng = random.Random(6)
    texts = generate_near_duplicate_texts(
        8, families=50, copies=6
    ) + generate_near_duplicate_texts(7, families=2, copies=60)
    long_doc_words = generate_words(rng, 40_000)
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:31_000]),
        *[texts[310]] * 40,
        "",
        " ",
        None,
        None,
    ]
    docs = sorted(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [get_shingles(text, 5) for _, text in docs]
    first_indices = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    edges = find_similar_pairs(shingle_sets, Fraction(threshold))
    degrees = Counter(node for edge in edges for node in edge)

    members_df, pairs_df = jaccard_join(
        with_extra_columns(table(spark, DOCS_SCHEMA, docs)),
        float(threshold),
        block_tokens=block_tokens,
    )
    assert [tuple(row.values()) for row in collect_sorted(members_df)] == [
        (ids[i], len(shingles), ids[first_indices[i]], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]
    assert [tuple(row.values()) for row in collect_sorted(pairs_df, "a", "b")] == [
        (
            ids[i],
            ids[j],
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in edges
        if (first_indices[i], first_indices[j]) == (i, j)
    ]


def test_join_counts_duplicate_ids_once_and_ignores_null_ids(spark):
    three_shingles = "a b c d e f g"
    four_shingles = "a b c d e f g h"
    docs = [
        (1, three_shingles),
        (1, three_shingles),
        (2, three_shingles.upper()),
        (3, four_shingles),
        (3, None),
        (None, four_shingles),
    ]
    members_df, pairs_df = jaccard_join(table(spark, DOCS_SCHEMA, docs))
    assert to_multiset(pairs_df) == Counter([(1, 3, 0.75)])
    assert to_multiset(members_df, "doc_id", "original", "n_links") == Counter(
        [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 2), (3, 3, 0), (None, None, 0)]
    )


def test_exact_duplicate_is_paired_only_with_its_original(spark, tmp_path):
    three_shingles = "a b c d e f g"
    four_shingles = "a b c d e f g h"
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        enumerate(
            [
                three_shingles,
                four_shingles,
                three_shingles,
                three_shingles,
                four_shingles,
                "other",
            ]
        ),
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.near_duplicate_pairs(spark, tmp_path)) == Counter(
        [(0, 1, 0.75), (0, 2, 1.0), (0, 3, 1.0), (1, 4, 1.0)]
    )


def test_join_on_empty_input_returns_no_rows(spark):
    assert all(df.isEmpty() for df in jaccard_join(table(spark, DOCS_SCHEMA, [])))


@pytest.mark.parametrize("kind", ["boilerplate", "near copies"])
def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch, kind):
    rng = random.Random(5)
    prefix = generate_words(rng, 104)
    suffix_lengths = [25, 60] if kind == "boilerplate" else [2, 8]
    texts = [
        " ".join(prefix + generate_words(rng, rng.choice(suffix_lengths)))
        for _ in range(1500)
    ]
    tile_row_counts = []
    original_links = jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda tiles_df, ratio: tile_row_counts.append(tiles_df.count())
        or original_links(tiles_df, ratio),
    )
    components_df = jaccard_components(
        table(spark, DOCS_SCHEMA, enumerate(texts)), block_tokens=5000
    )
    assert len(to_multiset(components_df, "component_id")) == (
        len(texts) if kind == "boilerplate" else 1
    )
    assert sum(tile_row_counts) <= 3 * len(texts)


def test_drop_near_duplicates_keeps_one_doc_id_per_component(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_CELLS", -1)
    three_shingles = "a b c d e f g"
    four_shingles = "a b c d e f g h"
    docs = [
        (5, four_shingles),
        (3, three_shingles),
        (9, four_shingles + " i"),
        (7, "a b c d e"),
        (1, None),
        (2, None),
    ]
    docs += [(3, three_shingles), (None, three_shingles)]
    deduplicated_rows = collect_sorted(
        drop_near_duplicates(with_extra_columns(table(spark, DOCS_SCHEMA, docs)))
    )
    assert [row["doc_id"] for row in deduplicated_rows] == [1, 2, 3, 3, 7, None]
    assert_extra_columns_preserved(deduplicated_rows)


def test_sample_data_matches_reference_sql(spark, sample):
    expected = run_sql(sample, queries_sql.NEAR_DUPLICATE_DOCUMENTS)
    assert to_multiset(queries.near_duplicate_documents(spark, sample)) == to_multiset(
        expected
    )
