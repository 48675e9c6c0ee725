"""End-to-end tests for the corpus pipeline. The insult and email address are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from codeweft.storage.scratch import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_sorted,
    generate_words,
    table,
    with_extra_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    texts = {
        n: " ".join(generate_words(rng, 80) + ["grobblewhack"] * (n < 40))
        for n in range(160)
    }
    texts |= {
        200: texts[50],
        201: texts[51] + " more",
        202: "write to a@b.example today",
    }
    texts |= {
        203: None,
        204: "",
        205: " ".join(generate_words(rng, 30_000)),
        None: "no id",
    }
    sources = ["a", "b", None]
    docs = [
        (n, text, None, sources[(n or 0) % 3], len(text or ""))
        for n, text in texts.items()
    ]
    docs = with_extra_columns(table(spark, DOCS_SCHEMA, [*docs, docs[60]]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(spark, LABELS_SCHEMA, [(n, int(n < 40)) for n in range(5, 150)])
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results[name] = collect_sorted(docs)
        if name != "tokenization":
            assert docs.dtypes == input_dtypes
            assert_extra_columns_preserved(results[name])
            assert all(
                row["n_chars"] == len(row["text"] or "") for row in results[name]
            )

    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }
    assert id_counts["toxicity"] == Counter([*texts.keys() - range(40), 60])
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == {200: 1, 201: 1}
    assert id_counts["personal_data"] == id_counts["near_duplicates"]
    redacted = {row["doc_id"]: row["text"] for row in results["personal_data"]}
    assert redacted.items() - texts.items() == {(202, "write to <EMAIL> today")}
    words_before, words_after = (
        sum(len((row["text"] or "").split()) for row in results[name])
        for name in ("personal_data", "source_mix")
    )
    assert (
        abs(words_after - words_before) <= len(sources)
        and max(id_counts["source_mix"].values()) > 2
    )
    assert id_counts["tokenization"] == id_counts["source_mix"]
    assert all(
        0 < row["n_tokens"] == len(row["ids"]) for row in results["tokenization"]
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    table(spark, DOCS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
