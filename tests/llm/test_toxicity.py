"""Tests for the toxicity classifier. The insults are invented words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from codeweft.llm import queries
from codeweft.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    collect_sorted,
    generate_words,
    table,
    with_extra_columns,
)
from tests.support import read_table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobblewhack", "sniffleworm", "dunderthwack"]
MISSPELLINGS = ["GROBBLEWHAK!", "snifflewormm", "dundertwack"]


def generate_text_with_words(rng: random.Random, words: list[str]) -> str:
    return " ".join(rng.sample(generate_words(rng, 60) + words, 60 + len(words)))


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(9)
    texts = [
        generate_text_with_words(rng, rng.choices(INSULTS, k=n % 3 == 0))
        for n in range(300)
    ]
    docs = documents(spark, [*texts, None, ""])
    labels = [(n, int(n % 3 == 0)) for n in range(300)]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (300, 0),
        (301, 0),
        (999, 1),
    ]
    return with_extra_columns(docs.union(docs.filter("doc_id < 9")), "toxic"), table(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_detects_unseen_misspellings(model):
    rng = random.Random(10)
    toxic_texts = [
        generate_text_with_words(rng, [word] * 2) for word in MISSPELLINGS * 10
    ]
    clean_texts = [generate_text_with_words(rng, []) for _ in range(200)]
    assert model.probabilities(pa.array(toxic_texts)).min() > 0.5
    assert model.probabilities(pa.array(clean_texts)).max() < 0.5


def test_scores_edge_case_texts_without_truncation(spark, model):
    filler = " ".join(generate_words(random.Random(11), 100_000))
    texts = [
        None,
        "",
        " ",
        "é",
        filler,
        filler + f" {INSULTS[0]}" * 3000,
        INSULTS[1],
        INSULTS[1],
    ]
    docs = with_extra_columns(documents(spark, texts), "toxicity")
    scores = [row["toxicity"] for row in collect_sorted(score_toxicity(docs, model))]
    assert scores[0] == scores[1] == scores[2] and scores[6] == scores[7]
    assert all(0 <= score <= 1 for score in scores)

    clean_rows = collect_sorted(drop_toxic(docs, model))
    assert [(row["doc_id"], row["toxicity"]) for row in clean_rows] == [
        (n, "toxicity") for n in range(5)
    ]
    assert_extra_columns_preserved(clean_rows)


def test_bounded_training_sample_is_independent_of_partitioning(examples):
    docs, labels = examples
    first_model, second_model = (
        train_toxicity(
            docs.repartition(num_partitions), labels, max_examples=40, max_bytes=12_000
        )
        for num_partitions in (1, 5)
    )
    assert len(first_model.buckets) and np.array_equal(
        first_model.embeddings, second_model.embeddings
    )


@pytest.mark.parametrize(("labels", "kept"), [([], 2), ([(0, 0)], 2), ([(0, 1)], 0)])
def test_trains_with_fewer_than_two_classes(spark, labels, kept):
    docs = documents(spark, ["some text", None])
    model = train_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    assert drop_toxic(docs, model).count() == kept
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_stored_documents(spark, test_data):
    folder = str(test_data / "sf0.1")
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted(queries.toxicity_scores(spark, folder))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0)
        for n, row in rows_by_id.items()
    )
    predictions = {0: [], 1: []}
    for label in read_table(folder, "labels"):
        if rows_by_id[label["doc_id"]]["held_out"]:
            predictions[label["toxic"]].append(rows_by_id[label["doc_id"]]["predicted"])
    assert np.mean(predictions[1]) > 0.85 and np.mean(predictions[0]) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    flipped_label = F.when(queries.is_held_out(F.col("doc_id")), 1 - F.col("toxic"))
    labels = queries.read_table(spark, sample, "labels")
    labels.withColumn("toxic", flipped_label.otherwise(F.col("toxic"))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    original_model, flipped_model = (
        queries.fit_toxicity(spark, str(folder)) for folder in (sample, tmp_path)
    )
    assert np.array_equal(original_model.embeddings, flipped_model.embeddings)
