"""Pipeline that turns raw documents into a cleaned, reweighted and tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is materialized in the session's shared folder, so losing an executor recomputes at most
part of one stage. Extra columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.llm import jaccard, mixing, pii, queries, toxicity
from codeweft.storage.scratch import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the stored labels.

    Null text is treated as an empty string.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, plus all rows with no words or no ID."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text stays null."""
    return _recompute_char_counts(pii.redact_pii(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match each source's target weight.

    A null source is treated as its own group.
    """
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return _recompute_char_counts(mixing.mix_sources(docs, weights))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's token ``ids``, plus checksums of the IDs and the decoded text.

    Null text produces no tokens.
    """
    return queries.compute_token_digests(docs, queries.load_codec())


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
