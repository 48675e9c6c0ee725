"""Queries that run the operators on full stored tables with production settings.

Each query takes a SparkSession and a folder containing the tables as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.llm import (
    bpe,
    embeddings,
    jaccard,
    language_model,
    mixing,
    pii,
    toxicity,
    urls,
)
from codeweft.llm.fingerprints import fingerprint_texts
from codeweft.llm.words import word_count
from codeweft.operators.joins import union_by_name
from codeweft.storage.scratch import materialize

# Site-specific allow and block rules, which take precedence over BLOCKED_PATTERNS.
SITE_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}
# Hosts and paths that suggest advertising, gambling, adult content, spam or pages without prose.
BLOCKED_PATTERNS = (
    *(
        "ads.*",
        "ads-*",
        "adult.*",
        "adult-*",
        "porn*",
        "casino*",
        "*-bets.*",
        "*-pills.*",
    ),
    *("spam-*", "*/wp-admin/", "*/cgi-bin/", "*/checkout/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_codec(tokenizer_folder: str | None = None) -> bpe.BpeCodec:
    """Load the production tokenizer from ``tokenizer_folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.BpeCodec(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document's label is held out for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % NUM_FOLDS == 0


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the stored labels, excluding the held-out fold."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(F.col("doc_id")))
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def compute_token_digests(docs: DataFrame, codec: bpe.BpeCodec) -> DataFrame:
    """Return each document's token ``ids``, token count, and checksums of the IDs and decoded text."""
    return bpe.encode_texts(
        docs.select("doc_id", "text"), codec, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the deciding site ``rule`` or ``pattern``."""
    rules = [(rule, verdict, 1) for rule, verdict in SITE_RULES.items()]
    rules += [(pattern, urls.BLOCK, 0) for pattern in BLOCKED_PATTERNS]
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    is_site_rule = F.col("rule").isin(*SITE_RULES)
    return urls.classify_urls(pages, urls.create_rule_table(spark, rules)).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.jaccard_components(read_table(spark, folder, "documents"))


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return near-duplicate document pairs with their similarity.

    An exact duplicate is paired only with its original.
    """
    members, pairs = jaccard.jaccard_join(read_table(spark, folder, "documents"))
    duplicates = members.filter("original < doc_id")
    return union_by_name(
        pairs, duplicates.selectExpr("original AS a", "doc_id AS b", "1D AS similarity")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's Lempel-Ziv phrase fingerprint."""
    return fingerprint_texts(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a reweighted, corpus-sized mixture."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    planned = mixing.plan_mixture(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS), F.col("size")
    )
    return planned.select("doc_id", "mix.*", "source")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum for the high-confidence kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.find_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        F.sha2(serialize_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("pii")).alias("spans"),
    )


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a masked language model trained on all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_texts(
        docs, language_model.train_language_model(docs)
    ).drop("text")


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return its token count and checksums."""
    return compute_token_digests(
        read_table(spark, folder, "documents"), load_codec()
    ).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, prediction and held-out flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, fit_toxicity(spark, folder), "score").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches, cluster and keep flag at a cosine similarity threshold of 0.9."""
    return embeddings.embedding_components(read_table(spark, folder, "embeddings"))
