"""Disambiguate Read codes that map to several Aurum entries, using the context of their list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions.text import null_to_empty, empty_to_null, words
from codeweft.operators.joins import skew_join, with_group_size
from codeweft.operators.lists import drop_blank_keys
from codeweft.storage.scratch import materialize

# Weight of each score component. Every component ranges from 0 to 1.
EVIDENCE_WEIGHTS = {"wording": 0.5, "context": 0.3, "support": 0.2}


def disambiguate_codes(
    lines: DataFrame, aurum_medcode: DataFrame, gold_medcode: DataFrame
) -> DataFrame:
    """Score every candidate entry of each ambiguous listed code and flag the ``chosen`` ones.

    ``wording``
        Jaccard similarity of the entry's term to the code's term in the list, or else in GOLD.
    ``context``
        The fraction of the entry's words that also occur in the terms of the list's other codes.
    ``support``
        Whether another code in the list maps to the entry's SNOMED concept.

    The top-scoring entry is chosen together with its synonyms, the entries of the same concept.
    """
    listed_codes = materialize(_get_listed_term_words(lines, gold_medcode))
    # An entry without a concept falls back to its own ID, so it has no synonyms.
    concept_key = F.coalesce(
        empty_to_null("snomedctconceptid"), F.concat(F.lit("entry "), "medcodeid")
    )
    entries = (
        drop_blank_keys(aurum_medcode, "cleansedreadcode")
        .selectExpr(
            "cleansedreadcode AS readcode", "medcodeid", "term", "snomedctconceptid"
        )
        .distinct()
        .withColumn("meaning", concept_key)
    )
    matched = skew_join(
        listed_codes, with_group_size(entries, "readcode", "candidates"), "readcode"
    )
    support_scores = matched.groupBy("list_path", "meaning").agg(
        (F.min("readcode") != F.max("readcode")).cast("double").alias("support")
    )
    candidates = matched.filter("candidates > 1").withColumn(
        "own_words", words(null_to_empty("term"))
    )

    term_similarity = F.try_divide(
        F.size(F.array_intersect("own_words", "listed_words")),
        F.size(F.array_union("own_words", "listed_words")),
    )
    scored = materialize(
        skew_join(candidates, support_scores, ["list_path", "meaning"])
        .join(
            _score_context(candidates, listed_codes), ["list_path", "medcodeid"], "left"
        )
        .withColumn("wording", term_similarity)
        .fillna(0.0, list(EVIDENCE_WEIGHTS))
        .withColumn(
            "score",
            sum(F.col(name) * weight for name, weight in EVIDENCE_WEIGHTS.items()),
        )
        .drop("own_words", "listed_words")
    )
    key_columns = ["list_path", "readcode"]
    top_concepts = scored.groupBy(*key_columns).agg(
        F.max(F.struct("score", "meaning"))["meaning"].alias("best")
    )
    return skew_join(scored, top_concepts, key_columns).select(
        *key_columns,
        "medcodeid",
        "term",
        "snomedctconceptid",
        *EVIDENCE_WEIGHTS,
        "score",
        F.expr("meaning = best").alias("chosen"),
    )


def _get_listed_term_words(lines: DataFrame, gold_medcode: DataFrame) -> DataFrame:
    """Return each list's distinct codes with their tokenized terms."""
    gold_terms = gold_medcode.groupBy("readcode").agg(
        F.min(empty_to_null("readterm")).alias("gold_term")
    )
    codes = (
        drop_blank_keys(lines, "code")
        .groupBy("list_path", F.col("code").alias("readcode"))
        .agg(F.min(empty_to_null("term")).alias("own_term"))
    )
    term = F.coalesce("own_term", "gold_term", F.lit(""))
    return skew_join(codes, gold_terms, "readcode", "left").select(
        "list_path", "readcode", words(term).alias("listed_words")
    )


def _score_context(candidates: DataFrame, listed_codes: DataFrame) -> DataFrame:
    vocabulary = (
        listed_codes.select("list_path", F.explode("listed_words").alias("word"))
        .groupBy("list_path", "word")
        .agg(F.count("*").alias("codes"))
    )
    candidate_words = candidates.withColumn("word", F.explode("own_words")).select(
        "list_path",
        "medcodeid",
        "word",
        F.array_contains("listed_words", F.col("word")).cast("int").alias("own_use"),
    )
    used_by_other_codes = F.coalesce("codes", F.lit(0)) > F.col("own_use")
    return (
        skew_join(candidate_words, vocabulary, ["list_path", "word"], "left")
        .groupBy("list_path", "medcodeid")
        .agg(F.avg(used_by_other_codes.cast("int")).alias("context"))
    )
