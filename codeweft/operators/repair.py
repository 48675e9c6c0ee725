"""Repair codes corrupted by manual or spreadsheet editing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.text import empty_to_null
from codeweft.operators.joins import skew_join
from codeweft.operators.lists import select_distinct_keys, drop_blank_keys

# A five-character Read code without its term suffix means the preferred term.
PREFERRED_TERM_CODE = "00"


def repair_read_codes(lines: DataFrame, gold_medcode: DataFrame) -> DataFrame:
    """Return repairs for Read list lines whose code is not in the GOLD dictionary."""
    trimmed_code, code = F.trim("code"), F.col("code")
    return repair_codes_by_match_rules(
        lines,
        gold_medcode.withColumnRenamed("readcode", "code"),
        {
            "padding": (trimmed_code, code),
            "medcode": (F.col("alt_code"), F.col("medcode")),
            "term_suffix": (F.concat(trimmed_code, F.lit(PREFERRED_TERM_CODE)), code),
            "case": (F.lower(trimmed_code), F.lower(code)),
        },
    )


def repair_aurum_ids(lines: DataFrame, aurum_medcode: DataFrame) -> DataFrame:
    """Return repairs for Aurum list lines with an unknown ID, such as ``9.00101E+17``."""
    description_id = F.col("snomedctdescriptionid")
    concept_term_key = F.concat(
        empty_to_null("snomedctconceptid"), F.lit("\t"), empty_to_null("term")
    )
    return repair_codes_by_match_rules(
        lines,
        aurum_medcode.withColumnRenamed("medcodeid", "code"),
        {
            "description_id": (description_id, description_id),
            "concept_and_term": (concept_term_key, concept_term_key),
        },
    )


def repair_codes_by_match_rules(
    lines: DataFrame,
    dictionary: DataFrame,
    match_rules: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Return a ``repaired_code`` for lines whose ``code`` is not in the dictionary.

    A match rule is a line expression and a dictionary expression that must be equal. The first rule
    matching exactly one code is used and named in ``clue``; lines with no such rule are dropped.
    """

    def explode_match_keys(df: DataFrame, side_index: int) -> DataFrame:
        match_keys = F.posexplode(
            F.array([rule[side_index] for rule in match_rules.values()])
        )
        return drop_blank_keys(
            df.select("*", match_keys.alias("rank", "value")), "value"
        )

    unambiguous_lookup = (
        explode_match_keys(drop_blank_keys(dictionary, "code"), 1)
        .groupBy("rank", "value")
        .agg(F.min("code").alias("repaired_code"), F.max("code").alias("other_code"))
        .filter("repaired_code = other_code")
    )
    unmatched_lines = skew_join(
        lines, select_distinct_keys(dictionary, "code"), "code", "left_anti"
    )
    return (
        skew_join(
            explode_match_keys(unmatched_lines, 0),
            unambiguous_lookup,
            ["rank", "value"],
        )
        .groupBy("list_path", "line_no", "code")
        .agg(
            F.min_by("repaired_code", "rank").alias("repaired_code"),
            F.get(F.lit(list(match_rules)), F.min("rank")).alias("clue"),
        )
    )
