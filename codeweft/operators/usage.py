"""Code usage statistics. All functions take the output of ``filter_visible_coded_lines``."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions.paths import folder_of
from codeweft.functions.text import is_non_empty
from codeweft.operators.lists import explode_ancestor_folders

# 2**13 registers give a standard error of about 1.2%.
SKETCH_BITS = 13


def compute_code_usage(lines: DataFrame) -> DataFrame:
    """Count lists, lines and terms per library and code, and find the term most lists use."""
    group_keys = ["library", "code"]
    list_stats = (
        lines.groupBy(*group_keys, "list_path")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("list_count"),
            F.sum("count").alias("line_count"),
            F.min("list_path").alias("first_list"),
        )
    )
    term_sort_key = F.struct(-F.col("lists"), "term")
    term_stats = (
        lines.filter(is_non_empty("term"))
        .groupBy(*group_keys, "term")
        .agg(F.count_distinct("list_path").alias("lists"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("term_count"),
            F.min(term_sort_key)["term"].alias("usual_term"),
        )
    )
    return (
        list_stats.join(term_stats, group_keys, "left")
        .fillna(0, "term_count")
        .select(
            *group_keys,
            "list_count",
            "line_count",
            "term_count",
            "usual_term",
            "first_list",
        )
    )


def estimate_folder_code_counts(lines: DataFrame) -> DataFrame:
    """Return the line count and approximate distinct code count of each folder's subtree.

    Lines are scanned once into an HLL sketch per folder; only the sketches are rolled up.
    """
    folder_sketches = (
        lines.filter(F.col("list_path").contains("/"))
        .groupBy(folder_of("list_path").alias("folder"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("code", SKETCH_BITS).alias("codes"),
        )
    )
    return (
        explode_ancestor_folders(folder_sketches, "folder_path")
        .groupBy("folder_path")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("code_estimate"),
        )
    )


def find_frequent_codes(lines: DataFrame, min_share: float) -> DataFrame:
    """Return all codes on at least ``min_share`` of their library's lines, and none below half that.

    A single pass builds a frequent-items sketch per library, avoiding a shuffle by code. The sketch
    is sized for an error below a quarter of ``min_share``, with the cutoff midway between the bounds.
    """
    # A sketch that tracks k items has an error of at most 3.5 * 0.75 / k of all lines.
    max_items_tracked = math.ceil(11 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        lines.groupBy("library")
        .agg(
            F.count("*").alias("library_lines"),
            F.expr(f"approx_top_k(code, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select(
            "library", F.inline("top").alias("code", "line_estimate"), "library_lines"
        )
        .filter(F.col("line_estimate") >= F.col("library_lines") * (0.75 * min_share))
    )
