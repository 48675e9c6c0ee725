"""Compare two versions of a set of codelists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions.text import is_non_empty, null_to_empty
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.operators.ordering import assign_blocks_by_position, with_row_number


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose counts differ, with left count minus right count as ``surplus``."""
    signed = union_by_name(
        left.withColumn("_sign", F.lit(1)), right.withColumn("_sign", F.lit(-1))
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("_sign").alias("surplus"))
        .filter("surplus != 0")
    )


def find_positional_mismatches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``list_path`` and ``code`` of left lines that differ from the right side by position.

    A line's position is its rank by ``line_no``. A missing right line is treated as ``''``.
    """
    combined = union_by_name(
        left.withColumn("is_left", F.lit(True)),
        right.withColumn("is_left", F.lit(False)),
    )
    ranked = with_row_number(
        assign_blocks_by_position(combined, "line_no"),
        ["list_path", "is_left"],
        ["line_no"],
        "place",
    )
    is_left = F.col("is_left")
    return (
        ranked.groupBy("list_path", "place")
        .agg(
            F.max(F.when(is_left, F.col("code"))).alias("code"),
            F.max(F.when(~is_left, F.col("code"))).alias("other"),
        )
        .filter(F.col("code") != null_to_empty("other"))
        .select("list_path", "code")
    )


def compare_codelists(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare lists given as ``list_path``, ``line_no`` and ``code``, treating null as ``''``.

    Lists whose code counts differ are compared as multisets, giving ``left_only`` and
    ``right_only`` findings. The rest are compared line by line, giving ``position`` findings.
    """
    left, right = (df.withColumn("code", null_to_empty("code")) for df in (left, right))
    differences = multiset_difference(left.drop("line_no"), right.drop("line_no"))
    size_mismatches = (
        differences.filter(is_non_empty("code"))
        .groupBy("list_path")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )
    multiset_findings = skew_join(
        differences, size_mismatches, "list_path", "left_semi"
    ).select(
        "list_path",
        F.when(F.col("surplus") > 0, "left_only")
        .otherwise("right_only")
        .alias("finding"),
        "code",
        F.abs("surplus").alias("n"),
    )
    same_size_dfs = [
        skew_join(df, size_mismatches, "list_path", "left_anti") for df in (left, right)
    ]
    positional_findings = (
        find_positional_mismatches(*same_size_dfs)
        .groupBy("list_path", F.lit("position").alias("finding"), "code")
        .agg(F.count("*").alias("n"))
    )
    return union_by_name(multiset_findings, positional_findings)
