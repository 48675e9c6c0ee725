"""Merge lists that come from several origins, and subtract exclusion lists from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.functions.paths import library_of, relative_path
from codeweft.operators.joins import compute_set_membership, skew_join


def merge_origins(translated: DataFrame, curated: DataFrame) -> DataFrame:
    """Return each distinct ``list_path`` and ``medcodeid`` in either input, with its ``origin``."""
    origin_sql = (
        "if(hand_kept, if(translated, 'both', 'hand_kept'), 'translated') AS origin"
    )
    merged_df = compute_set_membership(
        ["list_path", "medcodeid"], translated=translated, hand_kept=curated
    )
    return merged_df.selectExpr("list_path", "medcodeid", origin_sql)


def create_exclusion_pairs(
    spark: SparkSession, pairs: Sequence[Sequence[str]], library: str
) -> DataFrame:
    """Convert pairs of relative paths to rows of ``list_path`` and its exclusion list, ``minus``."""
    if any(isinstance(pair, str) or len(pair) != 2 for pair in pairs):
        raise ValueError(
            f"each pair must name a list and one to subtract from it, not {pairs!r}"
        )
    paths = sorted({tuple(f"{library}/{path}" for path in pair) for pair in pairs})
    return spark.createDataFrame(paths, "list_path string, minus string")


def exclude_by_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``excluded_by``: the first paired exclusion list, by path, containing the row's code."""
    exclusions = skew_join(
        members.selectExpr("list_path AS minus", "medcodeid"), pairs, "minus"
    )
    first_exclusions = exclusions.groupBy("list_path", "medcodeid").agg(
        F.min("minus").alias("excluded_by")
    )
    return skew_join(members, first_exclusions, ["list_path", "medcodeid"], "left")


def exclude_by_folder(members: DataFrame, folder: str) -> DataFrame:
    """Add ``excluded_by``, treating lists under any ``folder`` as exclusion lists for the rest.

    Exclusions apply only within the same top folder. Each top folder's exclusion lists are first
    aggregated to one row per code, which avoids a pairwise join of lists.
    """
    is_exclusion_list = F.col("list_path").contains(f"/{folder}/")
    members = members.withColumn("top_folder", library_of(relative_path("list_path")))
    join_keys = ["top_folder", "medcodeid"]
    first_exclusions = (
        members.filter(is_exclusion_list)
        .groupBy(*join_keys)
        .agg(F.min("list_path").alias("excluded_by"))
    )
    joined_df = skew_join(members, first_exclusions, join_keys, "left").drop(
        "top_folder"
    )
    return joined_df.withColumn(
        "excluded_by", F.when(~is_exclusion_list, F.col("excluded_by"))
    )
