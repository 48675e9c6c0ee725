"""Exact edit-distance similarity join on names, without a cross join.

If a name is split into k + 1 segments, every name within k edits must contain one of them
unchanged at nearly the same offset (Li et al., "Pass-Join", 2011). Names are therefore bucketed
by segment. Common segments such as "tablets" produce skewed buckets, but two matching names
remain within k edits once their shared segment is removed. Skewed buckets are thus split
recursively, for as long as each pass at least halves their candidate pairs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.joins import skew_join, union_by_name, tiled_join
from codeweft.storage.scratch import materialize, materialize_with_metric

# Splitting a bucket costs about as much per name as verifying this many candidate pairs.
MAX_PAIRS_PER_NAME = 20


def edit_distance_join(
    sources: DataFrame,
    targets: DataFrame,
    max_edits: int,
    pairs_per_name: int = MAX_PAIRS_PER_NAME,
) -> DataFrame:
    """Return ``source_name``, ``target_name`` and ``distance`` for pairs within ``max_edits``.

    Both inputs must have a ``name`` column. Null and empty names never match.
    """

    def build_entries(
        names: DataFrame, is_source: bool, length_tolerance: int
    ) -> DataFrame:
        length = F.length("name")
        target_lengths = F.sequence(
            F.greatest(length - length_tolerance, F.lit(1)), length + length_tolerance
        )
        return (
            names.filter(length > 0)
            .select("name")
            .distinct()
            .withColumn("length", F.explode(target_lengths))
            .withColumns(
                {
                    "is_source": F.lit(is_source),
                    "bucket": F.col("length"),
                    "rest": F.col("name"),
                }
            )
        )

    entries = union_by_name(
        build_entries(sources, True, max_edits), build_entries(targets, False, 0)
    )
    unskewed_dfs, prev_pair_count = [], math.inf
    while True:
        entries = materialize(_split_buckets(entries, max_edits))
        skewed, pair_count = materialize_with_metric(
            _find_skewed_buckets(entries, pairs_per_name), F.sum("pairs")
        )
        if not pair_count or pair_count > prev_pair_count / 2:
            break
        unskewed_dfs.append(skew_join(entries, skewed, "bucket", "left_anti"))
        entries = skew_join(entries, skewed, "bucket", "left_semi")
        prev_pair_count = pair_count

    entries = union_by_name(*unskewed_dfs, entries)
    candidates = tiled_join(
        entries.filter("is_source").selectExpr("bucket", "name AS source_name"),
        entries.filter("NOT is_source").selectExpr("bucket", "name AS target_name"),
        "bucket",
    )
    distance = F.levenshtein("source_name", "target_name", max_edits).cast("long")
    return (
        candidates.select("source_name", "target_name", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Remove a segment from ``rest`` and hash it into ``bucket``, once per possible alignment.

    ``length`` is the length of ``rest`` for the bucket's targets and determines the segment
    boundaries. In a source, segment i can be shifted by up to i positions from the left and
    ``max_edits - i`` from the right.
    """
    alignments = [
        [segment, shift]
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment = F.col("move")[0]
    shift = F.col("move")[1]
    length = F.col("length")
    start, stop = (
        (boundary * length / (max_edits + 1)).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    shift_from_right = F.length("rest") - length - shift
    return (
        entries.withColumn("move", F.explode(F.lit(alignments)))
        .filter(
            (F.col("is_source") | (shift == 0))
            & (F.abs(shift_from_right) <= max_edits - segment)
        )
        .filter((start >= 0) & (stop <= F.length("rest")))
        .select(
            "is_source",
            "name",
            F.xxhash64(
                "bucket", segment, F.substr("rest", start + 1, stop - start)
            ).alias("bucket"),
            F.concat(F.left("rest", start), F.substr("rest", stop + 1)).alias("rest"),
            (length - (stop - start)).alias("length"),
        )
    )


def _find_skewed_buckets(entries: DataFrame, pairs_per_name: int) -> DataFrame:
    pair_count = F.count_if("is_source").cast("double") * F.count_if(
        ~F.col("is_source")
    )
    return (
        entries.groupBy("bucket")
        .agg(pair_count.alias("pairs"), F.count("*").alias("names"))
        .filter(F.col("pairs") > F.col("names") * pairs_per_name)
    )
