"""Test the join and ordering operators that spread hot keys and large groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from codeweft.operators import ordering
from codeweft.operators.joins import (
    tiled_self_join,
    skew_join,
    tiled_join,
    with_group_size,
)
from tests.support import to_multiset, get_physical_plan, to_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one key and positions span many blocks."""
    return spark.range(600).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 7, 3)) AS key",
        "id * 5000 - 700000 AS position",
        "if(id % 37 = 5, id, NULL) AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, how):
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key long, x string"
    )
    assert to_multiset(skew_join(skewed, right_df, "key", how)) == to_multiset(
        skewed.join(right_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("kind", ["int", "decimal(10, 0)", "string"])
def test_skew_join_handles_mismatched_key_types(spark, skewed, how, kind):
    right_df = spark.range(3).select(F.col("id").cast(kind).alias("key"), "id")
    assert to_multiset(skew_join(skewed, right_df, "key", how)) == to_multiset(
        skewed.join(right_df, "key", how)
    )


def test_aqe_splits_skewed_join_between_aggregations(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 20 > 0, -1, id) AS key", "id"
    )
    aggregated_df = (
        with_group_size(df, "key", "size")
        .groupBy("key")
        .agg(F.sum(F.expr("id * size")))
    )
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_tiled_join_distributes_key_skewed_on_both_sides(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    right_df = skewed.selectExpr("key", "position AS other")
    joined_df = tiled_join(skewed, right_df, "key", tile_rows=50)
    assert to_multiset(joined_df) == to_multiset(skewed.join(right_df, "key"))
    partition_sizes = joined_df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("tile_rows", [50, 1000])
def test_tiled_self_join_returns_each_ordered_pair_once(skewed, tile_rows):
    pairs_df = tiled_self_join(skewed, "key", "position", tile_rows)
    right_df = skewed.selectExpr("key", "position AS other")
    expected_df = skewed.join(right_df, "key").filter("position < other")
    assert to_multiset(pairs_df, "a.position", "b.position") == to_multiset(
        expected_df, "position", "other"
    )


@pytest.mark.parametrize("cut", ["position", "range"])
def test_blockwise_operators_match_window_functions(skewed, cut):
    df = skewed.dropna(subset="key")
    keys = ["key"]
    order_by = ["position"]
    if cut == "position":
        blocks_df = ordering.assign_blocks_by_position(df, "position")
    else:
        blocks_df = ordering.assign_blocks_by_range(df, keys, order_by)
    assert (
        blocks_df.filter("key = 0").select(ordering.BLOCK_COLUMN).distinct().count() > 2
    )

    value = F.col("value")
    blocks_df = ordering.with_row_number(blocks_df, keys, order_by, "number")
    blocks_df = ordering.forward_fill(blocks_df, keys, order_by, value, "last")
    blocks_df = ordering.forward_fill(
        blocks_df, keys, order_by, value, "before", before=True
    )

    window = Window.partitionBy("key").orderBy("position")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.last(value, True).over(window),
        F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert to_multiset(
        blocks_df, *df.columns, "number", "last", "before"
    ) == to_multiset(expected_df)


def test_ids_are_consecutive_across_partitions(spark):
    numbered_df = ordering.assign_ids(spark.range(5000), [F.desc("id")], "number")
    assert to_sorted_rows(numbered_df, "id", "number") == [
        (n, 5000 - n) for n in range(5000)
    ]
