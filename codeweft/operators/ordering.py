"""Compute order-dependent columns over groups too large for one task.

A window sends a whole group to one task, so each group is first split into consecutive blocks.
One window runs within each block, and a second, over one summary row per block, computes the
value carried over from the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from codeweft.storage.scratch import materialize

BLOCK_COLUMN = "_block"
ROWS_PER_BLOCK = 1 << 16

SortOrder = Sequence[Column | str]


def assign_blocks_by_position(df: DataFrame, position_col: str) -> DataFrame:
    """Split groups into blocks by line or row number, without a shuffle."""
    return df.withColumn(BLOCK_COLUMN, F.expr(f"{position_col} div {ROWS_PER_BLOCK}"))


def assign_blocks_by_range(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Split groups into blocks by range-partitioning on any sort order.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_running_sum(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` within each group."""
    carryover = F.sum(F.sum(value)).over(_preceding_blocks_window(keys))
    block_sum = F.sum(value).over(_running_block_window(keys, order_by, 0))
    total = block_sum + F.coalesce("_inherited", F.lit(0))
    return (
        _join_block_carryover(blocks, keys, carryover)
        .withColumn(output_col, total)
        .drop("_inherited")
    )


def with_row_number(
    blocks: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_sum(blocks, keys, order_by, F.lit(1), output_col)


def forward_fill(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    before: bool = False,
) -> DataFrame:
    """Add the last non-null ``value`` up to each row, excluding the current row if ``before``."""
    last_of_block = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    carryover = F.last(last_of_block, ignorenulls=True).over(
        _preceding_blocks_window(keys)
    )
    block_fill = F.last(value, ignorenulls=True).over(
        _running_block_window(keys, order_by, -1 if before else 0)
    )
    filled = F.coalesce(block_fill, "_inherited")
    return (
        _join_block_carryover(blocks, keys, carryover)
        .withColumn(output_col, filled)
        .drop("_inherited")
    )


def assign_ids(
    df: DataFrame, order_by: SortOrder, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive IDs from 1, globally or ``within`` groups. ``order_by`` must have no ties."""
    if not within:
        return assign_ids(
            df.withColumn("_all", F.lit(0)), order_by, output_col, ["_all"]
        ).drop("_all")
    return with_row_number(
        assign_blocks_by_range(df, within, order_by), within, order_by, output_col
    ).drop(BLOCK_COLUMN)


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_block_window(
    keys: Sequence[str], order_by: SortOrder, frame_end: int
) -> WindowSpec:
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    return block_window.rowsBetween(Window.unboundedPreceding, frame_end)


def _join_block_carryover(
    blocks: DataFrame, keys: Sequence[str], carryover: Column
) -> DataFrame:
    """Add ``carryover`` as ``_inherited``. Only later blocks of large groups have one, so few rows join."""
    carryover_df = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        carryover.alias("_inherited")
    )
    return blocks.join(
        carryover_df.filter(F.col("_inherited").isNotNull()),
        [*keys, BLOCK_COLUMN],
        "left",
    )
