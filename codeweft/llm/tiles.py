"""Pairwise comparison within arbitrarily large groups, split into tiles of bounded size.

A large group is split into blocks, and each tile holds one pair of blocks. Tasks receive a tile's
rows rather than their cross product.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.batches import Batches, map_slices, find_run_starts

# The ``side`` value in a single-block (diagonal) tile, where all rows are compared with each other.
BOTH_SIDES = 0


def replicate_to_tiles(
    df: DataFrame, group_key: Column, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each row to every ``tile`` that pairs its ``block`` with one of ``partner_blocks``.

    The ``side`` column identifies which of the tile's two blocks the row belongs to.
    """
    exploded_df = df.withColumn("partner", F.explode(partner_blocks))
    partner = F.col("partner").cast("long")
    return exploded_df.withColumns(
        {
            "tile": F.xxhash64(
                group_key, F.least(block, partner), F.greatest(block, partner)
            ),
            "side": F.sign(block - partner).cast("byte"),
        }
    ).drop("partner")


def map_tiles(
    df: DataFrame,
    size_col: str,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, sorted by tile and sized by ``size_col``.

    The partition count is fixed because even small tiles can be expensive to process.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartition(num_partitions, "tile").sortWithinPartitions("tile")
    return map_slices(
        partitioned_df,
        size_col,
        lambda batches: map(compare, _rebatch_by_tile(batches)),
        schema,
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_starts(combined["tile"].to_numpy())[-1]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending
