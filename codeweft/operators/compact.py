"""Reduce shuffle size by encoding long keys as integers and packing short rows into arrays."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from codeweft.operators.joins import skew_join
from codeweft.operators.ordering import assign_ids
from codeweft.storage.scratch import materialize, materialize_with_metric

# Target number of unpacked rows per task, sized so that aggregation does not spill.
TASK_ITEMS = 1_000_000


class OrdinalEncoding:
    """An order-preserving integer encoding of a column's non-null values."""

    def __init__(self, df: DataFrame, column: str):
        values = df.select(column).dropna().distinct()
        lookup, count = materialize_with_metric(
            assign_ids(values, [column], "_number"), F.count("*")
        )
        ordinal = F.col("_number").cast("int" if count < 2**31 else "long")
        self._column = column
        self._table = lookup.select(F.col(column).alias("_value"), ordinal)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace values with their ordinals, dropping rows with null or unknown values."""
        return self._replace(df, "_value", "_number")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace ordinals with their original values."""
        return self._replace(df, "_number", "_value")

    def _replace(self, df: DataFrame, from_col: str, to_col: str) -> DataFrame:
        # A hash join streams the large side, whereas a sort-merge join would sort and spill it.
        joined = df.join(
            self._table.hint("shuffle_hash"), F.col(self._column) == F.col(from_col)
        )
        return joined.withColumn(self._column, F.col(to_col)).select(*df.columns)


def pack_rows(df: DataFrame, item: str) -> DataFrame:
    """Collect ``item`` into arrays within each Arrow batch, grouping by all other columns.

    ``_items`` holds the array length, which never exceeds the batch size. No shuffle is needed.
    Rows may be in any order, but sorted input gives the fewest packed rows.
    """
    keys = df.drop(item).columns
    schema = StructType([StructField(key, df.schema[key].dataType) for key in keys])
    schema.add(item, ArrayType(df.schema[item].dataType))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            packed = groups.aggregate([(item, "list")]).select([*keys, f"{item}_list"])
            yield from packed.rename_columns([*keys, item]).to_batches()

    return df.mapInArrow(pack_batches, schema).withColumn("_items", F.size(item))


def aggregate_packed_rows(
    packed: DataFrame, key: str, item: str, *aggregates: Column
) -> DataFrame:
    """Explode the output of :func:`pack_rows` and aggregate it by ``key`` and ``item``.

    Arrays are exploded only after the shuffle. Adaptive query execution cannot see the exploded
    row count, so it is computed first, at the cost of an extra scan. The count sets the number
    of partitions, and a key too large for one task is split across several by item hash.
    """
    tasks_per_key = materialize(
        packed.groupBy(key).agg((F.sum("_items") / TASK_ITEMS).alias("_tasks"))
    )
    total_tasks, max_tasks = (
        tasks_per_key.agg(F.sum("_tasks"), F.max("_tasks")).fillna(0).first()
    )
    partition_cols = [key]
    if max_tasks > 1:
        num_splits = F.coalesce(F.ceil("_tasks"), F.lit(1))
        partition_cols = [key, "_part"]
        split_items = F.filter(
            item, lambda x: F.pmod(F.xxhash64(x), num_splits) == F.col("_part")
        )
        packed = (
            skew_join(
                packed, materialize(tasks_per_key.filter("_tasks > 1")), key, "left"
            )
            .withColumn("_part", F.explode(F.sequence(F.lit(0), num_splits - 1)))
            .withColumn(item, split_items)
        )
    num_partitions = max(
        math.ceil(total_tasks), packed.sparkSession.sparkContext.defaultParallelism
    )
    exploded = packed.repartition(num_partitions, *partition_cols).withColumn(
        item, F.explode(item)
    )
    return exploded.groupBy(*partition_cols, item).agg(*aggregates).drop("_part")
