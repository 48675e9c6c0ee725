"""Lookup joins for DataFrames with large rows, such as full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.operators.joins import skew_join, unique_column_name
from codeweft.storage.scratch import materialize_with_metric

# Maximum number of numeric cells (up to eight bytes each) in a broadcast table.
BROADCAST_CELLS = 1 << 21


def join_lookup(df: DataFrame, lookup_df: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of ``lookup_df`` onto ``df``; unmatched rows get nulls.

    ``keys`` maps the key columns of ``lookup_df`` to expressions over ``df``. The join is null-safe.
    Columns of ``df`` with the same name as an added column are overwritten; the rest are unchanged.
    """
    join_key = unique_column_name("key", df, lookup_df)
    value_columns = [name for name in lookup_df.columns if name not in keys]
    key_expr = F.struct([value.alias(name) for name, value in keys.items()])
    keyed_lookup = lookup_df.select(F.struct(*keys).alias(join_key), *value_columns)
    return skew_join(
        df.withColumn(join_key, key_expr).drop(*value_columns),
        keyed_lookup,
        join_key,
        "left",
    ).drop(join_key)


def broadcast_join_if_small(
    df: DataFrame, numbers: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``numbers``, a table with only numeric columns.

    ``numbers`` is materialised and counted first. If it fits within ``BROADCAST_CELLS``, it is
    broadcast to avoid shuffling the large rows of ``df``; otherwise both sides are shuffled.
    """
    numbers, row_count = materialize_with_metric(numbers, F.count("*"))
    if row_count * len(numbers.columns) <= BROADCAST_CELLS:
        return df.join(F.broadcast(numbers), on, how)
    return skew_join(df, numbers, on, how)
