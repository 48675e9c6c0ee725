"""Joins and aggregations that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.storage.scratch import materialize_with_metric

TILE_ROWS = 500


def _as_column_names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a helper column name that is not used in any of ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def _hash_join_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys so that keys Spark considers equal get the same hash on both sides."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if all(
        key in left_types and left_types[key] == right_types.get(key) for key in keys
    ):
        return F.xxhash64(*keys)
    widened_schema = left.select(keys).union(right.select(keys)).schema
    return F.xxhash64(
        *[F.col(key).cast(field.dataType) for key, field in zip(keys, widened_schema)]
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come straight from a shuffle and no
    later step relies on the join's partitioning. An aggregation on the join key, before or
    after, silently disables the split. Adding a hash of the key to the join keys gives the join
    its own partitioning, and a sort key that compares faster than paths with long common
    prefixes. A side that Spark measures to be small is still broadcast.

    Only inner joins can split ``right``; for other join types it should be unique on the key. Keys
    of different types are cast to the wider type for hashing, so they match as in a plain join.
    """
    keys = _as_column_names(on)
    hash_col = unique_column_name("key_hash", left, right)
    key_hash = _hash_join_keys(left, right, keys)
    left, right = (df.withColumn(hash_col, key_hash) for df in (left, right))
    return left.join(right, [hash_col, *keys], how).drop(hash_col)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner equi-join on keys that may be skewed on both sides.

    Such a key has a small input but a huge output, so AQE does not detect the skew. The keys are
    therefore counted first, which costs an extra scan of both sides. Each skewed key is salted
    into a grid of tiles with about ``tile_rows`` rows from each side. Any other key is a single
    tile, and one join handles them all.
    """
    keys = _as_column_names(on)
    tagged_keys = union_by_name(
        left.select(*keys, F.lit(1).alias("_left")), right.select(*keys)
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.count("_left").alias("_rows"), F.count_if(F.isnull("_left")).alias("_columns")
    )
    grids = _plan_skewed_key_grids(key_counts, tile_rows)
    if grids is None:
        return skew_join(left, right, keys)
    return _join_tiles(left, right, grids).drop("_rows", "_columns")


def tiled_self_join(
    df: DataFrame, on: str | Sequence[str], id_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of rows sharing a key once, as structs ``a`` and ``b`` ordered by ``id_col``.

    Like a :func:`tiled_join` of ``df`` with itself, but over the upper triangle of each grid.
    """
    keys = _as_column_names(on)
    left = df.select(*keys, F.struct(*df.drop(*keys).columns).alias("a"))
    right = left.withColumnRenamed("a", "b")
    is_ordered = F.expr(f"a.{id_col} < b.{id_col}")
    key_counts = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.count("*").alias("_columns")
    )
    grids = _plan_skewed_key_grids(key_counts, tile_rows)
    if grids is None:
        return skew_join(left, right, keys).filter(is_ordered)
    pairs = _join_tiles(left, right, grids, wanted="_rows <= _columns")
    return pairs.filter(is_ordered | F.expr("_rows < _columns")).select(
        *keys,
        F.when(is_ordered, F.col("a")).otherwise(F.col("b")).alias("a"),
        F.when(is_ordered, F.col("b")).otherwise(F.col("a")).alias("b"),
    )


def _plan_skewed_key_grids(key_counts: DataFrame, tile_rows: int) -> DataFrame | None:
    """Return grid dimensions for the keys whose output exceeds one tile, or None if no key does."""
    skewed_keys = key_counts.filter(
        F.col("_rows").cast("double") * F.col("_columns") > tile_rows**2
    )
    bucket_counts = {
        name: F.ceil(F.col(name) / tile_rows) for name in ("_rows", "_columns")
    }
    grids, skewed_key_count = materialize_with_metric(
        skewed_keys.withColumns(bucket_counts), F.count("*")
    )
    return grids if skewed_key_count else None


def _join_tiles(
    left: DataFrame, right: DataFrame, grids: DataFrame, wanted: str = "true"
) -> DataFrame:
    """Join the tiles matching ``wanted``. The partition count is fixed because inputs are small."""
    tile_keys = grids.columns
    keys = grids.drop("_rows", "_columns").columns
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Hash each row to one ``salt_col`` bucket and replicate it to every ``replica_col`` bucket."""
        return (
            skew_join(df, grids, keys, "left")
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .filter(wanted)
            .repartition(num_partitions, *tile_keys)
        )

    tiled_right = assign_tiles(right, "_columns", "_rows").hint("merge")
    return assign_tiles(left, "_rows", "_columns").join(tiled_right, tile_keys)


def get_latest_records(
    df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; nulls sort lowest.

    Unlike a window, the aggregation reduces a skewed key before the shuffle.
    """
    latest_record = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return (
        df.groupBy(*_as_column_names(keys))
        .agg(latest_record.alias("_winner"))
        .select("_winner.*")
    )


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the number of rows that share each row's non-null ``key``, without a window."""
    return skew_join(df, df.groupBy(key).agg(F.count("*").alias(output_col)), key)


def compute_set_membership(keys: Sequence[str], **sets: DataFrame) -> DataFrame:
    """Return each distinct key with a boolean membership column per set. Uses one shuffle, no join."""
    tagged_dfs = [
        df.select(*keys, F.lit(name).alias("_set")) for name, df in sets.items()
    ]
    flags = [F.bool_or(F.col("_set") == name).alias(name) for name in sets]
    return union_by_name(*tagged_dfs).groupBy(*keys).agg(*flags)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
