"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, and gives the optimizer its true size.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from codeweft.concurrency import run_concurrently
from codeweft.storage.filesystem import SharedPath

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_scratch_folders: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_writers: dict[SparkSession, tuple[int, str]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a warehouse subdirectory."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_codeweft"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is valid for the lifetime of the application."""
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    with _lock:
        if cache_key not in _scratch_folders:
            folder = SharedPath(spark, cache_key[1]) / f"codeweft-{uuid.uuid4().hex}"
            folder.make_transient_folder()
            _scratch_folders[cache_key] = str(folder)
    return f"{_scratch_folders[cache_key]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage, clean up its shuffle files, and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results. They must not be read afterwards."""
    for df in dfs:
        SharedPath(df.sparkSession, _table_paths.pop(df)).remove_own()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection.

    The original session setting is restored when the last concurrent writer exits.
    """
    with _lock:
        num_writers, original_value = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _active_writers[spark] = num_writers + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            num_writers, _ = _active_writers.pop(spark)
            if num_writers > 1:
                _active_writers[spark] = num_writers - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize ``rows`` and also return an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows``, read through ``spark`` and deleted on exit."""
    with SharedPath(spark, new_scratch_path(spark)).temporary_folder() as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
