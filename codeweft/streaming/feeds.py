"""Streaming file sources and exactly-once micro-batch writes to a table store."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.schemas import SCHEMAS
from codeweft.storage.output import Output
from codeweft.storage.scratch import materialize_with_metric, release, temporary_table
from codeweft.storage.store import FolderStore, Tables

REPLAY_BATCHES = 3
BATCHES_PER_COMPACTION = 20


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source that watches a directory for new Parquet files of one table.

    ``interval`` is the trigger interval, e.g. ``"5 minutes"``. If unset, the job processes all
    available files and returns.
    """

    folder: str
    files_per_batch: int = 100
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame over the directory, using the schema of ``table``."""
        # By default Spark skips files over a week older than the newest; raise the limit to read all.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return (
            spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(self.folder)
        )

    def follow(
        self,
        stream_df: DataFrame,
        store: FolderStore,
        transform: Callable[[DataFrame], Tables],
        compact: Mapping[str, Callable[[FolderStore], DataFrame]] | None = None,
    ) -> None:
        """Run a stream read from this source, appending each transformed micro-batch to the store.

        The batch ID is committed with the data, so a batch retried after a failure is not
        applied twice. Each batch writes only its own rows; periodically, each table in
        ``compact`` is overwritten with the current state returned by its function.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so it is computed once and its joins can use AQE.
            with temporary_table(spark, batch_df) as materialized_df:
                if batch_id > store.mark("batch", -1):
                    store.commit(
                        append=transform(materialized_df), marks={"batch": batch_id}
                    )
            if compact and (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                store.commit(
                    replace={
                        table: read_fn(store) for table, read_fn in compact.items()
                    }
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{store.root}/_checkpoint"
        )
        query = (
            writer.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if store.mark("batch") is None:
            # No data has arrived yet; commit an empty batch so the tables exist.
            store.commit(append=transform(spark.createDataFrame([], stream_df.schema)))


def replay(
    store: FolderStore, df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> ParquetStreamSource:
    """Return a source that replays a stored table in several batches to backfill a stream.

    The table is copied into the store, so an interrupted backfill resumes from the same files.
    Later calls append only the rows missing from the copy. A stream cannot retract rows, so a
    ``ValueError`` is raised if any previously replayed row was deleted or updated.
    """
    replay_dir = store.root / "replay"
    if replay_dir.exists():
        replayed_df = df.sparkSession.read.schema(df.schema).parquet(str(replay_dir))
        if not replayed_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"the table lacks rows played into {store.root}; use another root"
            )
        new_df, count = materialize_with_metric(df.exceptAll(replayed_df), F.count("*"))
        if count:
            new_df.write.parquet(str(replay_dir), mode="append")
        release(new_df)
    else:
        with Output(df.sparkSession, str(store.root)).replacing(
            "replay"
        ) as staging_path:
            rows_per_file = math.ceil(df.count() / num_batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                str(staging_path)
            )
    return ParquetStreamSource(
        str(replay_dir), max(1, replay_dir.file_count() // (num_batches + 1))
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears, with no watermark.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation
    combines them map-side. The batch timestamp is stable across retries, so it is used to
    identify the batch.
    """
    is_first_batch = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(is_first_batch.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
