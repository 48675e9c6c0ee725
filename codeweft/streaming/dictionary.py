"""Streaming jobs for changes to the Aurum medical dictionary. Late data is never dropped.

Each job consumes ``feed``, or replays ``medcode_updates`` if none is given. Restarting with the
same output root resumes from the checkpoint. A job's tables live in a ``FolderStore`` named after
it under that root. ``read_current_dictionary`` and ``current_alerts`` can be called at any time
to read them as of the last committed batch.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.libraries import AURUM_LISTS
from codeweft.operators import alerts, changes
from codeweft.operators.compact import OrdinalEncoding
from codeweft.sources.inputs import SourceLike, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize, temporary_table
from codeweft.storage.store import FolderStore, Tables
from codeweft.streaming.feeds import ParquetStreamSource, deduplicate_stream, replay


def stream_dictionary_upsert(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    feed: ParquetStreamSource | None = None,
) -> DataFrame:
    """Upsert streamed changes into the Aurum medical dictionary, handling late and duplicate rows.

    The stored dictionary is initialized from ``aurum_medcode``. Invalid changes are written to
    the ``quarantine`` table.
    """
    inputs, output = open_job(spark, source, output_root)
    store = output.store("stream_dictionary_upsert")
    feed = feed or replay(store, inputs.table("medcode_updates"))
    if store.read("versions") is None:
        store.commit(
            replace={
                "versions": changes.snapshot_to_versions(inputs.table("aurum_medcode"))
            }
        )

    def split_by_validity(batch_df: DataFrame) -> Tables:
        return {
            "versions": changes.changes_to_versions(batch_df),
            "quarantine": changes.find_invalid_changes(batch_df),
        }

    updates_df = feed.read(spark, "medcode_updates")
    feed.follow(
        updates_df,
        store,
        split_by_validity,
        compact={"versions": _read_latest_versions},
    )
    return read_current_dictionary(store)


def read_current_dictionary(store: FolderStore) -> DataFrame:
    """Return the current dictionary maintained by :func:`stream_dictionary_upsert`."""
    return changes.get_active_entries(_read_latest_versions(store))


def stream_list_alerts(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    feed: ParquetStreamSource | None = None,
) -> DataFrame:
    """Alert list owners to changes that delete a listed Aurum code or move it to another concept.

    Returns one row per list and code, with the change counts and the first and last change
    timestamps. Alerts are never retracted.
    """
    inputs, output = open_job(spark, source, output_root)
    store = output.store("stream_list_alerts")
    feed = feed or replay(store, inputs.table("medcode_updates"))
    lines_df = inputs.lines(AURUM_LISTS)
    path_encoding = OrdinalEncoding(lines_df, "list_path")
    listed_df = materialize(alerts.get_listed_entries(path_encoding.encode(lines_df)))
    max_concepts = (
        alerts.count_concepts_per_entry(listed_df).agg(F.max("concepts")).first()[0]
        or 0
    )
    updates_df = changes.changes_to_versions(
        feed.read(spark, "medcode_updates")
    ).select("update_id", "medcodeid", "snomedctconceptid", "issued_at", "deleted")
    temp_tables = ExitStack()

    def build_alerts(batch_df: DataFrame) -> Tables:
        # The previous batch is already committed, so its temporary table can be deleted.
        temp_tables.close()
        changed_df = alerts.filter_changed_entries(listed_df, batch_df)
        changed_df = temp_tables.enter_context(temporary_table(spark, changed_df))
        alerts_df = alerts.generate_alerts(
            batch_df,
            changed_df,
            alerts.count_concepts_per_entry(changed_df),
            max_concepts,
        )
        return {"alerts": path_encoding.decode(alerts_df)}

    with temp_tables:
        feed.follow(
            deduplicate_stream(updates_df),
            store,
            build_alerts,
            compact={"alerts": current_alerts},
        )
    return current_alerts(store)


def current_alerts(store: FolderStore) -> DataFrame:
    """Return all alerts raised by :func:`stream_list_alerts`."""
    return alerts.combine_alerts(store.read("alerts"))


def _read_latest_versions(store: FolderStore) -> DataFrame:
    return changes.get_latest_versions(store.read("versions"))
