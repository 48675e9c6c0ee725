"""Streaming jobs that translate list lines and delivered files using a static Aurum dictionary.

Each job consumes ``feed``, or replays the stored table if none is given. Restarting with the
same output root resumes from the checkpoint. A job's tables live in a ``FolderStore`` named after
it under that root. The ``current_*`` functions can be called at any time to read them as of the
last committed batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.layouts import AURUM_MEDICAL
from codeweft.libraries import READ_LISTS
from codeweft.operators import deliveries, translation
from codeweft.operators.audit import count_entries_per_read_code
from codeweft.operators.joins import skew_join
from codeweft.operators.lists import filter_lists, lookup_codes, select_keys
from codeweft.sources.delimited import get_rejected_rows
from codeweft.sources.deliveries import parse_list_changes
from codeweft.sources.inputs import SourceLike, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize
from codeweft.storage.store import FolderStore, Tables
from codeweft.streaming.feeds import ParquetStreamSource, deduplicate_stream, replay

# SQL predicate for each report column, based on how many Aurum entries match the line's code.
LINE_COUNT_CONDITIONS = {
    "line_count": "true",
    "empty_lines": "code = ''",
    "missing_lines": "code != '' AND match_count = 0",
    "single_lines": "match_count = 1",
    "ambiguous_lines": "match_count > 1",
}


def stream_read_to_aurum(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    feed: ParquetStreamSource | None = None,
) -> DataFrame:
    """Translate streamed Read list lines to Aurum, emitting each entry once per list.

    New rows are appended to the ``entries`` table. The streaming state holds only each list's
    codes and has no watermark, because a duplicate code can arrive at any time.
    """
    inputs, output = open_job(spark, source, output_root)
    store = output.store("stream_read_to_aurum")
    dictionary_df = inputs.table("aurum_medcode")
    feed = feed or replay(store, inputs.lines(READ_LISTS).select("list_path", "code"))
    lines_df = filter_lists(feed.read(spark, "list_rows"), inputs.scope(READ_LISTS))
    feed.follow(
        deduplicate_stream(select_keys(lines_df, code="code")),
        store,
        lambda new_codes_df: {
            "entries": translation.read_to_aurum(new_codes_df, dictionary_df)
        },
    )
    return store.read("entries")


def stream_conversion_counts(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    feed: ParquetStreamSource | None = None,
) -> DataFrame:
    """Keep a running count of each Read list's empty, missing, single and ambiguous lines."""
    inputs, output = open_job(spark, source, output_root)
    store = output.store("stream_conversion_counts")
    feed = feed or replay(store, inputs.lines(READ_LISTS).select("list_path", "code"))
    match_counts_df = materialize(
        count_entries_per_read_code(inputs.table("aurum_medcode"))
    )

    def count_lines(batch_df: DataFrame) -> Tables:
        codes_df = (
            batch_df.fillna("")
            .groupBy("list_path", "code")
            .agg(F.count("*").alias("lines"))
        )
        joined_df = skew_join(codes_df, match_counts_df, "code", "left").fillna(0)
        count_exprs = [
            F.sum(F.when(F.expr(condition), F.col("lines")).otherwise(0)).alias(column)
            for column, condition in LINE_COUNT_CONDITIONS.items()
        ]
        return {"counts": joined_df.groupBy("list_path").agg(*count_exprs)}

    lines_df = filter_lists(feed.read(spark, "list_rows"), inputs.scope(READ_LISTS))
    feed.follow(
        lines_df.select("list_path", "code"),
        store,
        count_lines,
        {"counts": current_counts},
    )
    return current_counts(store)


def current_counts(store: FolderStore) -> DataFrame:
    """Return the counts from :func:`stream_conversion_counts`, summed across batches."""
    sum_exprs = [F.sum(column).alias(column) for column in LINE_COUNT_CONDITIONS]
    return store.read("counts").groupBy("list_path").agg(*sum_exprs)


def stream_list_deliveries(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    feed: ParquetStreamSource | None = None,
) -> DataFrame:
    """Ingest delivered Read list files and maintain the Aurum translation of each latest version.

    A removal notice deletes a list. Unreadable files are recorded in the ``quarantine`` table and
    otherwise ignored.
    """
    inputs, output = open_job(spark, source, output_root)
    store = output.store("stream_list_deliveries")
    dictionary_df = inputs.table("aurum_medcode")
    feed = feed or replay(store, inputs.table("raw_files"))

    def translate_batch(changes_df: DataFrame) -> Tables:
        parsed_df = changes_df.filter(~F.col("removed"))
        codes_df = parsed_df.selectExpr(
            "file_path", "file_id", "readcode AS cleansedreadcode"
        )
        entries_df = lookup_codes(codes_df, dictionary_df, "cleansedreadcode")
        return {
            "versions": deliveries.get_latest_list_changes(changes_df),
            "entries": entries_df.select(
                "file_path", "file_id", *AURUM_MEDICAL.columns
            ),
            "quarantine": get_rejected_rows(parsed_df, "file_id", "file_path"),
        }

    compact = {"versions": current_versions, "entries": current_translations}
    feed.follow(
        parse_list_changes(feed.read(spark, "raw_files")),
        store,
        translate_batch,
        compact,
    )
    return current_translations(store)


def current_versions(store: FolderStore) -> DataFrame:
    """Return the latest change for each path processed by :func:`stream_list_deliveries`."""
    return deliveries.deduplicate_changes(store.read("versions"))


def current_translations(store: FolderStore) -> DataFrame:
    """Return the Aurum entries for :func:`current_versions`, deduplicating redelivered files."""
    versions_df = current_versions(store)
    entries_df = store.read("entries")
    return (
        skew_join(entries_df, versions_df, "file_id", "left_semi")
        .select(*entries_df.columns)
        .distinct()
    )
