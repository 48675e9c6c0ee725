"""Test that streams match batch results in any arrival order and recover from mid-batch crashes."""

import os
import random
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from codeweft import FolderStore
from codeweft.jobs import JOBS
from codeweft.streaming import dictionary_sql, feeds, lists, lists_sql
from codeweft.streaming.feeds import ParquetStreamSource
from tests.plain_readers import get_latest_changes
from tests.support import (
    to_multiset,
    day,
    make_list_tables,
    read_table,
    records,
    to_sorted_rows,
    run_sql,
    measure_shuffled_rows,
)

STREAMS = {
    "stream_read_to_aurum": ("list_rows", lists_sql.STREAM_READ_TO_AURUM),
    "stream_conversion_counts": ("list_rows", lists_sql.STREAM_CONVERSION_COUNTS),
    "stream_list_deliveries": ("raw_files", None),
    "stream_dictionary_upsert": (
        "medcode_updates",
        dictionary_sql.STREAM_DICTIONARY_UPSERT,
    ),
    "stream_list_alerts": ("medcode_updates", dictionary_sql.STREAM_LIST_ALERTS),
}


def get_expected_translations(folder: str) -> Counter:
    entries = {tuple(entry.values()) for entry in read_table(folder, "aurum_medcode")}
    return Counter(
        (path, change.file["file_id"], *entry)
        for path, change in get_latest_changes(folder).items()
        for codes in [set(change.codes())]
        for entry in entries
        if entry[3] in codes
    )


def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, sample, out):
    expected = get_expected_translations(sample)
    for _ in range(2):
        assert to_multiset(lists.stream_list_deliveries(spark, sample, out)) == expected
        assert FolderStore(spark, out / "stream_list_deliveries").mark("batch") == 2
    assert (
        not FolderStore(spark, out / "stream_list_deliveries")
        .read("quarantine")
        .isEmpty()
    )


def test_replay_ingests_new_rows_and_raises_on_missing_rows(spark, make_tables, out):
    def replay(codes: str) -> list[tuple]:
        folder = make_tables(**make_list_tables({"readcode/a.txt": codes}))
        return to_sorted_rows(
            lists.stream_conversion_counts(spark, folder, out), "line_count"
        )

    assert replay("ABA") == [(3,)]
    assert replay("ABAAC") == [(5,)]
    with pytest.raises(ValueError, match="lacks rows"):
        replay("ABAC")


@pytest.mark.parametrize("job", STREAMS)
def test_stream_resumes_after_crashes(spark, awkward, tmp_path, out, monkeypatch, job):
    table_name, reference_sql = STREAMS[job]
    table = pq.read_table(Path(awkward) / f"{table_name}.parquet")
    shuffled_indices = random.Random(2).sample(range(table.num_rows), table.num_rows)
    (tmp_path / "feed").mkdir()
    stream_source = ParquetStreamSource(str(tmp_path / "feed"), files_per_batch=1)

    def write_input_files(*parts: int) -> None:
        for part in parts:
            pq.write_table(
                table.take(shuffled_indices[part::3]),
                f"{stream_source.folder}/{part}.parquet",
            )

    def crash_after_commit(
        store: FolderStore, commit=FolderStore.commit, **changes
    ) -> None:
        commit(store, **changes)
        if changes.get("marks") == {"batch": 1}:
            raise RuntimeError(
                "stopped after the rows were committed but before the offsets were"
            )

    def crash_before_commit(
        store: FolderStore, commit=FolderStore.commit, **changes
    ) -> None:
        if changes.get("marks") == {"batch": 1}:
            raise RuntimeError(
                "stopped after the state was saved but before the rows were"
            )
        commit(store, **changes)

    write_input_files(0, 1)
    for failing_commit in (crash_before_commit, crash_after_commit):
        monkeypatch.setattr(FolderStore, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="stopped"):
            JOBS[job](spark, awkward, out, stream_source)

    write_input_files(2)
    monkeypatch.setattr(feeds, "BATCHES_PER_COMPACTION", 2)
    expected = (
        to_multiset(run_sql(awkward, reference_sql))
        if reference_sql
        else get_expected_translations(awkward)
    )
    assert (
        expected
        and to_multiset(JOBS[job](spark, awkward, out, stream_source)) == expected
    )


def test_list_alerts_shuffle_library_once_per_batch(
    spark, make_tables, out, many_partitions
):
    lines = [{"code": f"m{n}", "snomedctconceptid": "old"} for n in range(5000)]
    updates = records(
        "update_id change_type medcodeid snomedctconceptid issued_at",
        (1, "delete", "m1", None, day(1)),
        (2, "upsert", "m1", "new", day(2)),
        (3, "upsert", "m2", "old", day(3)),
    )
    folder = make_tables(
        **make_list_tables({"snomed/a.txt": lines}), medcode_updates=updates
    )
    alerts_df, shuffled_row_count = measure_shuffled_rows(
        lambda: JOBS["stream_list_alerts"](spark, folder, out)
    )
    assert to_sorted_rows(alerts_df) == [("snomed/a.txt", "m1", 1, 1, day(1), day(2))]
    assert shuffled_row_count < (4 + feeds.REPLAY_BATCHES) * len(lines)


def test_report_is_readable_while_stream_is_running(spark, make_tables, tmp_path, out):
    folder = make_tables(**make_list_tables({"readcode/a.txt": ["H33", None]}))
    (tmp_path / "feed").mkdir()
    stream_source = ParquetStreamSource(str(tmp_path / "feed"), interval="1 second")
    store = FolderStore(spark, out / "stream_conversion_counts")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lists.stream_conversion_counts, spark, folder, out, stream_source
        )
        try:
            for batch_id, age_in_days in enumerate([0, 400]):
                staged_file = shutil.copy(f"{folder}/list_rows.parquet", tmp_path)
                os.utime(staged_file, (0, time.time() - age_in_days * 86_400))
                os.rename(staged_file, f"{stream_source.folder}/{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while store.mark("batch") != batch_id:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
                assert to_sorted_rows(lists.current_counts(store), "line_count") == [
                    (2 * batch_id + 2,)
                ]
        finally:
            for query in spark.streams.active:
                query.stop()
