from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from codeweft import FilesRefused, FolderStore
from codeweft.layouts import Layout
from codeweft.storage import scratch
from codeweft.storage.output import Output
from tests.plain_readers import parse_delimited_text
from tests.support import read_tree, to_sorted_rows

VALUE_LAYOUT = Layout.plain(["value"])


def test_file_spanning_partitions_is_complete_and_sorted(spark, out, many_partitions):
    path = F.when(F.col("id") % 3 > 0, "big.txt").otherwise(
        F.expr("'f/' || id % 50 || '.txt'")
    )
    lines_df = spark.range(30_000).select(
        path.alias("path"), F.col("id").alias("value")
    )
    Output(spark, out).write_codelists(
        "tree", lines_df.repartition(5), VALUE_LAYOUT, "path", ["value"]
    )

    expected = {}
    for name, value in to_sorted_rows(lines_df):
        expected[name] = expected.get(name, "value\n") + f"{value}\n"
    assert read_tree(out / "tree") == expected


def test_field_values_round_trip(spark, out):
    values = ["plain", " padded ", 'a"b', '"', "a\tb", "a\r\nb", "back\\slash", "日本"]
    lines_df = spark.createDataFrame(enumerate(values), ["n", "a"]).withColumn(
        "b", F.lit(None)
    )
    Output(spark, out).write_report("r.txt", lines_df, Layout.plain(["a", "b"]), ["n"])
    rows = parse_delimited_text((out / "r.txt").read_bytes().decode(), "\t")
    assert rows == [["a", "b"], *[[value, ""] for value in values]]


def test_empty_report_includes_header(spark, out):
    Output(spark, out).write_report(
        "r.txt", spark.range(0).toDF("value"), VALUE_LAYOUT, ["value"]
    )
    assert (out / "r.txt").read_text() == "value\n"


def test_rejects_unsafe_paths(spark, tmp_path, out):
    reasons = {
        "../../../escaped.txt": "leaves_root",
        f"{tmp_path}/escaped.txt": "leaves_root",
        "a\\..\\..\\b.txt": "leaves_root",
        "a//b.txt": "invalid_path",
        "nul\0.txt": "invalid_path",
        "é" * 128: "name_too_long",
    }
    lines_df = spark.createDataFrame(
        [(path, 1) for path in [*reasons, "a..b.txt"]], ["path", "value"]
    )
    with pytest.warns(FilesRefused) as caught:
        Output(spark, out).write_codelists(
            "tree", lines_df, VALUE_LAYOUT, "path", ["value"]
        )
    assert dict(to_sorted_rows(caught.pop(FilesRefused).message.refused)) == reasons
    assert read_tree(out / "tree") == {"a..b.txt": "value\n1\n"}
    assert dict(to_sorted_rows(spark.read.parquet(f"{out}/tree_refused"))) == reasons
    assert not list(tmp_path.rglob("escaped.txt"))


def test_failed_write_preserves_previous_output(spark, out):
    output = Output(spark, out)
    path = F.expr("id || '.txt'")
    output.write_codelists(
        "tree", spark.sql("SELECT 0 AS id, 'old' AS value"), VALUE_LAYOUT, path, []
    )
    failing_df = spark.range(9).withColumn(
        "value", F.expr("if(id = 5, raise_error('lost'), 'new')")
    )
    with pytest.raises(PySparkException, match="lost"):
        output.write_codelists("tree", failing_df, VALUE_LAYOUT, path, [])
    assert read_tree(out / "tree") == {"0.txt": "value\nold\n"}


def test_multi_table_commit_is_atomic(spark, store):
    store.commit(
        replace={"first_table": spark.range(1)}, append={"second_table": spark.range(1)}
    )
    failing_df = spark.range(3).selectExpr("if(id = 2, raise_error('lost'), id) AS id")
    with pytest.raises(PySparkException, match="lost"):
        store.commit(
            replace={"first_table": spark.range(5)}, append={"second_table": failing_df}
        )
    assert (
        to_sorted_rows(store.read("first_table"))
        == to_sorted_rows(store.read("second_table"))
        == [(0,)]
    )
    assert store.read("never_written") is None


def test_append_raises_on_schema_mismatch(spark, store):
    store.commit(append={"numbers": spark.range(1)})
    with pytest.raises(ValueError, match="other"):
        store.commit(append={"numbers": spark.range(1).toDF("other")})


def test_new_reader_sees_latest_commit(spark, out):
    writer = FolderStore(spark, out)
    writer.commit(append={"t": spark.range(2)}, marks={"first": True})
    for number in range(12):
        writer.commit(marks={"last": number})
        assert FolderStore(spark, out).mark("last") == number
    reader = FolderStore(spark, out)
    assert to_sorted_rows(reader.read("t")) == [(0,), (1,)] and reader.mark("first")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(1)).inputFiles()
    assert all(
        scratch.get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_falls_back_to_warehouse_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/wh"}, sparkContext=context
    )
    assert scratch.get_shared_folder(session) == "hdfs:/wh/_codeweft"


def test_only_scratch_tables_can_be_released(spark, out):
    scratch_df = scratch.materialize(spark.range(3))
    files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
    scratch.release(scratch_df)
    assert files and not any(file.exists() for file in files)
    with pytest.raises(KeyError):
        scratch.release(Output(spark, out).write_table("kept", spark.range(3)))


def test_commit_applies_deletes_before_appends(spark, store):
    expected = {}
    for commit_no in range(10):
        new_rows = {commit_no % 4: commit_no, 10 + commit_no: commit_no}
        deleted_keys = [commit_no % 4, 8 + commit_no]
        store.commit(
            append={
                "pairs": spark.createDataFrame(
                    new_rows.items(), "k long, v long"
                ).coalesce(1)
            },
            remove={
                "pairs": spark.range(1).select(
                    F.explode(F.lit(deleted_keys)).alias("k")
                )
            },
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | new_rows
        if commit_no in (6, 9):
            assert to_sorted_rows(store.read("pairs")) == sorted(expected.items())


def test_repeated_appends_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr("codeweft.storage.store.PARTS_PER_MERGE", 3)
    store = FolderStore(spark, out)
    for number in range(13):
        store.commit(append={"t": spark.range(number, number + 1, numPartitions=1)})
    assert to_sorted_rows(store.read("t")) == [(number,) for number in range(13)]
    assert len(store.read("t").inputFiles()) == 3
