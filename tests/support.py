"""Helpers for building test inputs and inspecting results."""

import inspect
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from codeweft.jobs import JOBS
from codeweft.schemas import SCHEMAS

MAX_CONCURRENT_JOBS = 5
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def day(number: float) -> datetime:
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(days=number)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_list_tables(lists: dict[str, Iterable]) -> dict[str, list[dict]]:
    """Build ``list_files`` and ``list_rows`` from each path's lines, given as codes or dicts."""
    return {
        "list_files": [
            {
                "list_path": path.rstrip("/"),
                "is_folder": path.endswith("/"),
                "modified_at": day(0),
            }
            for path in lists
        ],
        "list_rows": [
            {"list_path": path, "line_no": line_no}
            | (line if isinstance(line, dict) else {"code": line})
            for path, lines in lists.items()
            for line_no, line in enumerate(lines, 1)
        ],
    }


def make_raw_file(
    file_id: int, kind: str, path: str, content: bytes | None, on: float = 0
) -> dict:
    return {
        "file_id": file_id,
        "file_kind": kind,
        "file_path": path,
        "file_bytes": content,
        "modified_at": day(on),
        "received_at": day(on),
    }


def to_multiset(table: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples."""
    if isinstance(table, DataFrame):
        table = table.select(*columns or "*").toArrow()
    values = [
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*values))


def to_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    rows = to_multiset(table, *columns).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_job(
    spark: SparkSession, name: str, folder: str, output_root: Path
) -> DataFrame:
    writes_output = "output_root" in inspect.signature(JOBS[name]).parameters
    return (
        JOBS[name](spark, folder, output_root)
        if writes_output
        else JOBS[name](spark, folder)
    )


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``work`` for each selected test case in the module; yield futures keyed by parameters.

    Jobs on small data mostly wait for the scheduler, so running them concurrently is much faster.
    """
    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {tuple(case.values()): pool.submit(work, **case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def assert_scalable(table: DataFrame) -> None:
    operator_match = re.search(UNSCALABLE_OPERATORS, get_physical_plan(table))
    assert not operator_match, f"the plan has a {operator_match[0]}"


@contextmanager
def watching_writes(watch: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``watch`` on each DataFrame before its Parquet write, where jobs do most of their work."""
    original_write = DataFrameWriter.parquet

    def patched_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        watch(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_write)
        yield


def measure_shuffled_rows(work: Callable[[], DataFrame]) -> tuple[DataFrame, int]:
    """Return the result of ``work`` and the total rows shuffled for that result and all writes."""
    shuffle_counts = []

    def count_shuffled_rows(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_shuffled_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffled_rows(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_shuffled_rows(children.apply(n)) for n in range(children.size())
        )

    def record_shuffle_count(df: DataFrame) -> None:
        if "Exchange" in get_physical_plan(df):
            execution = df._jdf.queryExecution()
            execution.toRdd().count()
            shuffle_counts.append(count_shuffled_rows(execution.executedPlan()))

    with watching_writes(record_shuffle_count):
        result = work()
    record_shuffle_count(result)
    return result, sum(shuffle_counts)


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_tree(root: Path, encoding: str = "utf-8") -> dict[str, str]:
    assert root.is_dir()
    files = (path for path in root.rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): path.read_bytes().decode(encoding)
        for path in files
    }


def read_first_fields(root: Path) -> dict[str, list[str]]:
    """Return the first column of each list file under ``root``, excluding the header."""
    return {
        path: [line.split("\t")[0] for line in text.splitlines()[1:]]
        for path, text in read_tree(root).items()
    }
