"""Write text files with exact file names directly from the executors.

Lines are range-partitioned by path and sort order, so many small files share a task while a large
file is sorted and rendered by several. A task's first and last files may span adjacent
partitions, so they are written as fragments that a second stage concatenates as raw bytes.

Each file is written to a temporary path and renamed once complete. Retried and speculative task
attempts produce identical bytes, so writes are idempotent.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.text import as_column
from codeweft.storage.filesystem import TaskPath

NAME_BYTES = 255
_COPY_BYTES = 8 << 20


def get_path_validation_error(path: str | None) -> str | None:
    """Return the error code for an invalid relative output path, or None if it is valid."""
    if not path or "\0" in path:
        return "invalid_path"
    if path.startswith(("/", "\\")) or ".." in path.replace("\\", "/").split("/"):
        return "leaves_root"
    segments = path.split("/")
    if "" in segments or "." in segments:
        return "invalid_path"
    if any(len(segment.encode()) > NAME_BYTES for segment in segments):
        return "name_too_long"
    return None


@dataclass(frozen=True)
class TreeWriter:
    """Writes files under ``root``. ``drafts`` is an empty temp directory on the same filesystem."""

    root: TaskPath
    drafts: TaskPath
    header: str
    encoding: str

    def plan(
        self, df: DataFrame, path: Column, line: Column, order: Sequence[Column | str]
    ) -> DataFrame:
        """Build a query that writes the files and returns each rejected ``path`` and ``reason``."""
        sort_keys = {
            f"_key_{index}": as_column(key) for index, key in enumerate([path, *order])
        }
        return (
            df.withColumns(sort_keys)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(F.col("_key_0").alias("path"), line.alias("line"))
            .mapInArrow(self._write_partition, "path string, draft string")
            .select(
                "path",
                F.struct(F.spark_partition_id().alias("part"), "draft").alias("piece"),
            )
            # These rows are tiny but trigger heavy I/O, so the partitions must not be coalesced.
            .repartition(df.sparkSession.sparkContext.defaultParallelism, "path")
            .groupBy("path")
            .agg(F.sort_array(F.collect_list("piece"))["draft"].alias("drafts"))
            .mapInArrow(self._join_pieces, "path string, reason string")
        )

    def _write_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs = _TaskFileSystem(self.root, self.drafts)
        fragments, pending = [], None
        for index, (path, group) in enumerate(
            groupby(_concat_lines_by_path(batches), itemgetter(0))
        ):
            if pending:
                fs.publish(**pending)
                pending = None
            if get_path_validation_error(path):
                fragments.append({"path": path, "draft": None})
                continue
            chunks = chain([self.header], map(itemgetter(1), group))
            fragment = {"path": path, "draft": fs.draft(map(self._encode, chunks))}
            if index == 0:
                fragments.append(fragment)
            else:
                pending = fragment
        yield _to_string_batch(
            fragments + ([pending] if pending else []), "path", "draft"
        )

    def _join_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs = _TaskFileSystem(self.root, self.drafts)
        header = self._encode(self.header)
        for batch in batches:
            rejected = []
            for file in batch.to_pylist():
                if reason := get_path_validation_error(file["path"]):
                    rejected.append({"path": file["path"], "reason": reason})
                    continue
                bodies = (
                    fs.read_draft(temp_path, len(header))
                    for temp_path in file["drafts"]
                )
                fs.publish(file["path"], fs.draft(chain([header], *bodies)))
            yield _to_string_batch(rejected, "path", "reason")

    def _encode(self, text: str) -> bytes:
        return text.encode(self.encoding, errors="replace")


class _TaskFileSystem:
    """Per-task filesystem access to the output directory and temporary files."""

    def __init__(self, root: TaskPath, temp_dir: TaskPath):
        self._system, self._root = root.open()
        self._drafts = f"{temp_dir.open()[1]}/{uuid.uuid4().hex}"
        self._system.create_dir(self._drafts)
        self._last_folder = None

    def draft(self, chunks: Iterable[bytes]) -> str:
        temp_path = f"{self._drafts}/{uuid.uuid4().hex}"
        with self._system.open_output_stream(temp_path) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return temp_path

    def read_draft(self, draft: str, offset: int) -> Iterator[bytes]:
        with self._system.open_input_file(draft) as stream:
            stream.seek(offset)
            while chunk := stream.read(_COPY_BYTES):
                yield chunk

    def publish(self, path: str, draft: str) -> None:
        target = f"{self._root}/{path}"
        if (parent_dir := posixpath.dirname(target)) != self._last_folder:
            self._system.create_dir(parent_dir)
            self._last_folder = parent_dir
        self._system.move(draft, target)


def _concat_lines_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str]]:
    """Concatenate consecutive lines with the same path in Arrow, avoiding per-row Python work."""
    for batch in batches:
        paths = pc.run_end_encode(batch["path"])
        lines = batch["line"]
        line_groups = pa.ListArray.from_arrays([0, *paths.run_ends.to_pylist()], lines)
        chunks = pc.binary_join(line_groups, pa.scalar("", lines.type))
        yield from zip(paths.values.to_pylist(), chunks.to_pylist())


def _to_string_batch(rows: list[dict], *columns: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        rows, pa.schema([(name, pa.string()) for name in columns])
    )
