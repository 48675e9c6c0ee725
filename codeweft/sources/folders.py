"""List and read directory trees on the executors.

Spark's file sources skip names that start with ``_`` or ``.``, empty files and empty folders,
all of which occur in codelist libraries. They also cannot split a file whose quoted fields
contain line breaks.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from codeweft.functions import delimited
from codeweft.operators.joins import union_by_name
from codeweft.sources.delimited import ERROR_STATUSES, READABLE, FileFormat, parse_files
from codeweft.storage.filesystem import SharedPath, TaskPath
from codeweft.storage.scratch import materialize, materialize_with_metric

CHUNK_BYTES = 16 << 20
FOLDERS_PER_TASK = 500

_BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_LISTING_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("is_folder", pa.bool_()),
        ("size", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("unvisited", pa.bool_()),
    ]
)


def list_tree(
    spark: SparkSession, root: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Recursively list the files and folders under ``root``.

    Returns ``file_path`` (relative to ``root``), ``is_folder``, ``size`` and ``modified_at``.
    Each task lists up to ``folders_per_task`` folders; the rest are repartitioned across tasks
    in the next iteration.
    """
    root_path = SharedPath(spark, root)
    if not root_path.exists():
        raise FileNotFoundError(f"{root_path} does not exist")
    list_partition = partial(_list_folders, root_path.for_tasks(), folders_per_task)
    folders = spark.range(1).select(F.lit("").alias("file_path"))
    listings = []
    while True:
        listing, unvisited_count = materialize_with_metric(
            folders.mapInArrow(list_partition, from_arrow_schema(_LISTING_SCHEMA)),
            F.count_if("unvisited"),
        )
        listings.append(listing)
        if not unvisited_count:
            return union_by_name(*listings).where(~F.col("unvisited")).drop("unvisited")
        folders = listing.where("unvisited").repartition(
            spark.sparkContext.defaultParallelism
        )


def read_whole_files(files: DataFrame, root: str) -> DataFrame:
    """Add ``file_bytes`` to files from :func:`list_tree`. Spark limits each value to 2 GB."""
    full_ranges = files.withColumns({"start": F.lit(0), "stop": F.col("size")})
    return _read_ranges(full_ranges, root).drop("start", "stop")


def read_delimited(
    files: DataFrame, root: str, file_format: FileFormat, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse files of any size from :func:`list_tree` into the output format of ``parse_files``.

    Large files are split into chunks at record boundaries. Each chunk gets a copy of the header
    and is parsed like a small file, then records are renumbered consecutively across chunks.
    """
    small_files = files.where(F.col("size") <= chunk_bytes).select(
        "file_path", F.lit(0).cast("long").alias("start"), F.col("size").alias("stop")
    )
    parsed_small = parse_files(
        _read_ranges(small_files, root).drop("start", "stop"), file_format
    )
    large_files = files.where(F.col("size") > chunk_bytes)
    if large_files.isEmpty():
        return parsed_small

    chunks = _read_ranges(
        materialize(
            _split_at_record_boundaries(large_files, root, file_format, chunk_bytes)
        ),
        root,
    )
    chunks_with_header = chunks.select(
        "file_path", "start", F.concat("header", "file_bytes").alias("file_bytes")
    )
    return union_by_name(
        parsed_small,
        _join_pieces(materialize(parse_files(chunks_with_header, file_format))),
    )


def _split_at_record_boundaries(
    files: DataFrame, root: str, file_format: FileFormat, chunk_bytes: int
) -> DataFrame:
    """Return byte ranges that start outside quoted fields, each with the ``header`` to prepend.

    Whether a range starts inside quotes depends on all preceding bytes. Each range is therefore
    scanned for both possible initial states, and only those two results are folded in file order.
    """
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(chunk_bytes))
    ranges = files.select("file_path", "size", F.explode(starts).alias("start"))
    ranges = ranges.withColumn("stop", F.col("start") + chunk_bytes)

    # Latin-1 decodes each byte to one character, regardless of the actual encoding.
    text = F.regexp_replace(F.decode("file_bytes", "ISO-8859-1"), r"\A\xEF\xBB\xBF", "")
    first_record = file_format.using_separator(delimited.first_record, text)
    quote_scan = F.struct(
        "start",
        file_format.using_separator(delimited.ends_inside_quotes, text).alias("opens"),
        file_format.using_separator(
            delimited.ends_inside_quotes, F.concat(F.lit('"'), text)
        ).alias("stays_open"),
    )

    def update_state(state: Column, scan: Column) -> Column:
        in_quotes = state["inside"]
        split_offsets = F.when(in_quotes, state["cuts"]).otherwise(
            F.array_append(state["cuts"], scan["start"])
        )
        ends_in_quotes = F.when(in_quotes, scan["stays_open"]).otherwise(scan["opens"])
        return F.struct(ends_in_quotes.alias("inside"), split_offsets.alias("cuts"))

    initial_state = F.struct(
        F.lit(False).alias("inside"), F.array().cast("array<long>").alias("cuts")
    )
    file_splits = (
        _read_ranges(ranges, root)
        .groupBy("file_path", "size")
        .agg(
            F.aggregate(
                F.sort_array(F.collect_list(quote_scan)), initial_state, update_state
            )["cuts"].alias("cuts"),
            F.max(F.when(F.col("start") == 0, first_record)).alias("first_record"),
        )
    )
    header = F.when(F.col("start") > 0, F.concat("first_record", F.lit("\n")))
    return file_splits.select(
        "*", F.posexplode("cuts").alias("number", "start")
    ).select(
        "file_path",
        "start",
        F.coalesce(F.get("cuts", F.col("number") + 1), "size").alias("stop"),
        F.encode(F.coalesce(header, F.lit("")), "ISO-8859-1").alias("header"),
    )


def _join_pieces(parsed: DataFrame) -> DataFrame:
    """Merge parsed chunks into per-file results. A file is unreadable if any of its chunks is."""
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    severity = F.array_position(F.lit(list(reversed(ERROR_STATUSES))), F.col("status"))
    worst_error = F.max(
        F.when(F.col("status") != READABLE, F.struct(severity, "status"))
    )
    chunk_stats = parsed.groupBy("file_path", "start").agg(
        F.coalesce(F.sum(F.max("record_no")).over(preceding_window), F.lit(0)).alias(
            "records_before"
        ),
        F.coalesce(
            F.max(worst_error).over(file_window)["status"], F.lit(READABLE)
        ).alias("status"),
    )
    is_file_row = (F.col("record_no") == 0) & (F.col("start") == 0)
    return (
        parsed.drop("status")
        .join(chunk_stats, ["file_path", "start"])
        .where(is_file_row | ((F.col("record_no") > 0) & (F.col("status") == READABLE)))
        .withColumn("record_no", F.col("record_no") + F.col("records_before"))
        .drop("start", "records_before")
    )


def _read_ranges(ranges: DataFrame, root: str) -> DataFrame:
    """Add ``file_bytes`` with the lines of ``file_path`` that begin in ``[start, stop)``."""
    spark = ranges.sparkSession
    cost = F.sum(F.col("stop") - F.col("start") + _FILE_OPEN_COST_BYTES)
    total_cost = ranges.agg(cost).first()[0] or 0
    num_partitions = max(
        total_cost // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return ranges.repartition(num_partitions).mapInArrow(
        partial(_read_lines, SharedPath(spark, root).for_tasks()),
        StructType([*ranges.schema, StructField("file_bytes", BinaryType())]),
    )


def _list_folders(
    root: TaskPath, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = root.open()
    queue = deque(path for batch in batches for path in batch["file_path"].to_pylist())
    for _ in range(limit):
        if not queue:
            return
        folder = queue.popleft()
        entries = [
            {
                "file_path": f"{folder}/{info.base_name}" if folder else info.base_name,
                "is_folder": info.type == arrow_fs.FileType.Directory,
                "size": info.size,
                "modified_at": info.mtime,
                "unvisited": False,
            }
            for info in filesystem.get_file_info(
                arrow_fs.FileSelector(f"{base_path}/{folder}")
            )
        ]
        queue.extend(entry["file_path"] for entry in entries if entry["is_folder"])
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)
    unvisited_folders = [{"file_path": folder, "unvisited": True} for folder in queue]
    yield pa.RecordBatch.from_pylist(unvisited_folders, _LISTING_SCHEMA)


def _read_lines(
    root: TaskPath, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = root.open()
    for batch in batches:
        row_offset, contents, buffered_bytes = 0, [], 0
        for row_no, byte_range in enumerate(
            batch.select(["file_path", "start", "stop"]).to_pylist(), 1
        ):
            with filesystem.open_input_file(
                f"{base_path}/{byte_range['file_path']}"
            ) as stream:
                start, stop = (
                    _find_line_start(stream, byte_range[bound])
                    for bound in ("start", "stop")
                )
                contents.append(stream.read_at(stop - start, start))
            buffered_bytes += stop - start
            if buffered_bytes >= CHUNK_BYTES or row_no == batch.num_rows:
                column = pa.array(contents, pa.binary())
                yield batch.slice(row_offset, row_no - row_offset).append_column(
                    "file_bytes", column
                )
                row_offset = row_no
                contents = []
                buffered_bytes = 0


def _find_line_start(stream: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    file_size, block_size = stream.size(), 1 << 16
    for position in range(offset - 1, file_size - 1, block_size):
        if (newline_index := stream.read_at(block_size, position).find(b"\n")) >= 0:
            return position + newline_index + 1
    return file_size
