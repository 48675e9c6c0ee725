"""Parse delimited files that have a header row and whose columns vary between files.

Spark's CSV source maps columns by position and does not report why a file is unreadable, so the
files are parsed with string expressions instead.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions import delimited
from codeweft.functions.text import empty_to_null

READABLE = "readable"
# File error statuses in order of precedence. A missing required header ranks below all of them.
ERROR_STATUSES = ("no_bytes", "bad_encoding", "open_quote")
RECORDS_PER_CHUNK = 2000


@dataclass(frozen=True)
class FileFormat:
    """Parsing options for a type of delimited file.

    ``fields`` maps output columns to header names or zero-based positions. If ``separator`` is
    not set, ``.csv`` files are comma-separated and all others are tab-separated.
    """

    fields: Mapping[str, str | int]
    separator: str | None = None
    encoding: str = "utf-8"
    required_header: str | None = None

    def using_separator(
        self, expression: Callable[[Column, str], Column], text: Column
    ) -> Column:
        """Apply ``expression(text, separator)``, inferring an unset separator from ``file_path``."""
        if self.separator:
            return expression(text, self.separator)
        is_csv = F.col("file_path").endswith(".csv")
        return F.when(is_csv, expression(text, ",")).otherwise(expression(text, "\t"))


def parse_files(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse ``file_bytes`` into one row per record, keeping the other columns of ``files``.

    Every file gets a file-level row with ``record_no`` 0, which is its only row unless its
    ``status`` is ``readable``. Empty and missing fields are null. A record with more fields than
    the header has all-null values, and its raw text is kept in ``overlong_record``.
    """
    passthrough_columns = [name for name in files.columns if name != "file_bytes"]
    chunks = F.when(F.col("status") == READABLE, F.col("_pieces"))
    chunk = delimited.finish_decoding(F.col("_piece"), file_format.encoding)
    records = file_format.using_separator(delimited.split_records, chunk)
    record_no = F.col("_piece_no").cast("long") * RECORDS_PER_CHUNK + F.col("_number")
    fields = file_format.using_separator(delimited.split_fields, F.col("_record"))
    has_extra_fields = F.size("_fields") > F.col("_width")
    is_valid_record = (record_no > 0) & ~has_extra_fields
    raw_values = {
        name: F.when(is_valid_record, F.get("_fields", F.col("_positions")[index]))
        for index, name in enumerate(file_format.fields)
    }
    return (
        _prepare_files(files, file_format)
        .select("*", F.posexplode_outer(chunks).alias("_piece_no", "_piece"))
        .select(
            *passthrough_columns,
            "status",
            "_width",
            "_positions",
            "_piece_no",
            "_piece",
        )
        # Rebalance because file sizes may be skewed and parsing costs far more than a shuffle.
        .hint("rebalance")
        .select("*", F.posexplode_outer(records).alias("_number", "_record"))
        # Exploding a single-element array blocks predicate pushdown, which would duplicate
        # the split expression for every field referenced by a downstream filter.
        .withColumn("_fields", F.explode_outer(F.array(fields)))
        .withColumns(raw_values)
        .select(
            *passthrough_columns,
            "status",
            F.coalesce(record_no, F.lit(0)).alias("record_no"),
            F.when(has_extra_fields, F.col("_record")).alias("overlong_record"),
            *[
                empty_to_null(delimited.unquote(F.col(name))).alias(name)
                for name in file_format.fields
            ],
        )
    )


def is_record() -> Column:
    """Return a predicate matching valid data records in parsed rows."""
    return (F.col("record_no") > 0) & F.col("overlong_record").isNull()


def is_readable_file() -> Column:
    """Return a predicate matching the file-level row of each readable file in parsed rows."""
    return (F.col("record_no") == 0) & (F.col("status") == READABLE)


def is_rejected() -> Column:
    """Return a predicate matching unreadable files and records with too many fields."""
    return (F.col("status") != READABLE) | F.col("overlong_record").isNotNull()


def get_rejected_rows(parsed: DataFrame, *id_columns: str) -> DataFrame:
    """Return unreadable files and records with too many fields, each with a ``reason``."""
    has_extra_fields = F.col("overlong_record").isNotNull()
    return parsed.filter(is_rejected()).select(
        *id_columns,
        F.when(has_extra_fields, F.col("record_no")).alias("record_no"),
        F.when(has_extra_fields, "too_many_fields")
        .otherwise(F.col("status"))
        .alias("reason"),
        F.col("overlong_record").alias("record"),
    )


def _prepare_files(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Replace ``file_bytes`` with the file's status, chunks, column count and field positions."""
    text, header = F.col("_text"), F.col("_header")
    split_chunks = partial(delimited.split_pieces, records=RECORDS_PER_CHUNK)
    first_record = file_format.using_separator(
        delimited.first_record, F.get("_pieces", 0)
    )
    header_fields = file_format.using_separator(delimited.split_fields, F.col("_first"))

    total_chunk_bytes = F.aggregate(
        "_pieces", F.lit(0), lambda acc, chunk: acc + F.octet_length(chunk)
    )
    error_status = (
        F.when(F.col("_is_empty"), "no_bytes")
        .when(F.col("_size").isNull(), "bad_encoding")
        .when(total_chunk_bytes < F.col("_size"), "open_quote")
    )
    if file_format.required_header:
        has_header = F.array_contains(header, file_format.required_header).eqNullSafe(
            True
        )
        error_status = error_status.when(
            ~has_header, f"no_{file_format.required_header}"
        )
    positions = [
        (
            F.lit(field)
            if isinstance(field, int)
            else F.array_position(header, field).cast("int") - 1
        )
        for field in file_format.fields.values()
    ]
    return (
        files.withColumn(
            "_text",
            delimited.decode_structure(F.col("file_bytes"), file_format.encoding),
        )
        .withColumn("_text", delimited.strip_byte_order_mark(text))
        .withColumns(
            {
                "_is_empty": F.coalesce(F.length("file_bytes"), F.lit(0)) == 0,
                "_size": F.octet_length(text),
                "_pieces": file_format.using_separator(split_chunks, text),
            }
        )
        .drop("file_bytes", "_text")
        .withColumn(
            "_first", delimited.finish_decoding(first_record, file_format.encoding)
        )
        .withColumn("_header", F.transform(header_fields, delimited.unquote))
        .withColumns(
            {
                "status": error_status.otherwise(READABLE),
                "_width": F.size(header),
                "_positions": F.array(*positions),
            }
        )
    )
