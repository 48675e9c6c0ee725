"""Read XML dictionary releases whose columns are declared by an XSD alongside each document.

Spark's XML source requires a single schema for all documents, known up front. Here schemas are
treated as data: they are joined to their documents, and each task streams records from its
documents, or from its chunks of a large one. Elements are matched by local name, ignoring
namespaces.
"""

import io
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from codeweft.functions.paths import strip_extension
from codeweft.operators.joins import get_latest_records, skew_join
from codeweft.sources.xml_pieces import split_document

CHUNK_BYTES = 4 << 20

_XSD_NAMESPACE = "{http://www.w3.org/2001/XMLSchema}"
# LookupError and ValueError are raised when the declared encoding is unknown or unsupported.
_PARSE_ERRORS = (ElementTree.ParseError, LookupError, ValueError)
_RECORDS_PER_BATCH = 10_000

_TABLE_TYPE = pa.struct(
    [("section_name", pa.string()), ("column_names", pa.list_(pa.string()))]
)
_DECLARATIONS_SCHEMA = pa.schema(
    [("stem", pa.string()), ("tables", pa.list_(_TABLE_TYPE))]
)
_CHUNKS_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_bytes", pa.binary()),
        ("tables", pa.list_(_TABLE_TYPE)),
        ("sections_before", pa.map_(pa.string(), pa.int64())),
        ("records_before", pa.int64()),
        ("positions_before", pa.int64()),
    ]
)
_RECORDS_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("well_formed", pa.bool_()),
        ("section_name", pa.string()),
        ("section_no", pa.int64()),
        ("tag", pa.string()),
        ("record_no", pa.int64()),
        ("position", pa.int64()),
        ("cells", pa.list_(pa.string())),
    ]
)

# Section name used when records are direct children of the document root.
NO_SECTION = ""


def read_declared_tables(raw_files_df: DataFrame) -> DataFrame:
    """Return each XML delivery's metadata with the ``tables`` declared by its latest XSD.

    ``tables`` is an array of ``section_name`` and ``column_names`` structs, or null if the XSD is
    missing or unreadable.
    """
    files_df = raw_files_df.withColumn("stem", strip_extension("file_path"))
    xsd_df = files_df.where(
        (F.col("file_kind") == "xsd") & F.col("file_path").endswith(".xsd")
    )
    declarations_df = get_latest_records(
        xsd_df.select("stem", "file_id", "file_bytes"), "stem", ["file_id"]
    )
    declarations_df = declarations_df.mapInArrow(
        _read_schemas, from_arrow_schema(_DECLARATIONS_SCHEMA)
    )
    documents_df = files_df.where(F.col("file_kind") == "xml")
    return skew_join(
        documents_df.select("stem", "file_id", "file_path", "modified_at"),
        declarations_df,
        "stem",
        "left",
    )


def read_records(documents_df: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Parse records from documents with ``file_id``, ``file_bytes`` and ``tables`` columns.

    For each declared column, ``cells`` holds the text of the first matching child, or ``''``.
    ``section_no`` numbers sections with the same name, ``record_no`` numbers records within a
    section, and ``position`` numbers records across the whole document.

    Records are streamed as they are parsed. Each chunk ends with a status row that sets only
    ``file_id`` and ``well_formed``. If it is false, all of the document's records must be dropped.
    """
    chunks_df = documents_df.select("file_id", "file_bytes", "tables").mapInArrow(
        partial(_split_documents, piece_bytes), from_arrow_schema(_CHUNKS_SCHEMA)
    )
    return chunks_df.hint("rebalance").mapInArrow(
        _parse_chunks, from_arrow_schema(_RECORDS_SCHEMA)
    )


def with_parse_status(documents_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add a ``well_formed`` flag to each document from the output of :func:`read_records`."""
    statuses_by_file = (
        parsed_df.select("file_id", "well_formed").dropna().groupBy("file_id")
    )
    return documents_df.join(
        statuses_by_file.agg(F.bool_and("well_formed").alias("well_formed")), "file_id"
    )


def filter_well_formed_records(parsed_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Return records of well-formed documents, with the columns from :func:`with_parse_status`."""
    records_df = parsed_df.dropna(subset="record_no").drop("well_formed")
    return skew_join(records_df, status_df.where("well_formed"), "file_id")


def _read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {"stem": r["stem"], "tables": _parse_xsd_tables(r["file_bytes"])}
            for r in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _DECLARATIONS_SCHEMA)


def _parse_xsd_tables(content: bytes | None) -> list[dict] | None:
    try:
        schema = ElementTree.fromstring(content or b"")
    except _PARSE_ERRORS:
        return None
    named_types = {
        node.get("name"): node
        for node in schema.iterfind(f"{_XSD_NAMESPACE}complexType")
    }

    def get_children(elements: list[ElementTree.Element]) -> list[ElementTree.Element]:
        """Return the child elements declared by the first element's inline or named type."""
        for element in elements[:1]:
            inline_type = element.find(f"{_XSD_NAMESPACE}complexType")
            complex_type = named_types.get(
                element.get("type", "").rpartition(":")[2], inline_type
            )
            if complex_type is not None:
                return complex_type.findall(f"*/{_XSD_NAMESPACE}element[@name]")
        return []

    def get_names(elements: list[ElementTree.Element]) -> list[str]:
        return [element.get("name") for element in elements]

    root_children = get_children(schema.findall(f"{_XSD_NAMESPACE}element"))
    if len(root_children) == 1:
        columns = {NO_SECTION: get_names(get_children(root_children))}
    else:
        columns = {
            section.get("name"): get_names(get_children(get_children([section])))
            for section in root_children
        }
    tables = [{"section_name": s, "column_names": c} for s, c in columns.items() if c]
    return tables or None


def _depth(tables: list[dict]) -> int:
    return 1 if tables[0]["section_name"] == NO_SECTION else 2


def _split_documents(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for chunk in split_document(
            file["file_bytes"] or b"", _depth(file["tables"]), piece_bytes
        ):
            chunks.append(file | chunk)
            if (
                buffered_bytes := buffered_bytes + len(chunk["file_bytes"])
            ) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(chunks, _CHUNKS_SCHEMA)
                chunks, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(chunks, _CHUNKS_SCHEMA)


def _parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for chunk in batch.to_pylist() for row in _rows(chunk)
    )
    for row_batch in batched(rows, _RECORDS_PER_BATCH):
        yield pa.record_batch(list(zip(*row_batch)), schema=_RECORDS_SCHEMA)


def _rows(chunk: dict) -> Iterator[tuple]:
    """Yield a ``_RECORDS_SCHEMA`` row for each record in a chunk, followed by a status row."""
    columns = {
        table["section_name"]: table["column_names"] for table in chunk["tables"]
    }
    file_id, well_formed = chunk["file_id"], True
    try:
        for position, entry in enumerate(_records(chunk), chunk["positions_before"]):
            section, section_no, record_no, record = entry
            if section in columns:
                text_by_tag = {
                    _local_name(field.tag): field.text for field in reversed(record)
                }
                cells = [text_by_tag.get(column) or "" for column in columns[section]]
                tag = _local_name(record.tag)
                yield file_id, None, section, section_no, tag, record_no, position, cells
    except _PARSE_ERRORS:
        well_formed = False
    yield file_id, well_formed, *[None] * (len(_RECORDS_SCHEMA) - 2)


def _records(chunk: dict) -> Iterator[tuple[str, int, int, ElementTree.Element]]:
    """Yield ``(section, section_no, record_no, element)``, releasing each element after use."""
    depth = _depth(chunk["tables"])
    section_counts = Counter(dict(chunk["sections_before"]))
    ancestors = []
    section = NO_SECTION
    record_no = chunk["records_before"]
    for event, element in ElementTree.iterparse(
        io.BytesIO(chunk["file_bytes"]), ("start", "end")
    ):
        if event == "start":
            if 0 < len(ancestors) < depth:
                section = _local_name(element.tag)
            ancestors.append(element)
            continue
        ancestors.pop()
        if len(ancestors) == depth:
            record_no += 1
            yield section, section_counts[section] + 1, record_no, element
            ancestors[-1].remove(element)
        elif len(ancestors) < depth:
            section_counts[section] += 1
            record_no = 0


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
