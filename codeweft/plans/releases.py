"""Flatten XML releases of the drug dictionary, and merge them into the product hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.concurrency import run_concurrently
from codeweft.functions.delimited import format_tsv_array
from codeweft.operators import releases
from codeweft.operators.joins import get_latest_records, skew_join, union_by_name
from codeweft.sources import xml
from codeweft.sources.deliveries import filter_files_by_kind
from codeweft.sources.inputs import SourceLike, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize
from codeweft.storage.store import TableStore


def flatten_xml(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Flatten single-table XML releases into delimited files with the columns in their XSD.

    Returns one row per cell. Writes the latest delivery of each path to ``<stem>.csv``, and
    older deliveries under ``superseded/<file_id>``.
    """
    return _flatten_release(
        spark, source, output_root, "flatten_xml", sectioned=False
    ).drop("section_name")


def flatten_xml_sections(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Split multi-table XML releases into one delimited file per XSD section.

    Like :func:`flatten_xml`, but writes ``<stem>_<section>.csv`` for every section, even if empty.
    """
    return _flatten_release(
        spark, source, output_root, "flatten_xml_sections", sectioned=True
    )


def hierarchy_release_merge(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Upsert products from XML drug releases into the stored generic and branded hierarchy.

    The store is seeded from ``dmd_products``. Each product keeps its latest record regardless of
    arrival order, and nothing is deleted. ``status`` shows how this run affected each product.
    """
    inputs, output = open_job(spark, source, output_root)
    store = store or output.store("hierarchy")
    documents = filter_files_by_kind(inputs.table("raw_files"), "xml")
    documents_with_specs = documents.withColumn(
        "tables", releases.build_product_table_specs()
    )
    parsed = materialize(xml.read_records(documents_with_specs))
    parse_status = xml.with_parse_status(documents.drop("file_bytes"), parsed)
    records = releases.parse_product_records(
        xml.filter_well_formed_records(parsed, parse_status)
    )

    malformed = parse_status.filter(~F.col("well_formed"))
    quarantine = union_by_name(
        malformed.select("file_id", "file_path", F.lit("malformed").alias("reason")),
        records.dropna(subset="reason").drop("modified_at"),
    )
    existing = store.read("dmd_products")
    # Database tables are read lazily, so snapshot the existing rows before the merge changes them.
    existing = (
        inputs.table("dmd_products") if existing is None else materialize(existing)
    )
    run_concurrently(
        spark,
        lambda: store.commit(
            replace={"dmd_products": releases.upsert_products(existing, records)}
        ),
        lambda: output.write_table("hierarchy_quarantine", quarantine),
    )
    return releases.with_merge_status(existing, store.read("dmd_products"))


def _flatten_release(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike,
    name: str,
    sectioned: bool,
) -> DataFrame:
    inputs, output = open_job(spark, source, output_root)
    raw_files = inputs.table("raw_files")
    schemas = materialize(xml.read_declared_tables(raw_files))
    selected_schemas = schemas.filter(
        (F.col("tables")[0]["section_name"] != xml.NO_SECTION) == sectioned
    )
    documents = filter_files_by_kind(raw_files, "xml").join(
        selected_schemas.select("file_id", "tables"), "file_id"
    )
    parsed = materialize(xml.read_records(documents))

    parse_status = xml.with_parse_status(selected_schemas, parsed)
    tables = materialize(_build_table_output_paths(parse_status.filter("well_formed")))
    records = skew_join(
        parsed.filter("section_no = 1"), tables, ["file_id", "section_name"]
    )
    headers = tables.selectExpr(
        "output_path", "0L AS record_no", "column_names AS cells"
    )
    quarantine = union_by_name(
        schemas.filter("tables IS NULL").withColumn("reason", F.lit("no_schema")),
        parse_status.filter("NOT well_formed").withColumn("reason", F.lit("malformed")),
    )
    run_concurrently(
        spark,
        lambda: output.write_lines(
            name,
            union_by_name(headers, records),
            path=F.col("output_path"),
            line=format_tsv_array("cells"),
            order=["record_no"],
            encoding="latin-1",
        ),
        lambda: output.write_table(
            f"{name}_quarantine", quarantine.select("file_id", "file_path", "reason")
        ),
    )
    return records.select("*", F.posexplode("cells").alias("index", "cell")).select(
        "file_id",
        "section_name",
        "record_no",
        (F.col("index").cast("long") + 1).alias("column_no"),
        F.get("column_names", "index").alias("column_name"),
        "cell",
    )


def _build_table_output_paths(documents: DataFrame) -> DataFrame:
    """Return one row per document and table, with its ``output_path``."""
    latest = get_latest_records(
        documents.drop("tables"), "stem", ["modified_at", "file_id"]
    )
    folder = F.when(
        F.col("file_id") != F.col("newest_id"),
        F.concat_ws("/", F.lit("superseded"), "file_id"),
    )
    stem = F.concat_ws("_", "stem", F.nullif("section_name", F.lit(xml.NO_SECTION)))
    return (
        skew_join(documents, latest.selectExpr("stem", "file_id AS newest_id"), "stem")
        .select("*", F.inline("tables"))
        .withColumn(
            "output_path", F.concat(F.concat_ws("/", folder, stem), F.lit(".csv"))
        )
        .select("file_id", "section_name", "column_names", "output_path")
    )
