"""Ingest and validate delivered Read lists before they are added to the library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.operators import deliveries
from codeweft.sources.delimited import READABLE, is_record, get_rejected_rows
from codeweft.sources.deliveries import LIST_DELIVERY_FORMAT
from codeweft.sources.inputs import SourceLike, open_inputs, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize


def scan_codelists(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Read delivered lists with varying column order, delimiters and line endings into one table.

    Unreadable files and records with too many fields go to ``scan_quarantine`` with a reason.
    """
    inputs, output = open_job(spark, source, output_root)
    parsed = materialize(inputs.parsed_deliveries("list"))
    output.write_table(
        "scan_quarantine", get_rejected_rows(parsed, "file_id", "file_path")
    )
    records = parsed.filter(is_record())
    return records.select(
        "file_id", "file_path", "record_no", *LIST_DELIVERY_FORMAT.fields
    )


def validate_deliveries(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Check that each delivered list is readable and has no missing, unknown or duplicate codes.

    Unreadable files are also written to ``delivery_quarantine``.
    """
    inputs, output = open_job(spark, source, output_root)
    parsed = inputs.parsed_deliveries("list")
    findings = deliveries.validate_files(parsed, inputs.table("gold_medcode"))
    findings = output.write_table("delivery_findings", findings)
    unreadable = findings.filter(F.col("status") != READABLE)
    output.write_table(
        "delivery_quarantine", unreadable.select("file_id", "file_path", "status")
    )
    return findings


def list_version_diff(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the codes added or removed in each delivered version of a list."""
    parsed = open_inputs(spark, source).parsed_deliveries("list")
    return deliveries.diff_list_versions(
        materialize(parsed.drop("readterm", "medcode"))
    )
