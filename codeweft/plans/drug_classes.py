"""Jobs for the GOLD product extract and its ATC drug classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.layouts import GOLD_PRODUCT
from codeweft.operators import drug_classes
from codeweft.operators.crosswalks import build_tiered_routes
from codeweft.sources.delimited import get_rejected_rows
from codeweft.sources.deliveries import extract_product_records
from codeweft.sources.inputs import SourceLike, open_inputs, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize


def read_atc_extract(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Load the quoted windows-1252 product extract into a table, every field as text.

    Unreadable files and records with too many fields go to ``atc_extract_quarantine``.
    """
    inputs, output = open_job(spark, source, output_root)
    parsed = materialize(inputs.parsed_deliveries("atc"))
    tables = {
        "atc_extract": extract_product_records(parsed),
        "atc_extract_quarantine": get_rejected_rows(parsed, "file_id", "file_path"),
    }
    return output.write_tables(tables)["atc_extract"]


def atc_class_codelists(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Write a GOLD product list for each ATC class, including the products of its subclasses.

    No outline file is required.
    """
    inputs, output = open_job(spark, source, output_root)
    products = extract_product_records(inputs.parsed_deliveries("atc"))
    codelists = materialize(drug_classes.build_class_codelists(products))
    path = F.concat("atc_class", F.lit(".txt"))
    output.write_codelists(
        "atc_class_codelists", codelists, GOLD_PRODUCT, path, ["prodcode"]
    )
    return codelists


def atc_class_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the GOLD products in each ATC class that can be translated to Aurum."""
    inputs = open_inputs(spark, source)
    products = extract_product_records(inputs.parsed_deliveries("atc"))
    routes = build_tiered_routes(*inputs.tables("aurum_prodcode", "dmd_products"))
    return drug_classes.compute_class_coverage(
        products, inputs.table("gold_prodcode"), routes
    )
