"""Parse delivered files: Read list updates and the product extract with its drug classes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.layouts import GOLD_PRODUCT
from codeweft.sources.delimited import FileFormat, is_record, parse_files

LIST_DELIVERY_FORMAT = FileFormat(
    {name: name for name in ("readcode", "readterm", "medcode")},
    required_header="readcode",
)
PRODUCT_EXTRACT_FORMAT = FileFormat(
    {"atc": "ATC"} | {name: name for name in GOLD_PRODUCT.columns}, ",", "windows-1252"
)
DELIVERY_FORMATS = {"list": LIST_DELIVERY_FORMAT, "atc": PRODUCT_EXTRACT_FORMAT}


def filter_files_by_kind(raw_files: DataFrame, *kinds: str) -> DataFrame:
    """Filter deliveries by ``file_kind`` and drop ``received_at``, which never affects results."""
    return raw_files.filter(F.col("file_kind").isin(*kinds)).drop("received_at")


def parse_list_changes(raw_files: DataFrame) -> DataFrame:
    """Parse delivered lists with ``parse_files``, with one row flagged ``removed`` per removal."""
    parsed = parse_files(
        filter_files_by_kind(raw_files, "list", "removal"), LIST_DELIVERY_FORMAT
    )
    return parsed.withColumn("removed", F.col("file_kind") == "removal")


def extract_product_records(parsed_extract: DataFrame) -> DataFrame:
    """Return the valid records from the parsed product extract."""
    return parsed_extract.filter(is_record()).select(
        "file_id", "record_no", *PRODUCT_EXTRACT_FORMAT.fields
    )
