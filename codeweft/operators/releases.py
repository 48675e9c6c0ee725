"""Merge XML drug releases into the hierarchy of generic and branded products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.text import empty_to_null
from codeweft.operators.joins import get_latest_records, union_by_name
from codeweft.schemas import SCHEMAS

PRODUCT_COLUMNS = SCHEMAS["dmd_products"].names
# Sort order for picking a product's latest record. Loaded rows have none of these columns.
RELEASE_ORDER = ["modified_at", "file_id", "position"]

_PRODUCT_SECTIONS = ("VMPS", "AMPS")
_PRODUCT_FIELDS = ["APID", "VPID", "NM"]


def build_product_table_specs() -> Column:
    """Build the ``tables`` spec that ``read_records`` uses to extract products from a release."""
    fields = F.lit(_PRODUCT_FIELDS).alias("column_names")
    return F.array(
        [
            F.struct(F.lit(name).alias("section_name"), fields)
            for name in _PRODUCT_SECTIONS
        ]
    )


def parse_product_records(records: DataFrame) -> DataFrame:
    """Parse VMP and AMP records into hierarchy rows, with a rejection ``reason`` for invalid ones."""
    apid, vpid, name = (
        empty_to_null(F.col("cells")[index]) for index in range(len(_PRODUCT_FIELDS))
    )
    is_branded = F.col("tag") == "AMP"
    dmd_id = F.when(is_branded, apid).otherwise(vpid)
    reason = F.when(dmd_id.isNull(), "no_id").when(vpid.isNull(), "no_generic_product")
    return records.filter("section_name = tag || 'S'").select(
        dmd_id.alias("dmd_id"),
        F.col("tag").alias("dmd_level"),
        F.when(is_branded, vpid).alias("vpid"),
        name.alias("nm"),
        *RELEASE_ORDER,
        "file_path",
        reason.alias("reason"),
    )


def upsert_products(existing_df: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert valid records into the hierarchy, keeping each row's release metadata."""
    valid_df = records.filter(F.col("reason").isNull()).select(
        *PRODUCT_COLUMNS, *RELEASE_ORDER
    )
    return get_latest_records(
        union_by_name(existing_df, valid_df), "dmd_id", RELEASE_ORDER
    )


def with_merge_status(previous_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Mark each row of the merged hierarchy as ``inserted``, ``updated`` or ``unchanged``."""
    row = F.struct(*PRODUCT_COLUMNS)
    previous_row = F.col("earlier")
    status = F.when(previous_row.isNull(), "inserted").when(
        row == previous_row, "unchanged"
    )
    return merged_df.join(
        previous_df.select("dmd_id", row.alias("earlier")), "dmd_id", "left"
    ).select(*PRODUCT_COLUMNS, status.otherwise("updated").alias("status"))
