"""Roll up products by ATC drug class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.layouts import GOLD_PRODUCT
from codeweft.operators.joins import get_latest_records, skew_join
from codeweft.operators.lists import drop_blank_keys

# Length of an ATC code at each of the five levels: C, C07, C07A, C07AB, C07AB02.
LEVEL_LENGTHS = [1, 3, 4, 5, 7]


def explode_atc_classes(products: DataFrame) -> DataFrame:
    """Explode each product record into one row per ``atc_class``, with its ``class_level``."""
    return (
        drop_blank_keys(products, "atc", "prodcode")
        .select("*", F.posexplode(F.lit(LEVEL_LENGTHS)).alias("_index", "_length"))
        .filter(F.col("_length") <= F.length("atc"))
        .withColumn("atc_class", F.left("atc", "_length"))
        .withColumn("class_level", F.col("_index").cast("long") + 1)
        .drop("_index", "_length")
    )


def build_class_codelists(products: DataFrame) -> DataFrame:
    """Return the latest record per product for each class below level 1, including subclasses."""
    class_products = explode_atc_classes(products).filter("class_level > 1")
    latest = get_latest_records(
        class_products, ["atc_class", "prodcode"], ["file_id", "record_no"]
    )
    return latest.select("atc_class", *GOLD_PRODUCT.columns)


def compute_class_coverage(
    products: DataFrame, gold_prodcode: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count each class's products with a direct, fallback or no ``build_tiered_routes`` match."""
    mapped_codes = routes.select(
        "dmdcode", (F.col("route") == "direct").alias("direct")
    ).distinct()
    product_codes = (
        drop_blank_keys(gold_prodcode, "dmdcode")
        .select("prodcode", "dmdcode")
        .distinct()
    )
    class_products = (
        explode_atc_classes(products)
        .select("atc_class", "class_level", "prodcode")
        .distinct()
    )
    is_direct = F.col("direct")
    return (
        skew_join(
            class_products,
            skew_join(product_codes, mapped_codes, "dmdcode"),
            "prodcode",
            "left",
        )
        .groupBy("atc_class", "class_level")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(is_direct).alias("direct_count"),
            F.count_if(~is_direct).alias("fallback_count"),
            F.count_if(is_direct.isNull()).alias("missing_count"),
        )
    )
