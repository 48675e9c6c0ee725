"""Publish full GOLD-Aurum crosswalks, and propose fuzzy matches where no code match exists."""

from pyspark.sql import DataFrame, SparkSession

from codeweft.operators import candidates, crosswalks
from codeweft.operators.joins import skew_join
from codeweft.sources.inputs import SourceLike, open_inputs, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize


def snomed_gold_crosswalk(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Publish the SNOMED concept to GOLD code mapping, with fan-out counts in both directions."""
    inputs, output = open_job(spark, source, output_root)
    columns = ["snomedctconceptid", "medcode", "readcode", "readterm", "entry_count"]
    bridge = crosswalks.build_bridge_crosswalk(
        *inputs.tables("aurum_medcode", "gold_medcode")
    )
    crosswalk = pairs = materialize(bridge.select(*columns))
    fan_out_cols = {
        "snomedctconceptid": "medcodes_of_concept",
        "medcode": "concepts_of_medcode",
    }
    for key, count_col in fan_out_cols.items():
        crosswalk = skew_join(
            crosswalk, pairs.groupBy(key).count().toDF(key, count_col), key
        )
    crosswalk = crosswalk.select(*columns, *fan_out_cols.values())
    return output.write_table("snomed_gold_crosswalk", crosswalk)


def product_name_crosswalk(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Publish GOLD and Aurum product pairs that match on dm+d code or name, with the match type."""
    inputs, output = open_job(spark, source, output_root)
    pairs = crosswalks.either_key_crosswalk(
        *inputs.tables("gold_prodcode", "aurum_prodcode")
    )
    return output.write_table("product_name_crosswalk", pairs)


def product_tiered_crosswalk(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Publish the GOLD to Aurum product mapping, matched directly or via a parent or child."""
    inputs, output = open_job(spark, source, output_root)
    dictionaries = inputs.tables("gold_prodcode", "aurum_prodcode", "dmd_products")
    pairs = crosswalks.build_tiered_crosswalk(*dictionaries)
    return output.write_table("product_tiered_crosswalk", pairs)


def similar_term_candidates(
    spark: SparkSession, source: SourceLike, threshold: float = 0.75
) -> DataFrame:
    """Propose Aurum entries with similar terms for GOLD codes that have no Read code match.

    ``similarity`` is the Jaccard similarity of the two terms' word sets. Every pair at or above
    ``threshold`` is returned.
    """
    dictionaries = open_inputs(spark, source).tables("gold_medcode", "aurum_medcode")
    return candidates.find_similar_terms(*dictionaries, threshold)


def similar_product_names(
    spark: SparkSession, source: SourceLike, edits: int = 2
) -> DataFrame:
    """Propose Aurum products for GOLD products without a dm+d code, using fuzzy name matching.

    Case and spaces are ignored. Every pair within an edit distance of ``edits`` is returned.
    """
    dictionaries = open_inputs(spark, source).tables("gold_prodcode", "aurum_prodcode")
    return candidates.similar_product_names(*dictionaries, edits)
