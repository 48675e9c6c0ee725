"""Crosswalks between the GOLD and Aurum dictionaries. Each returns distinct pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.joins import skew_join, union_by_name, tiled_join
from codeweft.operators.lists import select_distinct_keys, drop_blank_keys


def map_concepts_to_read_codes(aurum_medcode: DataFrame) -> DataFrame:
    """Map SNOMED concepts to each ``readcode`` of their Aurum entries, with an ``entry_count``."""
    return (
        drop_blank_keys(aurum_medcode, "snomedctconceptid", "cleansedreadcode")
        .groupBy("snomedctconceptid", F.col("cleansedreadcode").alias("readcode"))
        .agg(F.count_distinct("medcodeid").alias("entry_count"))
    )


def build_bridge_crosswalk(
    aurum_medcode: DataFrame, gold_medcode: DataFrame
) -> DataFrame:
    """Map SNOMED concepts to GOLD rows via :func:`map_concepts_to_read_codes`."""
    return skew_join(
        map_concepts_to_read_codes(aurum_medcode), gold_medcode.distinct(), "readcode"
    )


def either_key_crosswalk(
    gold_prodcode: DataFrame, aurum_prodcode: DataFrame
) -> DataFrame:
    """Match products on dm+d code or lowercased name, recording the match type in ``matched_on``.

    Aurum products without a dm+d code are excluded. An OR condition would be planned as a
    nested loop join, so this uses two equi-joins with disjoint results.
    """
    name = F.lower("productname").alias("name")
    gold = gold_prodcode.select("prodcode", "dmdcode", name).distinct()
    aurum = (
        drop_blank_keys(aurum_prodcode, "dmdid")
        .select("prodcodeid", "dmdid", name)
        .distinct()
    )

    code_matches = skew_join(
        gold,
        aurum.withColumnsRenamed({"dmdid": "dmdcode", "name": "aurum_name"}),
        "dmdcode",
    ).withColumn(
        "matched_on", F.when(F.expr("name = aurum_name"), "both").otherwise("code")
    )
    # Blank names match each other, so the join key may be skewed on both sides.
    name_only_matches = (
        tiled_join(gold, aurum, "name")
        .filter(~F.col("dmdcode").eqNullSafe(F.col("dmdid")))
        .withColumn("matched_on", F.lit("name"))
    )
    return union_by_name(code_matches, name_only_matches).select(
        "prodcode", "prodcodeid", "matched_on"
    )


def build_hierarchy_edges(dmd_products: DataFrame) -> DataFrame:
    """Link each ``dmdcode`` to the ``dmdid`` of its generic ``parent`` or branded ``child``.

    Generic products without a row of their own produce no edges, and siblings are not linked.
    """
    level = F.col("dmd_level")
    generics = dmd_products.filter(level == "VMP").select(F.col("dmd_id").alias("vpid"))
    branded = skew_join(
        dmd_products.filter(level == "AMP"), generics, "vpid", "left_semi"
    )
    return branded.selectExpr(
        "stack(2, dmd_id, vpid, 'parent', vpid, dmd_id, 'child') AS (dmdcode, dmdid, route)"
    )


def build_tiered_routes(
    aurum_prodcode: DataFrame, dmd_products: DataFrame
) -> DataFrame:
    """Map each ``dmdcode`` to Aurum ``dmdid`` values, recording the ``route`` used.

    Codes present in Aurum are ``direct``; only the rest fall back to a parent or child.
    """
    aurum_ids = select_distinct_keys(aurum_prodcode, "dmdid")
    direct = aurum_ids.select(
        F.col("dmdid").alias("dmdcode"), "*", F.lit("direct").alias("route")
    )
    fallback = skew_join(
        build_hierarchy_edges(dmd_products), direct, "dmdcode", "left_anti"
    )
    return union_by_name(direct, skew_join(fallback, aurum_ids, "dmdid", "left_semi"))


def build_tiered_crosswalk(
    gold_prodcode: DataFrame, aurum_prodcode: DataFrame, dmd_products: DataFrame
) -> DataFrame:
    """Map GOLD products to Aurum products via :func:`build_tiered_routes`."""
    gold = (
        drop_blank_keys(gold_prodcode, "dmdcode")
        .select("prodcode", "dmdcode")
        .distinct()
    )
    aurum = (
        drop_blank_keys(aurum_prodcode, "dmdid")
        .select("prodcodeid", "dmdid")
        .distinct()
    )
    gold_routes = skew_join(
        gold, build_tiered_routes(aurum_prodcode, dmd_products), "dmdcode"
    )
    pairs = skew_join(gold_routes, aurum, "dmdid")
    return pairs.select("prodcode", "prodcodeid", "dmdcode", "dmdid", "route")
