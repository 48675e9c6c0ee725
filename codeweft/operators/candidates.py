"""Find candidate matches by text similarity for dictionary rows that cannot be joined by code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions.text import normalize_product_name, null_to_empty, words
from codeweft.operators.edit_distance import edit_distance_join
from codeweft.operators.joins import skew_join, union_by_name, tiled_join
from codeweft.operators.lists import select_distinct_keys, drop_blank_keys
from codeweft.operators.similarity import find_similar_sets
from codeweft.storage.scratch import materialize


def find_similar_terms(
    gold_medcode: DataFrame, aurum_medcode: DataFrame, threshold: float
) -> DataFrame:
    """Match GOLD entries whose Read code is not in Aurum to Aurum entries with similar terms."""

    def tokenize_entries(
        entries: DataFrame, pool: str, id_column: str, term_column: str
    ) -> DataFrame:
        return (
            entries.select(F.col(id_column).alias("id"), term_column)
            .distinct()
            .select(
                F.lit(pool).alias("pool"),
                "id",
                F.sort_array(words(term_column)).alias("words"),
            )
        )

    aurum_read_codes = select_distinct_keys(aurum_medcode, "cleansedreadcode").toDF(
        "readcode"
    )
    unmatched = skew_join(gold_medcode, aurum_read_codes, "readcode", "left_anti")
    # Entries in a pool with the same words share a set ID, so each set is compared only once.
    digest = F.unhex(F.md5(F.concat_ws(" ", "pool", "words")))
    entries = materialize(
        union_by_name(
            tokenize_entries(unmatched, "gold", "medcode", "readterm"),
            tokenize_entries(aurum_medcode, "aurum", "medcodeid", "term"),
        ).withColumn("set_id", digest)
    )
    token_sets = (
        entries.drop("id")
        .distinct()
        .selectExpr("pool", "set_id", "size(words) AS size", "explode(words) AS item")
    )
    other_pool = F.when(F.col("pool") == "gold", "aurum").otherwise("gold")
    pairs = materialize(
        find_similar_sets(token_sets, threshold, other_pool)
    ).selectExpr(
        "stack(2, set_a, set_b, set_b, set_a) AS (gold_set, aurum_set)", "similarity"
    )
    gold = entries.filter("pool = 'gold'").selectExpr(
        "set_id AS gold_set", "id AS medcode"
    )
    aurum = entries.filter("pool = 'aurum'").selectExpr(
        "set_id AS aurum_set", "id AS medcodeid"
    )
    matched = tiled_join(skew_join(gold, pairs, "gold_set"), aurum, "aurum_set")
    return matched.select("medcode", "medcodeid", "similarity")


def similar_product_names(
    gold_prodcode: DataFrame, aurum_prodcode: DataFrame, max_edit_distance: int
) -> DataFrame:
    """Fuzzy-match GOLD products without a dm+d code to Aurum products that have one, by name."""
    name = normalize_product_name("productname").alias("name")
    sources = gold_prodcode.filter(null_to_empty("dmdcode") == "").select(
        "prodcode", name
    )
    targets = drop_blank_keys(aurum_prodcode, "dmdid").select("prodcodeid", name)
    fuzzy_matches = materialize(edit_distance_join(sources, targets, max_edit_distance))
    fuzzy_matches = skew_join(
        sources.toDF("prodcode", "source_name").distinct(), fuzzy_matches, "source_name"
    )
    matched = tiled_join(
        fuzzy_matches,
        targets.toDF("prodcodeid", "target_name").distinct(),
        "target_name",
    )
    return matched.select("prodcode", "prodcodeid", "distance")
