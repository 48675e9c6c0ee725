"""Expand codelists with related codes and exclude codes that are already listed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions.paths import folder_of, get_file_name
from codeweft.layouts import AURUM_MEDICAL
from codeweft.operators.joins import skew_join, tiled_join
from codeweft.operators.lists import (
    drop_blank_keys,
    lookup_codes,
    select_keys,
    select_layout_columns,
)

MAX_REPEATS_PER_ITEM = 10_000


def expand_by_shared_value(
    members: DataFrame, dictionary: DataFrame, key: str, shared_col: str
) -> DataFrame:
    """Return dictionary rows that match a list on ``shared_col`` but whose ``key`` is not in it."""
    shared_values = members.select("list_path", shared_col).distinct()
    related = tiled_join(
        shared_values, drop_blank_keys(dictionary, shared_col).distinct(), shared_col
    )
    return exclude_codes(related, members, key)


def expand_by_concept(members: DataFrame, aurum_medcode: DataFrame) -> DataFrame:
    """Return the Aurum entries that share a SNOMED concept with a list but are not in it."""
    extras = expand_by_shared_value(
        members, aurum_medcode, "medcodeid", "snomedctconceptid"
    )
    return select_layout_columns(extras, AURUM_MEDICAL)


def expand_by_substance(lines: DataFrame, gold_prodcode: DataFrame) -> DataFrame:
    """Return the GOLD products that share a drug substance with a list but are not in it."""
    products = drop_blank_keys(gold_prodcode, "drugsubstancename").select(
        "prodcode", "productname", F.lower("drugsubstancename").alias("substance")
    )
    list_codes = select_keys(lines, prodcode="code")
    members = lookup_codes(list_codes, products.drop("productname"), "prodcode")
    extras = expand_by_shared_value(members, products, "prodcode", "substance")
    return extras.select("list_path", "prodcode", "productname", "substance")


def exclude_codes(superset: DataFrame, subset: DataFrame, key: str) -> DataFrame:
    """Anti-join ``subset`` on ``list_path`` and ``key``. Drops null keys and keeps duplicates."""
    excluded_keys = subset.select("list_path", key).distinct()
    return skew_join(
        superset.filter(F.col(key).isNotNull()),
        excluded_keys,
        excluded_keys.columns,
        "left_anti",
    )


def find_sibling_overlap(extras: DataFrame, lines: DataFrame) -> DataFrame:
    """Find each list's extra codes in other lists of the same folder, with their line counts."""
    folder = folder_of("list_path").alias("folder")
    sibling_codes = (
        lines.groupBy(folder, F.col("list_path").alias("other_path"), "code")
        .agg(F.count("*").alias("line_count"))
        .withColumnRenamed("code", "medcodeid")
    )
    extra_codes = extras.select(folder, "list_path", "medcodeid")
    return tiled_join(extra_codes, sibling_codes, ["folder", "medcodeid"]).filter(
        "list_path != other_path"
    )


def format_overlap_summary(overlap: DataFrame) -> DataFrame:
    """Format :func:`find_sibling_overlap` as items of a ``name:code,code;name:code`` report cell."""
    pair_cols = ["list_path", "other_path"]
    sibling_name = get_file_name("other_path")
    first_codes = overlap.groupBy(*pair_cols).agg(
        F.min("medcodeid").alias("first_code")
    )
    # A code is repeated once per matching line. Long runs are chunked into several items.
    offsets = F.sequence(F.lit(0), F.col("line_count") - 1, F.lit(MAX_REPEATS_PER_ITEM))
    repeat_count = F.least(F.expr("line_count - skipped"), F.lit(MAX_REPEATS_PER_ITEM))
    is_first_item = F.expr("medcodeid = first_code AND skipped = 0")
    codes = F.array_join(F.array_repeat("medcodeid", repeat_count.cast("int")), ",")
    return (
        skew_join(overlap, first_codes, pair_cols)
        .withColumn("skipped", F.explode(offsets))
        .select(
            "list_path",
            F.array(sibling_name, "medcodeid", F.col("skipped").cast("string")).alias(
                "item"
            ),
            F.when(is_first_item, ";").otherwise(",").alias("lead"),
            F.concat_ws(":", F.when(is_first_item, sibling_name), codes).alias("text"),
        )
    )
