"""Find duplicate, similar and overlapping lists, and codes that frequently co-occur."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.paths import folder_of, library_of
from codeweft.operators.joins import (
    tiled_self_join,
    skew_join,
    union_by_name,
    tiled_join,
    with_group_size,
)
from codeweft.operators.lists import select_keys
from codeweft.operators.ordering import assign_ids
from codeweft.operators.similarity import (
    find_identical_sets,
    find_similar_sets,
    find_similarity_components,
)
from codeweft.storage.scratch import materialize, materialize_all


def duplicate_lists(lines: DataFrame) -> DataFrame:
    """Return lists with the same codes as another in their library, with the canonical list's path."""
    return (
        find_identical_sets(_build_code_sets(lines))
        .filter("copies > 1")
        .selectExpr(
            "set_id AS list_path",
            "keeper AS keeper_path",
            "copies",
            "size AS code_count",
        )
    )


def find_near_duplicate_lists(lines: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of lists in the same library with Jaccard similarity of at least ``threshold``."""
    sets, canonical_members = _deduplicate_sets(_build_code_sets(lines))
    similar_pairs = find_similar_sets(canonical_members, threshold)
    self_pairs = _build_self_pairs(sets).withColumn("similarity", F.lit(1.0))
    return (
        _expand_pairs_to_duplicates(union_by_name(similar_pairs, self_pairs), sets)
        .filter("set_a != set_b OR a < b")
        .selectExpr("least(a, b) AS path_a", "greatest(a, b) AS path_b", "similarity")
    )


def find_list_families(lines: DataFrame, threshold: float) -> DataFrame:
    """Assign each list to a family: its connected component in the similarity graph."""
    sets, canonical_members = _deduplicate_sets(_build_code_sets(lines))
    components = find_similarity_components(canonical_members, threshold)
    families = skew_join(
        sets, components.withColumnRenamed("node", "keeper"), "keeper", "left"
    )
    families = families.selectExpr(
        "set_id AS list_path", "coalesce(component, keeper) AS family_path"
    )
    sized_families = with_group_size(families, "family_path", "family_size")
    return sized_families.select("list_path", "family_path", "family_size")


def compute_folder_overlap(lines: DataFrame) -> DataFrame:
    """Return pairs of lists in the same folder that share codes, with their set relation.

    Identical lists are deduplicated first, and lists are paired only by joining on a shared code.
    """
    sets, canonical_members = _deduplicate_sets(_build_code_sets(lines, folder_of))
    overlaps = (
        tiled_self_join(materialize(canonical_members), ["pool", "item"], "set_id")
        .selectExpr(
            "a.set_id AS set_a",
            "b.set_id AS set_b",
            "a.size AS ours",
            "b.size AS theirs",
        )
        .groupBy("set_a", "set_b", "ours", "theirs")
        .agg(F.count("*").alias("shared_count"))
    )
    self_pair_counts = dict.fromkeys(["ours", "theirs", "shared_count"], F.col("size"))
    pairs = _expand_pairs_to_duplicates(
        union_by_name(overlaps, _build_self_pairs(sets).withColumns(self_pair_counts)),
        sets,
    )
    a_is_subset = F.expr("shared_count = size_a")
    b_is_subset = F.expr("shared_count = size_b")
    relation = (
        F.when(a_is_subset & b_is_subset, "equal")
        .when(a_is_subset, "a_in_b")
        .when(b_is_subset, "b_in_a")
        .otherwise("partial")
    )
    return (
        pairs.filter("set_a != set_b OR a < b")
        .selectExpr(
            "least(a, b) AS path_a",
            "greatest(a, b) AS path_b",
            "if(a < b, ours, theirs) AS size_a",
            "if(a < b, theirs, ours) AS size_b",
            "shared_count",
        )
        .withColumn("relation", relation)
    )


def find_companion_codes(
    lines: DataFrame, min_lists: int, min_confidence: float
) -> DataFrame:
    """Mine ``code`` -> ``companion`` association rules meeting ``min_lists`` and ``min_confidence``.

    Codes that occur in exactly the same lists are deduplicated first. Candidates come from the
    smallest lists (:func:`generate_companion_candidates`). Larger lists are only checked for those
    candidates with a semi join, so no list is ever fully self-joined.
    """
    codes = with_group_size(
        select_keys(lines, set_id="code").distinct(), "set_id", "lists"
    )
    sets, canonical_members = _deduplicate_sets(
        codes.filter(f"lists >= {min_lists}").selectExpr(
            "0 AS pool", "set_id", "list_path AS item"
        )
    )
    members = materialize(
        _rank_lists_per_code(canonical_members, min_lists, min_confidence)
    )
    rule_keys = ["set_a", "set_b", "code_lists", "companion_lists", "needed"]
    candidates = materialize(
        generate_companion_candidates(members, min_lists)
        .groupBy(*rule_keys)
        .agg(F.count("*").alias("found"), F.min("remaining").alias("searched_until"))
    )

    ranked_lists = members.select("set_a", "list_path", "remaining")
    unchecked = tiled_join(candidates, ranked_lists, "set_a").filter(
        "remaining < searched_until"
    )
    memberships = members.selectExpr("list_path", "set_a AS set_b")
    confirmed = skew_join(
        unchecked, memberships, memberships.columns, "left_semi"
    ).withColumn("found", F.lit(1))
    rules = (
        union_by_name(candidates, confirmed)
        .groupBy(*rule_keys)
        .agg(F.sum("found").alias("both_lists"))
    )
    count_cols = ["code_lists", "companion_lists", "both_lists"]
    self_pairs = _build_self_pairs(sets).withColumns(
        dict.fromkeys(count_cols, F.col("size"))
    )
    return (
        _expand_pairs_to_duplicates(
            union_by_name(rules.filter("both_lists >= needed"), self_pairs), sets
        )
        .filter("a != b")
        .selectExpr(
            "a AS code",
            "b AS companion",
            *count_cols,
            "both_lists / code_lists AS confidence",
        )
    )


def generate_companion_candidates(members: DataFrame, min_lists: int) -> DataFrame:
    """Pair codes in a list if both have enough ``remaining`` lists to reach the first's ``needed``.

    Bucketed counts are part of the join key, so most other pairs are never generated. Each code
    also has a bitmask of its hashed lists, used for pruning: every bit missing from the
    companion's mask means at least one list that lacks the companion.
    """

    def bucket_count(count: Column) -> Column:
        return F.floor(F.log2(count) * 2)

    codes = members.filter("remaining >= needed").withColumn(
        "class", bucket_count(F.col("needed"))
    )
    buckets = F.sequence(
        bucket_count(F.lit(max(min_lists, 1))), bucket_count(F.col("remaining"))
    )
    companions = members.filter(F.col("remaining") >= min_lists).select(
        "list_path",
        F.explode(buckets).alias("class"),
        F.col("set_a").alias("set_b"),
        F.col("code_lists").alias("companion_lists"),
        F.col("remaining").alias("ahead"),
        F.col("bits").alias("companion_bits"),
    )
    return tiled_join(codes, companions, ["list_path", "class"]).filter(
        "set_a != set_b AND ahead >= needed"
        " AND bit_count(bits & ~companion_bits) <= code_lists - needed"
    )


def _rank_lists_per_code(
    codes: DataFrame, min_lists: int, min_confidence: float
) -> DataFrame:
    """Rank each code's lists by ascending size; ``remaining`` counts the current and later lists."""
    ratio = Fraction(min_confidence).limit_denominator(10_000)
    min_support_sql = (
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    codes = materialize(codes)
    bitmasks = codes.groupBy("set_id").agg(
        F.expr("bit_or(1L << pmod(hash(item), 64)) AS bits")
    )
    sized_df = with_group_size(codes, "item", "list_size")
    ranked_df = assign_ids(sized_df, ["list_size", "item"], "rank", within=["set_id"])
    return skew_join(ranked_df, bitmasks, "set_id").selectExpr(
        "item AS list_path",
        "set_id AS set_a",
        "size AS code_lists",
        "size - rank + 1 AS remaining",
        f"greatest({min_lists}, {min_support_sql}, 1) AS needed",
        "bits",
    )


def find_omissions(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each list's missing companion codes, with their rule count and highest confidence."""
    codes, rules = materialize_all(select_keys(lines, code="code").distinct(), rules)
    top_antecedent = F.min(F.struct(-F.col("confidence"), "code"))["code"]
    expected_codes = (
        tiled_join(codes, rules, "code")
        .groupBy("list_path", "companion")
        .agg(
            F.count("*").alias("rule_count"),
            F.max("confidence").alias("confidence"),
            top_antecedent.alias("because_of"),
        )
        .withColumnRenamed("companion", "code")
    )
    return expected_codes.join(codes, codes.columns, "left_anti")


def _build_code_sets(
    lines: DataFrame, pool_func: Callable[[str], Column] = library_of
) -> DataFrame:
    members = select_keys(lines, item="code").distinct()
    return members.select(
        pool_func("list_path").alias("pool"), F.col("list_path").alias("set_id"), "item"
    )


def _deduplicate_sets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all sets with their canonical set (``keeper``), and the members of the canonical sets."""
    members = materialize(members)
    sets = materialize(find_identical_sets(members))
    canonical_sets = sets.filter("set_id = keeper").select("set_id", "size")
    return sets, skew_join(members, canonical_sets, "set_id")


def _build_self_pairs(sets: DataFrame) -> DataFrame:
    """Pair each canonical set that has duplicates with itself."""
    canonical_sets = sets.filter("set_id = keeper AND copies > 1")
    return canonical_sets.selectExpr("keeper AS set_a", "keeper AS set_b", "size")


def _expand_pairs_to_duplicates(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each canonical pair to every duplicate ``a`` of ``set_a`` and ``b`` of ``set_b``."""
    duplicates = sets.select("keeper", "set_id")
    for side in "ab":
        pairs = tiled_join(
            materialize(pairs), duplicates.toDF(f"set_{side}", side), f"set_{side}"
        )
    return pairs
