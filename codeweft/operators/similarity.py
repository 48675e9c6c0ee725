"""Exact set-equality and Jaccard similarity joins that avoid an all-pairs comparison.

Sets are passed as distinct ``members`` rows with columns ``pool``, ``set_id`` and ``item``. A set
is never collected into a single row or task, so set size is unbounded.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.operators.graph import connected_components
from codeweft.operators.joins import (
    skew_join,
    union_by_name,
    tiled_join,
    with_group_size,
)
from codeweft.storage.scratch import (
    materialize,
    materialize_all,
    materialize_with_metric,
)

ITEMS_PER_CHUNK = 4096
# A bucket with more families (connected components) than this is considered oversized.
FAMILIES_PER_BUCKET = 200
# Chunks shorter than this are bucketed on item pairs, since even their rarest item may be common.
SHORT_CHUNK_LENGTH = 16

_BUCKET_KEYS = ["pool", "halvings", "item", "length_class"]
_SHORTER_FIRST_CONDITION = (
    "a.length < b.length OR (a.length = b.length AND a.set_id < b.set_id)"
)


def find_identical_sets(members: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its group of identical sets within the same pool.

    ``copies`` is the number of sets in the group and ``keeper`` is their lowest ``set_id``.
    Sets are compared by size and an order-independent 128-bit fingerprint.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)]
    fingerprints = members.groupBy("pool", "set_id").agg(
        F.count("*").alias("size"), hashes[0].alias("high"), hashes[1].alias("low")
    )
    join_keys = ["pool", "size", "high", "low"]
    groups = fingerprints.groupBy(*join_keys).agg(
        F.min("set_id").alias("keeper"), F.count("*").alias("copies")
    )
    return skew_join(fingerprints, groups, join_keys).select(
        "pool", "set_id", "size", "keeper", "copies"
    )


def find_similar_sets(
    members: DataFrame, threshold: float, partner_pool: Column | None = None
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``members`` must also include each set's ``size``. A set is compared with the sets in its own
    pool, or in ``partner_pool``, an expression over ``pool``. Deduplicate identical sets first,
    or they will all pair with one another.

    Large sets are hash-partitioned into chunks by item. If two sets are similar, so is at least
    one pair of corresponding chunks, so candidate generation only needs to compare chunks.
    """
    ratio = _to_fraction(threshold)
    chunks = materialize(_build_chunks(members, ratio))
    target_pool = F.col("pool") if partner_pool is None else partner_pool
    candidates = tiled_join(
        *_build_prefix_buckets(chunks, ratio, target_pool), _BUCKET_KEYS
    )
    return _verify_candidates(
        candidates.filter(_SHORTER_FIRST_CONDITION), chunks, ratio
    )


def find_similarity_components(members: DataFrame, threshold: float) -> DataFrame:
    """Return the connected components of :func:`find_similar_sets` without generating all pairs.

    A large cluster of near-duplicates fills its buckets with mutually similar sets. In an
    oversized bucket, every set is first compared with a single anchor set and the matches are
    merged into components (families). This repeats while it keeps shrinking the oversized
    buckets. After that, only sets in different components are compared.
    """
    ratio = _to_fraction(threshold)
    chunks = materialize(_build_chunks(members, ratio))
    prefixes = _build_prefix_buckets(chunks, ratio, F.col("pool"))
    components = chunks.selectExpr("set_id AS node", "set_id AS component").limit(0)

    def with_component(prefix_df: DataFrame, side: str) -> DataFrame:
        component = F.coalesce("component", "node").alias(f"family_{side}")
        nodes = prefix_df.withColumn("node", F.col(f"{side}.set_id"))
        return skew_join(nodes, components, "node", "left").select(
            *_BUCKET_KEYS, side, component
        )

    def merge_components(candidates: DataFrame) -> DataFrame:
        edges = _verify_candidates(candidates, chunks, ratio).selectExpr(
            "set_a AS a", "set_b AS b"
        )
        return connected_components(union_by_name(edges, components.toDF("a", "b")))

    prev_oversized_total = math.inf
    for iteration in itertools.count():
        shorter, longer = map(with_component, prefixes, "ab")
        sampled_set = F.min_by(
            "a", F.xxhash64("a.set_id", "item", F.lit(iteration))
        ).alias("a")
        representatives = shorter.groupBy(*_BUCKET_KEYS, "family_a").agg(sampled_set)
        buckets = representatives.groupBy(*_BUCKET_KEYS).agg(
            sampled_set, F.count("*").alias("families")
        )
        anchors, oversized_total = materialize_with_metric(
            buckets.filter(F.col("families") > FAMILIES_PER_BUCKET), F.sum("families")
        )
        if not oversized_total or oversized_total > 0.9 * prev_oversized_total:
            break
        components, prev_oversized_total = (
            merge_components(skew_join(anchors, longer, _BUCKET_KEYS)),
            oversized_total,
        )

    shorter, longer = materialize_all(shorter, longer)
    components_a = shorter.drop("a").distinct()
    components_b = longer.drop("b").distinct()
    component_pairs = tiled_join(components_a, components_b, _BUCKET_KEYS).filter(
        "family_a != family_b"
    )
    candidates = tiled_join(
        shorter, materialize(component_pairs), [*_BUCKET_KEYS, "family_a"]
    )
    return merge_components(
        tiled_join(candidates, longer, [*_BUCKET_KEYS, "family_b"]).filter(
            _SHORTER_FIRST_CONDITION
        )
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000)


def _meets_ratio(part: Column, ratio: Fraction, total: Column) -> Column:
    """Test ``part >= ratio * total`` with integers, so pairs exactly at the threshold pass."""
    return part.cast("long") * ratio.denominator >= total.cast("long") * ratio.numerator


def _chunk_split_depth(size: Column) -> Column:
    """Return how many times a set of this size is halved to produce its chunks."""
    return F.ceil(F.log2(F.ceil(size / ITEMS_PER_CHUNK))).cast("int")


def _build_chunks(members: DataFrame, ratio: Fraction) -> DataFrame:
    """Split each set into chunks, with ``items`` sorted by ascending frequency.

    A set is split at its own depth and at the depth of any larger set that could be similar to it.
    Items are stored as 64-bit hashes, which are much faster to intersect. The probability of a
    hash collision within a pair of full chunks is about 1e-12.
    """
    size = F.col("size")
    split_depths = F.sequence(
        _chunk_split_depth(size), _chunk_split_depth(F.ceil(size / float(ratio)))
    )
    return (
        with_group_size(
            members.withColumn("item", F.xxhash64("item")), "item", "frequency"
        )
        .withColumn("halvings", F.explode(split_depths))
        .withColumn("chunk", F.expr("pmod(item, 1L << halvings)"))
        .groupBy("set_id", "pool", "size", "halvings", "chunk")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "item")))["item"].alias(
                "items"
            )
        )
    )


def _build_prefix_buckets(
    chunks: DataFrame, ratio: Fraction, partner_pool: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each chunk's buckets as the shorter (``a``) and the longer (``b``) side of a pair.

    Uses the prefix, size and position filters of Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection" (2008). Similar chunks must share one of their rarest few items,
    so common items generate no candidates. With a prefix one item longer they must share two,
    a far more selective join key (Wang et al., "Can We Beat the Prefix Filtering?", 2012).
    """
    length = F.size("items")
    overlap_ratio = ratio / (1 + ratio)

    def get_length_class(chunk_length: Column) -> Column:
        return F.floor(F.log2(chunk_length) * 2)

    def explode_prefixes(
        side: str, pool: Column, min_overlap: Fraction, max_length: Column
    ) -> DataFrame:
        slack = 1 - min_overlap
        max_unmatched = F.expr(
            f"int(size(items) * {slack.numerator}L div {slack.denominator})"
        )
        length_classes = F.sequence(
            get_length_class(length), get_length_class(max_length)
        )
        min_length = F.pow(F.lit(2), F.col("length_class") / 2)
        use_pair_key = (min_length * ratio.numerator > ratio.denominator) & (
            min_length < SHORT_CHUNK_LENGTH
        )
        prefix = F.slice("items", 1, max_unmatched + 1 + use_pair_key.cast("int"))
        earlier_items = F.when(
            use_pair_key, F.slice("items", 1, F.col("index"))
        ).otherwise(F.array("item"))
        remaining = length - F.col("index") + use_pair_key.cast("int")
        chunk_info = F.struct(
            "set_id", "size", length.alias("length"), remaining.alias("remaining")
        )
        return (
            chunks.withColumn("length_class", F.explode(length_classes))
            .select("*", F.posexplode(prefix).alias("index", "item"))
            .withColumn("earlier", F.explode(earlier_items))
            .select(
                pool.alias("pool"),
                "halvings",
                F.xxhash64("earlier", "item").alias("item"),
                chunk_info.alias(side),
                "length_class",
            )
        )

    shorter = explode_prefixes(
        "a", partner_pool, 2 * overlap_ratio, F.ceil(length / float(ratio))
    )
    longer = explode_prefixes("b", F.col("pool"), ratio, length)
    return shorter, longer


def _verify_candidates(
    candidates: DataFrame, chunks: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the candidate set pairs whose similarity across all chunks meets the threshold."""
    max_overlap = F.least("a.remaining", "b.remaining")
    pairs = (
        candidates.filter(
            _meets_ratio(
                max_overlap, ratio / (1 + ratio), F.expr("a.length + b.length")
            )
        )
        .filter(F.col("halvings") == _chunk_split_depth(F.greatest("a.size", "b.size")))
        .selectExpr(
            "least(a.set_id, b.set_id) AS set_a",
            "greatest(a.set_id, b.set_id) AS set_b",
            "a.size + b.size AS both_sizes",
            "halvings",
        )
        .distinct()
    )
    chunk_pairs = pairs.withColumn(
        "chunk", F.expr("explode(sequence(0L, (1L << halvings) - 1))")
    )
    for side in "ab":
        items = chunks.selectExpr(
            f"set_id AS set_{side}", "halvings", "chunk", f"items AS {side}"
        )
        chunk_pairs = skew_join(
            chunk_pairs, items, [f"set_{side}", "halvings", "chunk"]
        )

    overlap = F.col("shared")
    union_size = F.expr("both_sizes - shared")
    is_similar = _meets_ratio(overlap, ratio / (1 + ratio), F.col("both_sizes"))
    return (
        chunk_pairs.withColumn("shared", F.size(F.array_intersect("a", "b")))
        # Most sets fit in one chunk, so most pairs can be filtered before the shuffle.
        .filter((F.col("halvings") > 0) | is_similar)
        .groupBy(*pairs.columns)
        .agg(F.sum(overlap).alias("shared"))
        .filter(is_similar)
        .select("set_a", "set_b", (overlap / union_size).alias("similarity"))
    )
