"""Exact near-duplicate pairs and clusters by Jaccard similarity of word shingles.

The pigeonhole filter in :mod:`codeweft.llm.segments` runs as three distributed stages.

1. Prefilter. Segments are counted across all documents. A document with enough unshared segments
   to cover its probe budget (``units``) cannot have a match, which prunes most documents. The
   remaining sets are deduplicated.
2. Pre-cluster. Each set is grouped with the document it shares the most segments with. These
   groups (families) are joined first, at linear cost: small ones exhaustively, and large ones
   just enough to connect most of their members.
3. Residual join. Each set probes its cheapest segments, where a segment costs nothing if all sets
   containing it are already compared or connected. Sets probing the same segment are joined in
   tiles unless a token overlap bound rules out a match, so texts that are mostly the same
   boilerplate are not compared pairwise.

Stages 1 and 3 have no false negatives. Stage 2 is only an optimisation that avoids comparing a
large group of near-duplicates pair by pair. It is skipped when all pairs are requested.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeweft.llm.batches import (
    Batches,
    add_columns,
    flatten_list_array,
    map_slices,
    lengths_to_offsets,
    to_list_array,
)
from codeweft.llm.frames import broadcast_join_if_small
from codeweft.llm.segments import Segments, TileJoin, build_shingle_sets
from codeweft.llm.sharing import KeyOccurrences, count_shared_keys
from codeweft.llm.tiles import BOTH_SIDES, replicate_to_tiles, map_tiles
from codeweft.operators.graph import connected_components
from codeweft.operators.joins import skew_join, union_by_name, unique_column_name
from codeweft.storage.scratch import materialize, materialize_with_metric, release

# Target size of a tile block and the fixed overhead per set, both in tokens.
BLOCK_TOKENS, SET_OVERHEAD = 1 << 17, 64


class JaccardJoin(NamedTuple):
    """All matches in a corpus, with exact duplicates collapsed rather than listed as pairs.

    Attributes:
        members: one row per input row, with ``doc_id``, ``n_shingles``, ``original`` (the smallest
            id with an identical set) and ``n_links`` (the number of other ids it matches).
        pairs: all matching pairs of originals, with ``a`` less than ``b``, and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_tokens: int = BLOCK_TOKENS,
) -> JaccardJoin:
    """Find all matches in ``docs`` (doc_id, text), as defined by :func:`jaccard_components`.

    A group of distinct near-duplicates produces a quadratic number of pairs, computed in tiles.
    If only clusters are needed, :func:`jaccard_components` is much cheaper.

    A text that is null or has no words is its own original, and a row with a null id has no
    original; neither has matches. Duplicate rows count once. An id with several texts represents
    all of them, and its pairs report the highest similarity. Other columns are ignored.
    """
    ratio = _as_ratio(threshold)
    profiles, originals, sets = _prefilter_candidates(docs, ratio, width, block_tokens)
    matches = _compare_across_labels(
        sets.withColumn("label", F.col("doc_id")),
        ratio,
        block_tokens,
        _find_similar_pairs,
    )
    pairs = materialize(
        matches.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    )
    release(sets, matches)

    members = skew_join(
        profiles, originals.select("digest", "original"), "digest", "left"
    )
    original = F.when(F.isnotnull("doc_id"), F.coalesce("original", "doc_id"))
    members = materialize(members.select("doc_id", "size", original.alias("original")))
    release(profiles, originals)
    member_stats = skew_join(
        members, _count_links(members, pairs), "original", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "original",
        "if(size > 0, nvl(links, 0), 0) AS n_links",
    )
    return JaccardJoin(member_stats, pairs)


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` per row of ``docs`` (doc_id, text).

    Each document is a set of ``width``-word shingles, with A-Z lowercased; a shorter text is a
    single shingle. Documents match if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component. Shingles are compared as
    64-bit hashes.

    A text that is null or has no words has no shingles and no matches. A row with a null id has no
    matches and a null component. Rows with the same id share a component. Other columns are ignored.
    """
    ratio = _as_ratio(threshold)
    profiles, originals, sets = _prefilter_candidates(docs, ratio, width, block_tokens)
    family_edges = materialize(_links(_build_family_tiles(sets), ratio))
    labelled_sets = materialize(_assign_labels(sets, originals, family_edges))
    release(sets)
    residual_edges = _compare_across_labels(labelled_sets, ratio, block_tokens, _links)
    release(labelled_sets)

    duplicates = skew_join(profiles, originals.select("digest", "original"), "digest")
    edges = union_by_name(
        family_edges,
        residual_edges,
        duplicates.selectExpr("doc_id AS a", "original AS b"),
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return skew_join(profiles, components, "doc_id", "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(component, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`jaccard_components` cluster, unchanged.

    Rows with no words or a null id belong to no cluster and are kept, as are all rows of a kept id.
    """
    duplicates = jaccard_components(docs, threshold, width).filter(
        "doc_id != component_id"
    )
    join_key = unique_column_name("id", docs)
    keyed_docs = docs.withColumn(join_key, F.col("doc_id").cast("long"))
    return broadcast_join_if_small(
        keyed_docs, duplicates.select("doc_id").toDF(join_key), join_key, "left_anti"
    ).drop(join_key)


def _as_ratio(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _prefilter_candidates(
    docs: DataFrame, ratio: Fraction, width: int, block_tokens: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialise every row's profile, the originals that may have a match, and their token sets."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    profiles, num_tokens = materialize_with_metric(
        _build_set_profiles(texts, ratio, width), F.sum("size")
    )
    overlaps = materialize(_count_shared_segments(texts, ratio, width, num_tokens or 0))
    candidates = skew_join(profiles, overlaps, "doc_id").filter(
        "size > 0 AND (shared_home > spare_home OR shared_guest > spare_guest)"
    )
    originals = candidates.groupBy("digest", "size").agg(
        F.min("doc_id").alias("original")
    )
    originals = materialize(_assign_families(originals, overlaps, block_tokens))
    release(overlaps)
    return profiles, originals, materialize(_build_token_sets(texts, originals, width))


def _build_set_profiles(texts: DataFrame, ratio: Fraction, width: int) -> DataFrame:
    """Compute each row's set ``size`` and ``digest``, and the number of non-empty segments in
    excess of its probe budget, for both its home and guest views."""

    def profile_batch(text_array: pa.Array) -> list:
        tokens, sizes = build_shingle_sets(text_array, width)
        spans = pairwise(lengths_to_offsets(sizes).tolist())
        digests = [xxhash.xxh3_128_digest(tokens[start:end]) for start, end in spans]
        segments = Segments(tokens, sizes, ratio)
        filled_counts = np.bincount(
            segments.view[segments.filled], minlength=len(segments.owner)
        )
        slack = np.full((2, len(sizes)), np.iinfo(np.int64).max)
        np.minimum.at(
            slack,
            (np.where(segments.home, 0, 1), segments.owner),
            filled_counts - segments.units,
        )
        return [sizes, pa.array(digests, pa.binary()), *slack]

    added_schema = "size long, digest binary, spare_home long, spare_guest long"
    return add_columns(
        texts, [texts["text"]], profile_batch, added_schema, drop=["text"]
    )


def _count_shared_segments(
    texts: DataFrame, ratio: Fraction, width: int, num_tokens: int
) -> DataFrame:
    """For each id with shared non-empty segments, return their counts and most common ``anchor``."""

    def extract_segment_keys(batch: pa.RecordBatch) -> KeyOccurrences:
        segments = Segments(*build_shingle_sets(batch["text"], width), ratio)
        views = segments.view[segments.filled]
        ids = batch["doc_id"].to_numpy()[segments.owner[views]]
        return KeyOccurrences(
            segments.signature[segments.filled], ids, ids, marked=segments.home[views]
        )

    counts = count_shared_keys(
        texts.filter("doc_id IS NOT NULL"), "text", extract_segment_keys, num_tokens
    )
    return counts.selectExpr(
        "holder AS doc_id",
        "marked AS shared_home",
        "shared - marked AS shared_guest",
        "anchor",
    )


def _assign_families(
    originals: DataFrame, overlaps: DataFrame, block_tokens: int
) -> DataFrame:
    """Add each set's ``family`` and the number of ``blocks`` that family occupies.

    Following anchors for three hops covers nearly all of a group; missed sets only affect runtime.
    """
    anchors = overlaps.filter("anchor < doc_id").selectExpr(
        "doc_id AS family", "anchor"
    )
    members = originals.withColumn("family", F.col("original"))
    for _ in range(3):
        members = skew_join(members, anchors, "family", "left")
        members = members.withColumn("family", F.coalesce("anchor", "family")).drop(
            "anchor"
        )
    members = materialize(members)
    num_blocks = F.ceil(F.sum(_capped_set_size(block_tokens)) / block_tokens).alias(
        "blocks"
    )
    return skew_join(members, members.groupBy("family").agg(num_blocks), "family")


def _capped_set_size(block_tokens: int) -> Column:
    """Return the set size plus overhead, capped at one block to limit the number of tiles."""
    return F.least(F.col("size") + SET_OVERHEAD, F.lit(block_tokens))


def _build_token_sets(texts: DataFrame, originals: DataFrame, width: int) -> DataFrame:
    """Compute the ``tokens`` of each original. ``node`` distinguishes rows with the same id."""
    families = originals.groupBy(F.col("original").alias("doc_id")).agg(
        F.min("family").alias("family"), F.min("blocks").alias("blocks")
    )
    candidates = broadcast_join_if_small(texts, families, "doc_id")

    def shingle_batch(text_array: pa.Array) -> list:
        tokens, sizes = build_shingle_sets(text_array, width)
        return [to_list_array(tokens.view(np.int64), sizes), sizes]

    sets = add_columns(
        candidates,
        [candidates["text"]],
        shingle_batch,
        "tokens array<long>, size long",
        ["text"],
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _build_family_tiles(sets: DataFrame) -> DataFrame:
    """Build one tile per family of up to two blocks, and a ring of overlapping tiles otherwise."""
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    ring_indices = F.array(block, F.pmod(block + 1, "blocks"))
    tile_indices = F.when(F.col("blocks") > 2, ring_indices).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    return sets.withColumn("place", F.explode(tile_indices)).select(
        F.xxhash64("family", "place").alias("tile"),
        F.lit(BOTH_SIDES).alias("side"),
        F.col("doc_id").alias("label"),
        "doc_id",
        "tokens",
    )


def _assign_labels(
    sets: DataFrame, originals: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign the same ``label`` to sets that have already been compared or connected."""
    large_family_ids = (
        originals.filter("blocks > 2").selectExpr("original AS a").distinct()
    )
    components = connected_components(
        skew_join(links, large_family_ids, "a", "left_semi")
    )
    sets = broadcast_join_if_small(
        sets, components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    is_large = F.col("blocks") > 2
    group_id = F.when(is_large, F.coalesce("component", "doc_id")).otherwise(
        F.col("family")
    )
    return sets.withColumn("label", F.xxhash64(is_large, group_id)).drop(
        "blocks", "component"
    )


def _compare_across_labels(
    sets: DataFrame,
    ratio: Fraction,
    block_tokens: int,
    compare_fn: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    """Apply ``compare_fn`` to tiles covering every pair of similar sets with different labels.

    Sets that probe the same segment are grouped into a ``cell``. Cells are keyed by family, so
    the many segments shared by the same sets all map to one cell.
    """
    probes = materialize(_select_probe_segments(sets, ratio))
    cells = _find_multi_label_keys(probes, "signature", F.min("family").alias("cell"))
    members = skew_join(probes, cells, "signature")
    members = materialize(members.select("cell", "node", "label", "size").distinct())
    candidates = materialize(_filter_by_overlap_bound(members, sets, ratio))
    tiles = broadcast_join_if_small(
        sets, _build_cell_tiles(candidates, block_tokens), "node"
    )
    matches = materialize(compare_fn(tiles, ratio))
    release(probes, members, candidates)
    return matches


def _find_multi_label_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the values of ``key`` that occur with more than one label, with ``aggregates``."""
    has_multiple_labels = (F.min("label") != F.max("label")).alias("several")
    return (
        df.groupBy(key)
        .agg(has_multiple_labels, *aggregates)
        .filter("several")
        .drop("several")
    )


def _select_probe_segments(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Select the segments shared with other labels that each set must probe, rarest first.

    All sets use the same ordering, so two similar sets both select their first shared segment.
    """

    def extract_segments(batches: Batches) -> Batches:
        for batch in batches:
            tokens, sizes = flatten_list_array(batch["tokens"])
            segments = Segments(tokens.view(np.uint64), sizes, ratio)
            counts = np.diff(segments.offsets)
            yield (
                batch.select(["node", "label"])
                .take(segments.owner)
                .append_column("band", pa.array(segments.band))
                .append_column("spare", pa.array(counts - segments.units))
                .append_column(
                    "signatures",
                    to_list_array(segments.signature.view(np.int64), counts),
                )
            )

    schema = "node long, label long, band long, spare long, signatures array<long>"
    views = map_slices(
        sets.select("node", "label", "tokens"), "tokens", extract_segments, schema
    )
    signatures = views.withColumn("signature", F.explode("signatures")).drop(
        "signatures"
    )
    costs = _find_multi_label_keys(signatures, "signature", F.count("*").alias("cost"))
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        F.desc("cost"), "signature"
    )
    probes = (
        skew_join(signatures, costs, "signature")
        .withColumn("place", F.row_number().over(cost_desc_window))
        .filter("place > spare")
    )
    return probes.select("node", "signature").join(
        sets.drop("doc_id", "tokens"), "node"
    )


def _filter_by_overlap_bound(
    members: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Keep members whose token overlap with all other labels combined is enough for a match.

    Members with a common value in ``parties`` cannot produce a new match: either they have the same
    label, or both share too few tokens to be the smaller set of a pair.
    """

    def extract_token_keys(batch: pa.RecordBatch) -> KeyOccurrences:
        tokens, sizes = flatten_list_array(batch["tokens"])
        nodes, labels = (
            np.repeat(batch[name].to_numpy(), sizes) for name in ("node", "label")
        )
        return KeyOccurrences(tokens, nodes, labels, marked=np.zeros(len(tokens), bool))

    def has_min_overlap(min_ratio: Fraction) -> Column:
        return (
            F.col("shared") * min_ratio.denominator
            >= F.col("size") * min_ratio.numerator
        )

    nodes, num_tokens = materialize_with_metric(
        members.select("node", "size").distinct(), F.sum("size")
    )
    member_sets = broadcast_join_if_small(sets, nodes.select("node"), "node")
    counts = count_shared_keys(
        member_sets, "tokens", extract_token_keys, num_tokens or 0
    )
    counts = counts.selectExpr("holder AS node", "shared")
    larger_only_group = F.when(
        ~has_min_overlap(2 * ratio / (1 + ratio)), F.xxhash64(F.lit("only larger"))
    )
    candidates = skew_join(members, counts, "node").filter(has_min_overlap(ratio))
    return candidates.withColumn(
        "parties", F.array_compact(F.array("label", larger_only_group))
    )


def _build_cell_tiles(members: DataFrame, block_tokens: int) -> DataFrame:
    """Build tiles covering all pairs in a cell, except pairs within its largest ``party`` group.

    That group's blocks are numbered from 0 upwards, and all other blocks from -1 downwards.
    """
    weight = _capped_set_size(block_tokens)
    memberships = members.select("*", F.posexplode("parties").alias("place", "party"))
    group_weights = memberships.groupBy("cell", "party").agg(
        F.sum(weight).alias("weight"),
        F.sum(F.when(F.col("place") == 0, weight)).alias("once"),
    )
    cells = group_weights.groupBy("cell").agg(
        F.max_by("party", F.struct("weight", "party")).alias("largest"),
        F.ceil(F.max("weight") / block_tokens).alias("inside"),
        F.ceil((F.sum("once") - F.max("weight")) / block_tokens).alias("outside"),
    )
    members = skew_join(members, cells.filter("outside > 0"), "cell")
    in_largest = F.array_contains("parties", F.col("largest"))
    node_hash = F.xxhash64("node")
    block = F.when(in_largest, F.pmod(node_hash, "inside")).otherwise(
        -1 - F.pmod(node_hash, "outside")
    )
    partner_blocks = F.sequence(
        -F.col("outside"), F.when(in_largest, -1).otherwise(F.col("inside") - 1)
    )
    return replicate_to_tiles(members, F.col("cell"), block, partner_blocks).select(
        "node", "tile", "side"
    )


def _links(tiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components within each tile."""

    def build_edges(
        tile_join: TileJoin, ids: np.ndarray, _: np.ndarray
    ) -> pa.RecordBatch:
        roots = ids[tile_join.roots()]
        return pa.record_batch({"a": ids, "b": roots}).filter(pa.array(ids != roots))

    return _join_tiles(tiles, ratio, build_edges, "a long, b long")


def _find_similar_pairs(tiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return all similar id pairs (``a``, ``b``) within each tile, with their ``similarity``."""

    def build_pairs(
        tile_join: TileJoin, ids: np.ndarray, sizes: np.ndarray
    ) -> pa.RecordBatch:
        left, right, intersection = tile_join.pairs()
        a, b = np.sort([ids[left], ids[right]], axis=0)
        union = sizes[left] + sizes[right] - intersection
        return pa.record_batch({"a": a, "b": b, "similarity": intersection / union})

    return _join_tiles(tiles, ratio, build_pairs, "a long, b long, similarity double")


def _join_tiles(
    tiles: DataFrame,
    ratio: Fraction,
    report: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``report`` on each batch of tiles with its ``TileJoin``, document ids and set sizes."""

    def join_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, sizes = flatten_list_array(batch["tokens"])
        tile, side, label, ids = (column.to_numpy() for column in batch.columns[:4])
        return report(
            TileJoin(tokens.view(np.uint64), sizes, tile, side, label, ratio),
            ids,
            sizes,
        )

    members = tiles.select("tile", "side", "label", "doc_id", "tokens")
    return map_tiles(members, "tokens", join_batch, schema)


def _count_links(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count ``links`` per ``original``: its exact duplicates, plus its matches and their duplicates."""
    copy_counts = members.filter("size > 0").groupBy(F.col("original").alias("partner"))
    copy_counts = copy_counts.agg(F.count_distinct("doc_id").alias("links"))
    symmetric_pairs = pairs.selectExpr("stack(2, a, b, b, a) AS (original, partner)")
    duplicate_counts = copy_counts.selectExpr(
        "partner AS original", "links - 1 AS links"
    )
    link_counts = union_by_name(
        duplicate_counts, skew_join(symmetric_pairs, copy_counts, "partner")
    )
    return link_counts.groupBy("original").agg(F.sum("links").alias("links"))
