"""Near-duplicate clustering of embedding vectors by cosine similarity.

Vectors are deduplicated, then quantised to short binary codes (:mod:`codeweft.llm.quantisation`).
Only the codes are shuffled to the Hamming table buckets. Full vectors are sent only to buckets
where they have a candidate neighbour, and candidates are verified by exact cosine similarity.
Large buckets are split into tiles, which return counts and spanning edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.llm.batches import (
    add_columns,
    flatten_list_array,
    find_run_starts,
    to_list_array,
)
from codeweft.llm.learning import hash_sample
from codeweft.llm.quantisation import HammingTables, Quantiser, fit_index, l2_normalize
from codeweft.llm.tiles import BOTH_SIDES, replicate_to_tiles, map_tiles
from codeweft.operators.graph import connected_components
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.storage.scratch import materialize, materialize_with_metric, release

VECTORS_PER_BLOCK = 512

_VALID_VECTOR_FILTER = """
    vec_id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_size: int = 10_000,
    seed: int = 0,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` per row of ``vectors`` (vec_id, embedding).

    Pairs with a double-precision cosine similarity below ``threshold`` never match. Recall is about
    ``recall`` at the threshold and higher for closer pairs. ``component_id`` is the smallest id in
    the connected component, and that row is kept. The index is fitted on at most ``sample_size``
    distinct vectors, but all vectors are indexed.

    Null vectors, zero vectors and vectors with a null or non-finite element never match, nor do
    vectors of different lengths. A row with a null id has no matches, no component and is kept.
    Duplicate rows match each other, and rows with the same id belong to the same component.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")
    df = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    digest = F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")
    )
    df = df.withColumn("digest", F.when(F.expr(_VALID_VECTOR_FILTER), digest))
    distinct_df = df.filter("digest IS NOT NULL").groupBy("digest")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("original"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_df, (num_distinct, width) = materialize_with_metric(
        distinct_df.withColumn("node", F.monotonically_increasing_id()),
        F.array(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(2))),
    )
    sample = hash_sample(
        distinct_df, F.col("digest.a"), sample_size, num_distinct
    ).select("vector")
    sample = (
        _to_padded_matrix(sample.toArrow()[0], width)[0]
        if num_distinct
        else np.ones((1, width))
    )
    quantiser, tables = fit_index(sample, max(num_distinct, 1), threshold, recall, seed)

    candidates = _find_hamming_candidates(distinct_df, quantiser, tables, block_vectors)
    members = skew_join(candidates, distinct_df.drop("digest"), "node")
    rerank = partial(_rerank, tables, threshold, width)
    schema = "node long, original long, root long, links long"
    matches = materialize(map_tiles(members, "vector", rerank, schema))
    release(candidates)

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = distinct_df.drop("vector").join(link_counts, "node", "left")
    df = materialize(skew_join(df.drop("vector"), node_stats, "digest", "left"))
    edges = union_by_name(
        matches.selectExpr("original AS a", "root AS b"),
        df.selectExpr("vec_id AS a", "original AS b"),
    )
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    return skew_join(df, components, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def _to_padded_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row per vector, and the unpadded lengths."""
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix, lengths


def _codes_to_list_array(codes: np.ndarray) -> pa.ListArray:
    return to_list_array(
        codes.view(np.int64).ravel(), np.full(len(codes), codes.shape[1])
    )


def _find_hamming_candidates(
    distinct_df: DataFrame,
    quantiser: Quantiser,
    tables: HammingTables,
    block_vectors: int,
) -> DataFrame:
    """Return each ``node`` and its ``code``, once per tile in which it has a candidate match."""

    def encode_batch(vectors: pa.Array) -> list:
        codes = quantiser.encode(
            l2_normalize(_to_padded_matrix(vectors, len(quantiser.mean))[0])
        )
        return [
            _codes_to_list_array(codes),
            _codes_to_list_array(tables.buckets(codes)),
        ]

    def filter_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        has_candidate = np.zeros(batch.num_rows, bool)
        for left_rows, right_rows, pairs in _candidates(tables, batch):
            has_candidate[left_rows[pairs[0]]] = has_candidate[right_rows[pairs[1]]] = (
                True
            )
        return batch.filter(pa.array(has_candidate))

    nodes = distinct_df.select("node", "vector")
    added_schema = "code array<long>, buckets array<long>"
    encoded_df = materialize(
        add_columns(
            nodes, [nodes["vector"]], encode_batch, added_schema, drop=["vector"]
        )
    )
    entries = encoded_df.select(
        "node", "code", F.posexplode("buckets").alias("table", "bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_vectors).alias("blocks")
    )
    entries = skew_join(
        entries, materialize(bucket_sizes.filter("blocks > 1")), "bucket", "left"
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("node"), num_blocks)
    partner_blocks = F.sequence(F.lit(0), num_blocks - 1)
    members = replicate_to_tiles(entries, F.col("bucket"), block, partner_blocks)
    members = members.select("tile", "side", "table", "node", "code")
    schema = "tile long, side byte, table int, node long, code array<long>"
    candidates = materialize(map_tiles(members, "code", filter_candidates, schema))
    release(encoded_df)
    return candidates


def _candidates(
    tables: HammingTables, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each tile with candidates, yield its left and right rows and pairs of indices into them."""
    codes = (
        flatten_list_array(batch["code"])[0].view(np.uint64).reshape(batch.num_rows, -1)
    )
    sides = batch["side"].to_numpy()
    table_ids = batch["table"].to_numpy()
    for start, end in pairwise(
        [*find_run_starts(batch["tile"].to_numpy()), batch.num_rows]
    ):
        left_rows = start + np.flatnonzero(sides[start:end] <= BOTH_SIDES)
        right_rows = start + np.flatnonzero(sides[start:end] >= BOTH_SIDES)
        pairs = tables.candidates(table_ids[start], codes[left_rows], codes[right_rows])
        if sides[start] == BOTH_SIDES:
            pairs = pairs[:, pairs[0] < pairs[1]]
        if pairs.size:
            yield left_rows, right_rows, pairs


def _rerank(
    tables: HammingTables, threshold: float, width: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the match count and smallest reachable id for each row with a match in its tile."""
    vectors, lengths = _to_padded_matrix(batch["vector"], width)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    copy_counts = batch["copies"].to_numpy()
    roots = batch["original"].to_numpy().copy()
    link_counts = np.zeros(batch.num_rows, np.int64)
    for left_rows, right_rows, (left_idx, right_idx) in _candidates(tables, batch):
        dot_products = (vectors[left_rows] @ vectors[right_rows].T)[left_idx, right_idx]
        a, b = left_rows[left_idx], right_rows[right_idx]
        is_similar = (
            dot_products / np.sqrt(squared_norms[a] * squared_norms[b]) >= threshold
        )
        edges = np.array([a, b])[:, is_similar & (lengths[a] == lengths[b])]
        src, dst = edges.ravel(), edges[::-1].ravel()
        np.add.at(link_counts, src, copy_counts[dst])
        while np.any(roots[src] != roots[dst]):
            np.minimum.at(roots, src, roots[dst])
    columns = {
        "node": batch["node"],
        "original": batch["original"],
        "root": roots,
        "links": link_counts,
    }
    return pa.record_batch(columns).filter(pa.array(link_counts > 0))
