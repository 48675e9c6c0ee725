"""Count how many hashed keys each holder (the record containing a key) shares with other holders.

There are about as many keys as words in the corpus, so they are not shuffled as individual rows.
Each batch hash-partitions its keys into buckets of packed arrays, and each bucket emits its partial
counts in the same format. Counts may be overestimated, for example when truncated keys collide,
but are never underestimated.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from codeweft.llm.batches import (
    Batches,
    flatten_list_array,
    map_slices,
    find_run_starts,
    to_list_array,
)
from codeweft.llm.words import splitmix64

KEYS_PER_BUCKET = 1 << 20
# A key with at least this many holders counts as shared, regardless of their labels.
HOT_KEY_THRESHOLD = 8

_POSTINGS_SCHEMA = (
    "bucket int, key array<int>, holder array<long>, label array<long>, lead array<long>, "
    "marked array<boolean>"
)
_PARTIAL_COUNTS_SCHEMA = "bucket int, holder array<long>, anchor array<long>, marked array<long>, all array<long>"


class KeyOccurrences(NamedTuple):
    """One entry per (key, holder) pair. Keys that occur under only one label are not shared."""

    keys: np.ndarray
    holders: np.ndarray
    labels: np.ndarray
    marked: np.ndarray


def count_shared_keys(
    df: DataFrame,
    size_col: str,
    extract_keys: Callable[[pa.RecordBatch], KeyOccurrences],
    keys: int,
) -> DataFrame:
    """Count the ``shared`` keys of each ``holder``, and how many of those are ``marked``.

    Holders with no shared keys are omitted. A key's anchor is its smallest holder, globally or
    within one batch, and ``anchor`` is the most frequent one among the holder's shared keys.
    Batches are sized by ``size_col``, and ``keys`` is an upper bound on the total number of keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (keys // (num_partitions * KEYS_PER_BUCKET) + 1)

    def emit_postings(batches: Batches) -> Batches:
        for batch in batches:
            yield from _partition_postings(
                extract_keys(batch), num_buckets
            ).to_batches()

    def count_postings(postings: pa.Table) -> pa.Table:
        return _count_bucket(postings, num_buckets)

    def group_by_bucket(packed_df: DataFrame) -> GroupedData:
        return packed_df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    partial_counts = group_by_bucket(
        map_slices(df, size_col, emit_postings, _POSTINGS_SCHEMA)
    ).applyInArrow(count_postings, _PARTIAL_COUNTS_SCHEMA)
    schema = "holder long, shared long, marked long, anchor long"
    return group_by_bucket(partial_counts).applyInArrow(_merge_partial_counts, schema)


def _partition_postings(occurrences: KeyOccurrences, num_buckets: int) -> pa.Table:
    """Hash-partition key occurrences into buckets by key.

    ``HOT_KEY_THRESHOLD`` holders are enough to establish that a key is shared. Its remaining
    holders in the batch are partitioned by holder instead, so hot keys cannot skew a bucket. For
    those entries ``lead`` is ``holder - anchor + 1``; for all others it is 0.
    """
    hashes = splitmix64(occurrences.keys)
    holders = occurrences.holders
    groups = _KeyGroups(hashes)
    anchors = groups.reduce(np.minimum, holders)
    anchor_positions = groups.reduce(
        np.minimum, np.where(holders == anchors, groups.places, len(holders))
    )
    anchor_deltas = (holders - anchors + 1) * (
        (groups.places >= HOT_KEY_THRESHOLD) & (groups.places != anchor_positions)
    )
    hashes[anchor_deltas != 0] = splitmix64(holders[anchor_deltas != 0])
    # Labels often equal their holders, so XOR-encoding them yields zeros that compress well.
    columns = [
        hashes.astype(np.int32),
        holders,
        occurrences.labels ^ holders,
        anchor_deltas,
        occurrences.marked,
    ]
    return _pack_buckets(
        hashes,
        num_buckets,
        pa.table(columns, ["key", "holder", "label", "lead", "marked"]),
    )


def _count_bucket(postings: pa.Table, num_buckets: int) -> pa.Table:
    """Count one bucket's shared keys per (holder, anchor) and partition the counts by holder."""
    keys, holders, labels, anchor_deltas, marked = _unpack_buckets(postings)
    anchors = holders - anchor_deltas + 1
    is_shared = anchor_deltas != 0
    unresolved = np.flatnonzero(~is_shared)
    groups = _KeyGroups(keys[unresolved])
    labels = (labels ^ holders)[unresolved]
    anchors[unresolved] = groups.reduce(np.minimum, holders[unresolved])
    label_differs = labels != groups.reduce(np.minimum, labels)
    is_shared[unresolved] = groups.reduce(
        np.logical_or, label_differs | (groups.places + 1 >= HOT_KEY_THRESHOLD)
    )
    partial_counts = _sum_by_anchor(
        *[column[is_shared] for column in (holders, anchors, marked, is_shared)]
    )
    entries = pa.table(partial_counts, ["holder", "anchor", "marked", "all"])
    return _pack_buckets(splitmix64(partial_counts[0]), num_buckets, entries)


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    holders, anchors, marked_counts, shared_counts = _sum_by_anchor(
        *_unpack_buckets(tallies)
    )
    starts = find_run_starts(holders)
    return pa.table(
        {
            "holder": holders[starts],
            "shared": np.add.reduceat(shared_counts, starts),
            "marked": np.add.reduceat(marked_counts, starts),
            "anchor": anchors[np.lexsort((-shared_counts, holders))[starts]],
        }
    )


def _sum_by_anchor(
    holders: np.ndarray, anchors: np.ndarray, *counts: np.ndarray
) -> list:
    """Return the distinct (holder, anchor) pairs in ascending order with their summed ``counts``."""
    order = np.lexsort((anchors, holders))
    starts = find_run_starts(holders[order], anchors[order])
    sums = [np.add.reduceat(column[order], starts, dtype=np.int64) for column in counts]
    return [holders[order[starts]], anchors[order[starts]], *sums]


def _pack_buckets(hashes: np.ndarray, num_buckets: int, entries: pa.Table) -> pa.Table:
    bucket_ids = ((hashes >> np.uint64(32)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    nonempty_buckets, lengths = np.unique(bucket_ids, return_counts=True)
    entries = entries.take(np.argsort(bucket_ids, kind="stable"))
    list_columns = [
        to_list_array(column.combine_chunks(), lengths) for column in entries.columns
    ]
    return pa.table(
        [nonempty_buckets.astype(np.int32), *list_columns],
        ["bucket", *entries.column_names],
    )


def _unpack_buckets(packed: pa.Table) -> list[np.ndarray]:
    return [
        flatten_list_array(column)[0]
        for column in packed.drop_columns("bucket").columns
    ]


class _KeyGroups:
    """Group entries by key, keeping input order. ``places`` is each entry's index within its group."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._starts = find_run_starts(keys[self._order])
        self._counts = np.diff(self._starts, append=len(keys))
        self.places = self._unsorted(
            np.arange(len(keys)) - np.repeat(self._starts, self._counts)
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by key with ``ufunc`` and return each entry's group result."""
        per_key = ufunc.reduceat(values[self._order], self._starts)
        return self._unsorted(np.repeat(per_key, self._counts))

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        result = np.empty_like(values)
        result[self._order] = values
        return result
