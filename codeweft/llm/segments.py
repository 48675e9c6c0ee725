"""Task-local Jaccard set similarity join using a partition-based (pigeonhole) filter.

Tokens are hash-partitioned into segments. Suppose two sets differ in at most H tokens, and one
allocates a budget of H + 1 units across its segments, at most two per segment. Then in some
segment the sets differ by fewer tokens than that segment's allocation. One unit therefore probes
for an identical subset, and two units also probe for subsets one deletion away. Units are
allocated to the segments with the shortest posting lists (Deng et al., "An Efficient Partition
Based Method for Exact Set Similarity Joins", 2015).

Sets are grouped into power-of-two size bands, and each pair is compared using the segmentation of
the larger set's band. A set's own band is its home band; a set that is nearly large enough for
the next band is also indexed there.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from codeweft.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from codeweft.llm.tiles import BOTH_SIDES
from codeweft.llm.words import splitmix64, split_words

# Use more segments than strictly required so the allocation can skip empty and frequent ones.
SEGMENTS_PER_UNIT, EXTRA_SEGMENTS = 1.4, 8


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes and the size of each set.

    A text with fewer than ``shingle_size`` words yields one shingle; one with no words yields none.
    """
    words = split_words(texts)
    padded_lengths = np.where(
        words.lengths > 0, np.maximum(words.lengths, shingle_size), 0
    )
    offsets = lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.lengths)] = words.hashes()
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(shingle_size)) | np.uint64(1)
    ):
        window_hashes += (
            padded_hashes[position : position + len(window_hashes)] * multiplier
        )
    shingle_counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    tokens = splitmix64(window_hashes[concat_ranges(offsets[:-1], shingle_counts)])
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        tokens[start:end].sort()
    text_ids = lengths_to_parent_indices(shingle_counts)
    distinct_idx = find_run_starts(text_ids, tokens)
    return tokens[distinct_idx], np.bincount(
        text_ids[distinct_idx], minlength=len(texts)
    )


class Segments:
    """Token sets partitioned into segments. A *view* is one non-empty set in one size band.

    Per-view arrays: ``owner`` (set index), ``band``, ``home`` (whether this is the set's home
    band), ``units`` (budget needed to find all matches in the band) and ``units_downward`` (budget
    needed to find matches of equal or smaller size). Per-segment arrays: ``view`` (view index),
    ``signature`` (hash of the segment's tokens) and ``filled`` (whether it is non-empty).
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        numerator = threshold.numerator
        denominator = threshold.denominator

        def required_units(total_size: np.ndarray) -> np.ndarray:
            return (
                total_size * (denominator - numerator) // (denominator + numerator) + 1
            )

        home_band = np.frexp(sizes)[1].astype(np.int64)
        max_match_size = sizes * denominator // numerator
        band_counts = np.where(
            sizes > 0, np.frexp(max_match_size)[1] - home_band + 1, 0
        )
        self.owner = lengths_to_parent_indices(band_counts)
        self.band = concat_ranges(home_band, band_counts)
        self.home = self.band == home_band[self.owner]
        view_sizes = sizes[self.owner]
        max_band_size = (1 << self.band) - 1
        self.units = required_units(
            view_sizes + np.minimum(max_match_size[self.owner], max_band_size)
        )
        self.units_downward = required_units(2 * view_sizes)

        segment_counts = (required_units(2 * max_band_size) * SEGMENTS_PER_UNIT).astype(
            np.int64
        ) + EXTRA_SEGMENTS
        self.offsets = lengths_to_offsets(segment_counts)
        self.view = lengths_to_parent_indices(segment_counts)
        self._tokens = tokens[
            concat_ranges(lengths_to_offsets(sizes)[self.owner], view_sizes)
        ]
        high_bits = (self._tokens >> np.uint64(32)).view(np.int64)
        self._segment = np.repeat(self.offsets[:-1], view_sizes) + (
            high_bits * np.repeat(segment_counts, view_sizes) >> 32
        )
        self.signature = splitmix64(concat_ranges(self.band << 40, segment_counts))
        np.add.at(self.signature, self._segment, self._tokens)
        self.filled = np.bincount(self._segment, minlength=len(self.view)) > 0

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """For each token of each view, return its segment and the signature without that token."""
        return self._segment, self.signature[self._segment] - self._tokens


class SegmentIndex:
    """Inverted index over segment signatures and their one-deletion neighbourhoods.

    Sets with different ``group_ids`` never share a posting list.
    """

    def __init__(self, segments: Segments, group_ids: np.ndarray):
        deletion_segments, deletion_signatures = segments.deletions()
        num_segments = len(segments.signature)
        set_ids = segments.owner[
            np.concatenate([segments.view, segments.view[deletion_segments]])
        ]
        keys = (
            np.concatenate([segments.signature, deletion_signatures])
            + splitmix64(group_ids)[set_ids]
        )
        encoded = pa.array(keys).dictionary_encode()
        codes = encoded.indices.to_numpy()
        num_keys = len(encoded.dictionary)
        # Posting list c holds the sets with subset c; list c + num_keys, those with one extra token.
        exact_codes = codes[:num_segments]
        deletion_codes = codes[num_segments:]
        list_ids = np.concatenate([exact_codes, deletion_codes + num_keys])
        self._lengths = np.bincount(list_ids, minlength=2 * num_keys)
        self._starts = lengths_to_offsets(self._lengths)
        self._holders = set_ids[np.argsort(list_ids)]

        first_cost = self._lengths[exact_codes] - 1
        second_cost = self._lengths[exact_codes + num_keys]
        np.add.at(second_cost, deletion_segments, self._lengths[deletion_codes])
        has_first, has_second = _allocate_units(segments, first_cost, second_cost)
        has_first &= first_cost > 0
        probe_lists = np.concatenate(
            [exact_codes, exact_codes + num_keys, deletion_codes]
        )
        selected = np.concatenate(
            [has_first, has_second, has_second[deletion_segments]]
        ) & (self._lengths[probe_lists] > 0)
        probe_ids = np.concatenate([set_ids[:num_segments], set_ids])[selected]
        self._wanted = probe_lists[selected][np.argsort(probe_ids)]
        self._probe_offsets = lengths_to_offsets(
            np.bincount(probe_ids, minlength=len(group_ids))
        )

    def probes(self) -> np.ndarray:
        """Return the indices of the sets that have candidates."""
        return np.flatnonzero(np.diff(self._probe_offsets))

    def candidates(self, probe: int) -> np.ndarray:
        """Return a superset of the similar sets no larger than ``probe``, possibly with duplicates."""
        list_ids = self._wanted[
            self._probe_offsets[probe] : self._probe_offsets[probe + 1]
        ]
        return self._holders[
            concat_ranges(self._starts[list_ids], self._lengths[list_ids])
        ]


def _allocate_units(
    segments: Segments, first_cost: np.ndarray, second_cost: np.ndarray
) -> np.ndarray:
    """Return masks of the segments allocated a first and a second unit, cheapest first per home view."""
    # A segment's second unit requires its first, so it must sort after it.
    costs = np.stack([2 * first_cost, 2 * np.maximum(first_cost, second_cost) + 1])
    cost_order = np.argsort((segments.view << 32 | costs).ravel())
    budgets = np.where(segments.home, segments.units_downward, 0)
    allocated = np.zeros(costs.size, bool)
    allocated[cost_order[concat_ranges(2 * segments.offsets[:-1], budgets)]] = True
    return allocated.reshape(2, -1)


class TileJoin:
    """Similarity join of sets that are on opposite sides of a tile and have different labels."""

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        tiles: np.ndarray,
        sides: np.ndarray,
        labels: np.ndarray,
        threshold: Fraction,
    ):
        self._index = SegmentIndex(Segments(tokens, sizes, threshold), tiles)
        self._sizes = sizes
        self._sides = sides
        self._labels = labels
        self._top = threshold.numerator
        self._bottom = threshold.denominator
        self._codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
        self._offsets = lengths_to_offsets(sizes)
        self._in_probe = np.zeros(len(tokens), bool)
        self._rank = sizes << 32 | np.arange(len(sizes))

    def pairs(self) -> np.ndarray:
        """Return each similar pair once, as three rows: both set indices and the intersection size."""
        results = [np.zeros((3, 0), np.int64)]
        for probe in self._index.probes():
            matches, overlaps = self._verify(probe, self._candidates(probe))
            results.append([np.full(len(matches), probe), matches, overlaps])
        return np.hstack(results)

    def roots(self) -> np.ndarray:
        """Return the root of each set's connected component in the graph of verified matches.

        Pairs already in the same component are skipped, so each near-duplicate is verified once.
        """
        roots = np.arange(len(self._sizes))
        for probe in self._index.probes():
            candidates = self._candidates(probe)
            matches, _ = self._verify(
                probe, candidates[roots[candidates] != roots[probe]]
            )
            if len(matches):
                roots[np.isin(roots, roots[matches])] = roots[probe]
        return roots

    def _candidates(self, probe: int) -> np.ndarray:
        """Return candidates before ``probe`` in size order that pass the size, label and side filters."""
        candidates = np.flatnonzero(np.bincount(self._index.candidates(probe)))
        side = self._sides[probe]
        return candidates[
            (self._rank[candidates] < self._rank[probe])
            & (self._sizes[candidates] * self._bottom >= self._sizes[probe] * self._top)
            & (self._labels[candidates] != self._labels[probe])
            & ((self._sides[candidates] != side) | (side == BOTH_SIDES))
        ]

    def _verify(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the Jaccard threshold and their overlap with ``probe``."""
        if not len(candidates):
            return candidates, candidates
        sizes = self._sizes[candidates]
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        self._in_probe[probe_codes] = True
        hits = self._in_probe[
            self._codes[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._in_probe[probe_codes] = False
        overlaps = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        is_similar = (
            overlaps * self._bottom >= (len(probe_codes) + sizes - overlaps) * self._top
        )
        return candidates[is_similar], overlaps[is_similar]
