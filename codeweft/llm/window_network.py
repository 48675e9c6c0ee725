"""A small neural language model that predicts a word from its left and right context.

The embeddings of the context words, excluding the centre word, feed one hidden layer and a softmax
over word classes. The most frequent words each have their own class, and the rest are grouped into
frequency bands. A word's probability within its class is proportional to its corpus count, so
every word has a probability and the probabilities sum to 1.

A two-level hierarchical softmax predicts a group of classes and then a class within it (Goodman,
"Classes for Fast Maximum Entropy Training", 2001), which needs a fifth as many exponentials.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from codeweft.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from codeweft.llm.learning import softmax
from codeweft.llm.words import split_words

# Hashing words into this many slots bounds the vocabulary size and avoids out-of-vocabulary words.
NUM_SLOTS = 1 << 22
REACH, DIMENSIONS, HIDDEN = 2, 12, 32
OWN_EMBEDDINGS, OWN_CLASSES, BANDS = 4096, 96, 32
# Additive smoothing for every slot's count, which reserves probability mass for unseen words.
SMOOTHING = 0.001
WINDOWS_PER_STEP = 2048

_NUM_CLASSES = OWN_CLASSES + BANDS
_GROUP_SIZE = 8
_NUM_GROUPS = _NUM_CLASSES // _GROUP_SIZE
# Rare words share their frequency band's embedding; one extra embedding pads text boundaries.
_PADDING_INDEX = OWN_EMBEDDINGS + BANDS
_CONTEXT_OFFSETS = np.array([offset for offset in range(-REACH, REACH + 1) if offset])
_PARAM_SHAPES = [
    (_PADDING_INDEX + 1, DIMENSIONS),
    (2 * REACH * DIMENSIONS, HIDDEN),
    (HIDDEN,),
    (HIDDEN, _NUM_GROUPS),
    (_NUM_GROUPS,),
    (_NUM_GROUPS, HIDDEN, _GROUP_SIZE),
    (_NUM_GROUPS, _GROUP_SIZE),
]
_PARAM_OFFSETS = lengths_to_offsets(
    np.array([np.prod(shape) for shape in _PARAM_SHAPES])
)


def hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of every word in order, and the word count of each text."""
    words = split_words(texts)
    return (words.hashes() & np.uint64(NUM_SLOTS - 1)).view(np.int64), words.lengths


@dataclass(frozen=True)
class Windows:
    """Per-word text index, context embedding indices, target class and within-class log-probability."""

    text: np.ndarray
    context: np.ndarray
    target: np.ndarray
    log_share: np.ndarray

    def steps(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``indices`` in mini-batches, each sorted by target class."""
        for start in range(0, len(indices), WINDOWS_PER_STEP):
            batch_idx = indices[start : start + WINDOWS_PER_STEP]
            yield batch_idx[np.argsort(self.target[batch_idx], kind="stable")]


class Vocabulary:
    """Per-slot lookup tables (class, embedding index, log-probability) built from corpus counts."""

    def __init__(self, counts: np.ndarray):
        seen = np.flatnonzero(counts)
        ranked = seen[np.argsort(-counts[seen], kind="stable")]
        frequent = ranked[:OWN_CLASSES]
        rare = ranked[OWN_CLASSES:]
        cumulative_counts = lengths_to_offsets(counts[rare])
        self.classes = np.full(NUM_SLOTS, _NUM_CLASSES - 1, np.uint8)
        self.classes[rare] = OWN_CLASSES + cumulative_counts[:-1] * BANDS // max(
            cumulative_counts[-1], 1
        )
        self.classes[frequent] = np.arange(len(frequent))
        self.inputs = self.classes.astype(np.int16) + (OWN_EMBEDDINGS - OWN_CLASSES)
        self.inputs[ranked[:OWN_EMBEDDINGS]] = np.arange(
            min(len(ranked), OWN_EMBEDDINGS)
        )
        smoothed = counts.astype(np.float32) + SMOOTHING
        self.class_counts = np.bincount(self.classes, smoothed, _NUM_CLASSES).astype(
            np.float32
        )
        self.log_shares = np.log(smoothed / self.class_counts[self.classes])

    def __getstate__(self) -> tuple[bytes, int]:
        """Compress the tables, which are sent to every executor each round and compress very well."""
        serialized = pickle.dumps(vars(self))
        return pa.compress(serialized, "zstd", asbytes=True), len(serialized)

    def __setstate__(self, state: tuple[bytes, int]) -> None:
        vars(self).update(pickle.loads(pa.decompress(*state, "zstd")))

    def windows(self, texts: pa.Array) -> Windows:
        slots, lengths = hash_words_to_slots(texts)
        starts = lengths_to_offsets(lengths + REACH) + REACH
        positions = concat_ranges(starts[:-1], lengths)
        padded = np.full(starts[-1], _PADDING_INDEX, np.int16)
        padded[positions] = self.inputs[slots]
        context = np.column_stack(
            [padded[positions + offset] for offset in _CONTEXT_OFFSETS]
        )
        return Windows(
            lengths_to_parent_indices(lengths),
            context,
            self.classes[slots],
            self.log_shares[slots],
        )


class WindowNetwork:
    """Context-window model with ``parameters`` in one flat vector, easy to serialize and average."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters.astype(np.float32)

    @classmethod
    def untrained(cls, vocabulary: Vocabulary, seed: int) -> "WindowNetwork":
        """Initialize a network that ignores the context and predicts unigram frequencies."""
        network = cls(np.random.default_rng(seed).normal(0, 0.1, _PARAM_OFFSETS[-1]))
        *_, group_weights, group_bias, class_weights, class_bias = _split_parameters(
            network.parameters
        )
        counts = vocabulary.class_counts.reshape(class_bias.shape) + 1e-9
        group_weights[:], group_bias[:] = 0, np.log(counts.sum(axis=1))
        class_weights[:], class_bias[:] = 0, np.log(counts)
        return network

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return each word's natural log-probability given its left and right context."""
        target_probs = np.empty(len(windows.target))
        for batch_idx in windows.steps(np.arange(len(target_probs))):
            rows, (group_ids, class_idx) = np.arange(len(batch_idx)), divmod(
                windows.target[batch_idx], _GROUP_SIZE
            )
            *_, group_probs, class_probs = self._forward(
                windows.context.take(batch_idx, axis=0), group_ids
            )
            target_probs[batch_idx] = (
                group_probs[rows, group_ids] * class_probs[rows, class_idx]
            )
        return np.log(target_probs + 1e-30) + windows.log_share

    def gradient(self, windows: Windows, batch_idx: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy over one mini-batch from ``Windows.steps``."""
        _, weights, _, group_weights, _, class_weights, _ = _split_parameters(
            self.parameters
        )
        rows, (group_ids, class_idx) = np.arange(len(batch_idx)), divmod(
            windows.target[batch_idx], _GROUP_SIZE
        )
        context = windows.context.take(batch_idx, axis=0)
        inputs, hidden, group_errors, class_errors = self._forward(context, group_ids)
        group_errors[rows, group_ids] -= 1
        class_errors[rows, class_idx] -= 1

        gradient = np.zeros_like(self.parameters)
        (
            _,
            d_weights,
            d_bias,
            d_group_weights,
            d_group_bias,
            d_class_weights,
            d_class_bias,
        ) = _split_parameters(gradient)
        d_group_weights[:], d_group_bias[:] = hidden.T @ group_errors, group_errors.sum(
            axis=0
        )
        d_hidden = group_errors @ group_weights.T
        for i, group_slice in enumerate(_get_group_slices(group_ids)):
            errors = class_errors[group_slice]
            d_class_weights[i], d_class_bias[i] = hidden[
                group_slice
            ].T @ errors, errors.sum(axis=0)
            d_hidden[group_slice] += errors @ class_weights[i].T
        d_hidden *= 1 - hidden * hidden
        d_weights[:], d_bias[:] = inputs.T @ d_hidden, d_hidden.sum(axis=0)
        # The embeddings come first in the parameter vector, so their indices need no offset.
        flat_idx = context.reshape(-1, 1).astype(np.intp) * DIMENSIONS + np.arange(
            DIMENSIONS
        )
        np.add.at(gradient, flat_idx.ravel(), (d_hidden @ weights.T).ravel())
        return gradient / len(batch_idx)

    def _forward(
        self, context: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations, group probabilities and within-group probabilities."""
        embeddings, weights, bias, *output_params = _split_parameters(self.parameters)
        group_weights, group_bias, class_weights, class_bias = output_params
        inputs = embeddings.take(context, axis=0).reshape(len(context), -1)
        hidden = np.tanh(inputs @ weights + bias)
        class_logits = [
            hidden[group_slice] @ class_weights[i] + class_bias[i]
            for i, group_slice in enumerate(_get_group_slices(group_ids))
        ]
        return (
            inputs,
            hidden,
            softmax(hidden @ group_weights + group_bias),
            softmax(np.vstack(class_logits)),
        )


def _split_parameters(vector: np.ndarray) -> list[np.ndarray]:
    """Split a flat parameter or gradient vector into one reshaped view per parameter."""
    return [
        vector[start:end].reshape(shape)
        for (start, end), shape in zip(pairwise(_PARAM_OFFSETS), _PARAM_SHAPES)
    ]


def _get_group_slices(sorted_groups: np.ndarray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(sorted_groups.searchsorted(range(_NUM_GROUPS + 1)))
    ]
