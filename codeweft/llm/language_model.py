"""Document scoring by masked pseudo-likelihood.

Each word is masked in turn and predicted from its left and right context; a document's score is the
sum of those log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020). The model in
:mod:`codeweft.llm.window_network` takes its word counts and training data from the full corpus. In
each round, every task trains on its partition from the same parameters, and the results are averaged.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.llm.batches import (
    Batches,
    add_columns,
    map_slices,
    find_run_starts,
    to_list_array,
)
from codeweft.llm.learning import Adam
from codeweft.llm.window_network import (
    NUM_SLOTS,
    Vocabulary,
    WindowNetwork,
    hash_words_to_slots,
)

LEARNING_RATE = 0.02

# Vectors are summed in chunks of this length.
_CHUNK_SIZE = 1 << 14
# Parameters are summed in fixed point at this resolution, so the result is order-independent.
_FIXED_POINT_UNIT = 2.0**-12


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: WindowNetwork


def train_language_model(
    docs: DataFrame, rounds: int = 3, epochs: int = 1, seed: int = 0
) -> LanguageModel:
    """Build a vocabulary from all words in ``text``, then train on all of them for ``epochs`` epochs.

    Each epoch hash-partitions the texts into ``rounds`` rounds. Null texts are treated as empty.
    If the corpus has no words, the model predicts a uniform distribution.
    """
    texts = docs.select("text")
    vocabulary = Vocabulary(_sum_over_partitions(texts, _count_words, NUM_SLOTS))
    network = WindowNetwork.untrained(vocabulary, seed)
    for round_idx in range(rounds * epochs):
        shard = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx % rounds
        )
        learning_rate = LEARNING_RATE * (1 - round_idx / (rounds * epochs))
        train_fn = partial(
            _train_partition,
            vocabulary,
            network.parameters,
            learning_rate,
            seed + round_idx,
        )
        sums = _sum_over_partitions(shard, train_fn, len(network.parameters) + 1)
        if sums[-1]:
            network = WindowNetwork(sums[:-1] * _FIXED_POINT_UNIT / sums[-1])
    return LanguageModel(vocabulary, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite ``n_words``, ``log_likelihood`` and ``perplexity`` for each full ``text``.

    Perplexity is per word, and lower for more predictable text. A text that is null or has no
    words gets a log-likelihood of 0 and a null perplexity. All rows are preserved.
    """

    def score_batch(texts: pa.Array) -> list:
        windows = model.vocabulary.windows(texts)
        word_counts = np.bincount(windows.text, minlength=len(texts))
        log_likelihood = np.bincount(
            windows.text, model.network.log_probabilities(windows), len(texts)
        )
        perplexity = pa.array(
            np.exp(-log_likelihood / np.maximum(word_counts, 1)), mask=word_counts == 0
        )
        return [word_counts, log_likelihood.astype(np.float64), perplexity]

    added_schema = "n_words long, log_likelihood double, perplexity double"
    return add_columns(docs, [docs["text"]], score_batch, added_schema)


def _count_words(texts: Iterable[pa.Array]) -> np.ndarray:
    counts = np.zeros(NUM_SLOTS, np.int64)
    for batch in texts:
        np.add.at(counts, hash_words_to_slots(batch)[0], 1)
    return counts


def _train_partition(
    vocabulary: Vocabulary,
    start: np.ndarray,
    rate: float,
    seed: int,
    texts: Iterable[pa.Array],
) -> np.ndarray:
    """Return the trained fixed-point parameters weighted by the step count, followed by that count."""
    network = WindowNetwork(start)
    rng = np.random.default_rng(seed)
    num_steps = 0
    optimizer = Adam([network.parameters])
    for windows in map(vocabulary.windows, texts):
        for minibatch in windows.steps(rng.permutation(len(windows.target))):
            optimizer.step([network.gradient(windows, minibatch)], rate)
            num_steps += 1
    return (
        np.append(np.rint(network.parameters / _FIXED_POINT_UNIT).astype(np.int64), 1)
        * num_steps
    )


def _sum_over_partitions(
    texts: DataFrame,
    partition_fn: Callable[[Iterable[pa.Array]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the integer vectors that ``partition_fn`` returns for each partition.

    Vectors are shuffled as sparse chunks and summed incrementally, so neither a task nor the
    driver holds more than one vector, regardless of the number of partitions.
    """
    schema = "chunk long, places array<int>, amounts array<long>"

    def to_sparse_chunks(vector: np.ndarray) -> Batches:
        indices = np.flatnonzero(vector)
        starts = find_run_starts(indices // _CHUNK_SIZE)
        lengths = np.diff(starts, append=len(indices))
        list_arrays = to_list_array(indices.astype(np.int32), lengths), to_list_array(
            vector[indices], lengths
        )
        yield pa.record_batch(
            [indices[starts] // _CHUNK_SIZE, *list_arrays],
            ["chunk", "places", "amounts"],
        )

    def sum_chunks(batches: Batches) -> np.ndarray:
        vector = np.zeros(length, np.int64)
        for batch in batches:
            indices, values = (
                batch[name].flatten().to_numpy() for name in ("places", "amounts")
            )
            np.add.at(vector, indices, values)
        return vector

    def aggregate_partition(batches: Batches) -> Batches:
        return to_sparse_chunks(partition_fn(batch["text"] for batch in batches))

    chunks = map_slices(texts, "text", aggregate_partition, schema).repartition("chunk")
    sums = chunks.mapInArrow(
        lambda batches: to_sparse_chunks(sum_chunks(batches)), schema
    )
    return sum_chunks(sums.toArrow().to_batches())
