"""A fastText-style toxicity classifier over bags of subwords.

Each word's character n-grams are hashed to rows of an embedding table. A text is represented by
the mean of its embeddings, which a linear softmax layer maps to a probability (Joulin et al., "Bag
of Tricks for Efficient Text Classification", 2017). An unseen misspelling shares n-grams with the
original word, and therefore part of its score.

Abuse is often just a few words in a long text, so a model with a million trainable embeddings
overfits to the rest of the text. All embeddings therefore start frozen at zero. Each training round
unfreezes those most strongly associated with toxic examples that still score too low (Perkins et
al., "Grafting", 2003).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeweft.llm.batches import (
    add_columns,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slice_batches,
)
from codeweft.llm.learning import Adam, hash_sample, softmax
from codeweft.llm.words import splitmix64, split_words
from codeweft.operators.joins import union_by_name, unique_column_name
from codeweft.storage.scratch import materialize_with_metric

NGRAM_SIZES = range(3, 7)
NUM_BUCKETS = 1 << 21
# Pad every bag with this many zero vectors so a single n-gram cannot dominate a very short text.
PADDING = 200
# Averages are scaled by this factor, which keeps the weights of rare words near 1.
SCALE = 1000

EMBEDDING_DIM = 8
ROUNDS = 8
ROWS_PER_ROUND = 96
STEPS_PER_ROUND = 200
# An embedding is unfrozen only if its gradient is this many standard errors from zero.
MIN_EVIDENCE = 1.5
LEARNING_RATE, PENALTY = 0.05, 0.3

_WORDS_PER_CHUNK = 1 << 14


@dataclass
class ToxicityModel:
    """Model parameters: the ``embeddings`` of the non-zero ``buckets`` and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bags = _NgramBags(texts)
        # Averaging commutes with the linear layer, so per-bucket logits can be averaged directly.
        logits = np.zeros((2, NUM_BUCKETS), np.float32)
        logits[:, self.buckets] = (self.embeddings @ self.weights).T
        return softmax(
            np.column_stack([bags.average(row) for row in logits]) + self.bias
        )[:, 1]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 8_000_000,
) -> ToxicityModel:
    """Train on a sample of ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Sampling is by id hash, with at most ``max_examples`` untruncated texts and ``max_bytes`` of
    text per class. Null text is treated as empty. Null ids and other label values are ignored, an
    id with both labels is treated as toxic, and duplicate ids count once. If either class has no
    examples, every text gets the same score, which is above 0.5 only if all examples are toxic.
    """
    sample = _sample_examples(docs, labels, max_examples, max_bytes)
    targets = sample["toxic"].to_numpy()
    class_counts = np.bincount(targets, minlength=2)
    # Partially upweight the minority class to trade off false negatives against false positives.
    sample_weights = (class_counts[targets] / max(len(targets) / 2, 1)).astype(
        np.float32
    ) ** -0.5
    model = ToxicityModel(
        buckets=np.zeros(0, np.int64),
        embeddings=np.zeros((0, EMBEDDING_DIM), np.float32),
        weights=np.random.default_rng(0)
        .normal(0, 0.25, (EMBEDDING_DIM, 2))
        .astype(np.float32),
        bias=np.log(np.sqrt(class_counts) + (0.1, 0.01)).astype(np.float32),
    )
    if not class_counts.all():
        return model
    bags = _NgramBags(
        *[batch["text"] for batch in slice_batches(sample.to_batches(), "text")]
    )
    features = np.zeros((len(targets), 0), np.float32)
    for _ in range(ROUNDS):
        logit_grads = _compute_logit_gradients(
            model, features @ model.embeddings, targets, sample_weights
        )[:, 1]
        new_buckets = _select_buckets_to_unfreeze(bags, logit_grads, model.buckets)
        if not len(new_buckets):
            break
        features = np.hstack([features, bags.shares_of(new_buckets)])
        model.buckets = np.concatenate([model.buckets, new_buckets])
        model.embeddings = np.pad(model.embeddings, ((0, len(new_buckets)), (0, 0)))
        _run_gradient_descent(model, features, targets, sample_weights)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the full ``text`` is toxic.

    Every row is scored on its text alone. Null and empty texts get the model's base rate.
    """
    return add_columns(
        docs,
        [docs["text"]],
        lambda texts: [model.probabilities(texts)],
        f"`{output_col}` double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name("toxicity", docs)
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    valid_labels, class_counts = materialize_with_metric(
        valid_labels.selectExpr("doc_id", "int(toxic) AS toxic"),
        F.array(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)),
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels = union_by_name(
        *[
            hash_sample(
                valid_labels.filter(F.col("toxic") == label),
                id_hash,
                max_examples,
                count,
            )
            for label, count in enumerate(class_counts)
        ]
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        F.octet_length("text") <= max_bytes
    )
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(id_hash)
    )
    examples = examples.withColumn("bytes", cumulative_bytes).filter(
        F.col("bytes") <= max_bytes
    )
    return examples.toArrow().sort_by("doc_id")


class _NgramBags:
    """Sparse text-by-bucket frequency matrix, factored into text-by-word and word-by-bucket."""

    def __init__(self, *parts: pa.Array):
        """Build the matrix from one or more text arrays (``parts``), tokenized one at a time."""
        words, text_ids, counts = zip(*map(_count_words, parts))
        part_offsets = lengths_to_offsets(np.array([len(part) for part in parts]))
        self.text = np.concatenate(
            [
                local_ids + offset
                for local_ids, offset in zip(text_ids, part_offsets.tolist())
            ]
        )
        words = pa.chunked_array(words).unify_dictionaries().combine_chunks()
        self.texts = part_offsets[-1]
        self.words = len(words.dictionary)
        self.word = words.indices.to_numpy()
        counts = np.concatenate(counts)
        self._ngrams = list(_ngrams(words.dictionary))
        ngram_counts = (
            counts * self._per_word(np.ones(NUM_BUCKETS, np.float32))[self.word]
        )
        bag_sizes = _scatter_add(self.text, ngram_counts, self.texts) + PADDING
        self.share = SCALE * counts / bag_sizes[self.text]

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the scaled mean of ``bucket_values`` over each text's n-grams."""
        weighted_values = self._per_word(bucket_values)[self.word] * self.share
        return np.bincount(self.text, weighted_values, self.texts)

    def spread(self, text_values: np.ndarray, power: int = 1) -> np.ndarray:
        """Sum ``text_values`` per bucket, weighted by scaled word frequency raised to ``power``."""
        word_values = _scatter_add(
            self.word, text_values[self.text] * self.share**power, self.words
        )
        sums = np.zeros(NUM_BUCKETS, np.float32)
        for word_ids, buckets in self._ngrams:
            np.add.at(sums, buckets, word_values[word_ids])
        return sums

    def shares_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the dense text-by-bucket feature matrix for a small set of ``buckets``."""
        bucket_to_column = np.full(NUM_BUCKETS, -1, np.int32)
        bucket_to_column[buckets] = np.arange(len(buckets))
        word_ids, matched_buckets = np.hstack(
            [ngrams[:, bucket_to_column[ngrams[1]] >= 0] for ngrams in self._ngrams]
        )
        entry_idx = np.flatnonzero(np.isin(self.word, word_ids))
        entry_idx = entry_idx[np.argsort(self.word[entry_idx], kind="stable")]
        entry_counts = np.bincount(self.word[entry_idx], minlength=self.words)
        entry_idx = entry_idx[
            concat_ranges(
                lengths_to_offsets(entry_counts)[word_ids], entry_counts[word_ids]
            )
        ]
        flat_idx = self.text[entry_idx] * len(buckets) + np.repeat(
            bucket_to_column[matched_buckets], entry_counts[word_ids]
        )
        return _scatter_add(
            flat_idx, self.share[entry_idx], self.texts * len(buckets)
        ).reshape(self.texts, -1)

    def _per_word(self, bucket_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.words, np.float32)
        for word_ids, buckets in self._ngrams:
            np.add.at(sums, word_ids, bucket_values[buckets])
        return sums


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.float32)
    np.add.at(sums, indices, values.astype(np.float32, copy=False))
    return sums


def _count_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return (word, text index, count) arrays, with words lowercased and trimmed of punctuation."""
    words = split_words(pc.utf8_lower(texts))
    trimmed = pc.ascii_trim(words.vocabulary, string.punctuation).dictionary_encode()
    codes = trimmed.indices.to_numpy().astype(np.int64)[words.codes]
    pair_keys, counts = np.unique(
        codes << 32 | lengths_to_parent_indices(words.lengths), return_counts=True
    )
    encoded_words = pa.DictionaryArray.from_arrays(
        (pair_keys >> 32).astype(np.int32), trimmed.dictionary
    )
    return encoded_words, pair_keys.astype(np.int32), counts.astype(np.float32)


def _ngrams(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield two-row chunks holding the word index and bucket of each character n-gram of ``<word>``."""
    for start in range(0, len(words), _WORDS_PER_CHUNK):
        chunk = words.slice(start, _WORDS_PER_CHUNK)
        delimited = "".join(
            f"<{word}>" for word in chunk.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
        word_ids = start + lengths_to_parent_indices(
            pc.utf8_length(chunk).to_numpy() + 2
        )
        hashes = splitmix64(code_points)
        for size in range(2, NGRAM_SIZES.stop):
            hashes = splitmix64(hashes[:-1] + code_points[size - 1 :])
            if size in NGRAM_SIZES:
                within_word = np.flatnonzero(
                    word_ids[: len(hashes)] == word_ids[size - 1 :]
                )
                yield np.array(
                    [
                        word_ids[within_word],
                        hashes[within_word] & np.uint64(NUM_BUCKETS - 1),
                    ],
                    np.int32,
                )


def _compute_logit_gradients(
    model: ToxicityModel,
    text_embeddings: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the weighted cross-entropy with respect to each example's logits."""
    logit_grads = softmax(text_embeddings @ model.weights + model.bias)
    logit_grads[np.arange(len(targets)), targets] -= 1
    return logit_grads * sample_weights[:, None]


def _select_buckets_to_unfreeze(
    bags: _NgramBags, logit_grads: np.ndarray, active_buckets: np.ndarray
) -> np.ndarray:
    """Return the frozen buckets that would do most to raise under-predicted toxicity scores."""
    variance = bags.spread(logit_grads**2 + np.mean(logit_grads**2), power=2)
    z_scores = -bags.spread(logit_grads) / np.sqrt(variance + 1e-30)
    z_scores[active_buckets] = 0
    eligible = np.flatnonzero(z_scores > MIN_EVIDENCE)
    return eligible[np.argsort(-z_scores[eligible], kind="stable")[:ROWS_PER_ROUND]]


def _run_gradient_descent(
    model: ToxicityModel,
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> None:
    """Jointly train the unfrozen embeddings and softmax layer, shrinking unneeded rows toward zero."""
    embeddings = model.embeddings
    weights = model.weights
    optimizer = Adam([embeddings, weights, model.bias])
    for step in range(STEPS_PER_ROUND):
        text_embeddings = features @ embeddings
        logit_grads = _compute_logit_gradients(
            model, text_embeddings, targets, sample_weights
        )
        norms = np.sqrt(np.sum(embeddings**2, axis=1, keepdims=True) + 0.01)
        gradients = [
            features.T @ logit_grads @ weights.T + PENALTY * embeddings / norms,
            text_embeddings.T @ logit_grads + PENALTY * weights,
            logit_grads.sum(axis=0),
        ]
        optimizer.step(gradients, LEARNING_RATE * (1 - step / STEPS_PER_ROUND))
