"""Shared sampling and optimization utilities for model training."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame


def hash_sample(
    df: DataFrame, hash_col: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest 64-bit hashes out of ``total_rows``.

    Rows far above the expected cutoff are filtered out first to keep the final task's input small.
    """
    fraction = (2 * sample_size + 100) / max(total_rows, 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(sample_size)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    # Rows are short, so NumPy reduces them much faster in column-major order.
    logits = np.asfortranarray(logits)
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    weights /= weights.sum(axis=1, keepdims=True)
    return weights


class Adam:
    """Adam optimizer that updates ``parameters`` in place (Kingma and Ba, "Adam", 2015)."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        self._steps += 1
        lr *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        for (param, exp_avg, exp_avg_sq), gradient in zip(self._state, gradients):
            exp_avg += (1 - self.MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - self.SQUARE_DECAY) * (gradient * gradient - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-9)
