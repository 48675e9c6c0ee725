"""Binary codes from iterative quantisation (ITQ), with multi-index hashing for Hamming search.

Vectors are centred, projected onto their principal components and rotated to lie close to the
vertices of a hypercube, which balances the variance across bits (Gong and Lazebnik, "Iterative
Quantization", 2011). A code concatenates the sign bits from several such rotations. Each hash
table is keyed by one substring of the code, so similar codes are likely to collide in at least
one table (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from dataclasses import dataclass

import numpy as np

from codeweft.llm.words import splitmix64

CODE_BITS, ITERATIONS = 256, 20
# Target average bucket size, which determines the substring length.
VECTORS_PER_BUCKET = 128
MIN_KEY_BITS = 4
CALIBRATION_PAIRS = 4000


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each non-zero row to unit length, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pairwise_hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from every code in ``left`` to every code in ``right``."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.T, right.T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


@dataclass(frozen=True)
class Quantiser:
    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Quantiser":
        """Fit the quantiser on a sample of unit vectors."""
        # Count an extra zero vector in the mean so identical vectors are not centred to zero.
        mean = sample.sum(axis=0) / (len(sample) + 1)
        centred = sample - mean
        components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
        projected = centred @ components
        num_rotations = -(-CODE_BITS // components.shape[1])
        rotations = np.hstack(
            [_learn_rotation(projected, rng) for _ in range(num_rotations)]
        )
        return cls(mean, components @ rotations[:, :CODE_BITS])

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a binary code packed into a row of 64-bit words."""
        return np.packbits(
            (unit_vectors - self.mean) @ self.projection > 0, axis=1
        ).view(np.uint64)


def _learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating binarisation with an orthogonal Procrustes update."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(ITERATIONS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class HammingTables:
    """Multi-index hash tables over binary codes.

    Two codes are a candidate pair if they match under one of ``masks`` and their Hamming distance
    is at most ``radius``.
    """

    masks: np.ndarray
    radius: int

    @classmethod
    def calibrate(
        cls,
        xor_codes: np.ndarray,
        num_vectors: int,
        recall: float,
        rng: np.random.Generator,
    ) -> "HammingTables":
        """Add tables until they reach ``recall`` on the pairs whose XORed codes are ``xor_codes``."""
        key_bits = max(MIN_KEY_BITS, round(np.log2(num_vectors / VECTORS_PER_BUCKET)))
        distances = np.bitwise_count(xor_codes).sum(axis=1)
        radius = int(np.quantile(distances, 1 - (1 - recall) / 10, method="higher"))
        masks = []
        has_collision = np.zeros(len(xor_codes), bool)
        unused_bits = []
        while np.mean(has_collision & (distances <= radius)) < recall:
            if len(unused_bits) < key_bits:
                unused_bits = rng.permutation(CODE_BITS)
            substring_bits = unused_bits[:key_bits]
            unused_bits = unused_bits[key_bits:]
            masks.append(
                np.packbits(np.isin(np.arange(CODE_BITS), substring_bits)).view(
                    np.uint64
                )
            )
            has_collision |= ~(xor_codes & masks[-1]).any(axis=1)
        return cls(np.array(masks), radius)

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return a bucket key for each code and table, salted so that tables do not share keys."""
        salts = splitmix64(np.arange(self.masks.size)).reshape(self.masks.shape)
        keys = [
            splitmix64(codes & mask ^ salt).sum(axis=1)
            for mask, salt in zip(self.masks, salts)
        ]
        return np.column_stack(keys)

    def candidates(
        self, table_index: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of a bucket's candidate pairs, excluding those from earlier tables."""
        pairs = np.array(np.nonzero(pairwise_hamming(left, right) <= self.radius))
        for mask in self.masks[:table_index]:
            if not pairs.size:
                break
            pairs = pairs[:, ((left[pairs[0]] ^ right[pairs[1]]) & mask).any(axis=1)]
        return pairs


def fit_index(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float, seed: int
) -> tuple[Quantiser, HammingTables]:
    """Fit a quantiser on ``sample`` and calibrate hash tables for ``num_vectors`` vectors.

    The tables are calibrated on the worst case: held-out vectors paired with synthetic neighbours
    whose cosine similarity is exactly ``threshold``.
    """
    rng = np.random.default_rng(seed)
    unit_vectors = l2_normalize(sample)
    train = unit_vectors[: (len(unit_vectors) + 1) // 2]
    held_out = unit_vectors[len(unit_vectors) // 2 :]
    quantiser = Quantiser.fit(train, rng)
    anchors, targets = held_out[
        rng.integers(len(held_out), size=(2, CALIBRATION_PAIRS))
    ]
    # Offset half of the neighbours towards other sampled vectors and half in random directions.
    noise = rng.normal(size=anchors.shape) * np.resize(
        [1e-6, 1e6], (CALIBRATION_PAIRS, 1)
    )
    directions = targets + noise
    directions = l2_normalize(
        directions - anchors * np.sum(directions * anchors, axis=1, keepdims=True)
    )
    neighbours = threshold * anchors + np.sqrt(1 - threshold**2) * directions
    xor_codes = quantiser.encode(anchors) ^ quantiser.encode(neighbours)
    return quantiser, HammingTables.calibrate(xor_codes, num_vectors, recall, rng)
