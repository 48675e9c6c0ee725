import numpy as np
import pytest

from codeweft.llm import queries
from codeweft.llm.embeddings import embedding_components
from codeweft.llm.quantisation import Quantiser, fit_index, l2_normalize
from tests.llm.support import find_connected_components, table, with_extra_columns
from tests.support import read_table, to_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: np.ndarray | float, rng
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * np.sum(noise * unit_vectors, axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def cluster_brute_force(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = l2_normalize(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), root, n == root)
        for n, root in sorted(roots.items())
    ]


def test_near_duplicates_match_brute_force_with_skewed_buckets(spark, many_partitions):
    rng = np.random.default_rng(1)
    distinct = l2_normalize(rng.normal(size=(600, 64)))
    dense_cluster = generate_vectors_at_cosine(
        np.tile(distinct[0], (300, 1)), 0.995, rng
    )
    near = generate_vectors_at_cosine(distinct[1:100], 0.99, rng)
    far = generate_vectors_at_cosine(distinct[100:200], 0.8999, rng)
    duplicates = np.tile(dense_cluster[:2], (50, 1))
    vectors = rng.permutation(
        np.vstack([distinct, dense_cluster, near * 1e200, far * 1e-200, duplicates])
    )
    input_df = with_extra_columns(
        table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), "vector", "kept"
    )
    assert to_sorted_rows(
        embedding_components(input_df, block_vectors=64)
    ) == cluster_brute_force(vectors)


@pytest.mark.parametrize("offset", [0, 1])
def test_recall_just_above_threshold(spark, offset):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(
        rng.normal(size=(1500, 64)) * np.linspace(1, 1 + offset, 64) + offset
    )
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosine(
                base_vectors, rng.uniform(0.9, 0.91, (1500, 1)), rng
            ),
        ]
    )
    actual = to_sorted_rows(
        embedding_components(table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())))
    )
    degrees, expected_degrees = (
        np.array(rows)[:, 1] for rows in (actual, cluster_brute_force(vectors))
    )
    assert (
        np.all(degrees <= expected_degrees)
        and degrees.sum() >= 0.95 * expected_degrees.sum()
    )


@pytest.mark.parametrize("population", [10**3, 10**6, 10**9])
def test_hash_tables_maintain_recall_and_bucket_size_at_scale(population):
    rng = np.random.default_rng(3)
    train, held_out = l2_normalize(rng.normal(size=(4000, 64))).reshape(2, 2000, 64)
    quantiser, hash_tables = fit_index(
        train, population, threshold=0.9, recall=0.98, seed=0
    )
    buckets, neighbour_buckets = (
        hash_tables.buckets(quantiser.encode(vectors))
        for vectors in (held_out, generate_vectors_at_cosine(held_out, 0.9, rng))
    )
    assert np.mean((buckets == neighbour_buckets).any(axis=1)) >= 0.95
    assert np.mean(buckets[1:] == buckets[:-1]) <= 500 / population + 1e-5


def test_learned_rotation_outperforms_random_and_balances_bits():
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize(
        rng.normal(size=(3000, 16)) * np.geomspace(1, 10, 16) + 3
    )
    quantiser = Quantiser.fit(unit_vectors, rng)
    learned_rotation = quantiser.projection[:, :16]
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    centred = unit_vectors - quantiser.mean
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(16), abs=1e-9)
    assert (
        np.abs(centred @ learned_rotation).mean()
        > 1.02 * np.abs(centred @ random_rotation).mean()
    )
    bit_means = np.unpackbits(
        quantiser.encode(unit_vectors).view(np.uint8), axis=1
    ).mean(axis=0)
    assert np.all(np.abs(bit_means - 0.5) < 0.1)


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (19, [2.0, 0.01]),
    ]
    rows += [(21, [1.0, 0.0, 0.0]), (22, [-1.0, 0.0]), (23, [5.0]), (None, [1.0, 0.0])]
    assert to_sorted_rows(embedding_components(table(spark, VECTORS_SCHEMA, rows))) == [
        (None, 0, None, True),
        *[(n, 0, n, True) for n in range(12)],
        (19, 2, 19, True),
        *[(20, 2, 19, False)] * 2,
        *[(n, 0, n, True) for n in (21, 22, 23)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, VECTORS_SCHEMA, [])).isEmpty()


def test_sample_data_matches_brute_force(spark, sample):
    rows = sorted(read_table(sample, "embeddings"), key=lambda row: row["vec_id"])
    expected = cluster_brute_force(np.array([row["embedding"] for row in rows]))
    assert to_sorted_rows(queries.near_duplicate_embeddings(spark, sample)) == expected
