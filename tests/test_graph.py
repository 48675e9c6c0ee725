import random
from collections import Counter, defaultdict

import pytest

from codeweft.operators import graph
from codeweft.operators.graph import connected_components, shortest_paths
from codeweft.plans import concepts
from tests.support import (
    to_multiset,
    make_list_tables,
    records,
    to_sorted_rows,
    measure_shuffled_rows,
    watching_writes,
)


@pytest.fixture
def early_jumps(monkeypatch):
    monkeypatch.setattr(graph, "SINGLE_STEPS", 3)


def compute_bfs_distances(edges: list[tuple], origin: int) -> dict[int, int]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier = {}, {origin}
    for distance in range(len(edges) + 1):
        distances |= dict.fromkeys(frontier, distance)
        frontier = {
            target for node in frontier for target in adjacency[node]
        } - distances.keys()
    return distances


def generate_mixed_graph() -> list[tuple[int, int]]:
    """Build long shuffled and ordered chains, a cycle, a hub, and random edges with self-loops."""
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:])) + [(n, n + 1) for n in range(100, 170)]
    edges += [(200 + n, 200 + (n + 1) % 16) for n in range(16)]
    edges += [(n, 350) for n in range(300, 400)]
    edges += [(rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(70)]
    return edges + edges[:10]


def test_shortest_paths_match_bfs(spark, many_partitions, early_jumps):
    edges = generate_mixed_graph()
    origins = [*range(0, 460, 7), 7, 999]
    paths_df = shortest_paths(
        spark.createDataFrame([(n,) for n in origins], "origin long"),
        spark.createDataFrame(edges, "source long, target long"),
    )
    assert to_multiset(paths_df) == Counter(
        (origin, *node_distance)
        for origin in set(origins)
        for node_distance in compute_bfs_distances(edges, origin).items()
    )


def test_unreachable_hub_does_not_inflate_intermediate_results(spark, early_jumps):
    chain_edges = [(n, n + 1) for n in range(20)]
    hub_edges = [edge for n in range(1000, 1300) for edge in ((n, 500), (500, -n))]
    row_counts = []
    with watching_writes(lambda df: row_counts.append(df.count())):
        edges_df = spark.createDataFrame(
            chain_edges + hub_edges, "source long, target long"
        )
        paths_df = shortest_paths(spark.range(1).toDF("origin"), edges_df)
    assert to_sorted_rows(paths_df) == [(0, n, n) for n in range(21)]
    assert max(row_counts) <= len(chain_edges + hub_edges)


def test_deep_traversal_does_not_reshuffle_converged_origins(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(graph, "LEVELS_PER_MERGE", 2)
    monkeypatch.setattr(graph, "SINGLE_STEPS", 5)
    cycle_df = spark.range(7).selectExpr("-id AS source", "-((id + 1) % 7) AS target")
    paths_df, shuffled_rows = measure_shuffled_rows(
        lambda: shortest_paths(spark.range(5000).toDF("origin"), cycle_df)
    )
    expected = [(0, -n, n) for n in range(1, 7)] + [(n, n, 0) for n in range(5000)]
    assert to_sorted_rows(paths_df) == sorted(expected)
    assert shuffled_rows < 5 * 5000


def test_connected_components_match_bfs(spark, many_partitions):
    edges = generate_mixed_graph()
    undirected_edges = [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    nodes = sorted({node for node, _ in undirected_edges})
    assert to_sorted_rows(components_df) == [
        (node, min(compute_bfs_distances(undirected_edges, node))) for node in nodes
    ]


def snomed(*retired_ids: int) -> list[dict]:
    return [
        {"concept_id": n, "concept_code": f"c{n}", "vocabulary_id": "SNOMED"}
        | {"invalid_reason": "U" if n in retired_ids else None}
        for n in range(1, 8)
    ]


def make_edges(relationship_id: str, *pairs: tuple[int, int]) -> list[dict]:
    return records(
        "relationship_id concept_id_1 concept_id_2",
        *[(relationship_id, *pair) for pair in pairs],
    )


def test_cycles_are_reported(spark, make_tables, out):
    edges = make_edges("Is a", (1, 2), (2, 3), (3, 4), (4, 2), (4, 5), (6, 6))
    folder = make_tables(concept=snomed(), concept_relationship=edges)
    concepts.concept_ancestors(spark, folder, out)
    assert to_sorted_rows(spark.read.parquet(f"{out}/concept_cycles")) == [
        (2,),
        (3,),
        (4,),
    ]


def test_replacement_stops_at_the_first_current_concept(spark, make_tables, out):
    edges = make_edges("Concept replaced by", (1, 2), (2, 3), (3, 4), (5, 6), (6, 5))
    folder = make_tables(
        **make_list_tables({"snomed_export/a.csv": ["c1", "c3", "c5"]}),
        concept=snomed(1, 2, 5, 6),
        concept_relationship=edges,
    )
    resolved_df = concepts.resolve_retired_concepts(spark, folder, out)
    assert to_sorted_rows(resolved_df, "retired_code", "current_code", "distance") == [
        ("c1", "c3", 2)
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{out}/retired_without_successor"), "retired_code"
    ) == [("c5",)]
