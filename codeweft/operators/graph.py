"""Reachability and connected components, with no depth limit.

Each iteration is materialized, which truncates lineage and limits recomputation after an
executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.joins import skew_join, union_by_name, tiled_join
from codeweft.storage.scratch import (
    materialize,
    materialize_all,
    materialize_with_metric,
    release,
)

# No hierarchy exceeds this depth. A deeper search is on a long chain and switches to path doubling.
SINGLE_STEPS = 30
# Jump length is doubled only if the number of jump edges grows by at most this factor.
MAX_JUMP_GROWTH = 8
# Up to this out-degree, a node's join output stays proportional to its input rows.
LOW_DEGREE_THRESHOLD = 32
# Number of materialized BFS levels to accumulate before merging them into one table.
LEVELS_PER_MERGE = 6


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``distance`` from each ``origin`` to every reachable ``node``, including itself.

    ``edges`` has ``source`` and ``target``. The breadth-first search stores only unvisited pairs,
    so unreachable edges add no rows and cycles are safe. Finished origins are split off, so a
    few deep searches do not cause all pairs to be reshuffled.
    """
    adjacency = (
        edges.filter("source != target")
        .selectExpr("source AS node", "target")
        .distinct()
    )
    adjacency = materialize(adjacency)
    initial_frontier = origins.selectExpr(
        "origin", "origin AS node", "0L AS distance"
    ).distinct()
    has_hubs = (
        not adjacency.groupBy("node")
        .count()
        .filter(F.col("count") > LOW_DEGREE_THRESHOLD)
        .isEmpty()
    )
    join_fn = tiled_join if has_hubs else skew_join
    finished = []
    levels = [materialize(initial_frontier)]
    for _ in range(SINGLE_STEPS):
        frontier, max_distance = _expand_frontier(
            join_fn(levels[-1], adjacency, "node"), 1, union_by_name(*levels)
        )
        if max_distance is None:
            release(adjacency, frontier)
            return union_by_name(*finished, *levels)
        if len(levels) >= LEVELS_PER_MERGE:
            finished_pairs, active_pairs = _split_finished_origins(levels, frontier)
            finished = [*finished, finished_pairs]
            levels = [active_pairs]
        levels = [*levels, frontier]
    return union_by_name(*finished, _finish_by_path_doubling(levels, adjacency))


def _split_finished_origins(
    levels: list[DataFrame], frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge levels into (finished, active) pairs; an origin is active if it is in ``frontier``."""
    active_origins = frontier.select("origin", F.lit(True).alias("going")).distinct()
    pairs = materialize(
        skew_join(union_by_name(*levels), active_origins, "origin", "left")
    )
    splits = materialize_all(
        pairs.filter("going IS NULL").drop("going"), pairs.filter("going").drop("going")
    )
    release(pairs, *levels)
    return tuple(splits)


def _merge_levels(levels: list[DataFrame]) -> list[DataFrame]:
    if len(levels) < LEVELS_PER_MERGE:
        return levels
    merged = materialize(union_by_name(*levels))
    release(*levels)
    return [merged]


def _expand_frontier(
    frontier_edges: DataFrame, jump_length: int, visited: DataFrame
) -> tuple[DataFrame, int | None]:
    """Follow edges of ``jump_length`` and return the unvisited pairs and their maximum distance."""
    candidates = frontier_edges.groupBy("origin", F.col("target").alias("node"))
    candidates = candidates.agg((F.min("distance") + jump_length).alias("distance"))
    unvisited = candidates.join(visited, ["origin", "node"], "left_anti")
    return materialize_with_metric(unvisited, F.max("distance"))


def _finish_by_path_doubling(
    levels: list[DataFrame], adjacency: DataFrame
) -> DataFrame:
    """Finish a deep search by path doubling, restricted to components with an active frontier."""
    components = connected_components(adjacency.toDF("a", "b"))
    active_components = (
        skew_join(levels[-1], components, "node").select("component").distinct()
    )
    active_nodes = skew_join(components, active_components, "component", "left_semi")
    jumps = materialize(skew_join(adjacency, active_nodes, "node", "left_semi"))
    release(adjacency)
    jump_length, depth = 1, SINGLE_STEPS
    while True:
        if _can_double_jumps(jumps):
            doubled = tiled_join(jumps.toDF("start", "node"), jumps, "node")
            doubled = doubled.filter("start != target").selectExpr(
                "start AS node", "target"
            )
            previous_jumps = jumps
            jumps = materialize(doubled.distinct())
            jump_length = 2 * jump_length
            release(previous_jumps)
        visited = union_by_name(*levels)
        frontier = visited.filter(F.col("distance") > depth - jump_length)
        next_level, max_distance = _expand_frontier(
            tiled_join(frontier, jumps, "node"), jump_length, visited
        )
        levels = [*_merge_levels(levels), next_level]
        depth = depth + jump_length
        if max_distance != depth:
            release(jumps)
            return union_by_name(*levels)


def _can_double_jumps(jumps: DataFrame) -> bool:
    endpoints = jumps.selectExpr("stack(2, node, 1D, target, 0D) AS (node, leaves)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("leaves").alias("leaving"), F.sum(1 - F.col("leaves")).alias("arriving")
    )
    doubled_count, current_count = degrees.selectExpr(
        "sum(leaving * arriving)", "sum(leaving)"
    ).first()
    return bool(current_count) and doubled_count <= MAX_JUMP_GROWTH * current_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges between ``a`` and ``b`` with its ``component``,
    identified by the smallest node in it. Self-loops are ignored.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. A hub's neighbours are only
    aggregated and joined, never collected into a list, and the number of edges never grows.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("lowest")

    def get_min_neighbours(df: DataFrame, join_key: str) -> DataFrame:
        return df.groupBy(high.alias(join_key)).agg(F.min(low).alias("lowest"))

    star_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    star_edges = materialize(star_edges)
    changed = True
    while changed:
        previous_edges = star_edges
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        star_edges = skew_join(
            star_edges, get_min_neighbours(star_edges, "low"), "low", "left"
        ).select(
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        # Small-star: connect each node's smaller neighbours to the smallest of them.
        star_edges = skew_join(
            star_edges, get_min_neighbours(star_edges, "high"), "high"
        ).select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
            (F.col("moved") | (low != min_neighbour)).alias("moved"),
        )
        star_edges, changed = materialize_with_metric(
            star_edges.groupBy(high, low).agg(F.bool_or("moved").alias("moved")),
            F.count_if("moved"),
        )
        release(previous_edges)
    roots = star_edges.selectExpr("low AS node", "low AS component").distinct()
    return union_by_name(
        star_edges.selectExpr("high AS node", "low AS component"), roots
    )
