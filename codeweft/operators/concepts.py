"""Traverse the SNOMED hierarchy, replacement chains and code equivalences to any depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.graph import connected_components, shortest_paths
from codeweft.operators.joins import skew_join, union_by_name, tiled_join
from codeweft.operators.lists import select_distinct_keys, select_keys
from codeweft.operators.vocabulary import (
    filter_valid_edges,
    find_edges_between,
    filter_by_vocabulary,
)
from codeweft.storage.scratch import materialize, materialize_all


def get_parent_edges(concept: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return the valid SNOMED hierarchy edges, from child (``source``) to parent (``target``)."""
    snomed = filter_by_vocabulary(concept, "SNOMED")
    return find_edges_between(filter_valid_edges(relationships, "Is a"), snomed, snomed)


def compute_ancestors(parent_edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of :func:`get_parent_edges`, excluding self-pairs."""
    return (
        shortest_paths(parent_edges.selectExpr("source AS origin"), parent_edges)
        .filter("distance > 0")
        .selectExpr("node AS ancestor_id", "origin AS descendant_id", "distance")
    )


def find_concepts_in_cycles(ancestor_pairs: DataFrame) -> DataFrame:
    """Return the concepts that are an ancestor of one of their own parents."""
    parent_pairs = ancestor_pairs.filter("distance = 1")
    reversed_pairs = parent_pairs.selectExpr(
        "descendant_id AS ancestor_id", "ancestor_id AS descendant_id"
    )
    cyclic_pairs = ancestor_pairs.join(
        reversed_pairs, reversed_pairs.columns, "left_semi"
    )
    return cyclic_pairs.selectExpr("ancestor_id AS concept_id").distinct()


def match_listed_concepts(lines: DataFrame, concepts: DataFrame) -> DataFrame:
    """Join each list's distinct codes to ``concepts`` on ``concept_code``."""
    codes = select_keys(lines, concept_code="code").distinct()
    return skew_join(
        codes, concepts.select("concept_id", "concept_code"), "concept_code"
    )


def expand_descendants(
    lines: DataFrame, concept: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return each list's SNOMED concepts and their descendants, with the minimum ``distance``.

    Distance is the number of edges from a listed concept. Each concept's subtree is traversed
    once, regardless of how many lists contain it.
    """
    snomed = filter_by_vocabulary(concept, "SNOMED")
    origins = match_listed_concepts(lines, snomed).selectExpr(
        "list_path", "concept_id AS origin"
    )
    descendants = shortest_paths(
        origins, _reverse_edges(get_parent_edges(concept, relationships))
    )
    min_distances = (
        skew_join(origins, descendants, "origin")
        .groupBy("list_path", F.col("node").alias("concept_id"))
        .agg(F.min("distance").alias("distance"))
    )
    return skew_join(min_distances, snomed, "concept_id").select(
        "list_path", "concept_id", "concept_code", "concept_name", "distance"
    )


def resolve_retired(
    lines: DataFrame, concept: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Map each list's retired SNOMED concepts to their current successors, or null if none exist.

    The search runs backwards from the current concepts, so a long replacement chain is traversed
    once rather than once per node.
    """
    snomed = filter_by_vocabulary(concept, "SNOMED")
    retired = snomed.filter(F.col("invalid_reason").isNotNull())
    current = snomed.filter(F.col("invalid_reason").isNull())
    current = current.selectExpr("concept_id AS origin", "concept_code AS current_code")

    replacements = filter_valid_edges(relationships, "Concept replaced by")
    reversed_edges = _reverse_edges(find_edges_between(replacements, retired, snomed))
    successors = current.join(
        reversed_edges.selectExpr("source AS origin").distinct(), "origin"
    )
    chains = skew_join(
        shortest_paths(successors, reversed_edges), current, "origin"
    ).selectExpr(
        "node AS concept_id", "origin AS current_id", "current_code", "distance"
    )
    return skew_join(
        match_listed_concepts(lines, retired), chains, "concept_id", "left"
    ).selectExpr(
        "list_path",
        "concept_id AS retired_id",
        "concept_code AS retired_code",
        "current_id",
        "current_code",
        "distance",
    )


def find_nearest_mappings(
    lines: DataFrame,
    concept: DataFrame,
    relationships: DataFrame,
    vocabularies: Sequence[str],
) -> DataFrame:
    """Find the codes in ``vocabularies`` that map to each list's SNOMED concepts (``start_id``).

    An unmapped concept falls back to its nearest mapped ancestors, reported with their
    ``distance``. Root concepts are too general to use as a fallback. The upward traversal stops
    at mapped concepts and runs once per start concept, regardless of how many lists contain it.
    """
    snomed = filter_by_vocabulary(concept, "SNOMED")
    targets = filter_by_vocabulary(concept, *vocabularies)
    edges = find_edges_between(
        filter_valid_edges(relationships, "Maps to"), targets, snomed
    )
    edges = edges.selectExpr("source AS concept_id", "target AS node")
    mappings = skew_join(edges, targets, "concept_id")
    origins, parent_edges, mappings = materialize_all(
        match_listed_concepts(lines, snomed).selectExpr(
            "list_path", "concept_id AS origin"
        ),
        get_parent_edges(concept, relationships),
        mappings.select("node", "vocabulary_id", "concept_code", "concept_name"),
    )
    mapped_nodes = mappings.select("node").distinct()
    traversable_edges = skew_join(
        parent_edges, mapped_nodes.toDF("source"), "source", "left_anti"
    )
    reachable = skew_join(
        shortest_paths(origins, traversable_edges), mapped_nodes, "node"
    )
    non_root_nodes = (
        parent_edges.filter("source != target").selectExpr("source AS node").distinct()
    )
    mapped_ancestors = skew_join(
        reachable.filter("distance > 0"), non_root_nodes, "node"
    )
    candidates = materialize(
        union_by_name(reachable.filter("distance = 0"), mapped_ancestors)
    )
    min_distances = candidates.groupBy("origin").agg(
        F.min("distance").alias("distance")
    )
    nearest = tiled_join(
        skew_join(candidates, min_distances, min_distances.columns), mappings, "node"
    ).drop("node")
    origin_labels = snomed.selectExpr(
        "concept_id AS origin",
        "concept_code AS start_code",
        "concept_name AS start_name",
    )
    list_mappings = tiled_join(
        origins, materialize(skew_join(nearest, origin_labels, "origin")), "origin"
    )
    return list_mappings.withColumnRenamed("origin", "start_id")


def build_equivalence_groups(aurum_medcode: DataFrame) -> DataFrame:
    """Group Read codes and SNOMED concepts into connected components, using entries as edges."""
    # A prefix namespaces the two code systems. "r" sorts first, so each group ID is a Read code.
    edges = select_distinct_keys(
        aurum_medcode, "cleansedreadcode", "snomedctconceptid"
    ).selectExpr("'r' || cleansedreadcode AS a", "'s' || snomedctconceptid AS b")
    components = connected_components(edges)
    is_read = F.col("node").startswith("r")
    component_sizes = components.groupBy("component").agg(
        F.count_if(is_read).alias("read_count"),
        F.count_if(~is_read).alias("concept_count"),
    )
    return skew_join(components, component_sizes, "component").select(
        F.when(is_read, "read").otherwise("snomed").alias("coding"),
        F.substr("node", F.lit(2)).alias("code"),
        F.substr("component", F.lit(2)).alias("group_code"),
        "read_count",
        "concept_count",
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("target AS source", "source AS target")
