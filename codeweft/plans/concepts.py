"""Jobs that traverse the vocabulary graph to any depth."""

from pyspark.sql import DataFrame, SparkSession

from codeweft import libraries
from codeweft.operators import concepts
from codeweft.sources.inputs import SourceLike, open_inputs, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize


def concept_ancestors(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Publish all ancestors of each SNOMED concept, with the shortest path length to each.

    The hierarchy should be acyclic; any concepts in a cycle are written to ``concept_cycles``.
    """
    inputs, output = open_job(spark, source, output_root)
    parent_edges = concepts.get_parent_edges(
        *inputs.tables("concept", "concept_relationship")
    )
    ancestors = concepts.compute_ancestors(parent_edges)
    tables = {
        "concept_ancestors": ancestors,
        "concept_cycles": concepts.find_concepts_in_cycles(ancestors),
    }
    return output.write_tables(tables)["concept_ancestors"]


def descendant_expansion(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Expand each SNOMED concept list with all descendant concepts, at any depth."""
    inputs = open_inputs(spark, source)
    return concepts.expand_descendants(
        inputs.lines(libraries.CONCEPT_LISTS),
        *inputs.tables("concept", "concept_relationship")
    )


def resolve_retired_concepts(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Find the current successors of the retired SNOMED concepts in each list.

    Retired concepts with no current successor are written to ``retired_without_successor``.
    """
    inputs, output = open_job(spark, source, output_root)
    graph_tables = inputs.tables("concept", "concept_relationship")
    resolved = materialize(
        concepts.resolve_retired(inputs.lines(libraries.CONCEPT_LISTS), *graph_tables)
    )
    unresolved = resolved.filter("current_id IS NULL").drop(
        "current_id", "current_code", "distance"
    )
    output.write_table("retired_without_successor", unresolved)
    return resolved.dropna(subset="current_id")


def code_equivalence_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group the Read codes and SNOMED concepts that round-trip translation would merge."""
    return concepts.build_equivalence_groups(
        open_inputs(spark, source).table("aurum_medcode")
    )
