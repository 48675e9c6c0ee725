"""Profile the library: code usage, and duplicate or overlapping lists."""

from pyspark.sql import DataFrame, SparkSession

from codeweft import libraries
from codeweft.operators import overlap, usage
from codeweft.operators.lists import filter_visible_coded_lines
from codeweft.sources.inputs import SourceLike, open_inputs, open_job
from codeweft.storage.output import OutputLike


def code_usage_index(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Index every code in the library with its term and the number of lists that use it."""
    inputs, output = open_job(spark, source, output_root)
    return output.write_table(
        "code_usage_index", usage.compute_code_usage(_load_coded_lines(spark, inputs))
    )


def approx_folder_codes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the distinct code count under each folder, with about 1% relative error."""
    return usage.estimate_folder_code_counts(_load_coded_lines(spark, source))


def approx_frequent_codes(
    spark: SparkSession, source: SourceLike, share: float = 0.001
) -> DataFrame:
    """Find frequent codes that make up a large ``share`` of a library and are often too general."""
    return usage.find_frequent_codes(_load_coded_lines(spark, source), share)


def duplicate_lists(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find differently named lists with identical code sets, and pick a canonical one to keep."""
    return overlap.duplicate_lists(_load_coded_lines(spark, source))


def near_duplicate_lists(
    spark: SparkSession, source: SourceLike, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of near-duplicate lists in a library.

    ``similarity`` is the Jaccard similarity of the two lists' code sets.
    """
    return overlap.find_near_duplicate_lists(
        _load_coded_lines(spark, source), threshold
    )


def list_families(
    spark: SparkSession, source: SourceLike, threshold: float = 0.8
) -> DataFrame:
    """Cluster Read lists into families: connected components of the near-duplicate graph."""
    return overlap.find_list_families(
        open_inputs(spark, source).lines(libraries.READ_LISTS), threshold
    )


def folder_list_overlap(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find Aurum lists in the same folder that share codes, and whether one contains the other."""
    return overlap.compute_folder_overlap(
        open_inputs(spark, source).lines(libraries.AURUM_LISTS)
    )


def companion_codes(
    spark: SparkSession,
    source: SourceLike,
    min_lists: int = 5,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine association rules between co-occurring Aurum codes, for detecting omissions."""
    lines = open_inputs(spark, source).lines(libraries.AURUM_LISTS)
    return overlap.find_companion_codes(lines, min_lists, min_confidence)


def list_omissions(
    spark: SparkSession,
    source: SourceLike,
    min_lists: int = 5,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Apply the rules from :func:`companion_codes` to find codes missing from each Aurum list.

    ``because_of`` is the listed code that is the antecedent of the highest-confidence rule.
    """
    lines = open_inputs(spark, source).lines(libraries.AURUM_LISTS)
    return overlap.find_omissions(
        lines, overlap.find_companion_codes(lines, min_lists, min_confidence)
    )


def _load_coded_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    return filter_visible_coded_lines(open_inputs(spark, source).table("list_rows"))
