"""Jobs that measure translation quality and flag codes for manual review."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from codeweft import libraries
from codeweft.layouts import Layout
from codeweft.operators import audit, comparison, repair, translation, vocabulary
from codeweft.operators.joins import skew_join
from codeweft.operators.lists import (
    count_lines_per_code,
    drop_blank_keys,
    join_list_metrics,
    rebase_to_library,
    with_list_sizes,
)
from codeweft.sources.inputs import Inputs, SourceLike, open_inputs, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize, materialize_all


def read_ambiguous_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all candidates for each listed Read code that matches multiple Aurum entries."""
    inputs = open_inputs(spark, source)
    return audit.find_ambiguous_entries(
        inputs.lines(libraries.READ_LISTS), inputs.table("aurum_medcode")
    )


def missing_code_ranking(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank Read codes missing from Aurum by list count and event count, to prioritize review."""
    inputs = open_inputs(spark, source)
    ranked = audit.missing_code_ranking(
        _load_read_code_matches(inputs), inputs.table("gold_medcode")
    )
    return ranked.withColumnRenamed("code", "readcode")


def event_weighted_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the fraction of each Read list's recorded events covered by convertible codes.

    Codes are weighted by event count because losing an unused code matters less than a common one.
    """
    inputs = open_inputs(spark, source)
    return audit.event_weighted_coverage(
        _load_read_code_matches(inputs), inputs.table("gold_medcode")
    )


def recover_missing_codes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Suggest Aurum entries for unmatched Read codes using the vocabulary mappings."""
    inputs = open_inputs(spark, source)
    return vocabulary.recover_missing_codes(
        inputs.lines(libraries.READ_LISTS),
        *inputs.tables("aurum_medcode", "concept", "concept_relationship"),
    )


def read_round_trip(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the codes each Read list keeps, loses and gains when mapped to SNOMED and back to GOLD."""
    inputs = open_inputs(spark, source)
    return audit.compute_round_trip_drift(
        inputs.lines(libraries.READ_LISTS),
        *inputs.tables("aurum_medcode", "gold_medcode"),
    )


def stale_list_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find Aurum list lines with a missing or unknown id, or with outdated fields."""
    inputs = open_inputs(spark, source)
    return audit.find_stale_lines(
        inputs.lines(libraries.AURUM_LISTS), inputs.table("aurum_medcode")
    )


def repair_read_codes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Suggest corrections for Read codes that are blank, padded, truncated or in the wrong case.

    ``clue`` names the rule that matched. A rule that matches multiple codes yields no suggestion.
    """
    inputs = open_inputs(spark, source)
    lines = inputs.lines(libraries.READ_LISTS)
    return repair.repair_read_codes(lines, inputs.table("gold_medcode"))


def repair_aurum_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Recover Aurum ids that are missing or were corrupted by a spreadsheet (``9.00101E+17``).

    Matches on description id, falling back to concept and term. The match must be unique.
    """
    inputs = open_inputs(spark, source)
    lines = inputs.lines(libraries.AURUM_LISTS)
    return repair.repair_aurum_ids(lines, inputs.table("aurum_medcode"))


def compare_codelists(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Compare each Read list with the Aurum list at the same relative path.

    Lists with different Read code counts produce ``read_only`` and ``aurum_only`` findings.
    Lists with equal counts produce a ``position`` finding where their lines differ.
    """
    inputs, output = open_job(spark, source, output_root)
    read_scope = replace(libraries.whole_library("readcode"), endings=(".txt",))
    aurum_lines = inputs.lines(replace(read_scope, library="snomed"), key="alt_code")
    line_dfs = (
        inputs.lines(read_scope).select("list_path", "line_no", "code"),
        rebase_to_library(aurum_lines, "readcode").selectExpr(
            "list_path", "line_no", "alt_code AS code"
        ),
    )
    lists = inputs.files(read_scope)
    line_dfs = materialize_all(
        *[skew_join(df, lists, "list_path", "left_semi") for df in line_dfs]
    )
    findings = comparison.compare_codelists(*line_dfs)
    findings = materialize(
        findings.replace(
            {"left_only": "read_only", "right_only": "aurum_only"}, subset="finding"
        )
    )
    layout = Layout.plain(findings.columns, "latin-1")
    output.write_report(
        "compare_codelists.txt", findings, layout, ["list_path", "finding", "code"]
    )
    return findings


def product_strategy_comparison(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Compare the three product translation strategies per list, to help choose between them."""
    inputs, output = open_job(spark, source, output_root)
    scope = libraries.HIERARCHY_PRODUCT_LISTS
    lines = inputs.lines(scope)
    gold, aurum, hierarchy = inputs.tables(
        "gold_prodcode", "aurum_prodcode", "dmd_products"
    )
    metrics = audit.compare_strategies(
        "prodcodeid",
        by_code=translation.products_by_code(lines, aurum),
        by_code_or_name=translation.match_product_ids_by_code_or_name(
            lines, gold, aurum
        ),
        by_hierarchy=translation.products_by_hierarchy(lines, gold, aurum, hierarchy),
    )
    lists = with_list_sizes(
        inputs.files(scope), drop_blank_keys(lines, "code"), "original_count"
    )
    report = materialize(join_list_metrics(lists, metrics))
    output.write_report(
        "product_strategy_comparison.txt",
        report,
        Layout.plain(report.columns),
        ["list_path"],
    )
    return report


def _load_read_code_matches(inputs: Inputs) -> DataFrame:
    entry_counts = audit.count_entries_per_read_code(inputs.table("aurum_medcode"))
    return audit.add_match_counts(
        count_lines_per_code(inputs.lines(libraries.READ_LISTS)), entry_counts
    )
