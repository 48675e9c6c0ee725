"""Jobs that preview, convert and export the whole library."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import libraries
from codeweft.concurrency import run_concurrently
from codeweft.functions import paths
from codeweft.functions.delimited import format_tsv_line
from codeweft.functions.text import concat_ordered
from codeweft.layouts import AURUM_MEDICAL
from codeweft.libraries import ListScope
from codeweft.operators.joins import union_by_name
from codeweft.operators.lists import (
    to_aurum_entries,
    resolve_output_paths,
    with_list_sizes,
)
from codeweft.operators.ordering import BLOCK_COLUMN, assign_blocks_by_position
from codeweft.plans import translation
from codeweft.sources.inputs import SourceLike, open_inputs, open_job
from codeweft.storage.output import Output, OutputLike


@dataclass(frozen=True)
class Conversion:
    """A translation job with its input list scope and dictionary tables."""

    run: Callable[[SparkSession, SourceLike, OutputLike], DataFrame]
    scope: ListScope
    dictionaries: tuple[str, ...]


CONVERSIONS = {
    "read_to_aurum": Conversion(
        translation.read_to_aurum, libraries.READ_LISTS, ("aurum_medcode",)
    ),
    "snomed_to_gold": Conversion(
        translation.snomed_to_gold,
        libraries.CONCEPT_LISTS,
        ("aurum_medcode", "gold_medcode"),
    ),
    "read_to_gold": Conversion(
        translation.read_to_gold, libraries.READ_EXPORTS, ("gold_medcode",)
    ),
    "products_by_hierarchy": Conversion(
        translation.products_by_hierarchy,
        libraries.HIERARCHY_PRODUCT_LISTS,
        ("gold_prodcode", "aurum_prodcode", "dmd_products"),
    ),
}

PREVIEWED_SCOPES = (
    libraries.READ_LISTS,
    libraries.PRODUCT_LISTS,
    libraries.AURUM_LISTS,
    libraries.CONCEPT_LISTS,
    libraries.READ_EXPORTS,
    libraries.PATTERN_LISTS,
)


def convert_library(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    jobs: Sequence[str] = tuple(CONVERSIONS),
) -> DataFrame:
    """Run the translation jobs concurrently and write a manifest of their output files.

    Restarting an interrupted run with the same output root skips completed jobs and reruns the
    rest. After a successful run, the next run starts from scratch. A job fails if any of its
    lists cannot be written, so the manifest never references a missing file.
    """
    if not jobs or len(set(jobs)) < len(jobs) or not set(jobs) <= set(CONVERSIONS):
        raise ValueError(
            f"jobs must be distinct names out of {list(CONVERSIONS)}, not {jobs!r}"
        )
    inputs, output = open_job(spark, source, output_root)
    if output.destination.report_name and len(jobs) > 1:
        raise ValueError("several jobs cannot share one report name")
    for job in jobs:
        # Opening an input validates it, so invalid inputs fail the run before anything is written.
        inputs.tables(*CONVERSIONS[job].dictionaries)
        inputs.files(CONVERSIONS[job].scope)
        inputs.lines(CONVERSIONS[job].scope)

    run_store = output.store("_progress/runs")
    run_no = run_store.mark("completed", 0) + 1

    def run_conversion(job: str) -> DataFrame:
        progress_store = output.store(f"_progress/{job}")
        conversion = CONVERSIONS[job]
        if progress_store.mark("run") != run_no:
            converted = conversion.run(spark, inputs, output.destination)
            if (rejected := output.refused(job)) is not None:
                path, reason = rejected.first()
                raise ValueError(
                    f"{job} could not write {path} ({reason}); see {job}_refused"
                )
            manifest = _build_manifest(
                output, job, inputs.files(conversion.scope), converted
            )
            progress_store.commit(replace={"manifest": manifest}, marks={"run": run_no})
        return progress_store.read("manifest")

    manifests = run_concurrently(spark, *[partial(run_conversion, job) for job in jobs])
    manifest = output.write_table("manifest", union_by_name(*manifests))
    run_store.commit(marks={"completed": run_no})
    return manifest


def preview_conversion(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Dry-run the conversion, returning each file's output path or the reason it is skipped.

    ``collides`` flags files in the same library that resolve to the same output path.
    """
    inputs = open_inputs(spark, source)
    path = F.col("list_path")
    files = inputs.table("list_files").filter(~F.col("is_folder"))

    def is_in_library(scope: ListScope) -> Column:
        return path.startswith(f"{scope.library}/")

    scopes = map(inputs.scope, PREVIEWED_SCOPES)
    decision_exprs = [
        F.when(is_in_library(scope), scope.decision(path)) for scope in scopes
    ]
    decisions = files.select(
        path, F.coalesce(*decision_exprs).alias("decision")
    ).dropna()

    is_included = F.col("decision") == "taken"
    is_pattern_list = is_in_library(libraries.PATTERN_LISTS)
    relative_path = paths.relative_path(path)
    extra_path = paths.add_stem_suffix(relative_path, libraries.EXTRA_SUFFIX)
    output_path = (
        F.when(is_pattern_list, paths.pattern_list_path(path))
        .when(is_in_library(libraries.AURUM_LISTS), extra_path)
        .otherwise(relative_path)
    )
    link_path = F.when(is_included & is_pattern_list, paths.link_file_path(path)).alias(
        "link_path"
    )
    return resolve_output_paths(decisions, F.when(is_included, output_path)).select(
        "list_path", "decision", "output_path", link_path, "collides"
    )


def export_codelists(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Export the stored Aurum lists as tab-separated codelist files for researchers.

    Files are streamed, so they can be any size. The result also includes each list's
    ``file_text``, which is computed only if selected and must fit in a single Spark value.
    """
    inputs, output = open_job(spark, source, output_root)
    lines = to_aurum_entries(inputs.lines(libraries.whole_library("snomed")))
    output.write_codelists(
        "export_codelists",
        lines,
        AURUM_MEDICAL,
        paths.relative_path("list_path"),
        ["line_no"],
    )
    tsv_line = format_tsv_line(AURUM_MEDICAL.columns)
    return (
        assign_blocks_by_position(lines, "line_no")
        .groupBy("list_path", BLOCK_COLUMN)
        .agg(
            F.count("*").alias("lines"),
            concat_ordered(tsv_line, "line_no").alias("text"),
        )
        .groupBy("list_path")
        .agg(
            F.sum("lines").alias("line_count"),
            F.concat(
                F.lit(AURUM_MEDICAL.header), concat_ordered("text", BLOCK_COLUMN)
            ).alias("file_text"),
        )
    )


def _build_manifest(
    output: Output, job: str, lists: DataFrame, converted: DataFrame
) -> DataFrame:
    output_path = F.concat(
        F.lit(f"{job}/"), output.list_path(paths.relative_path("list_path"))
    )
    return with_list_sizes(lists, converted, "row_count").select(
        "list_path",
        F.lit(job).alias("job"),
        "row_count",
        F.when(F.col("row_count") > 0, output_path).alias("output_path"),
    )
