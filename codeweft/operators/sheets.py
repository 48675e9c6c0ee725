"""Build code lists from specification spreadsheets. Each sheet is processed independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions import slugs
from codeweft.functions.text import is_non_empty, null_to_empty, strip
from codeweft.layouts import AURUM_MEDICAL, GOLD_PRODUCT
from codeweft.operators.joins import skew_join
from codeweft.operators.lists import drop_blank_keys
from codeweft.operators.ordering import (
    BLOCK_COLUMN,
    assign_blocks_by_position,
    forward_fill,
    with_running_sum,
)

OUTLINE_ROOT = "under_review"
# When sections of a sheet map to the same file, "last" keeps the last with matches; "merge" keeps all.
COLLISION_RULES = ("last", "merge")

_SHEET, _ROW = ["sheet"], ["row_no"]


def assign_category_runs(sheet_rows: DataFrame) -> DataFrame:
    """Return the categorized rows with their ``slug``, ``run_no`` and ``snomedctconceptid``.

    A run is a sequence of consecutive rows with the same slug.
    """
    df = _filter_sheet_kind(sheet_rows, "category").filter(is_non_empty("c0"))
    df = df.select(
        "sheet",
        "row_no",
        slugs.category_slug("c0").alias("slug"),
        F.col("c3").alias("snomedctconceptid"),
    )
    slug = F.col("slug")
    df = forward_fill(
        assign_blocks_by_position(df, "row_no"),
        _SHEET,
        _ROW,
        slug,
        "above",
        before=True,
    )
    is_run_start = (~slug.eqNullSafe(F.col("above"))).cast("long")
    return with_running_sum(df, _SHEET, _ROW, is_run_start, "run_no").drop(
        BLOCK_COLUMN, "above"
    )


def filter_uncategorized_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the rows that :func:`assign_category_runs` skips because they have no category."""
    df = _filter_sheet_kind(sheet_rows, "category").filter(null_to_empty("c0") == "")
    return df.withColumn("reason", F.lit("no_category"))


def category_report(runs: DataFrame, aurum_medcode: DataFrame) -> DataFrame:
    """Report each run's ``code_count`` and whether a later run has ``overwritten`` its file."""
    by_concept = drop_blank_keys(aurum_medcode, "snomedctconceptid").groupBy(
        "snomedctconceptid"
    )
    run_counts = (
        skew_join(runs, by_concept.count(), "snomedctconceptid", "left")
        .groupBy("sheet", "run_no", "slug")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("code_count"))
    )
    last_written = run_counts.groupBy("sheet", "slug").agg(
        F.max(F.when(F.col("code_count") > 0, F.col("run_no")).otherwise(0)).alias(
            "last_written"
        )
    )
    return skew_join(run_counts, last_written, ["sheet", "slug"]).select(
        *run_counts.columns, F.expr("run_no < last_written").alias("overwritten")
    )


def category_codelists(
    runs: DataFrame,
    report: DataFrame,
    aurum_medcode: DataFrame,
    on_collision: str = "last",
) -> DataFrame:
    """Join each sheet row to every dictionary row for its concept, without deduplicating."""
    if _is_last_write_wins(on_collision):
        runs = skew_join(
            runs, report.filter("overwritten"), ["sheet", "run_no"], "left_anti"
        )
    entries = drop_blank_keys(aurum_medcode, "snomedctconceptid")
    file_name = F.concat("slug", F.lit(".txt")).alias("file_name")
    return skew_join(runs, entries, "snomedctconceptid").select(
        "sheet", file_name, "row_no", *AURUM_MEDICAL.columns
    )


def forward_fill_outline(sheet_rows: DataFrame, root: str = OUTLINE_ROOT) -> DataFrame:
    """Forward-fill ``top_folder`` and ``folder`` over outline rows; each is null until first set.

    A new top folder affects ``folder`` only from the next second-level row.
    """
    df = assign_blocks_by_position(_filter_sheet_kind(sheet_rows, "outline"), "row_no")
    df = df.withColumn("named", slugs.top_folder_slug("c0"))
    df = forward_fill(df, _SHEET, _ROW, F.col("named"), "top_folder")
    df = df.withColumn("named", slugs.class_folder_path(root, "top_folder", "c2", "c1"))
    return forward_fill(df, _SHEET, _ROW, F.col("named"), "folder").drop(
        BLOCK_COLUMN, "named"
    )


def extract_outline_leaves(outline: DataFrame) -> DataFrame:
    """Return a forward-filled outline's leaves with their ``atc`` class, ``folder`` and ``file_name``."""
    return outline.dropna(subset=["c3", "folder"]).select(
        "sheet",
        "row_no",
        strip("c3").alias("atc"),
        "folder",
        slugs.leaf_file_name("c3", "c4").alias("file_name"),
    )


def find_misplaced_outline_rows(outline: DataFrame) -> DataFrame:
    """Return the rows of a forward-filled outline that appear before any parent-level row."""
    reason = F.when(
        F.expr("c2 IS NOT NULL AND top_folder IS NULL"), "folder_before_top_folder"
    )
    reason = reason.when(
        F.expr("c3 IS NOT NULL AND folder IS NULL"), "leaf_before_folder"
    )
    return (
        outline.withColumn("reason", reason)
        .dropna(subset="reason")
        .drop("top_folder", "folder")
    )


def outline_report(leaves: DataFrame, products: DataFrame) -> DataFrame:
    """Add separate product counts for each leaf's exact ATC class and for its subclasses."""
    prefix_length = F.explode(F.sequence(F.lit(1), F.length("atc"))).alias("length")
    is_exact_class = F.col("length") == F.length("atc")
    class_counts = (
        drop_blank_keys(products, "atc", "prodcode")
        .groupBy("atc")
        .count()
        .select("*", prefix_length)
        .groupBy(F.left("atc", "length").alias("atc"))
        .agg(
            F.sum(F.when(is_exact_class, F.col("count"))).alias("code_count"),
            F.sum(F.when(~is_exact_class, F.col("count"))).alias("subclass_count"),
        )
    )
    return skew_join(leaves, class_counts, "atc", "left").fillna(0)


def outline_codelists(
    report: DataFrame, products: DataFrame, on_collision: str = "last"
) -> DataFrame:
    """Join the non-empty leaves from :func:`outline_report` to their product records."""
    leaves = report.filter("code_count > 0").select(
        "sheet",
        "row_no",
        "atc",
        F.concat_ws("/", "folder", "file_name").alias("output_path"),
    )
    if _is_last_write_wins(on_collision):
        leaves = leaves.groupBy("sheet", "output_path").agg(
            F.max("row_no").alias("row_no"), F.max_by("atc", "row_no").alias("atc")
        )
    return skew_join(leaves, products, "atc").select(
        "sheet", "row_no", "output_path", *GOLD_PRODUCT.columns, "file_id", "record_no"
    )


def _filter_sheet_kind(sheet_rows: DataFrame, kind: str) -> DataFrame:
    return sheet_rows.filter(F.col("sheet_kind") == kind).drop("sheet_kind")


def _is_last_write_wins(on_collision: str) -> bool:
    if on_collision not in COLLISION_RULES:
        raise ValueError(
            f"on_collision must be one of {COLLISION_RULES}, not {on_collision!r}"
        )
    return on_collision == "last"
