"""Generate codelists from spreadsheets of SNOMED concept categories and drug-class outlines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import layouts
from codeweft.concurrency import run_concurrently
from codeweft.operators import sheets
from codeweft.operators.sheets import OUTLINE_ROOT
from codeweft.sources.deliveries import extract_product_records
from codeweft.sources.inputs import Inputs, SourceLike, open_job
from codeweft.storage.output import Output, OutputLike
from codeweft.storage.scratch import materialize, materialize_all


def category_codelists(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    on_collision: str = "last",
) -> DataFrame:
    """Build one Aurum list per category from sheets that map categories to concepts.

    If a category repeats within a sheet, its ``last`` contiguous run of rows with a match
    overwrites earlier runs, unless ``on_collision`` is ``merge``. Also writes the
    :func:`category_report` reports and quarantines rows without a category.
    """
    inputs, output = open_job(spark, source, output_root)
    sheet_rows, dictionary = inputs.tables("sheet_rows", "aurum_medcode")
    runs = materialize(sheets.assign_category_runs(sheet_rows))
    report = materialize(sheets.category_report(runs, dictionary))
    entries = materialize(
        sheets.category_codelists(runs, report, dictionary, on_collision)
    )
    path = _build_sheet_output_path("file_name")
    sort_cols = ["row_no", "medcodeid"]
    run_concurrently(
        spark,
        lambda: output.write_codelists(
            "category_codelists", entries, layouts.AURUM_MEDICAL, path, sort_cols
        ),
        lambda: _write_category_reports(output, report),
        lambda: output.write_table(
            "category_set_aside", sheets.filter_uncategorized_rows(sheet_rows)
        ),
    )
    return entries


def category_report(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Report the Aurum code count per category, including empty and overwritten categories."""
    inputs, output = open_job(spark, source, output_root)
    runs = materialize(sheets.assign_category_runs(inputs.table("sheet_rows")))
    report = materialize(sheets.category_report(runs, inputs.table("aurum_medcode")))
    _write_category_reports(output, report)
    return report


def outline_paths(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    top_folder: str = OUTLINE_ROOT,
) -> DataFrame:
    """Forward-fill sparse drug-class outlines and return each leaf's folder and file name.

    Rows that appear before their parent level are quarantined.
    """
    inputs, output = open_job(spark, source, output_root)
    outline = materialize(
        sheets.forward_fill_outline(inputs.table("sheet_rows"), top_folder)
    )
    _quarantine_misplaced_rows(output, outline)
    return sheets.extract_outline_leaves(outline)


def outline_codelists(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    top_folder: str = OUTLINE_ROOT,
    on_collision: str = "last",
) -> DataFrame:
    """Build a folder tree of GOLD product lists from drug-class outlines and the product extract.

    Each leaf gets the products that match its class exactly. If several leaves share an output
    file, only the ``last`` non-empty one is kept, unless ``on_collision`` is ``merge``.
    """
    inputs, output = open_job(spark, source, output_root)
    outline, products = materialize_all(
        sheets.forward_fill_outline(inputs.table("sheet_rows"), top_folder),
        _load_products(inputs),
    )
    report = materialize(
        sheets.outline_report(sheets.extract_outline_leaves(outline), products)
    )
    entries = materialize(sheets.outline_codelists(report, products, on_collision))
    path = _build_sheet_output_path("output_path")
    sort_cols = ["row_no", "file_id", "record_no"]
    run_concurrently(
        spark,
        lambda: output.write_codelists(
            "outline_codelists", entries, layouts.GOLD_PRODUCT, path, sort_cols
        ),
        lambda: _write_outline_reports(output, report),
        lambda: _quarantine_misplaced_rows(output, outline),
    )
    return entries.drop("file_id", "record_no")


def outline_report(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Report the product count per outline leaf, and how many products its subclasses would add."""
    inputs, output = open_job(spark, source, output_root)
    leaves = sheets.extract_outline_leaves(
        sheets.forward_fill_outline(inputs.table("sheet_rows"))
    )
    report = materialize(sheets.outline_report(leaves, _load_products(inputs)))
    _write_outline_reports(output, report)
    return report.select("sheet", "row_no", "file_name", "code_count", "subclass_count")


def _load_products(inputs: Inputs) -> DataFrame:
    return extract_product_records(inputs.parsed_deliveries("atc"))


def _build_sheet_output_path(path: str) -> Column:
    """Prefix the path with its sheet, removing empty segments left by blank labels or truncation."""
    return F.regexp_replace(F.concat_ws("/", "sheet", path), "//+", "/")


def _write_category_reports(output: Output, report: DataFrame) -> None:
    path = F.concat("sheet", F.lit(".txt"))
    output.write_codelists(
        "category_report", report, layouts.CATEGORY_REPORT, path, ["run_no"]
    )


def _write_outline_reports(output: Output, report: DataFrame) -> None:
    path = F.concat("sheet", F.lit(".txt"))
    output.write_codelists(
        "outline_report", report, layouts.OUTLINE_REPORT, path, ["row_no"]
    )


def _quarantine_misplaced_rows(output: Output, outline: DataFrame) -> None:
    output.write_table("outline_set_aside", sheets.find_misplaced_outline_rows(outline))
