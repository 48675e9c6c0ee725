"""Translate codelist libraries and publish each one with its source directory structure."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from codeweft import layouts, libraries
from codeweft.concurrency import run_concurrently
from codeweft.functions.paths import relative_path
from codeweft.layouts import Layout
from codeweft.operators import audit, translation
from codeweft.operators.lists import count_lines_per_code, drop_blank_keys
from codeweft.operators.long_cells import with_long_cells
from codeweft.sources.inputs import Inputs, SourceLike, open_job
from codeweft.storage.output import Output, OutputLike
from codeweft.storage.scratch import materialize


def read_to_aurum(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Translate every Read list into an Aurum medical list.

    Each code maps to all Aurum entries with an exact Read code match. Writes the lists and the
    :func:`read_conversion_audit` report; returns one row per list and entry.
    """
    inputs, output = open_job(spark, source, output_root)
    matches = count_read_code_matches(inputs)
    converted = translation.translate_matches_to_aurum(
        matches, inputs.table("aurum_medcode")
    )
    converted, _ = run_concurrently(
        spark,
        partial(
            publish_mirrored, output, "read_to_aurum", converted, layouts.AURUM_MEDICAL
        ),
        partial(publish_audit, output, inputs.files(libraries.READ_LISTS), matches),
    )
    return converted


def read_conversion_audit(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Report Aurum match counts, missing codes and ambiguous codes for each Read list.

    ``not_converted`` is the line count minus the matched entry count and can be negative;
    ``missing_count`` is the actual number of unmatched codes.
    """
    inputs, output = open_job(spark, source, output_root)
    return publish_audit(
        output, inputs.files(libraries.READ_LISTS), count_read_code_matches(inputs)
    )


def snomed_to_gold(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Translate SNOMED concept lists into GOLD medical lists via Aurum's Read codes.

    A GOLD entry matched by two concepts in the same list appears twice. Writes the lists and
    the :func:`snomed_conversion_report` report.
    """
    inputs, output = open_job(spark, source, output_root)
    codes = materialize(count_lines_per_code(inputs.lines(libraries.CONCEPT_LISTS)))
    converted = translation.snomed_to_gold(
        codes, *inputs.tables("aurum_medcode", "gold_medcode")
    )
    converted, _ = run_concurrently(
        spark,
        partial(
            publish_mirrored, output, "snomed_to_gold", converted, layouts.GOLD_MEDICAL
        ),
        partial(
            _publish_report,
            output,
            "snomed_to_gold",
            _build_snomed_report(inputs, codes),
        ),
    )
    return converted


def snomed_conversion_report(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Report GOLD dictionary coverage for each SNOMED concept list."""
    inputs, output = open_job(spark, source, output_root)
    codes = count_lines_per_code(inputs.lines(libraries.CONCEPT_LISTS))
    return _publish_report(
        output, "snomed_to_gold", _build_snomed_report(inputs, codes)
    )


def read_to_gold(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Translate exported Read concept codes into full GOLD medical lists."""
    inputs, output = open_job(spark, source, output_root)
    lines = inputs.lines(libraries.READ_EXPORTS)
    converted = translation.read_to_gold(lines, inputs.table("gold_medcode"))
    return publish_mirrored(output, "read_to_gold", converted, layouts.GOLD_MEDICAL)


def snomed_to_aurum(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Translate SNOMED concept lists into Aurum medical lists with all entries per concept."""
    inputs, output = open_job(spark, source, output_root)
    lines = inputs.lines(libraries.CONCEPT_LISTS)
    converted = translation.snomed_to_aurum(lines, inputs.table("aurum_medcode"))
    return publish_mirrored(output, "snomed_to_aurum", converted, layouts.AURUM_MEDICAL)


def aurum_to_gold(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Translate Aurum medical lists back into GOLD lists, for studies that use both databases.

    Read codes are looked up in the dictionary because the copies in the lists may be stale.
    """
    inputs, output = open_job(spark, source, output_root)
    dictionaries = inputs.tables("aurum_medcode", "gold_medcode")
    converted = translation.aurum_to_gold(
        inputs.lines(libraries.AURUM_LISTS), *dictionaries
    )
    return publish_mirrored(output, "aurum_to_gold", converted, layouts.GOLD_MEDICAL)


def products_by_code(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Translate GOLD product lists into Aurum lists by joining on the lists' own dm+d codes.

    This is the strictest of the three product translations and needs no GOLD dictionary.
    """
    inputs, output = open_job(spark, source, output_root)
    lists = inputs.files(libraries.PRODUCT_LISTS)
    lines = drop_blank_keys(
        inputs.lines(libraries.PRODUCT_LISTS, key="alt_code"), "alt_code"
    )
    converted = translation.products_by_code(lines, inputs.table("aurum_prodcode"))
    return _publish_products(output, "products_by_code", lists, lines, converted)


def products_by_code_or_name(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Translate GOLD product lists into Aurum lists by matching on dm+d code or name.

    An Aurum product matched by two products in the same list appears twice.
    """
    inputs, output = open_job(spark, source, output_root)
    lists = inputs.files(libraries.PRODUCT_LISTS)
    lines = drop_blank_keys(inputs.lines(libraries.PRODUCT_LISTS), "code")
    converted = translation.products_by_code_or_name(
        lines, *inputs.tables("gold_prodcode", "aurum_prodcode")
    )
    return _publish_products(
        output, "products_by_code_or_name", lists, lines, converted
    )


def products_by_hierarchy(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Translate GOLD product lists into Aurum lists by dm+d code, with a drug hierarchy fallback.

    A product missing from Aurum falls back to its generic parent or its branded children.
    """
    inputs, output = open_job(spark, source, output_root)
    lists = inputs.files(libraries.HIERARCHY_PRODUCT_LISTS)
    lines = drop_blank_keys(inputs.lines(libraries.HIERARCHY_PRODUCT_LISTS), "code")
    converted = translation.products_by_hierarchy(
        lines, *inputs.tables("gold_prodcode", "aurum_prodcode", "dmd_products")
    )
    return _publish_products(
        output,
        "products_by_hierarchy",
        lists,
        lines,
        converted,
        layouts.HIERARCHY_REPORT,
    )


def publish_mirrored(
    output: Output,
    name: str,
    rows: DataFrame,
    layout: Layout,
    even_if_empty: DataFrame | None = None,
) -> DataFrame:
    """Materialize ``rows`` and write each list to its relative path, sorted by its first column."""
    rows = materialize(rows)
    path = relative_path("list_path")
    output.write_codelists(name, rows, layout, path, layout.columns[:1], even_if_empty)
    return rows


def count_read_code_matches(inputs: Inputs) -> DataFrame:
    """Count the matching Aurum entries for each distinct code in each Read list."""
    codes = count_lines_per_code(inputs.lines(libraries.READ_LISTS))
    entry_counts = audit.count_entries_per_read_code(inputs.table("aurum_medcode"))
    return materialize(audit.add_match_counts(codes, entry_counts))


def publish_audit(output: Output, lists: DataFrame, matches: DataFrame) -> DataFrame:
    """Write the :func:`read_conversion_audit` report and return its rows."""
    report = materialize(audit.audit_conversion(lists, matches))
    long_cells = {
        "missing_readcodes": audit.find_missing_codes(matches),
        "duplicated_readcodes": audit.find_ambiguous_codes(matches),
    }
    output.write_report(
        "read_to_aurum_report.txt",
        report,
        layouts.AUDIT_REPORT,
        audit.REPORT_ORDER,
        long_cells,
    )
    return with_long_cells(report, long_cells)


def _build_snomed_report(inputs: Inputs, codes: DataFrame) -> DataFrame:
    entry_counts = audit.count_gold_entries_per_concept(
        *inputs.tables("aurum_medcode", "gold_medcode")
    )
    matches = audit.add_match_counts(codes, entry_counts)
    return audit.audit_conversion(inputs.files(libraries.CONCEPT_LISTS), matches)


def _publish_products(
    output: Output,
    name: str,
    lists: DataFrame,
    lines: DataFrame,
    converted: DataFrame,
    report_layout: Layout = layouts.CONVERSION_REPORT,
) -> DataFrame:
    converted = publish_mirrored(output, name, converted, layouts.AURUM_PRODUCT)
    _publish_report(
        output, name, audit.count_conversions(lists, lines, converted), report_layout
    )
    return converted


def _publish_report(
    output: Output,
    name: str,
    report: DataFrame,
    layout: Layout = layouts.CONVERSION_REPORT,
) -> DataFrame:
    report = materialize(report)
    output.write_report(f"{name}_report.txt", report, layout, audit.REPORT_ORDER)
    return report
