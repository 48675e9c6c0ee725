"""Expand codelists with related codes, keeping the additions separate from the originals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import libraries
from codeweft.concurrency import run_concurrently
from codeweft.functions.paths import (
    get_file_name,
    relative_path,
    add_stem_suffix,
    strip_extension,
)
from codeweft.layouts import AURUM_MEDICAL, EXPANSION_REPORT
from codeweft.libraries import EXTRA_SUFFIX, ListScope
from codeweft.operators import expansion, publishing, translation
from codeweft.operators.audit import REPORT_ORDER
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.operators.lists import (
    to_aurum_entries,
    resolve_output_paths,
    with_list_sizes,
    select_keys,
    select_layout_columns,
)
from codeweft.operators.long_cells import with_long_cells
from codeweft.sources.inputs import Inputs, SourceLike, open_inputs, open_job
from codeweft.storage.output import Output, OutputLike
from codeweft.storage.scratch import materialize, materialize_all


def expand_by_concept(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Find the entries that share a SNOMED concept with an Aurum list but are not yet in it.

    Writes them to ``<stem>_extra.txt``, along with the report from :func:`expansion_report`.
    """
    inputs, output = open_job(spark, source, output_root)
    extras = _find_extra_codes(inputs).withColumn(
        "extra_path", add_stem_suffix("list_path", EXTRA_SUFFIX)
    )
    run_concurrently(
        spark,
        lambda: output.write_codelists(
            "expand_by_concept",
            extras,
            AURUM_MEDICAL,
            relative_path("extra_path"),
            ["medcodeid"],
        ),
        lambda: _publish_report(inputs, output, extras),
    )
    return select_layout_columns(extras, AURUM_MEDICAL, "extra_path")


def expansion_report(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Report how many codes each Aurum list would gain, and which are already in sibling lists.

    An extra code that appears in another list in the same folder may be a deliberate exclusion.
    """
    inputs, output = open_job(spark, source, output_root)
    return _publish_report(inputs, output, _find_extra_codes(inputs))


def convert_and_expand(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Translate Read lists to Aurum and add all other entries of the same concepts, in one run.

    The extra codes are written next to each list as ``<stem>_extra.txt``. If that path collides
    with another list, the list takes precedence and the extra codes are written under
    ``_displaced``. Collisions are recorded in the ``convert_and_expand_collisions`` table.
    """
    inputs, output = open_job(spark, source, output_root)
    lines = inputs.lines(libraries.READ_LISTS)
    dictionary = inputs.table("aurum_medcode")
    converted = materialize(translation.read_to_aurum(lines, dictionary))
    extras = materialize(expansion.expand_by_concept(converted, dictionary))
    entries = union_by_name(
        converted.withColumn("origin", F.lit("converted")),
        extras.withColumn("origin", F.lit("extra")),
    )
    path = relative_path("list_path")
    path = F.when(
        F.col("origin") == "extra", add_stem_suffix(path, EXTRA_SUFFIX)
    ).otherwise(path)
    output_paths = resolve_output_paths(
        entries.select("list_path", "origin").distinct(), path
    )
    # Input lists never come from hidden folders, so no other output can collide with _displaced/.
    final_path = F.expr(
        "if(list_path = written_from, '', '_displaced/') || output_path"
    )
    collisions = output_paths.filter("collides").withColumn("written_to", final_path)
    collisions = output.write_table("convert_and_expand_collisions", collisions)
    output_df = skew_join(entries, collisions, ["list_path", "origin"], "left")
    path = F.coalesce("written_to", path)
    output.write_codelists(
        "convert_and_expand", output_df, AURUM_MEDICAL, path, ["medcodeid"]
    )
    return entries


def exclude_codes(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    pairs: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Remove from each ``<stem>_extra.txt`` the codes that are already in ``<stem>.txt``.

    Alternatively, pass ``pairs`` of relative Aurum list paths: a list and the list to subtract
    from it. Line order is preserved. A list with no remaining codes is written as a header-only
    file.
    """
    inputs, output = open_job(spark, source, output_root)
    entries = to_aurum_entries(
        inputs.lines(ListScope("snomed", (".txt",), hidden_folders=True))
    )
    if pairs is None:
        candidates = entries.filter(strip_extension("list_path").endswith(EXTRA_SUFFIX))
        exclusions = entries.withColumn(
            "list_path", add_stem_suffix("list_path", EXTRA_SUFFIX)
        )
    else:
        pairs_df = publishing.create_exclusion_pairs(spark, pairs, "snomed")
        candidates = skew_join(
            entries, pairs_df.select("list_path").distinct(), "list_path"
        )
        exclusions = skew_join(
            entries.withColumnRenamed("list_path", "minus"), pairs_df, "minus"
        )
    remaining = expansion.exclude_codes(candidates, exclusions, "medcodeid")
    remaining = materialize(select_layout_columns(remaining, AURUM_MEDICAL, "line_no"))
    output.write_codelists(
        "exclude_codes",
        remaining,
        AURUM_MEDICAL,
        relative_path("list_path"),
        ["line_no"],
        even_if_empty=candidates.select("list_path").distinct(),
    )
    return remaining


def expand_by_substance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the GOLD products that share a drug substance with a list but are not in it."""
    inputs = open_inputs(spark, source)
    lines = inputs.lines(libraries.PRODUCT_LISTS)
    return expansion.expand_by_substance(lines, inputs.table("gold_prodcode"))


def _find_extra_codes(inputs: Inputs) -> DataFrame:
    lines = inputs.lines(libraries.AURUM_LISTS)
    list_codes = select_keys(
        lines, medcodeid="code", snomedctconceptid="snomedctconceptid"
    )
    return materialize(
        expansion.expand_by_concept(list_codes, inputs.table("aurum_medcode"))
    )


def _publish_report(inputs: Inputs, output: Output, extras: DataFrame) -> DataFrame:
    name = add_stem_suffix(get_file_name("list_path"), EXTRA_SUFFIX)
    lists = inputs.files(libraries.AURUM_LISTS).withColumn("name", name)
    overlap = expansion.find_sibling_overlap(
        extras, inputs.lines(libraries.AURUM_LISTS)
    )
    report, overlap = materialize_all(
        with_list_sizes(lists, extras, "extra_count"), overlap
    )
    cells = {"present_in_other_files": expansion.format_overlap_summary(overlap)}
    output.write_report(
        "expansion_report.txt", report, EXPANSION_REPORT, REPORT_ORDER, cells
    )
    return with_long_cells(report, cells)
