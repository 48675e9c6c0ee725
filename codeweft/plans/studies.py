"""Study jobs that draft codelists, publish them, and apply them to patient records."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import libraries
from codeweft.concurrency import run_concurrently
from codeweft.functions.paths import relative_path, add_stem_suffix
from codeweft.layouts import AURUM_MEDICAL, HOSPITAL_CODES, HOSPITAL_LINKS
from codeweft.operators import catalog, cohorts, concepts, publishing, search
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.operators.lists import rebase_to_library, lookup_codes, select_keys
from codeweft.operators.translation import translate_matches_to_aurum
from codeweft.plans.translation import publish_audit, count_read_code_matches
from codeweft.sources.inputs import SourceLike, open_job
from codeweft.storage.catalog import Catalog, CatalogNames
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize
from codeweft.storage.store import TableStore


def search_codelists(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Draft codelists by searching both medical dictionaries for each sheet category's terms.

    A term matches entries that contain all of its words. ``covered`` is false for matches that
    a list built from the category's concepts would miss. Writes the drafts for review.
    """
    inputs, output = open_job(spark, source, output_root)
    category_rows = inputs.table("sheet_rows").filter("sheet_kind = 'category'")
    drafts = search.build_draft_lists(
        category_rows, *inputs.tables("aurum_medcode", "gold_medcode")
    )
    return output.write_table("search_codelists", drafts)


def publish_aurum_library(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
    exclusion_folder: str = "exclusions",
    pairs: Sequence[Sequence[str]] | None = None,
    **names,
) -> DataFrame:
    """Merge translated Read lists with curated Aurum lists, apply exclusions, and publish.

    Lists with the same relative path are merged. Lists under an ``exclusion_folder`` are
    subtracted from the other lists in the same top-level folder. Alternatively, pass ``pairs``
    of relative paths as (list, exclusion list). Returns all candidate rows; only those with a
    null ``excluded_by`` are published.

    Writes the lists and the translation report, and merges the lists into the catalog,
    preserving existing IDs. ``names`` accepts ``tables`` and ``columns``; see
    :class:`~codeweft.storage.catalog.CatalogNames`.
    """
    inputs, output = open_job(spark, source, output_root)
    aurum_catalog = Catalog(
        store or output.store("catalog"), catalog.AURUM, CatalogNames(**names)
    )
    library = catalog.AURUM.scope.library
    dictionary = inputs.table("aurum_medcode")
    matches = count_read_code_matches(inputs)
    members = publishing.merge_origins(
        rebase_to_library(translate_matches_to_aurum(matches, dictionary), library),
        rebase_to_library(
            select_keys(inputs.lines(libraries.AURUM_LISTS), medcodeid="code"), library
        ),
    )
    members = materialize(members)
    if pairs is None:
        members = publishing.exclude_by_folder(members, exclusion_folder)
    else:
        members = publishing.exclude_by_pairs(
            members, publishing.create_exclusion_pairs(spark, pairs, library)
        )
    candidates = materialize(skew_join(members, dictionary.distinct(), "medcodeid"))

    published = candidates.filter("excluded_by IS NULL")
    path = relative_path("list_path")
    files = published.selectExpr("list_path", "false AS is_folder").distinct()
    list_dfs = [
        inputs.files(libraries.READ_LISTS),
        inputs.files(libraries.AURUM_LISTS),
        members,
    ]
    in_scope_paths = (
        rebase_to_library(union_by_name(*list_dfs), library)
        .select("list_path")
        .distinct()
    )
    name = "publish_aurum_library"
    run_concurrently(
        spark,
        partial(
            output.write_codelists, name, published, AURUM_MEDICAL, path, ["medcodeid"]
        ),
        partial(publish_audit, output, inputs.files(libraries.READ_LISTS), matches),
        partial(
            aurum_catalog.merge,
            catalog.build_catalog_nodes(materialize(files)),
            published,
            in_scope_paths,
        ),
    )
    return candidates.select(
        path.alias("relative_path"),
        *AURUM_MEDICAL.columns,
        "origin",
        relative_path("excluded_by").alias("excluded_by"),
    )


def hospital_codelists(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    vocabularies: Sequence[str] = ("ICD10", "OPCS4"),
) -> DataFrame:
    """Derive diagnosis and procedure lists for linked hospital data from the Aurum lists.

    An unmapped concept falls back to its nearest mapped ancestors; ``distance`` is the number
    of hierarchy levels traversed. Writes one directory tree of lists per vocabulary and, if
    enabled, link files that trace each code to its source concepts.
    """
    inputs, output = open_job(spark, source, output_root)
    members = select_keys(inputs.lines(libraries.AURUM_LISTS), medcodeid="code")
    entries = inputs.table("aurum_medcode").selectExpr(
        "medcodeid", "snomedctconceptid AS code"
    )
    concept_tables = inputs.tables("concept", "concept_relationship")
    links = materialize(
        concepts.find_nearest_mappings(
            lookup_codes(members, entries, "medcodeid"), *concept_tables, vocabularies
        )
    )
    codes = materialize(
        links.groupBy("list_path", "vocabulary_id", "concept_code").agg(
            F.max("concept_name").alias("concept_name"),
            F.min("distance").alias("distance"),
            F.count_distinct("start_id").alias("start_count"),
        )
    )

    path = F.concat_ws("/", "vocabulary_id", relative_path("list_path"))
    write_specs = [
        ("hospital_codelists", codes, HOSPITAL_CODES, path, ["concept_code"])
    ]
    if output.destination.link_files:
        link_path = add_stem_suffix(path, "_link")
        write_specs.append(
            ("hospital_links", links, HOSPITAL_LINKS, link_path, HOSPITAL_LINKS.columns)
        )
    run_concurrently(
        spark, *[partial(output.write_codelists, *spec) for spec in write_specs]
    )
    return codes


def codelist_cohorts(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Find each patient's first and last matching observation for every Aurum list.

    Reads the source's ``observations`` table unless a DataFrame with ``patient_id``,
    ``observed_at`` and ``medcodeid`` is provided. Writes the cohorts as a table.
    """
    inputs, output = open_job(spark, source, output_root)
    records = inputs.table("observations") if observations is None else observations
    cohorts_df = cohorts.build_cohorts(inputs.lines(libraries.AURUM_LISTS), records)
    return output.write_table("codelist_cohorts", cohorts_df)
