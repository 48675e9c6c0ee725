"""Store, update and validate the dictionaries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import libraries
from codeweft.concurrency import run_concurrently
from codeweft.functions.paths import relative_path
from codeweft.layouts import AURUM_MEDICAL, Layout
from codeweft.operators import changes, translation
from codeweft.operators.audit import find_dangling_references
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.operators.vocabulary import filter_by_vocabulary
from codeweft.plans.translation import publish_mirrored
from codeweft.schemas import conform_to_schema
from codeweft.sources.inputs import SourceLike, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize
from codeweft.storage.store import TableStore

VERSION_TABLE = "aurum_medcode_version"
QUARANTINE_TABLE = "aurum_medcode_quarantine"


def dictionary_snapshot(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
    table: str = "gold_medcode",
    append: bool = False,
) -> DataFrame:
    """Load a dictionary into its stored table and read it back with all columns as strings.

    ``store`` defaults to a folder under the output root; pass another to use e.g. a database.
    """
    inputs, output = open_job(spark, source, output_root)
    store = store or output.store("dictionaries")
    tables = {table: inputs.table(table)}
    if append:
        store.commit(append=tables)
    else:
        store.commit(replace=tables)
    return conform_to_schema(store.read(table), table, as_text=True)


def dictionary_upsert(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Merge the change feed into the stored Aurum medical dictionary.

    The store is initialized from ``aurum_medcode``. The most recently issued change takes
    precedence, so the merge is idempotent and the feed can be applied in arbitrary batches.
    Invalid changes are quarantined with a reason.

    Only superseding versions are appended to the stored table. The table is compacted when it
    has more outdated versions than current ones.
    """
    inputs, output = open_job(spark, source, output_root)
    store = store or output.store("dictionaries")
    updates = inputs.table("medcode_updates")
    stored = store.read(VERSION_TABLE)
    incoming = changes.changes_to_versions(updates)
    invalid = changes.find_invalid_changes(updates).distinct()
    if stored is None:
        snapshot = changes.snapshot_to_versions(inputs.table("aurum_medcode"))
        merged = changes.get_latest_versions(union_by_name(snapshot, incoming))
        store.commit(replace={VERSION_TABLE: merged, QUARANTINE_TABLE: invalid})
        return changes.get_active_entries(store.read(VERSION_TABLE))

    new_versions = changes.get_superseding_versions(stored, incoming)
    store.commit(
        append={
            VERSION_TABLE: new_versions,
            QUARANTINE_TABLE: invalid.subtract(store.read(QUARANTINE_TABLE)),
        }
    )
    stored = store.read(VERSION_TABLE)
    if stored.agg(F.count("*") > 2 * F.approx_count_distinct("medcodeid")).first()[0]:
        store.commit(replace={VERSION_TABLE: changes.get_latest_versions(stored)})
    return changes.get_active_entries(
        changes.get_latest_versions(store.read(VERSION_TABLE))
    )


def dictionary_history(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Write the SCD Type 2 history of each Aurum entry's Read code and concept.

    The history makes past conversions reproducible. ``valid_from`` is null for the initial
    snapshot version, and ``valid_to`` is null for the current version.
    """
    inputs, output = open_job(spark, source, output_root)
    versions = union_by_name(
        changes.snapshot_to_versions(inputs.table("aurum_medcode")),
        changes.changes_to_versions(inputs.table("medcode_updates")),
    )
    return output.write_table(
        "dictionary_history", changes.build_scd2_history(versions)
    )


def dictionary_change_impact(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Find the Aurum codes that the change feed adds to or removes from each converted Read list.

    Only affected lists are reconverted. A list that loses all its codes is written as a
    header-only file.
    """
    inputs, output = open_job(spark, source, output_root)
    lines = inputs.lines(libraries.READ_LISTS)
    dictionary = inputs.table("aurum_medcode")
    versions = changes.changes_to_versions(inputs.table("medcode_updates"))
    latest = materialize(changes.get_latest_versions(versions))
    impact = materialize(changes.compute_change_impact(lines, dictionary, latest))

    affected = impact.select("list_path").distinct()
    updated = union_by_name(
        dictionary.join(latest, "medcodeid", "left_anti"),
        changes.get_active_entries(latest),
    )
    refreshed = translation.read_to_aurum(
        skew_join(lines, affected, "list_path"), updated
    )
    publish_mirrored(output, "refreshed_lists", refreshed, AURUM_MEDICAL, affected)
    return impact


def refresh_aurum_lists(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Update the manually curated Aurum lists to match the dictionary after the change feed.

    ``action`` classifies each listed id as ``unchanged``, ``updated``, ``deleted`` or ``unknown``.
    Entries newly mapped to one of a list's concepts are ``added``. Unlisted entries that already
    mapped to one are treated as deliberate exclusions and are not added. Writes the refreshed
    lists and a report of counts per action.
    """
    inputs, output = open_job(spark, source, output_root)
    lines = inputs.lines(libraries.AURUM_LISTS)
    dictionary = inputs.table("aurum_medcode")
    latest = changes.get_latest_versions(
        changes.changes_to_versions(inputs.table("medcode_updates"))
    )
    entry_changes = materialize(changes.classify_entry_changes(dictionary, latest))
    refreshed = materialize(changes.refresh_lists(lines, entry_changes))

    active = refreshed.filter("action NOT IN ('deleted', 'unknown')")
    counts = [
        F.count_if(F.col("action") == name).alias(name)
        for name in changes.REFRESH_ACTIONS
    ]
    report = (
        union_by_name(refreshed, lines.select("list_path"))
        .groupBy("list_path")
        .agg(*counts)
    )
    name = "refresh_aurum_lists"
    path = relative_path("list_path")
    run_concurrently(
        spark,
        partial(
            output.write_codelists, name, active, AURUM_MEDICAL, path, ["medcodeid"]
        ),
        lambda: output.write_report(
            f"{name}_report.txt",
            materialize(report),
            Layout.plain(report.columns),
            ["list_path"],
        ),
    )
    return refreshed


def dictionary_integrity(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Check referential integrity across dictionaries.

    Reports dangling code references, which translations silently drop.
    """
    inputs, output = open_job(spark, source, output_root)
    aurum, gold, drugs = inputs.tables("aurum_medcode", "gold_medcode", "dmd_products")
    concept, edges = inputs.tables("concept", "concept_relationship")
    findings = find_dangling_references(
        read_not_in_gold=(aurum.select("cleansedreadcode"), gold.select("readcode")),
        concept_unknown=(
            aurum.select("snomedctconceptid"),
            filter_by_vocabulary(concept, "SNOMED").select("concept_code"),
        ),
        gold_dmd_unknown=(
            inputs.table("gold_prodcode").select("dmdcode"),
            drugs.select("dmd_id"),
        ),
        aurum_dmd_unknown=(
            inputs.table("aurum_prodcode").select("dmdid"),
            drugs.select("dmd_id"),
        ),
        vmp_missing=(
            drugs.filter("dmd_level = 'AMP'").select("vpid"),
            drugs.filter("dmd_level = 'VMP'").select("dmd_id"),
        ),
        edge_source_unknown=(
            edges.select("concept_id_1"),
            concept.select("concept_id"),
        ),
        edge_target_unknown=(
            edges.select("concept_id_2"),
            concept.select("concept_id"),
        ),
    )
    return output.write_table("dictionary_integrity", findings)
