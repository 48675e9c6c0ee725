"""Load folder trees into the relational catalog, and keep it up to date.

The tables, described in :mod:`codeweft.storage.catalog`, are stored under the output root unless
another ``store``, such as a database, is given. The jobs that write them accept the ``tables``
and ``columns`` options of :class:`~codeweft.storage.catalog.CatalogNames`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.operators import catalog
from codeweft.operators.catalog import CatalogProfile
from codeweft.operators.deliveries import get_latest_list_changes
from codeweft.operators.joins import union_by_name
from codeweft.sources.delimited import is_record
from codeweft.sources.deliveries import parse_list_changes
from codeweft.sources.inputs import Inputs, SourceLike, open_inputs, open_job
from codeweft.storage.catalog import Catalog, CatalogNames
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import materialize
from codeweft.storage.store import TableStore


def catalog_tree(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Assign node and parent ids to the folders and files of the four catalogued libraries.

    Publishes each library's group and list tables, without codes and separately from the catalog.
    """
    inputs, output = open_job(spark, source, output_root)
    nodes = catalog.assign_node_ids(_build_nodes(inputs, *catalog.PROFILES))
    tree = materialize(catalog.assign_parent_ids(nodes))
    tables = {}
    for library in (profile.scope.library for profile in catalog.PROFILES):
        library_nodes = tree.filter(F.col("library") == library)
        tables[f"{library}_group"] = catalog.to_group_table(library_nodes)
        tables[f"{library}_list"] = catalog.to_list_table(library_nodes)
    output.write_tables(tables)
    return tree


def catalog_load_icd10(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
    **names,
) -> DataFrame:
    """Reload the ICD-10 folder tree and its codes into the catalog."""
    return _reload_catalog(
        spark, source, output_root, store, catalog.ICD10, CatalogNames(**names)
    )


def catalog_load_opcs4(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
    **names,
) -> DataFrame:
    """Reload the procedure folder tree and its codes into the catalog, skipping archives."""
    return _reload_catalog(
        spark, source, output_root, store, catalog.OPCS4, CatalogNames(**names)
    )


def catalog_load_products(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
    **names,
) -> DataFrame:
    """Reload the product folder tree and its details into the catalog, skipping archives."""
    return _reload_catalog(
        spark, source, output_root, store, catalog.PRODUCTS, CatalogNames(**names)
    )


def catalog_load_read(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
    **names,
) -> DataFrame:
    """Append the Read folder tree and its codes to the catalog.

    Paths already in the catalog are left unchanged, so reruns are idempotent.
    """
    inputs, output = open_job(spark, source, output_root)
    target_catalog = Catalog(
        store or output.store("catalog"), catalog.READ, CatalogNames(**names)
    )
    target_catalog.append(
        _build_nodes(inputs, catalog.READ), inputs.lines(catalog.READ.scope)
    )
    return target_catalog.codes_with_paths()


def catalog_sync(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    store: TableStore | None = None,
    **names,
) -> DataFrame:
    """Apply list upserts and deletes to the Read catalog, preserving all ids.

    An empty store gets an initial load first. A change is applied only if it is newer than the
    last one applied to its path, so duplicate and late deliveries are safe. ``status`` reports
    what this run did to each list: ``kept``, ``replaced``, ``removed`` or ``added``.
    """
    inputs, output = open_job(spark, source, output_root)
    target_catalog = Catalog(
        store or output.store("catalog"), catalog.READ, CatalogNames(**names)
    )
    parsed_changes = materialize(parse_list_changes(inputs.table("raw_files")))
    if target_catalog.read("tree") is None:
        target_catalog.append(
            _build_nodes(inputs, catalog.READ), inputs.lines(catalog.READ.scope)
        )
    return target_catalog.sync(
        get_latest_list_changes(parsed_changes).withColumnRenamed(
            "file_path", "list_path"
        ),
        parsed_changes.filter(is_record()).withColumnRenamed("record_no", "line_no"),
    )


def catalog_rollup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the subgroups, lists, lines and distinct codes in each catalog group's subtree."""
    inputs = open_inputs(spark, source)
    lines = union_by_name(
        *[inputs.lines(profile.scope) for profile in catalog.PROFILES]
    )
    return catalog.rollup_group_counts(_build_nodes(inputs, *catalog.PROFILES), lines)


def _build_nodes(inputs: Inputs, *profiles: CatalogProfile) -> DataFrame:
    scopes = [profile.scope for profile in profiles]
    entries = [
        catalog.filter_entries_in_scope(inputs.entries(scope.library), scope)
        for scope in scopes
    ]
    return catalog.build_catalog_nodes(union_by_name(*entries))


def _reload_catalog(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike,
    store: TableStore | None,
    profile: CatalogProfile,
    names: CatalogNames,
) -> DataFrame:
    inputs, output = open_job(spark, source, output_root)
    target_catalog = Catalog(store or output.store("catalog"), profile, names)
    target_catalog.reload(_build_nodes(inputs, profile), inputs.lines(profile.scope))
    return target_catalog.codes_with_paths()
