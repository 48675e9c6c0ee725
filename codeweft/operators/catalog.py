"""Convert folder trees into a relational catalog of groups, lists and codes.

A *tree* has one row per group or list: ``library``, ``node_kind``, ``node_id``, ``node_name``,
``list_path`` and ``parent_id``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions import paths
from codeweft.functions.text import is_non_empty
from codeweft.layouts import AURUM_MEDICAL
from codeweft.libraries import CatalogScope
from codeweft.operators.audit import find_dangling_references
from codeweft.operators.deliveries import VERSION_ORDER
from codeweft.operators.joins import get_latest_records, skew_join, union_by_name
from codeweft.operators.lists import explode_ancestor_folders
from codeweft.operators.ordering import assign_ids
from codeweft.storage.scratch import materialize, materialize_with_metric

TREE_COLUMNS = (
    "library",
    "node_kind",
    "node_id",
    "node_name",
    "list_path",
    "parent_id",
)

_NODE_KEY = ("node_kind", "list_path")


@dataclass(frozen=True)
class CatalogProfile:
    """Catalog settings for a library. ``columns`` maps code table columns to line columns."""

    scope: CatalogScope
    columns: Mapping[str, str]
    blank_nulls: bool = False
    numbered: bool = True

    @property
    def keys(self) -> list[str]:
        """The key columns of the code table, which precede ``columns``."""
        return ["list_id", "line_no"] if self.numbered else ["list_id"]


ICD10 = CatalogProfile(CatalogScope("icd10"), {"code": "code", "term": "term"})
OPCS4 = CatalogProfile(
    CatalogScope("opcs4", skip_archives=True),
    {"code": "code", "alt_code": "alt_code", "term": "term"},
    blank_nulls=True,
)
PRODUCTS = CatalogProfile(
    CatalogScope("prodcode", skip_archives=True),
    {
        "prodcode": "code",
        "productname": "term",
        "drugsubstancename": "drugsubstancename",
        "substancestrength": "substancestrength",
        "formulation": "formulation",
        "routeofadministration": "routeofadministration",
    },
    blank_nulls=True,
)
READ = CatalogProfile(
    CatalogScope("readcode"),
    {"readcode": "code", "readterm": "term", "medcode": "alt_code"},
)
PROFILES = (ICD10, OPCS4, PRODUCTS, READ)
# The published Aurum library is generated by a job, so it has no stored lines of its own.
AURUM = CatalogProfile(
    CatalogScope("aurum"),
    {name: name for name in AURUM_MEDICAL.columns},
    numbered=False,
)


def filter_entries_in_scope(entries: DataFrame, scope: CatalogScope) -> DataFrame:
    """Keep the files and folders that are within the catalog's scope."""
    path = F.col("list_path")
    return entries.filter(
        scope.takes(path) | (F.col("is_folder") & scope.takes_folder(path))
    )


def build_catalog_nodes(entries: DataFrame) -> DataFrame:
    """Build list nodes from files, and group nodes from folders and all ancestors, without IDs."""
    folder_path = F.when(F.col("is_folder"), F.col("list_path"))
    folders = entries.select(
        folder_path.otherwise(paths.folder_of("list_path")).alias("folder")
    )
    groups = explode_ancestor_folders(
        folders.distinct(), "list_path", top_depth=2
    ).distinct()
    lists = entries.filter(~F.col("is_folder")).select("list_path")
    return union_by_name(
        groups.withColumn("node_kind", F.lit("group")),
        lists.withColumn("node_kind", F.lit("list")),
    ).withColumn("library", paths.library_of("list_path"))


def assign_node_ids(
    nodes: DataFrame, after_group: int = 0, after_list: int = 0
) -> DataFrame:
    """Add ``node_id``, with separate sequences for groups and lists, ordered by path segments."""
    order = [paths.split_path("list_path")]
    numbered = assign_ids(nodes, order, "node_id", within=["library", "node_kind"])
    id_offset = F.when(F.col("node_kind") == "group", after_group).otherwise(after_list)
    return numbered.withColumn("node_id", F.col("node_id") + id_offset)


def assign_parent_ids(
    numbered: DataFrame, existing_tree: DataFrame | None = None
) -> DataFrame:
    """Build tree rows by adding ``parent_id`` to numbered nodes. It is null for root groups."""
    all_nodes = (
        numbered if existing_tree is None else union_by_name(numbered, existing_tree)
    )
    child_nodes = numbered.withColumns(
        {
            "folder": paths.folder_of("list_path"),
            "node_name": paths.get_file_name("list_path"),
        }
    )
    return skew_join(
        child_nodes, _build_parent_lookup(all_nodes), "folder", "left"
    ).select(*TREE_COLUMNS)


def to_group_table(tree: DataFrame) -> DataFrame:
    """Return a tree's groups in the schema of the catalog's group table."""
    return tree.filter("node_kind = 'group'").selectExpr(
        "node_id AS group_id", "node_name AS group_name", "parent_id AS father_id"
    )


def to_list_table(tree: DataFrame) -> DataFrame:
    """Return a tree's lists in the schema of the catalog's list table."""
    return tree.filter("node_kind = 'list'").selectExpr(
        "node_id AS list_id", "node_name AS list_name", "parent_id AS group_id"
    )


def rebuild_tree(groups: DataFrame, lists: DataFrame, library: str) -> DataFrame:
    """Rebuild a tree from the stored tables by breadth-first traversal from the roots.

    Unreachable nodes are dropped. Nodes of the same kind and path are deduplicated, keeping the
    lowest ID.
    """
    nodes = union_by_name(
        *[
            table.toDF("node_id", "node_name", "parent_id").withColumn(
                "node_kind", F.lit(kind)
            )
            for table, kind in ((groups, "group"), (lists, "list"))
        ]
    )
    nodes = nodes.withColumns(
        {name: F.col(name).cast("long") for name in ("node_id", "parent_id")}
    )
    nodes = get_latest_records(
        nodes, ["node_kind", "node_id"], ["parent_id", "node_name"]
    )
    nodes = materialize(nodes.withColumn("library", F.lit(library)))
    level = nodes.filter("parent_id IS NULL").withColumn("folder", F.lit(library))
    levels = []
    while True:
        level = level.withColumn("list_path", F.concat_ws("/", "folder", "node_name"))
        level = get_latest_records(
            level.withColumn("age", -F.col("node_id")), _NODE_KEY, ["age"]
        )
        level, group_count = materialize_with_metric(
            level.select(*TREE_COLUMNS), F.count_if(F.col("node_kind") == "group")
        )
        levels.append(level)
        if not group_count:
            return union_by_name(*levels)
        level = skew_join(nodes, _build_parent_lookup(level), "parent_id")


def _build_parent_lookup(tree: DataFrame) -> DataFrame:
    groups = tree.filter("node_kind = 'group'")
    return groups.selectExpr("list_path AS folder", "node_id AS parent_id")


def get_list_ids(tree: DataFrame) -> DataFrame:
    """Return the ``list_id`` and ``list_path`` of a tree's lists."""
    return tree.filter("node_kind = 'list'").selectExpr(
        "node_id AS list_id", "list_path"
    )


def catalog_codes(
    lines: DataFrame, tree: DataFrame, profile: CatalogProfile
) -> DataFrame:
    """Build the code table: every line of the tree's lists, with its ``list_id``."""
    fields = [F.col(source).alias(target) for target, source in profile.columns.items()]
    codes = skew_join(lines, get_list_ids(tree), "list_path").select(
        *profile.keys, *fields
    )
    return codes.fillna("", list(profile.columns)) if profile.blank_nulls else codes


def build_sync_plan(
    lists: DataFrame, changes: DataFrame, applied_changes: DataFrame | None
) -> DataFrame:
    """Full outer join catalogued lists to their unapplied changes and assign each a ``status``.

    The removal of an unknown path has a null status. It is kept so that it can be recorded as a
    tombstone, which stops an older delivery of that path from being added later.
    """
    if applied_changes is not None:
        version = F.struct(*VERSION_ORDER)
        last_applied = applied_changes.groupBy("list_path").agg(
            F.max(version).alias("last")
        )
        changes = changes.join(last_applied, "list_path", "left")
        changes = changes.filter(F.col("last").isNull() | (version > F.col("last")))
    in_catalog = F.col("list_id").isNotNull()
    is_removed = F.col("removed")
    status = (
        F.when(is_removed.isNull(), "kept")
        .when(in_catalog, F.when(is_removed, "removed").otherwise("replaced"))
        .when(~is_removed, "added")
    )
    return lists.join(changes, "list_path", "full").select(
        "list_path", "list_id", status.alias("status"), *VERSION_ORDER
    )


def find_orphans(groups: DataFrame, lists: DataFrame, codes: DataFrame) -> DataFrame:
    """Find foreign keys in codes, lists and groups that reference a missing list or group."""
    group_ids = groups.select("group_id")
    return find_dangling_references(
        code_without_list=(codes.select("list_id").fillna(0), lists.select("list_id")),
        list_without_group=(lists.select("group_id").fillna(0), group_ids),
        group_without_father=(groups.select("father_id"), group_ids),
    )


def rollup_group_counts(nodes: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the subgroups, lists, lines and distinct codes in each group's subtree.

    Lines are pre-aggregated to one row per folder and code before being exploded to ancestors.
    """
    folder = paths.folder_of("list_path").alias("folder")
    lists = nodes.filter("node_kind = 'list'")
    groups = nodes.filter("node_kind = 'group'")

    folder_counts = (
        skew_join(lines, lists, "list_path", "left_semi")
        .groupBy(folder, "code")
        .count()
    )
    codes = explode_ancestor_folders(folder_counts, "group_path", top_depth=2).groupBy(
        "group_path", "code"
    )
    codes = codes.agg(F.sum("count").alias("lines"))
    node_folders = union_by_name(
        lists.select(folder, "node_kind"),
        groups.selectExpr("list_path AS folder", "node_kind"),
    )
    return (
        union_by_name(
            explode_ancestor_folders(node_folders, "group_path", top_depth=2), codes
        )
        .groupBy("group_path")
        .agg(
            (F.size(paths.split_path("group_path")) - 1).cast("long").alias("depth"),
            (F.count_if(F.col("node_kind") == "group") - 1).alias("group_count"),
            F.count_if(F.col("node_kind") == "list").alias("list_count"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"),
            F.count_if(is_non_empty("code")).alias("code_count"),
        )
    )


def consolidate_lists(lists: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lists' lines with their ``filename`` and a file ``id`` assigned in name order."""
    files = lists.withColumn("filename", paths.get_file_name("list_path"))
    return skew_join(
        lines, assign_ids(files, ["filename", "list_path"], "id"), "list_path"
    )
