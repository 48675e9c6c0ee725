"""Read and write one library's tables in the relational catalog. Updates are atomic.

Applications read ``<library>_group``, ``<library>_list`` and ``<library>_code``.
``<library>_tree`` maps their IDs to paths, and ``<library>_change`` tracks the last delivery
or removal applied to each path. :class:`CatalogNames` maps these onto an existing schema.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators import catalog
from codeweft.operators.catalog import CatalogProfile
from codeweft.operators.deliveries import VERSION_ORDER
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.operators.lists import filter_lists
from codeweft.storage.scratch import materialize, materialize_with_metric
from codeweft.storage.store import TableStore


@dataclass(frozen=True)
class CatalogNames:
    """Table and column name overrides, passed as keyword options to jobs that write a catalog.

    Attributes:
        tables: maps ``group``, ``list`` or ``code`` to its physical table name.
        columns: maps a column, such as ``list_id`` or the table-specific ``code.list_id``, to its
            physical name. Use None to omit a column of the code table, such as ``line_no``.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str | None] = field(default_factory=dict)

    def stored_columns(self, table: str, columns: Sequence[str]) -> dict[str, str]:
        """Map a table's logical ``columns`` to physical names, omitting those not stored."""
        mapping = {logical: self.columns.get(logical, logical) for logical in columns}
        mapping = {
            logical: self.columns.get(f"{table}.{logical}", physical)
            for logical, physical in mapping.items()
        }
        return {logical: physical for logical, physical in mapping.items() if physical}


class Catalog:
    """Loads and updates the catalog of the library that ``profile`` describes."""

    def __init__(
        self,
        store: TableStore,
        profile: CatalogProfile,
        names: CatalogNames = CatalogNames(),
    ):
        self._store = store
        self._profile = profile
        self._table_names = names.tables
        logical_columns = {
            "group": ("group_id", "group_name", "father_id"),
            "list": ("list_id", "list_name", "group_id"),
            "code": (*profile.keys, *profile.columns),
        }
        self._column_names = {
            table: names.stored_columns(table, columns)
            for table, columns in logical_columns.items()
        }

    def read(self, table: str) -> DataFrame | None:
        """Read ``group``, ``list``, ``code``, ``tree`` or ``change``; return None if missing."""
        df = self._store.read(self._name(table))
        if df is None or table not in self._column_names:
            return df
        mapping = self._column_names[table]
        return df.select(
            [df[physical].alias(logical) for logical, physical in mapping.items()]
        )

    def codes_with_paths(self) -> DataFrame:
        """Return the stored code table joined with each list's path."""
        codes_df = self.read("code")
        joined_df = skew_join(
            codes_df, catalog.get_list_ids(self.read("tree")), "list_id"
        )
        return joined_df.select("list_id", "list_path", *codes_df.columns[1:])

    def reload(self, nodes_df: DataFrame, lines_df: DataFrame) -> None:
        """Overwrite the catalog after validating referential integrity."""
        tree_df = materialize(
            catalog.assign_parent_ids(catalog.assign_node_ids(nodes_df))
        )
        tables = _build_catalog_tables(
            tree_df, catalog.catalog_codes(lines_df, tree_df, self._profile)
        )
        if orphan := catalog.find_orphans(
            tables["group"], tables["list"], tables["code"]
        ).first():
            raise ValueError(
                f"catalog not loaded: {orphan.check_name} for id {orphan.bad_value}"
            )
        self._store.commit(replace=self._named(tables))

    def append(self, nodes_df: DataFrame, lines_df: DataFrame) -> None:
        """Insert the groups and lists whose paths are new, along with their codes."""
        if self.read("tree") is None:
            self._adopt_stored_tree()
        added_df = self._new_tree_rows(nodes_df)
        codes_df = catalog.catalog_codes(lines_df, added_df, self._profile)
        self._store.commit(
            append=self._named(_build_catalog_tables(added_df, codes_df))
        )

    def merge(
        self, nodes_df: DataFrame, lines_df: DataFrame, emptied_df: DataFrame
    ) -> None:
        """Upsert the groups and lists in ``nodes_df``, replacing their codes with ``lines_df``.

        Codes are deleted from stored lists whose ``list_path`` is in ``emptied_df``. All other
        rows are unchanged.
        """
        self._adopt_stored_tree()
        added_df = self._new_tree_rows(nodes_df)
        tree_df = (
            added_df
            if (stored_df := self.read("tree")) is None
            else union_by_name(added_df, stored_df)
        )
        updated_df = catalog.get_list_ids(tree_df).join(
            union_by_name(nodes_df, emptied_df), "list_path", "left_semi"
        )
        self._store.commit(
            append=self._named(
                _build_catalog_tables(
                    added_df, catalog.catalog_codes(lines_df, tree_df, self._profile)
                )
            ),
            remove=self._named({"code": updated_df.select("list_id")}),
        )

    def sync(self, changes_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Apply the latest change for each path and return the sync status of every list.

        ``changes_df`` has ``list_path``, ``modified_at``, ``file_id`` and ``removed``.
        ``lines_df`` holds the lines of the delivered files, with ``file_id``, ``line_no`` and the
        code table's columns.
        """
        lists_df = catalog.get_list_ids(self.read("tree"))
        changes_df = filter_lists(changes_df, self._profile.scope)
        plan_df, change_count = materialize_with_metric(
            catalog.build_sync_plan(lists_df, changes_df, self.read("change")),
            F.count("file_id"),
        )
        if change_count:
            plan_df = self._apply(plan_df, lines_df)
        code_counts_df = (
            self.read("code").groupBy("list_id").agg(F.count("*").alias("code_count"))
        )
        return (
            plan_df.dropna(subset="status")
            .join(code_counts_df, "list_id", "left")
            .fillna(0, "code_count")
            .select("list_path", "list_id", "status", "file_id", "code_count")
        )

    def _apply(self, plan_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Commit a plan from ``build_sync_plan`` and return it with IDs for the added lists."""
        new_files_df = plan_df.filter("status = 'added'").selectExpr(
            "list_path", "false AS is_folder"
        )
        added_df = self._new_tree_rows(catalog.build_catalog_nodes(new_files_df))
        plan_df = materialize(
            plan_df.join(
                catalog.get_list_ids(added_df).toDF("new_id", "list_path"),
                "list_path",
                "left",
            )
            .withColumn("list_id", F.coalesce("list_id", "new_id"))
            .drop("new_id")
        )

        delivered_df = skew_join(
            lines_df, plan_df.filter("status IN ('added', 'replaced')"), "file_id"
        )
        codes_df = delivered_df.select(*self._profile.keys, *self._profile.columns)
        # Keep every ID ever assigned to a path in the change table, so that IDs are never reused.
        applied_df = plan_df.dropna(subset="file_id").select(
            "list_path", "list_id", *VERSION_ORDER
        )
        removed_df = plan_df.filter("status = 'removed'").select("list_id")
        stale_df = plan_df.filter("status IN ('removed', 'replaced')").select("list_id")
        self._store.commit(
            append=self._named(
                _build_catalog_tables(added_df, codes_df) | {"change": applied_df}
            ),
            remove=self._named(
                {"tree": removed_df, "list": removed_df, "code": stale_df}
            ),
        )
        return plan_df

    def _adopt_stored_tree(self) -> None:
        """Rebuild the tree from stored groups and lists, which other systems may have written."""
        groups_df = self.read("group")
        lists_df = self.read("list")
        if groups_df is not None and lists_df is not None:
            tree_df = catalog.rebuild_tree(
                groups_df, lists_df, self._profile.scope.library
            )
            self._store.commit(
                replace=self._named({"tree": _build_tree_table(tree_df)})
            )

    def _new_tree_rows(self, nodes_df: DataFrame) -> DataFrame:
        """Build tree rows for nodes not yet in the catalog, assigning previously unused IDs."""
        stored_df = self.read("tree")
        if stored_df is not None:
            nodes_df = nodes_df.join(stored_df, ["node_kind", "list_path"], "left_anti")
        nodes_with_ids_df = catalog.assign_node_ids(
            nodes_df,
            after_group=self._highest("group", "group_id"),
            after_list=max(
                self._highest("list", "list_id"), self._highest("change", "list_id")
            ),
        )
        return materialize(catalog.assign_parent_ids(nodes_with_ids_df, stored_df))

    def _highest(self, table: str, column: str) -> int:
        df = self.read(table)
        return 0 if df is None else df.agg(F.max(column)).first()[0] or 0

    def _name(self, table: str) -> str:
        return self._table_names.get(table, f"{self._profile.scope.library}_{table}")

    def _named(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Map tables and columns to their physical names, casting columns to the stored types."""

        def to_physical_schema(table: str, df: DataFrame) -> DataFrame:
            if table not in self._column_names:
                return df
            mapping = self._column_names[table]
            stored_df = self.read(table)
            dtypes = dict((df if stored_df is None else stored_df).dtypes)
            mapped_columns = [column for column in df.columns if column in mapping]
            return df.select(
                [
                    df[column].cast(dtypes[column]).alias(mapping[column])
                    for column in mapped_columns
                ]
            )

        return {
            self._name(table): to_physical_schema(table, df)
            for table, df in tables.items()
        }


def _build_tree_table(tree_df: DataFrame) -> DataFrame:
    return tree_df.withColumn(
        "list_id", F.when(F.col("node_kind") == "list", F.col("node_id"))
    )


def _build_catalog_tables(
    tree_df: DataFrame, codes_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "tree": _build_tree_table(tree_df),
        "group": catalog.to_group_table(tree_df),
        "list": catalog.to_list_table(tree_df),
        "code": codes_df,
    }
