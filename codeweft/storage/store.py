"""Table stores with atomic multi-table commits."""

import json
import uuid
from collections.abc import Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from codeweft.concurrency import run_concurrently
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.storage.filesystem import SharedPath

Tables = Mapping[str, DataFrame]

# Number of similarly aged parts compacted into one. Keeps the part count low under frequent writes.
PARTS_PER_MERGE = 8


class TableStore(Protocol):
    """Storage interface that jobs use for catalogs and dictionaries."""

    def read(self, table: str) -> DataFrame | None:
        """Return the table, or None if it has never been written."""

    def commit(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        remove: Tables | None = None,
    ) -> None:
        """Atomically overwrite some tables and append to others.

        ``remove`` maps a table name to a DataFrame containing only the key column. Existing rows
        with those keys are deleted before the table is appended to.
        """


class FolderStore:
    """Table store backed by Parquet parts and versioned commit files listing each table's parts.

    Data is written before the commit file, so readers never see an interrupted run and
    previously read DataFrames stay valid. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = SharedPath(spark, root)
        self._version = 0
        self._state = {"tables": {}, "marks": {}}

    def read(self, table: str) -> DataFrame | None:
        """Return the table as of the latest commit, or None if it has never been written."""
        metadata = self._current()["tables"].get(table)
        return None if metadata is None else self._rows(metadata, metadata["parts"])

    def mark(self, name: str, default: object = None) -> object:
        """Return a metadata value committed with the tables, such as the last applied batch ID."""
        return self._current()["marks"].get(name, default)

    def commit(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        remove: Tables | None = None,
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Atomically apply table changes (see :class:`TableStore`) and set ``marks`` metadata."""
        state, version = self._current(), self._version
        changes = {**(replace or {}), **(append or {})}
        existing = {
            name: state["tables"][name]
            for name in append or {}
            if name in state["tables"]
        }
        for name, metadata in existing.items():
            _check_same_columns(
                name, StructType.fromJson(metadata["schema"]), changes[name].schema
            )

        write_tasks = [
            partial(self._write, name, existing.get(name), df, (remove or {}).get(name))
            for name, df in changes.items()
        ]
        tables = state["tables"] | dict(
            zip(changes, run_concurrently(self._spark, *write_tasks))
        )

        temp_file = self.root / f"_commits/draft-{uuid.uuid4().hex}"
        temp_file.create_text(
            json.dumps({"tables": tables, "marks": state["marks"] | (marks or {})})
        )
        temp_file.move_to(self._commit_file(version + 1))

    def _write(
        self,
        table: str,
        metadata: dict | None,
        df: DataFrame,
        delete_keys_df: DataFrame | None,
    ) -> dict:
        """Write a new part, storing delete keys separately, and return the updated metadata."""
        metadata = metadata or {"schema": df.schema.jsonValue(), "parts": []}
        parts = [*metadata["parts"], self._write_part(table, df)]
        removals = dict(metadata.get("removals", {}))
        if delete_keys_df is not None and len(parts) > 1:
            removals[parts[-1]] = self._write_part(table, delete_keys_df.distinct())
        num_changes = metadata.get("changes", len(metadata["parts"])) + 1
        metadata = metadata | {
            "parts": parts,
            "removals": removals,
            "changes": num_changes,
        }

        # Tiered compaction: each carry in the base-PARTS_PER_MERGE change count merges one more
        # tier. Deletes apply to all earlier parts, so any pending delete makes it a full compaction.
        num_to_merge = 1
        while num_changes % PARTS_PER_MERGE == 0:
            num_changes = num_changes // PARTS_PER_MERGE
            num_to_merge = num_to_merge + PARTS_PER_MERGE - 1
        if num_to_merge == 1:
            return metadata
        retained_parts = [] if removals else parts[:-num_to_merge]
        merged_part = self._write_part(
            table, self._rows(metadata, parts[len(retained_parts) :]).hint("rebalance")
        )
        return metadata | {"parts": [*retained_parts, merged_part], "removals": {}}

    def _rows(self, metadata: dict, parts: list[str]) -> DataFrame:
        def read_parts(names: list[str]) -> DataFrame:
            reader = self._spark.read.schema(StructType.fromJson(metadata["schema"]))
            return reader.parquet(*[f"{self.root}/{name}" for name in names])

        removals = metadata.get("removals", {})
        last_delete_idx = max(
            (i for i, part in enumerate(parts) if part in removals), default=None
        )
        if last_delete_idx is None:
            return read_parts(parts)
        keys_df = self._spark.read.parquet(
            f"{self.root}/{removals[parts[last_delete_idx]]}"
        )
        older_df = skew_join(
            self._rows(metadata, parts[:last_delete_idx]),
            keys_df,
            keys_df.columns,
            "left_anti",
        )
        return union_by_name(read_parts(parts[last_delete_idx:]), older_df)

    def _write_part(self, table: str, df: DataFrame) -> str:
        part = f"{table}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{part}")
        return part

    def _commit_file(self, version: int) -> SharedPath:
        return self.root / f"_commits/{version:010d}.json"

    def _current(self) -> dict:
        """Return the latest commit, using exponential search to keep long histories cheap."""
        latest_version, step = self._version, 1
        while step:
            if self._commit_file(latest_version + step).exists():
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self._version:
            self._state = json.loads(self._commit_file(latest_version).read_text())
            self._version = latest_version
        return self._state


def _check_same_columns(
    table: str, table_schema: StructType, new_schema: StructType
) -> None:
    if {f.simpleString() for f in table_schema} != {
        f.simpleString() for f in new_schema
    }:
        raise ValueError(
            f"cannot append {new_schema.simpleString()} to {table}, which is {table_schema.simpleString()}"
        )
