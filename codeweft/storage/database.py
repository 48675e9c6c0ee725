"""Read and write relational database tables through Spark's JDBC source."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from codeweft.storage.store import Tables

READ_PARTITIONS = 10


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    ``properties`` are passed to Spark's JDBC source (user, password, batchsize and so on).
    ``splits`` maps a table to SQL predicates, one per read partition. By default, a table is
    partitioned on its first column: integers by range, and string codes by their last digit.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    splits: Mapping[str, Sequence[str]] = field(default_factory=dict)


class DatabaseStore:
    """A :class:`~codeweft.storage.store.TableStore` backed by a database.

    Executors load staging tables in parallel; one transaction then copies the rows to the targets.
    """

    def __init__(self, spark: SparkSession, database: Database):
        self._spark = spark
        self._database = database
        self._properties = dict(database.properties)
        self._jvm = spark.sparkContext._jvm
        if driver_class := self._properties.get("driver"):
            # Register the driver so this store's direct connections can use a class from --jars.
            jdbc = self._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(driver_class)

    def read(self, table: str, **prefixes: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist.

        ``prefixes`` maps columns to the prefix their values must start with. The filters are
        pushed down to the database and reapplied in Spark, as the database may be case-insensitive.
        """
        if not self._exists(table):
            return None
        predicates = self._database.splits.get(table) or self._splits(table)
        for column, prefix in prefixes.items():
            pattern = re.sub(r"[^\w/]", "%", prefix, flags=re.ASCII)
            prefix_filter = f"{self._stored_names(table, [column])} LIKE '{pattern}%'"
            predicates = [
                f"({predicate}) AND {prefix_filter}" for predicate in predicates
            ] or [prefix_filter]
        df = self._scan(table, list(predicates))
        for column, prefix in prefixes.items():
            df = df.filter(df[column].startswith(prefix))
        return df

    def commit(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        remove: Tables | None = None,
    ) -> None:
        """Apply changes according to the ``TableStore`` contract, creating any missing tables.

        Replaced tables are emptied and reloaded rather than swapped, to preserve keys and grants.
        """
        writes = {**(replace or {}), **(append or {})}
        staging_tables = []

        def stage(table: str, df: DataFrame) -> str:
            staging_tables.append(
                f"{_validate_table_name(table)}_{uuid.uuid4().hex[:12]}"
            )
            self._write(df, staging_tables[-1])
            return staging_tables[-1]

        try:
            staging_by_table = {table: stage(table, df) for table, df in writes.items()}
            for table, df in writes.items():
                if not self._exists(table):
                    self._write(df.limit(0), table)
            delete_statements = [f"DELETE FROM {table}" for table in replace or {}] + [
                self._delete(stage(table, keys_df), table, *keys_df.columns)
                for table, keys_df in (remove or {}).items()
            ]
            self._in_transaction(
                # Tables are ordered parents first, so delete in reverse to satisfy foreign keys.
                *reversed(delete_statements),
                *[
                    self._copy(staging_by_table[table], table, writes[table].columns)
                    for table in writes
                ],
            )
        finally:
            self._in_transaction(
                *[f"DROP TABLE {name}" for name in staging_tables if self._exists(name)]
            )

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self._spark.read.jdbc(
            self._database.url,
            _validate_table_name(table),
            predicates=predicates or None,
            # Disable predicate pushdown: many databases ignore case or padding when comparing text.
            properties={"pushDownPredicate": "false"} | self._properties,
        )

    def _splits(self, table: str) -> list[str]:
        """Build partition predicates on the first column. Every row matches exactly one."""
        first_field = self._scan(table).schema[0]
        column = self._quoted(first_field.name)
        if isinstance(first_field.dataType, StringType):
            digit_predicates = [f"{column} LIKE '%{digit}'" for digit in range(10)]
            return [
                *digit_predicates,
                f"{column} IS NULL OR NOT ({' OR '.join(digit_predicates)})",
            ]
        if not isinstance(first_field.dataType, IntegralType):
            return []
        with self._connection() as connection:
            query = f"SELECT MIN({column}), MAX({column}) FROM {table}"
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            low = result_set.getLong(1)
            high = result_set.getLong(2)
        boundaries = sorted(
            {
                low + (high - low) * i // READ_PARTITIONS
                for i in range(1, READ_PARTITIONS)
            }
        )
        range_predicates = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{column} IS NULL OR {column} < {boundaries[0]}",
            *range_predicates,
            f"{column} >= {boundaries[-1]}",
        ]

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self._database.url, table, properties=self._properties)

    def _delete(self, staging_table: str, table: str, key_column: str) -> str:
        subquery = f"SELECT {self._quoted(key_column)} FROM {staging_table}"
        return f"DELETE FROM {table} WHERE {self._stored_names(table, [key_column])} IN ({subquery})"

    def _copy(self, staging_table: str, table: str, columns: Sequence[str]) -> str:
        target_columns = self._stored_names(table, columns)
        source_columns = ", ".join(map(self._quoted, columns))
        return f"INSERT INTO {table} ({target_columns}) SELECT {source_columns} FROM {staging_table}"

    def _stored_names(self, table: str, columns: Sequence[str]) -> str:
        """Return a comma-separated list of quoted column names, using the table's casing."""
        stored_columns = {name.lower(): name for name in self._scan(table).columns}
        missing_columns = [
            name for name in columns if name.lower() not in stored_columns
        ]
        if missing_columns:
            raise ValueError(
                f"table {table} lacks the required columns: {', '.join(missing_columns)}"
            )
        return ", ".join(self._quoted(stored_columns[name.lower()]) for name in columns)

    def _quoted(self, name: str) -> str:
        dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._database.url
        )
        return dialect.quoteIdentifier(name)

    def _exists(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            escape = metadata.getSearchStringEscape() or ""
            for candidate_name in {table, table.upper()}:
                pattern = candidate_name.replace("_", f"{escape}_")
                if metadata.getTables(
                    connection.getCatalog(), None, pattern, None
                ).next():
                    return True
        return False

    def _in_transaction(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        properties = self._jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = self._jvm.java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", table):
        raise ValueError(f"{table!r} is not a plain table name")
    return table
