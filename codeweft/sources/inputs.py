"""Where jobs find their input: Parquet tables, a database, or folders of files."""

import logging
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import wraps
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.functions.paths import library_of, get_file_name, strip_extension
from codeweft.libraries import LIST_FORMATS, ListScope, whole_library
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.operators.lists import filter_lists
from codeweft.operators.ordering import assign_ids
from codeweft.schemas import SCHEMAS, conform_to_schema
from codeweft.sources import folders
from codeweft.sources.delimited import (
    FileFormat,
    is_record,
    is_rejected,
    parse_files,
    get_rejected_rows,
)
from codeweft.sources.deliveries import DELIVERY_FORMATS, filter_files_by_kind
from codeweft.storage.database import Database, DatabaseStore
from codeweft.storage.filesystem import SharedPath
from codeweft.storage.output import Output, OutputLike
from codeweft.storage.scratch import materialize, materialize_with_metric

log = logging.getLogger(__name__)

SHEET_FORMAT = FileFormat({f"c{position}": position for position in range(5)})

# A file with another ending may be a list too, but it is no error if it is not.
LIST_EXTENSIONS = (".txt", ".csv")

_MAX_MESSAGE_EXAMPLES = 5


@dataclass(frozen=True)
class Source:
    """The inputs of a job. Folders of files come first, then the database, then ``tables``.

    Attributes:
        tables: folder with ``<table>.parquet`` for the tables of :mod:`codeweft.schemas`.
        database: database that holds some of those tables, typically the dictionaries.
        lists: library name to the folder tree of its list files.
        list_formats: library name to a format other than its usual one.
        endings: library name to the file endings that jobs take in place of their usual ones.
        deliveries: ``list``, ``atc`` or ``xml`` to the folder of such delivered files.
        sheets: ``category`` or ``outline`` to a folder of sheets saved as delimited files.
        ignored_names: names of files that no job should see, in whichever folder.
        skip_unreadable: quarantine unreadable lists, sheets and records instead of failing.
    """

    tables: str | None = None
    database: Database | None = None
    lists: Mapping[str, str] = field(default_factory=dict)
    list_formats: Mapping[str, FileFormat] = field(default_factory=dict)
    endings: Mapping[str, Sequence[str]] = field(default_factory=dict)
    deliveries: Mapping[str, str] = field(default_factory=dict)
    sheets: Mapping[str, str] = field(default_factory=dict)
    ignored_names: Sequence[str] = ()
    skip_unreadable: bool = False


def _once(method: Callable) -> Callable:
    """Remember a method's results, so that a folder is read once however often it is asked for."""

    @wraps(method)
    def remembered(self: "Inputs", *arguments, **keywords):
        call = (method.__name__, arguments, tuple(keywords.items()))
        if call not in self._opened:
            self._opened[call] = method(self, *arguments, **keywords)
        return self._opened[call]

    return remembered


class Inputs:
    """Gives the tables of a :class:`Source` as DataFrames with their declared schemas."""

    def __init__(self, spark: SparkSession, source: Source):
        self.source = source
        # Where unreadable files are quarantined; a job with an output replaces it by that.
        self.output: Output | None = None
        self._spark = spark
        self._opened: dict[tuple, DataFrame] = {}

    @_once
    def table(self, name: str) -> DataFrame:
        """A whole table. Fails at once if it is absent or lacks a column."""
        source = self.source
        if name == "list_files" and source.lists:
            return self._with_stored_libraries(name, map(self.entries, source.lists))
        if name == "list_rows" and source.lists:
            scopes = map(whole_library, source.lists)
            return self._with_stored_libraries(name, map(self.lines, scopes))
        if name == "raw_files" and source.deliveries:
            return conform_to_schema(
                union_by_name(*starmap(self._with_bytes, source.deliveries.items())),
                name,
            )
        if name == "sheet_rows" and source.sheets:
            return conform_to_schema(
                union_by_name(*starmap(self._sheets, source.sheets.items())), name
            )
        return self._stored(name)

    def tables(self, *names: str) -> list[DataFrame]:
        """Several whole tables."""
        return [self.table(name) for name in names]

    def entries(self, library: str) -> DataFrame:
        """The files and folders of a library, as ``list_files``."""
        if library not in self.source.lists:
            return filter_lists(
                self._stored("list_files", library), whole_library(library)
            )
        listing = self._listing(self.source.lists[library])
        return conform_to_schema(_with_list_path(listing, library), "list_files")

    def scope(self, usual: ListScope) -> ListScope:
        """A job's scope with the source's own file endings, if the job goes by endings at all."""
        endings = usual.endings and self.source.endings.get(usual.library)
        return replace(usual, endings=tuple(endings)) if endings else usual

    def files(self, scope: ListScope) -> DataFrame:
        """The ``list_path`` of each list in scope, even if it has no lines."""
        files = self.entries(scope.library).filter(~F.col("is_folder"))
        return filter_lists(files, self.scope(scope)).select("list_path")

    @_once
    def lines(self, scope: ListScope, key: str = "code") -> DataFrame:
        """The lines of the lists in scope, as ``list_rows``. Files must have a ``key`` column."""
        scope = self.scope(scope)
        if scope.library not in self.source.lists:
            return filter_lists(self._stored("list_rows", scope.library), scope)
        root = self.source.lists[scope.library]
        form = (
            self.source.list_formats.get(scope.library) or LIST_FORMATS[scope.library]
        )
        if isinstance(form.fields[key], str):
            form = replace(form, required_header=form.fields[key])
        files = filter_lists(
            _with_list_path(self._files_below(root), scope.library), scope
        )
        surely_lists = ListScope(scope.library, scope.endings or LIST_EXTENSIONS)
        required = surely_lists.takes(F.concat(F.lit(f"{scope.library}/"), "file_path"))
        parsed = folders.read_delimited(files, root, form)
        records = self._records(parsed, root, scope.library, required)
        lines = _with_list_path(records, scope.library).withColumnRenamed(
            "record_no", "line_no"
        )
        absent = [
            name for name in SCHEMAS["list_rows"].names if name not in lines.columns
        ]
        return conform_to_schema(
            lines.withColumns({name: F.lit(None) for name in absent}), "list_rows"
        )

    def parsed_deliveries(self, kind: str) -> DataFrame:
        """The ``list`` or ``atc`` deliveries as the rows of ``parse_files``."""
        form = DELIVERY_FORMATS[kind]
        root = self.source.deliveries.get(kind)
        if root is None:
            return parse_files(
                filter_files_by_kind(self.table("raw_files"), kind), form
            )
        files = filter_files_by_kind(self._delivered_files(), kind)
        return skew_join(folders.read_delimited(files, root, form), files, "file_path")

    def _stored(self, name: str, library: str | None = None) -> DataFrame:
        """A stored table. A database is asked for just the ``library``, if one is given."""
        prefixes = (
            {"list_path": f"{library}/"} if library and self.source.database else {}
        )
        rows = self._find_stored(name, **prefixes)
        if rows is None:
            raise ValueError(f"the source has no table {name}")
        return rows

    @_once
    def _find_stored(self, name: str, **prefixes: str) -> DataFrame | None:
        database = self.source.database
        tables = self.source.tables
        rows = (
            DatabaseStore(self._spark, database).read(name, **prefixes)
            if database
            else None
        )
        if (
            rows is None
            and tables
            and SharedPath(self._spark, f"{tables}/{name}.parquet").exists()
        ):
            rows = self._spark.read.parquet(f"{tables}/{name}.parquet")
        if rows is None:
            return None
        rows = conform_to_schema(rows, name)
        return (
            self._not_ignored(rows, "list_path")
            if "list_path" in rows.columns
            else rows
        )

    def _not_ignored(self, rows: DataFrame, path: str) -> DataFrame:
        ignored = self.source.ignored_names
        return rows.filter(~get_file_name(path).isin(*ignored)) if ignored else rows

    def _with_stored_libraries(
        self, name: str, from_folders: Iterable[DataFrame]
    ) -> DataFrame:
        stored = self._find_stored(name)
        if stored is None:
            return union_by_name(*from_folders)
        return union_by_name(
            *from_folders,
            stored.filter(~library_of("list_path").isin(*self.source.lists)),
        )

    @_once
    def _delivered_files(self) -> DataFrame:
        """The delivery folders as ``raw_files`` without bytes, numbered from the oldest."""
        listed = [
            self._files_below(root).withColumn("folder_kind", F.lit(kind))
            for kind, root in self.source.deliveries.items()
        ]
        folder_kind = F.col("folder_kind")
        extension = F.regexp_extract("file_path", r"\.(xml|xsd)\z", 1)
        return materialize(
            assign_ids(
                union_by_name(*listed),
                ["modified_at", "folder_kind", "file_path"],
                "file_id",
            )
            .withColumn(
                "file_kind",
                F.when(folder_kind == "xml", extension).otherwise(folder_kind),
            )
            .withColumn("received_at", F.col("modified_at"))
            .filter(F.col("file_kind") != "")
        )

    def _with_bytes(self, kind: str, root: str) -> DataFrame:
        files = self._delivered_files().filter(F.col("folder_kind") == kind)
        return materialize(folders.read_whole_files(files, root))

    def _sheets(self, kind: str, root: str) -> DataFrame:
        parsed = folders.read_delimited(self._files_below(root), root, SHEET_FORMAT)
        return self._records(parsed, root, kind, required=F.lit(True)).withColumns(
            {
                "sheet": strip_extension("file_path"),
                "sheet_kind": F.lit(kind),
                "row_no": F.col("record_no"),
            }
        )

    def _records(
        self, parsed: DataFrame, root: str, name: str, required: Column
    ) -> DataFrame:
        """The records of parsed files. An empty file is just a file without records.

        What is unreadable goes to the table ``<name>_unreadable``, unless it is ``required``.
        """
        parsed, rejected = materialize_with_metric(
            parsed.filter("status != 'no_bytes'"), F.count_if(is_rejected())
        )
        if rejected:
            unreadable = get_rejected_rows(parsed, "file_path")
            examples = (
                unreadable.filter(required).drop("record").head(_MAX_MESSAGE_EXAMPLES)
            )
            if examples and not self.source.skip_unreadable:
                shown = ", ".join(f"{row.file_path} ({row.reason})" for row in examples)
                raise ValueError(
                    f"files or records below {root} are unreadable, such as {shown}"
                )
            output = self.output or Output(self._spark)
            output.write_table(f"{name}_unreadable", unreadable)
            log.warning(
                "%d files or records are in %s/%s_unreadable",
                rejected,
                output.root,
                name,
            )
        return parsed.filter(is_record())

    @_once
    def _listing(self, root: str) -> DataFrame:
        return self._not_ignored(folders.list_tree(self._spark, root), "file_path")

    def _files_below(self, root: str) -> DataFrame:
        return self._listing(root).filter(~F.col("is_folder"))


SourceLike = str | os.PathLike | Source | Inputs


def open_inputs(spark: SparkSession, source: SourceLike) -> Inputs:
    """The inputs of a job. A plain path is a folder of Parquet tables."""
    if isinstance(source, Inputs):
        return source
    return Inputs(
        spark, source if isinstance(source, Source) else Source(os.fspath(source))
    )


def open_job(
    spark: SparkSession, source: SourceLike, output_root: OutputLike
) -> tuple[Inputs, Output]:
    """The inputs and the output of a job, which must not lie inside one another."""
    inputs = open_inputs(spark, source)
    output = Output(spark, output_root)
    given = inputs.source
    for location in (
        *given.lists.values(),
        *given.deliveries.values(),
        *given.sheets.values(),
    ):
        folder = SharedPath(spark, location)
        if folder.contains(output.root) or output.root.contains(folder):
            raise ValueError(
                f"the output root {output.root} overlaps the input folder {folder}"
            )
    inputs.output = output
    return inputs, output


def _with_list_path(files: DataFrame, library: str) -> DataFrame:
    return files.withColumn("list_path", F.concat(F.lit(f"{library}/"), "file_path"))
