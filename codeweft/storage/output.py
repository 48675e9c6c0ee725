"""Publish directory trees, reports and tables under an output root.

Each output is written under ``_staging`` and renamed into place once complete. The previous
version is moved to ``_replaced``; output from earlier runs is never deleted.
"""

import logging
import os
import time
import uuid
import warnings
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.concurrency import run_concurrently
from codeweft.functions.delimited import format_tsv_line
from codeweft.functions.paths import strip_extension
from codeweft.functions.text import as_column
from codeweft.layouts import Layout
from codeweft.operators.long_cells import FRAGMENT_ORDER, to_report_fragments
from codeweft.storage.filesystem import SharedPath
from codeweft.storage.scratch import (
    materialize,
    materialize_with_metric,
    get_shared_folder,
)
from codeweft.storage.store import FolderStore
from codeweft.storage.trees import TreeWriter

log = logging.getLogger(__name__)

SortOrder = Sequence[Column | str]


def _generate_unique_name() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Destination:
    """Output location and options for a job. Can be passed instead of a plain output root.

    Attributes:
        root: The output root. Defaults to a new directory in the shared folder.
        ending: Overrides the file extension of every list and link file, e.g. ``.tsv``.
        link_files: Whether to write the files that trace each mapped code to its source.
        report: Whether to write the job's report.
        report_name: Overrides the job's default report file name.
        report_folder: The directory for the report. Defaults to the output root.
    """

    root: str | os.PathLike | None = None
    ending: str | None = None
    link_files: bool = True
    report: bool = True
    report_name: str | None = None
    report_folder: str | None = None


OutputLike = str | os.PathLike | Destination | None


class FilesRefused(UserWarning):
    """Warning that some files were rejected. ``refused`` holds each ``path`` and ``reason``.

    To fail the job instead, use ``warnings.simplefilter("error", FilesRefused)``.
    """

    def __init__(self, message: str, refused: DataFrame):
        super().__init__(message)
        self.refused = refused


class Output:
    """Writes the outputs of one or more jobs under a common root."""

    def __init__(self, spark: SparkSession, destination: OutputLike = None):
        if not isinstance(destination, Destination):
            destination = Destination(destination)
        self._spark = spark
        self.root = SharedPath(
            spark,
            destination.root
            or f"{get_shared_folder(spark)}/codeweft-output/{_generate_unique_name()}",
        )
        self.destination = replace(destination, root=str(self.root))

    def list_path(self, path: Column | str) -> Column:
        """Return a list's output path, applying the configured file extension if set."""
        extension = self.destination.ending
        return (
            F.concat(strip_extension(path), F.lit(extension))
            if extension
            else as_column(path)
        )

    def refused(self, name: str) -> DataFrame | None:
        """Return the files rejected when writing directory ``name``, or None if there are none."""
        table_path = self.root / f"{name}_refused"
        rejected_df = (
            self._spark.read.parquet(str(table_path)) if table_path.exists() else None
        )
        return None if rejected_df is None or rejected_df.isEmpty() else rejected_df

    def store(self, name: str) -> FolderStore:
        """Return the table store in directory ``name``, which later runs can merge into."""
        return FolderStore(self._spark, f"{self.root}/{name}")

    @contextmanager
    def replacing(self, name: str) -> Iterator[SharedPath]:
        """Yield an unused staging path and rename it to ``name`` if the block succeeds."""
        with self._staging_folder() as staging_dir:
            yield staging_dir / "output"
            target = self.root / name
            if target.exists():
                target.move_to(
                    self.root / f"_replaced/{_generate_unique_name()}/{name}"
                )
            (staging_dir / "output").move_to(target)
        log.info("wrote %s", target)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a Parquet table and return a DataFrame that reads it back."""
        with self.replacing(name) as staging_path:
            df.write.parquet(str(staging_path))
        return self._spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish multiple tables concurrently."""
        write_tasks = [
            partial(self.write_table, name, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self._spark, *write_tasks)))

    def write_model(self, name: str, model: MLWritable) -> None:
        """Publish a fitted model in Spark ML's native format."""
        with self.replacing(name) as staging_path:
            model.write().session(self._spark).save(str(staging_path))

    def write_codelists(
        self,
        name: str,
        df: DataFrame,
        layout: Layout,
        path: Column | str,
        order: SortOrder,
        even_if_empty: DataFrame | None = None,
    ) -> None:
        """Publish a directory containing one TSV file, with a header, per ``path``.

        Paths with no rows are skipped unless they appear in ``even_if_empty``.
        """
        line = format_tsv_line(layout.columns)
        if even_if_empty is not None:
            df = df.withColumn("line", line).unionByName(
                even_if_empty.withColumn("line", F.lit("")), allowMissingColumns=True
            )
            line = F.col("line")
        if self.destination.ending:
            counts_df = df.groupBy(self.list_path(path)).agg(
                F.count_distinct(path).alias("lists")
            )
            if collision := counts_df.filter("lists > 1").first():
                raise ValueError(
                    f"with the chosen ending, {collision.lists} lists would be {collision[0]}"
                )
        path = self.list_path(path)
        self.write_lines(name, df, path, line, order, layout.encoding, layout.header)

    def write_lines(
        self,
        name: str,
        df: DataFrame,
        path: Column,
        line: Column,
        order: SortOrder,
        encoding: str,
        header: str = "",
    ) -> None:
        """Publish a directory of text files. Unencodable characters are replaced with ``?``.

        Paths that are invalid or would escape the directory are skipped and recorded in the
        ``<name>_refused`` table, which is attached to a :class:`FilesRefused` warning.
        """
        with self.replacing(name) as output_dir:
            rejected_df, count = self._write_files(
                output_dir, df, path, line, order, encoding, header
            )
        if count or (self.root / f"{name}_refused").exists():
            rejected_df = self.write_table(f"{name}_refused", rejected_df)
        if count:
            message = f"{count} files were refused; see {self.root}/{name}_refused"
            warnings.warn(FilesRefused(message, rejected_df), stacklevel=2)

    def write_report(
        self,
        name: str,
        df: DataFrame,
        layout: Layout,
        order: SortOrder,
        long_cells: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Publish a single TSV file with a header, even if there are no rows.

        The layout's trailing columns can be supplied as ``long_cells``, which are streamed.
        """
        options = self.destination
        if not options.report:
            return
        output = (
            Output(self._spark, options.report_folder)
            if options.report_folder
            else self
        )
        name = options.report_name or name
        path = F.lit("report")
        line = format_tsv_line(layout.columns)
        if long_cells:
            plain_cols = layout.columns[: -len(long_cells)]
            long_cols = layout.columns[-len(long_cells) :]
            df = materialize(
                to_report_fragments(
                    df, plain_cols, [long_cells[column] for column in long_cols]
                )
            )
            line = F.col("text")
            order = [*order, *FRAGMENT_ORDER]
        with output.replacing(
            name
        ) as staging_path, output._staging_folder() as temp_dir:
            self._write_files(
                temp_dir, df, path, line, order, layout.encoding, layout.header
            )
            if (temp_dir / "report").exists():
                (temp_dir / "report").move_to(staging_path)
            else:
                staging_path.create_text(layout.header)

    def _write_files(
        self,
        output_dir: SharedPath,
        df: DataFrame,
        path: Column,
        line: Column,
        order: SortOrder,
        encoding: str,
        header: str,
    ) -> tuple[DataFrame, int]:
        """Write the files under ``output_dir`` and return the rejected paths and their count."""
        output_dir.make_folder()
        with self._staging_folder() as temp_dir:
            writer = TreeWriter(
                output_dir.for_tasks(), temp_dir.for_tasks(), header, encoding
            )
            return materialize_with_metric(
                writer.plan(df, path, line, order), F.count("*")
            )

    def _staging_folder(self) -> AbstractContextManager[SharedPath]:
        return (self.root / f"_staging/{_generate_unique_name()}").temporary_folder()
