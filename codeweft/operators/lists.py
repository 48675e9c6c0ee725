"""Common transformations for code list lines, held in one DataFrame keyed by ``list_path``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.paths import (
    is_in_hidden_folder,
    library_of,
    relative_path,
    split_path,
)
from codeweft.functions.text import is_non_empty
from codeweft.layouts import AURUM_MEDICAL, Layout
from codeweft.libraries import ListScope
from codeweft.operators.joins import skew_join


def filter_lists(df: DataFrame, scope: ListScope) -> DataFrame:
    """Keep the rows whose ``list_path`` is in scope."""
    return df.filter(scope.takes(F.col("list_path")))


def filter_visible_coded_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that have a code and are not in a hidden folder, and add their ``library``."""
    visible_lines = lines.filter(
        is_non_empty("code") & ~is_in_hidden_folder(F.col("list_path"))
    )
    return visible_lines.withColumn("library", library_of("list_path"))


def rebase_to_library(df: DataFrame, library: str) -> DataFrame:
    """Rewrite ``list_path`` to the same relative path under ``library``."""
    return df.withColumn(
        "list_path", F.concat(F.lit(f"{library}/"), relative_path("list_path"))
    )


def explode_ancestor_folders(
    df: DataFrame, output_col: str, top_depth: int = 1
) -> DataFrame:
    """Explode each row into one for its ``folder`` and one per ancestor, stored in ``output_col``.

    Depth 1 is the library. Folders above ``top_depth`` are excluded.
    """
    depths = F.sequence(F.lit(1), F.size(split_path("folder")))
    return (
        df.withColumn("_depth", F.explode(depths))
        .filter(F.col("_depth") >= top_depth)
        .withColumn(output_col, F.expr("substring_index(folder, '/', _depth)"))
        .drop("folder", "_depth")
    )


def drop_blank_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop the rows in which any key is null or ``''``."""
    for key in keys:
        df = df.filter(is_non_empty(key))
    return df


def select_keys(lines: DataFrame, **columns: str) -> DataFrame:
    """Select ``list_path`` and the aliased key columns, dropping lines with a blank key.

    ``select_keys(lines, readcode="code")`` selects ``code`` as ``readcode``. Duplicates are kept.
    """
    keys_df = lines.select(
        "list_path", *[F.col(source).alias(alias) for alias, source in columns.items()]
    )
    return drop_blank_keys(keys_df, *columns)


def count_lines_per_code(lines: DataFrame) -> DataFrame:
    """Return each list's distinct non-empty codes with their ``line_count``."""
    grouped = select_keys(lines, code="code").groupBy("list_path", "code")
    return grouped.agg(F.count("*").alias("line_count"))


def select_distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of non-empty keys."""
    return drop_blank_keys(df, *keys).select(*keys).distinct()


def lookup_codes(members: DataFrame, dictionary: DataFrame, key: str) -> DataFrame:
    """Inner-join distinct members to distinct dictionary rows on an exact ``key`` match.

    Both sides are deduplicated before the join, while rows are narrow, so the result is distinct.
    """
    return skew_join(
        members.distinct(), drop_blank_keys(dictionary, key).distinct(), key
    )


def select_layout_columns(
    df: DataFrame, layout: Layout, *leading_cols: str
) -> DataFrame:
    """Select ``list_path``, then ``leading_cols``, then the columns of ``layout``."""
    return df.select("list_path", *leading_cols, *layout.columns)


def to_aurum_entries(lines: DataFrame) -> DataFrame:
    """Map Aurum list lines to the column names of the Aurum dictionary."""
    renamed_df = lines.withColumnsRenamed(
        {"code": "medcodeid", "alt_code": "cleansedreadcode"}
    )
    return select_layout_columns(renamed_df, AURUM_MEDICAL, "line_no")


def join_list_metrics(lists: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join ``metrics`` to ``lists``, filling nulls with 0 or ``''``."""
    return lists.join(metrics, "list_path", "left").fillna(0).fillna("")


def with_list_sizes(lists: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
    """Add each list's row count in ``df``, or 0 if it has no rows."""
    return join_list_metrics(
        lists, df.groupBy("list_path").agg(F.count("*").alias(output_col))
    )


def resolve_output_paths(lists: DataFrame, output_path: Column) -> DataFrame:
    """Add ``output_path``, whether it ``collides`` within its library, and its source list.

    If several lists share an output path, ``written_from`` is the one whose path sorts last.
    """
    outputs = lists.withColumns(
        {"output_path": output_path, "library": library_of("list_path")}
    )
    collisions = (
        outputs.groupBy("library", "output_path")
        .agg(F.max("list_path").alias("winner"), F.count("*").alias("claims"))
        .filter("claims > 1")
    )
    return skew_join(outputs, collisions, ["library", "output_path"], "left").select(
        *lists.columns,
        "output_path",
        F.col("winner").isNotNull().alias("collides"),
        F.coalesce("winner", "list_path").alias("written_from"),
    )
