"""Build report cells that concatenate codes, and so grow with the largest list.

Each cell is passed as a DataFrame of *items* with ``list_path``, ``item`` (an array of strings used
as the sort key, unique within the list), ``text``, and ``lead`` (the separator before the item).
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.delimited import format_tsv_line
from codeweft.functions.text import concat_ordered
from codeweft.operators.joins import skew_join, union_by_name

FRAGMENT_ORDER = ("part", "item")


def with_long_cells(df: DataFrame, cells: Mapping[str, DataFrame]) -> DataFrame:
    """Add each cell as a string column, computed only if selected. Each value must fit in one task.

    Items are range-partitioned and concatenated into blocks within each partition, so the final
    aggregation receives only a few strings per cell.
    """
    items = union_by_name(
        *[cell.withColumn("cell", F.lit(name)) for name, cell in cells.items()]
    )
    blocks = (
        items.repartitionByRange("list_path", "cell", "item")
        .withColumn("block", F.spark_partition_id())
        .groupBy("list_path", "cell", "block")
        .agg(
            concat_ordered(F.concat("lead", "text"), "item").alias("text"),
            F.min_by("lead", "item").alias("lead"),
        )
    )

    def concat_cell_blocks(name: str) -> Column:
        text, block = (
            F.when(F.col("cell") == name, F.col(column)) for column in ("text", "block")
        )
        start_pos = F.length(F.min_by("lead", block)) + 1
        return F.substr(concat_ordered(text, block), start_pos).alias(name)

    cell_values = blocks.groupBy("list_path").agg(*map(concat_cell_blocks, cells))
    return df.join(cell_values, "list_path", "left").fillna("", list(cells))


def to_report_fragments(
    df: DataFrame, columns: Sequence[str], cells: Sequence[DataFrame]
) -> DataFrame:
    """Render ``columns`` and then ``cells`` as line fragments, without aggregating whole cells.

    Each row of ``df`` is repeated once per fragment. Writing ``text`` in ``FRAGMENT_ORDER`` yields
    its TSV line: even parts hold the text around the cells, and odd parts hold the cell contents.
    """
    items = union_by_name(
        *[cell.withColumn("cell", F.lit(index)) for index, cell in enumerate(cells)]
    )
    prefixed_text = F.concat("lead", "text")

    def aggregate_per_cell(
        agg_func: Callable[[Column], Column], value: Column
    ) -> Column:
        return F.array(
            [
                agg_func(F.when(F.col("cell") == index, value))
                for index in range(len(cells))
            ]
        )

    summaries = items.groupBy("list_path").agg(
        aggregate_per_cell(F.min, F.col("item")).alias("first_items"),
        aggregate_per_cell(F.max, F.when(prefixed_text.rlike('[\t"\r\n]'), '"')).alias(
            "quotes"
        ),
    )
    lines = df.join(summaries, "list_path", "left")

    quotes = [F.col("quotes")[index] for index in range(len(cells))]
    field_ends = [format_tsv_line(columns, end=""), *quotes]
    field_starts = [
        *[F.concat_ws("", F.lit("\t"), quote) for quote in quotes],
        F.lit("\n"),
    ]
    boundary_texts = F.array(
        [F.concat_ws("", *pair) for pair in zip(field_ends, field_starts)]
    )
    boundary_fragments = lines.select(
        "*", F.posexplode(boundary_texts).alias("cell", "text")
    )

    is_first = F.col("item") == F.get("first_items", "cell")
    escaped_text = F.replace(
        F.when(is_first, F.col("text")).otherwise(prefixed_text),
        F.lit('"'),
        F.lit('""'),
    )
    content_fragments = skew_join(items, lines, "list_path").withColumn(
        "text", escaped_text
    )
    return union_by_name(
        boundary_fragments.selectExpr(*df.columns, "2 * cell AS part", "text"),
        content_fragments.selectExpr(
            *df.columns, "2 * cell + 1 AS part", "text", "item"
        ),
    )
