"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for temporary columns, plus names that require quoting.
EXTRA_COLUMNS = (
    *(
        "key",
        "_key",
        "_KEY_HASH",
        "size",
        "_size",
        "_plan",
        "_mix",
        "_epoch",
        "count",
        "token",
    ),
    *(
        "target",
        "label",
        "node",
        "tile",
        "side",
        "c0",
        "c1",
        "_duplicate",
        "_toxicity",
        "a.b c",
    ),
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions from a DDL schema and rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, *additional_names: str) -> DataFrame:
    """Add columns whose names may collide or require quoting, each holding its name as a literal."""
    return df.withColumns(
        {name: F.lit(name) for name in (*EXTRA_COLUMNS, *additional_names)}
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in EXTRA_COLUMNS)


def collect_sorted(df: DataFrame, *keys: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``keys`` (default ``doc_id``) with nulls last."""
    return (
        df.toArrow()
        .sort_by([(key, "ascending") for key in keys or ["doc_id"]])
        .to_pylist()
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
