from collections import Counter

from pyspark.sql import functions as F

from codeweft.operators import compact
from codeweft.operators.compact import OrdinalEncoding, aggregate_packed_rows, pack_rows
from tests.support import to_multiset, to_sorted_rows


def test_ordinal_encoding_preserves_order_and_round_trips(spark, many_partitions):
    df = spark.createDataFrame(
        enumerate(["b", "é", "B", "", "b", None]), "id long, code string"
    )
    encoding = OrdinalEncoding(df, "code")
    encoded_df = encoding.encode(df)
    assert to_sorted_rows(encoded_df) == [(0, 3), (1, 4), (2, 2), (3, 1), (4, 3)]
    assert to_sorted_rows(encoding.decode(encoded_df)) == to_sorted_rows(df.dropna())


def test_skewed_key_is_split_into_bounded_packs_across_tasks(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(compact, "TASK_ITEMS", 200)
    df = spark.range(3000).selectExpr(
        "if(id < 2900, 0, id % 7) AS key", "id % 1000 AS item"
    )
    packed_df = pack_rows(df, "item")
    assert max(to_multiset(packed_df, "_items")) == (50,)

    counts_df = aggregate_packed_rows(packed_df, "key", "item", F.count("*"))
    rows = to_sorted_rows(counts_df.withColumn("task", F.spark_partition_id()))
    assert [row[:3] for row in rows] == sorted(
        (*row, n) for row, n in to_multiset(df).items()
    )
    assert max(Counter(task for *_, task in rows).values()) < len(rows) / 2
