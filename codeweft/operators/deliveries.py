"""Validate and compare delivered Read lists, given as the output rows of ``parse_files``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.comparison import multiset_difference
from codeweft.operators.joins import get_latest_records, skew_join
from codeweft.operators.lists import select_distinct_keys
from codeweft.operators.ordering import (
    BLOCK_COLUMN,
    assign_blocks_by_range,
    forward_fill,
)
from codeweft.sources.delimited import READABLE, is_readable_file, is_record

# Sort key that orders the deliveries of a path from oldest to newest.
VERSION_ORDER = ["modified_at", "file_id"]


def validate_files(parsed: DataFrame, gold_medcode: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, for readable files, its data quality counts."""
    file_cols = ["file_id", "file_path", "status"]
    code_counts = parsed.groupBy(*file_cols, "readcode").agg(
        F.count_if(is_record()).alias("records"),
        F.count("overlong_record").alias("overlong"),
    )
    known_codes = select_distinct_keys(gold_medcode, "readcode").withColumn(
        "known", F.lit(True)
    )
    record_count = F.col("records")
    has_code = F.col("readcode").isNotNull()
    metrics = {
        "record_count": record_count + F.col("overlong"),
        "overlong_count": F.col("overlong"),
        "null_count": F.when(~has_code, record_count).otherwise(0),
        "unknown_count": F.when(
            has_code & F.col("known").isNull(), record_count
        ).otherwise(0),
        "repeat_count": F.when(has_code, record_count - 1).otherwise(0),
    }
    is_readable = F.col("status") == READABLE
    return (
        skew_join(code_counts, known_codes, "readcode", "left")
        .groupBy(*file_cols)
        .agg(
            *[
                F.sum(F.when(is_readable, metric)).alias(name)
                for name, metric in metrics.items()
            ]
        )
    )


def diff_list_versions(parsed: DataFrame) -> DataFrame:
    """Return the codes whose count changed between consecutive readable versions of a file."""
    versions = parsed.filter(is_readable_file()).select("file_path", *VERSION_ORDER)
    blocks = assign_blocks_by_range(versions, ["file_path"], VERSION_ORDER)
    version_pairs = forward_fill(
        blocks,
        ["file_path"],
        VERSION_ORDER,
        F.col("file_id"),
        "previous_file_id",
        before=True,
    )
    version_pairs = version_pairs.dropna(subset="previous_file_id").drop(
        BLOCK_COLUMN, "modified_at"
    )

    codes = parsed.dropna(subset="readcode").select("file_id", "readcode")
    columns = ["file_path", "file_id", "previous_file_id", "readcode"]
    new_codes, old_codes = (
        skew_join(codes.toDF(join_key, "readcode"), version_pairs, join_key).select(
            *columns
        )
        for join_key in ("file_id", "previous_file_id")
    )
    return multiset_difference(new_codes, old_codes).withColumnRenamed(
        "surplus", "count_change"
    )


def get_latest_list_changes(parsed: DataFrame) -> DataFrame:
    """Return each path's latest readable delivery or removal notice from ``parse_list_changes``."""
    changes = parsed.filter(is_readable_file() | F.col("removed"))
    return deduplicate_changes(changes.select("file_path", *VERSION_ORDER, "removed"))


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each path, regardless of arrival order."""
    return get_latest_records(changes, "file_path", VERSION_ORDER)
