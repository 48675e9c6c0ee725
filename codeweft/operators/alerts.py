"""Alerts for Aurum lists whose codes are deleted or moved to another SNOMED concept."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeweft.functions.text import is_non_empty, null_to_empty
from codeweft.operators.joins import skew_join, union_by_name

ALERT_KEY = ["list_path", "medcodeid"]


def get_listed_entries(lines: DataFrame) -> DataFrame:
    """Return the distinct ``medcodeid`` and ``concept`` pairs in each list."""
    concept = null_to_empty("snomedctconceptid").alias("concept")
    coded_lines = lines.dropna(subset="code")
    return coded_lines.select(
        "list_path", F.col("code").alias("medcodeid"), concept
    ).distinct()


def filter_changed_entries(listed_entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the listed entries that appear in ``changes``; no others can trigger an alert."""
    return skew_join(
        listed_entries, changes.select("medcodeid").distinct(), "medcodeid", "left_semi"
    )


def count_concepts_per_entry(listed_entries: DataFrame) -> DataFrame:
    """Return one row per list and entry, with the number of ``concepts`` the list maps it to."""
    return listed_entries.groupBy(*ALERT_KEY).agg(
        F.count("*").cast("int").alias("concepts")
    )


def generate_alerts(
    changes: DataFrame,
    listed_entries: DataFrame,
    concept_counts: DataFrame,
    max_concepts: int,
) -> DataFrame:
    """Generate alerts from deduplicated ``changes``, in the schema of :func:`combine_alerts`.

    Joining every change to every list would explode for a frequently changed entry that is in
    many lists. Instead, a list's move count is the entry's total minus the moves to the list's
    own concepts. A list with n concepts ignores at most n target concepts, so its first and last
    moves are among the n + 1 earliest and latest targets. ``max_concepts`` is the largest n in
    ``concept_counts``.
    """
    time_range_aggs = [
        F.min("issued_at").alias("first_issued_at"),
        F.max("issued_at").alias("last_issued_at"),
    ]
    deletes = changes.filter("deleted").groupBy("medcodeid")
    moves = (
        changes.filter(~F.col("deleted") & is_non_empty("snomedctconceptid"))
        .groupBy("medcodeid", F.col("snomedctconceptid").alias("concept"))
        .agg(F.count("*").alias("moves"), *time_range_aggs)
    )
    totals = union_by_name(
        deletes.agg(F.count("*").alias("deletes"), *time_range_aggs),
        moves.groupBy("medcodeid").agg(F.sum("moves").alias("moves")),
    )
    ignored_moves = skew_join(listed_entries, moves, ["medcodeid", "concept"])

    entry_window = Window.partitionBy("medcodeid")
    boundary_moves = [
        moves.withColumn(
            "rank", F.row_number().over(entry_window.orderBy(order, "concept"))
        )
        .filter(F.col("rank") <= max_concepts + 1)
        .drop("moves")
        for order in (F.asc("first_issued_at"), F.desc("last_issued_at"))
    ]
    ranks = concept_counts.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.col("concepts") + 1))
    )
    move_times = skew_join(ranks, union_by_name(*boundary_moves), ["medcodeid", "rank"])
    return combine_alerts(
        union_by_name(
            skew_join(concept_counts, totals, "medcodeid"),
            ignored_moves.select(*ALERT_KEY, (-F.col("moves")).alias("moves")),
            skew_join(move_times, listed_entries, [*ALERT_KEY, "concept"], "left_anti"),
        )
    )


def combine_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate to one row per alerted list and entry, summing counts and merging time ranges."""
    return (
        alerts.fillna(0, ["deletes", "moves"])
        .groupBy(*ALERT_KEY)
        .agg(
            F.sum("deletes").alias("deletes"),
            F.sum("moves").alias("moves"),
            F.min("first_issued_at").alias("first_issued_at"),
            F.max("last_issued_at").alias("last_issued_at"),
        )
        .filter("deletes + moves > 0")
    )
