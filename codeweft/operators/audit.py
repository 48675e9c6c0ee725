"""Audit code list translations for matched, missing and ambiguous codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.paths import get_file_name
from codeweft.functions.text import null_to_empty
from codeweft.layouts import AURUM_MEDICAL
from codeweft.operators.crosswalks import map_concepts_to_read_codes
from codeweft.operators.joins import (
    compute_set_membership,
    skew_join,
    union_by_name,
    with_group_size,
)
from codeweft.operators.lists import (
    select_distinct_keys,
    drop_blank_keys,
    join_list_metrics,
    with_list_sizes,
    lookup_codes,
    select_keys,
)
from codeweft.operators.ordering import assign_ids

# Report rows are sorted by list name, with the path as a tiebreaker.
REPORT_ORDER = ("name", "list_path")

EVENT_COLUMNS = ("clinicalevents", "immunisationevents", "referralevents", "testevents")


def count_conversions(
    lists: DataFrame, members: DataFrame, converted: DataFrame
) -> DataFrame:
    """Return each list's ``name``, its ``original_count`` and ``converted``, and their difference.

    ``not_converted`` is negative when one-to-many matches add more rows than unmatched codes drop.
    """
    counts = with_list_sizes(
        with_list_sizes(lists, members, "original_count"), converted, "converted"
    )
    return counts.withColumns(
        {
            "name": get_file_name("list_path"),
            "not_converted": F.expr("original_count - converted"),
        }
    )


def count_entries_per_read_code(aurum_medcode: DataFrame) -> DataFrame:
    """Count the distinct Aurum entries for each Read ``code``, as ``match_count``."""
    return (
        drop_blank_keys(aurum_medcode, "cleansedreadcode")
        .groupBy(F.col("cleansedreadcode").alias("code"))
        .agg(F.count_distinct("medcodeid").alias("match_count"))
    )


def count_gold_entries_per_concept(
    aurum_medcode: DataFrame, gold_medcode: DataFrame
) -> DataFrame:
    """Count the GOLD entries for each SNOMED ``code`` that maps to GOLD, as ``match_count``."""
    read_code_counts = gold_medcode.groupBy("readcode").agg(
        F.count_distinct("medcode").alias("n")
    )
    return (
        skew_join(
            map_concepts_to_read_codes(aurum_medcode), read_code_counts, "readcode"
        )
        .groupBy(F.col("snomedctconceptid").alias("code"))
        .agg(F.sum("n").alias("match_count"))
    )


def add_match_counts(codes: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Add ``match_count`` to the output of ``count_lines_per_code``; unmatched codes get 0."""
    return skew_join(codes, match_counts, "code", "left").fillna(0, "match_count")


def audit_conversion(lists: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each list's ``name``, conversion counts and ``missing_count``.

    ``matches`` is the output of :func:`add_match_counts`.
    """
    metrics = matches.groupBy("list_path").agg(
        F.sum("match_count").alias("converted"),
        F.sum(F.col("line_count") - F.col("match_count")).alias("not_converted"),
        F.count_if(F.col("match_count") == 0).alias("missing_count"),
    )
    return join_list_metrics(
        lists.withColumn("name", get_file_name("list_path")), metrics
    )


def find_missing_codes(matches: DataFrame) -> DataFrame:
    """Return each list's unmatched codes, as items to concatenate into a report cell."""
    return _to_report_items(matches.filter("match_count = 0"))


def find_ambiguous_codes(matches: DataFrame) -> DataFrame:
    """Return each list's codes with several matches, as items to concatenate into a report cell."""
    return _to_report_items(matches.filter("match_count > 1"))


def find_ambiguous_entries(lines: DataFrame, aurum_medcode: DataFrame) -> DataFrame:
    """Return all Aurum entries for each listed Read code that has several ``candidates``."""
    entries = drop_blank_keys(aurum_medcode, "cleansedreadcode").distinct()
    ambiguous = with_group_size(entries, "cleansedreadcode", "candidates").filter(
        "candidates > 1"
    )
    members = select_keys(lines, cleansedreadcode="code").distinct()
    return skew_join(members, ambiguous, "cleansedreadcode").select(
        "list_path", *AURUM_MEDICAL.columns, "candidates"
    )


def with_event_counts(df: DataFrame, gold_medcode: DataFrame) -> DataFrame:
    """Add ``event_count``: the number of GOLD events recorded for each row's Read ``code``."""
    total_events = sum(F.coalesce(column, F.lit(0)) for column in EVENT_COLUMNS)
    event_counts = (
        gold_medcode.select("medcode", "readcode", *EVENT_COLUMNS)
        .distinct()
        .groupBy(F.col("readcode").alias("code"))
        .agg(F.sum(total_events).alias("event_count"))
    )
    return skew_join(df, event_counts, "code", "left").fillna(0, "event_count")


def event_weighted_coverage(matches: DataFrame, gold_medcode: DataFrame) -> DataFrame:
    """Compute the fraction of each list's recorded events that belong to matched codes."""
    has_match = F.col("match_count") > 0
    return (
        with_event_counts(matches, gold_medcode)
        .groupBy("list_path")
        .agg(
            F.count("*").alias("code_count"),
            F.count_if(has_match).alias("converted_codes"),
            F.sum("event_count").alias("total_events"),
            F.sum(F.when(has_match, F.col("event_count")).otherwise(0)).alias(
                "converted_events"
            ),
        )
        .withColumn("coverage", F.try_divide("converted_events", "total_events"))
    )


def missing_code_ranking(matches: DataFrame, gold_medcode: DataFrame) -> DataFrame:
    """Rank unmatched codes by the number of lists affected, then by event count."""
    missing = (
        matches.filter("match_count = 0")
        .groupBy("code")
        .agg(F.count("*").alias("list_count"), F.sum("line_count").alias("line_count"))
    )
    order = [F.desc("list_count"), F.desc("event_count"), "code"]
    return assign_ids(with_event_counts(missing, gold_medcode), order, "priority")


def compute_round_trip_drift(
    lines: DataFrame, aurum_medcode: DataFrame, gold_medcode: DataFrame
) -> DataFrame:
    """Count each list's Read codes kept, lost and gained by mapping to SNOMED and back to GOLD."""
    crosswalk = select_distinct_keys(
        aurum_medcode, "cleansedreadcode", "snomedctconceptid"
    )
    crosswalk = crosswalk.toDF("readcode", "concept")
    reverse_crosswalk = skew_join(
        crosswalk,
        select_distinct_keys(gold_medcode, "readcode"),
        "readcode",
        "left_semi",
    )

    original_codes = select_keys(lines, readcode="code").distinct()
    concepts = skew_join(original_codes, crosswalk, "readcode").select(
        "list_path", "concept"
    )
    round_trip_codes = lookup_codes(concepts, reverse_crosswalk, "concept")
    return (
        compute_set_membership(
            ["list_path", "readcode"], at_start=original_codes, at_end=round_trip_codes
        )
        .groupBy("list_path")
        .agg(
            F.count_if(F.expr("at_start AND at_end")).alias("kept"),
            F.count_if(~F.col("at_end")).alias("lost"),
            F.count_if(~F.col("at_start")).alias("gained"),
        )
    )


def compare_strategies(key: str, **results: DataFrame) -> DataFrame:
    """Count each list's distinct keys in each result, in their intersection and in their union."""
    in_all = F.array_min(F.array(*results))
    return (
        compute_set_membership(["list_path", key], **results)
        .groupBy("list_path")
        .agg(
            *[F.count_if(name).alias(name) for name in results],
            F.count_if(in_all).alias("in_all"),
            F.count("*").alias("in_any"),
        )
    )


def find_stale_lines(lines: DataFrame, aurum_medcode: DataFrame) -> DataFrame:
    """Find Aurum list lines with a missing or unknown ID, or that differ from the dictionary."""
    entries = aurum_medcode.select(
        F.col("medcodeid").alias("code"),
        F.struct("snomedctconceptid", "cleansedreadcode", "term").alias("entry"),
    ).distinct()

    def build_finding(
        name: str, list_col: str | None = None, dict_col: str | None = None
    ) -> Column:
        values = [
            F.col(c) if c else F.lit(None).cast("string") for c in (list_col, dict_col)
        ]
        return F.struct(
            F.lit(name).alias("finding"),
            values[0].alias("list_value"),
            values[1].alias("dictionary_value"),
        )

    first_finding = F.when(null_to_empty("code") == "", build_finding("no_id"))
    first_finding = first_finding.when(
        F.col("entry").isNull(), build_finding("unknown_id")
    )
    for name, list_col, dict_col in [
        ("concept", "snomedctconceptid", "entry.snomedctconceptid"),
        ("read_code", "alt_code", "entry.cleansedreadcode"),
        ("term", "term", "entry.term"),
    ]:
        first_finding = first_finding.when(
            null_to_empty(list_col) != null_to_empty(dict_col),
            build_finding(name, list_col, dict_col),
        )
    return (
        skew_join(lines, entries, "code", "left")
        .withColumn("first", first_finding)
        .filter(F.col("first").isNotNull())
        .select("list_path", "line_no", "code", "first.*")
    )


def find_dangling_references(**checks: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Find child keys missing from the parent, for each named (child, parent) one-column pair.

    All checks share one aggregation, so hot keys are partially aggregated before the shuffle.
    """

    def tag_values(name: str, df: DataFrame, is_parent: bool) -> DataFrame:
        return df.select(
            F.lit(name).alias("check_name"),
            df[0].cast("string").alias("bad_value"),
            F.lit(is_parent).alias("known"),
        )

    tagged_dfs = [
        tag_values(name, df, is_parent)
        for name, pair in checks.items()
        for df, is_parent in zip(pair, (False, True))
    ]
    return (
        drop_blank_keys(union_by_name(*tagged_dfs), "bad_value")
        .groupBy("check_name", "bad_value")
        .agg(F.count("*").alias("row_count"), F.bool_or("known").alias("known"))
        .filter(~F.col("known"))
        .drop("known")
    )


def _to_report_items(codes: DataFrame) -> DataFrame:
    return codes.selectExpr(
        "list_path", "array(code) AS item", "';' AS lead", "code AS text"
    )
