"""Apply changes to the Aurum medical dictionary and report their impact.

A *version* is an entry's eight fields plus ``update_id``, ``issued_at`` and ``deleted``. Snapshot
rows have no timestamp, so every change supersedes them. Deletes are kept as tombstones, which
prevents an older, late-arriving change from restoring an entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.layouts import AURUM_MEDICAL
from codeweft.operators.joins import (
    get_latest_records,
    skew_join,
    union_by_name,
    tiled_join,
)
from codeweft.operators.lists import drop_blank_keys, select_keys
from codeweft.operators.ordering import (
    assign_blocks_by_range,
    forward_fill,
    with_running_sum,
)
from codeweft.storage.scratch import materialize

CHANGE_TYPES = ("upsert", "delete")
REFRESH_ACTIONS = ("unchanged", "updated", "added", "deleted", "unknown")

_TRACKED_COLUMNS = ("cleansedreadcode", "snomedctconceptid")


def _rejection_reason() -> Column:
    return (
        F.when(F.col("medcodeid").isNull(), "no_medcodeid")
        .when(F.col("issued_at").isNull(), "no_issued_at")
        .when(
            ~F.col("change_type").isin(*CHANGE_TYPES).eqNullSafe(True),
            "unknown_change_type",
        )
    )


def find_invalid_changes(updates: DataFrame) -> DataFrame:
    """Return the changes that fail validation, each with a rejection ``reason``."""
    return updates.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def changes_to_versions(updates: DataFrame) -> DataFrame:
    """Convert valid changes to the version schema."""
    deleted = (F.col("change_type") == "delete").alias("deleted")
    valid_updates = updates.filter(_rejection_reason().isNull())
    return valid_updates.select(
        *AURUM_MEDICAL.columns, "update_id", "issued_at", deleted
    )


def snapshot_to_versions(aurum_medcode: DataFrame) -> DataFrame:
    """Convert a dictionary snapshot to the version schema."""
    return aurum_medcode.withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "issued_at": F.lit(None).cast("timestamp"),
            "deleted": F.lit(False),
        }
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each entry, regardless of order, duplicates or batching."""
    return get_latest_records(versions, "medcodeid", ["issued_at", "update_id"])


def get_superseding_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming versions that are newer than every other version of their entry."""
    incoming = get_latest_versions(incoming)
    existing = skew_join(stored, incoming, "medcodeid", "left_semi").withColumn(
        "stored", F.lit(True)
    )
    latest = get_latest_records(
        union_by_name(incoming, existing),
        "medcodeid",
        ["issued_at", "update_id", "stored"],
    )
    return latest.filter("stored IS NULL").drop("stored")


def get_active_entries(latest_versions: DataFrame) -> DataFrame:
    """Return the non-deleted entries from :func:`get_latest_versions`, with their ``update_id``."""
    return latest_versions.filter(~F.col("deleted")).select(
        *AURUM_MEDICAL.columns, "update_id"
    )


def build_scd2_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each entry's Read code and SNOMED concept."""
    key, order = ["medcodeid"], ["issued_at"]
    is_active = ~F.col("deleted")
    tracked_cols = [
        F.when(is_active, F.col(name)).alias(name) for name in _TRACKED_COLUMNS
    ]
    state = F.struct(is_active.alias("present"), *tracked_cols)
    events = versions.select(*key, *order, "update_id", state.alias("state"))
    blocks = assign_blocks_by_range(
        get_latest_records(events, key + order, ["update_id"]), key, order
    )

    state, previous_state = F.col("state"), F.col("earlier")
    transitions = forward_fill(blocks, key, order, state, "earlier", before=True)
    transitions = transitions.filter(~state.eqNullSafe(previous_state))
    version_increment = state["present"].cast("long")
    transitions = with_running_sum(
        transitions, key, order, version_increment, "version_no"
    )

    # A transition can close one period and open the next; boundaries are paired by version_no.
    boundaries = F.array(
        F.when(state["present"], _period_boundary(F.col("version_no"), opens=True)),
        F.when(
            previous_state["present"],
            _period_boundary(F.col("version_no") - version_increment, opens=False),
        ),
    )
    is_start = F.col("end.opens")
    return (
        transitions.withColumn("end", F.explode(boundaries))
        .dropna(subset="end")
        .groupBy(*key, "end.version_no")
        .agg(
            *[
                F.max(F.when(is_start, state[name])).alias(name)
                for name in _TRACKED_COLUMNS
            ],
            F.max(F.when(is_start, F.col("issued_at"))).alias("valid_from"),
            F.max(F.when(~is_start, F.col("issued_at"))).alias("valid_to"),
        )
    )


def compute_change_impact(
    lines: DataFrame, aurum_medcode: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return the entries ``gained`` or ``lost`` by each Read list's conversion due to changes.

    ``latest_changes`` has the latest change per entry. Only entries whose Read code changed are
    joined to the lists.
    """
    after = latest_changes.select(
        "medcodeid", F.expr("if(deleted, NULL, cleansedreadcode) AS after")
    )
    before = aurum_medcode.selectExpr(
        "medcodeid", "cleansedreadcode AS before"
    ).distinct()
    code_changes = (
        after.join(before, "medcodeid", "left")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "medcodeid",
            "stack(2, 'lost', before, 'gained', after) AS (effect, readcode)",
        )
    )
    # A list with both the old and the new code loses and gains the entry, which cancels out.
    return (
        skew_join(
            select_keys(lines, readcode="code").distinct(), code_changes, "readcode"
        )
        .groupBy("list_path", "medcodeid")
        .agg(
            F.max(F.struct("effect", "readcode")).alias("move"),
            F.count("*").alias("moves"),
        )
        .filter("moves = 1")
        .select("list_path", "medcodeid", "move.*")
    )


def classify_entry_changes(
    aurum_medcode: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Return the new fields, ``old_concept`` and ``action`` per ID in the old or new dictionary.

    ``latest_changes`` has the latest change per entry.
    """
    entry = F.struct(*AURUM_MEDICAL.columns[1:])
    before = aurum_medcode.select("medcodeid", entry.alias("old")).distinct()
    after = latest_changes.select("medcodeid", "deleted", entry.alias("changed"))
    return (
        before.join(after, "medcodeid", "full")
        .withColumn("new", F.expr("if(deleted, NULL, coalesce(changed, old))"))
        .filter("old IS NOT NULL OR new IS NOT NULL")
        .selectExpr(
            "medcodeid",
            "new.*",
            "old.snomedctconceptid AS old_concept",
            "if(new IS NULL, 'deleted', if(new <=> old, 'unchanged', 'updated')) AS action",
        )
    )


def refresh_lists(lines: DataFrame, entry_changes: DataFrame) -> DataFrame:
    """Join each list's IDs to :func:`classify_entry_changes` and add entries new to its concepts."""
    ids = select_keys(lines, medcodeid="code").distinct()
    listed = materialize(
        skew_join(ids, entry_changes, "medcodeid", "left").fillna("unknown", "action")
    )
    concepts = (
        drop_blank_keys(listed, "old_concept")
        .select("list_path", "old_concept")
        .distinct()
    )
    concept_changes = entry_changes.filter(
        "snomedctconceptid IS DISTINCT FROM old_concept"
    )
    added = tiled_join(
        concepts.toDF("list_path", "snomedctconceptid"),
        concept_changes,
        "snomedctconceptid",
    )
    for existing_keys in (concepts, listed.select("list_path", "medcodeid")):
        added = skew_join(added, existing_keys, existing_keys.columns, "left_anti")
    refreshed = union_by_name(listed, added.withColumn("action", F.lit("added")))
    return refreshed.select("list_path", *AURUM_MEDICAL.columns, "action")


def _period_boundary(version_no: Column, opens: bool) -> Column:
    return F.struct(version_no.alias("version_no"), F.lit(opens).alias("opens"))
