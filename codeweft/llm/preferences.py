"""Format preference pairs for training as one prompt and two completions with loss masks.

The chosen and rejected conversations usually start with the same turns. Their longest common
prefix is rendered once as the prompt. The remaining turns on each side form its completion, with
a loss mask marking the characters to train on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.arrays import bind_once, prefix_scan
from codeweft.llm.frames import join_lookup
from codeweft.operators.joins import union_by_name
from codeweft.operators.ordering import assign_ids
from codeweft.storage.scratch import materialize, materialize_with_metric

TURNS_PER_PART = 1024
SIDES = ("chosen", "rejected")

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    Each turn is rendered as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.
    The loss mask covers the text and ``closing`` of turns whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))

    def _whole(self, turn: Column) -> Column:
        header = F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))
        return F.concat(header, self._body(turn), F.lit(self.separator))

    def render(self, turns: Column) -> Column:
        return F.array_join(F.transform(turns, self._whole), "")

    def mask(self, turns: Column) -> Column:
        """Return the ``start`` and exclusive ``end`` of each span to train on in the rendered turns."""

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.separator)
            bounds = F.struct(
                (end - F.length(self._body(turn))).alias("start"), end.alias("end")
            )
            return F.when(turn["role"] == self.trained_role, bounds)

        turn_ends = prefix_scan(
            F.transform(turns, lambda turn: F.length(self._whole(turn)))
        )
        return F.array_compact(F.zip_with(turns, turn_ends, build_span))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two tables of turns (conv_id, turn, role, text) by ``conv_id`` and render each pair.

    Returns ``conv_id``, ``part``, ``prompt_turns`` and ``prompt``; ``chosen`` and ``rejected`` with
    their ``*_turns`` and ``*_mask`` (in code points); and ``usable``, which is true when both masks
    are non-empty. Each conversation produces one row (part 0) unless it exceeds ``turns_per_part``
    turns, in which case it is split into parts whose texts can be concatenated in order.

    Turns are sorted by turn number (nulls last), then by role and text, and are compared by role
    and text. Rows are deduplicated, a null role or text becomes an empty string, and a null ID is
    treated as a regular key. A missing side has no turns, and identical sides have empty
    completions. Other columns are ignored.
    """
    turns = union_by_name(*map(_tag_with_side, (chosen, rejected), SIDES))
    oversized_sides = (
        turns.groupBy("conv_id", "side").count().filter(F.col("count") > turns_per_part)
    )
    large_convs = oversized_sides.select(
        "conv_id", F.lit(True).alias("large")
    ).distinct()
    large_convs, has_large_convs = materialize_with_metric(
        large_convs, F.count("*") > 0
    )
    single_part_cols = {"part": F.lit(0), "fork": F.lit(0)}
    if not has_large_convs:
        return _render(_collect_turns(turns.withColumns(single_part_cols)), template)
    turns = join_lookup(turns, large_convs, conv_id=F.col("conv_id"))
    single_part_turns = turns.filter("large IS NULL").withColumns(single_part_cols)
    return _render(
        _collect_turns(
            union_by_name(
                single_part_turns, _assign_parts(turns.filter("large"), turns_per_part)
            )
        ),
        template,
    )


def _tag_with_side(turns: DataFrame, side: str) -> DataFrame:
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    is_turn_null = F.isnull("turn").alias("unnumbered")
    return turns.select(
        "conv_id", F.lit(side).alias("side"), is_turn_null, "turn", *filled_cols
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part``, plus ``fork``, the first part in which the two sides diverge."""
    turns = turns.distinct().withColumn("owner", F.struct("conv_id", "side"))
    numbered = assign_ids(turns, _TURN_SORT_COLUMNS, "place", within=["owner"])
    numbered = materialize(
        numbered.withColumn("part", F.expr(f"(place - 1) div {turns_per_part}"))
    )
    turn_counts = numbered.groupBy("conv_id", "part", "place", "role", "text").count()
    divergence_points = (
        turn_counts.filter("count = 1")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    return join_lookup(numbered, divergence_points, conv_id=F.col("conv_id"))


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's turns into an ordered array of (role, text) structs."""

    def collect_side(side: str) -> Column:
        sorted_turns = F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.struct(*_TURN_SORT_COLUMNS)))
        )
        return F.transform(
            sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
        ).alias(side)

    return turns.groupBy("conv_id", "part", "fork").agg(*map(collect_side, SIDES))


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    turn_matches = F.array_append(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_length = F.when(F.col("part") > F.col("fork"), 0).otherwise(
        F.array_position(turn_matches, False) - 1
    )
    parts = parts.withColumn("prompt_turns", prefix_length.cast("int"))
    completion_cols = []
    for side in SIDES:
        completion_turns = F.slice(side, F.col("prompt_turns") + 1, F.size(side))
        completion_cols += [
            F.size(completion_turns).alias(f"{side}_turns"),
            template.render(completion_turns).alias(side),
            bind_once(completion_turns, template.mask).alias(f"{side}_mask"),
        ]
    prompt = template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias(
        "prompt"
    )
    part = F.col("part").cast("long")
    return parts.select(
        "conv_id", part, "prompt_turns", prompt, *completion_cols
    ).withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))
