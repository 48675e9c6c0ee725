"""Tests for preference pair formatting. All conversations are synthetic."""

import random

import pytest

from codeweft.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import collect_sorted, table, with_extra_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[", ":", "]", " ")


def get_masked_spans(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt(spark):
    prefix = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prefix,
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "OK"),
        (1, 5, "assistant", "Bye"),
    ]
    rejected = [*prefix, (1, 3, "assistant", "5"), (1, 4, "user", "OK")]
    (row,) = collect_sorted(
        format_preferences(
            table(spark, TURNS_SCHEMA, chosen), table(spark, TURNS_SCHEMA, rejected)
        ),
        "conv_id",
    )
    assert row["prompt"] == (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert (
        row["rejected"]
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nOK<|im_end|>\n"
    )
    assert get_masked_spans(row, "chosen") == ["4 😀<|im_end|>", "Bye<|im_end|>"]
    assert get_masked_spans(row, "rejected") == ["5<|im_end|>"]
    turn_counts = [row[f"{name}_turns"] for name in ("prompt", "chosen", "rejected")]
    assert turn_counts == [3, 3, 2] and row["usable"] and row["part"] == 0


@pytest.mark.parametrize("turns_per_part", [4, 1000])
def test_edge_case_conversations_match_reference(spark, turns_per_part):
    rng = random.Random(5)

    def generate_turn(conv_id: int | None, turn_number: int | None) -> tuple:
        role = rng.choice(["user", "assistant", "assistant", None])
        return (
            conv_id,
            turn_number,
            role,
            rng.choice(["é", "b\n", "", None, "long " * 5000]),
        )

    chosen, rejected = [], []
    for conv_id in [*range(60), None]:
        turn_numbers = [
            *range(rng.choice([1, 3, 8, 30])),
            *rng.choice([[], [], [1, 1], [None]]),
        ]
        turns = [generate_turn(conv_id, turn_number) for turn_number in turn_numbers]
        chosen += turns * rng.choice([0, 1, 1, 1, 1, 2])
        rejected += [
            turn if rng.random() < 0.9 else generate_turn(*turn[:2])
            for turn in turns[: rng.choice([0, 4, 99, 99, 99])]
        ]

    def get_sorted_turns(turns: list[tuple], conv_id: int | None) -> list[tuple]:
        distinct_turns = {
            (n is None, n or 0, r or "", t or "")
            for c, n, r, t in turns
            if c == conv_id
        }
        return [turn[2:] for turn in sorted(distinct_turns)]

    def render(turns: list[tuple]) -> str:
        return "".join(f"[{role}:{text}] " for role, text in turns)

    input_dfs = (
        with_extra_columns(table(spark, TURNS_SCHEMA, side), "part", "fork")
        for side in (chosen, rejected)
    )
    rows = collect_sorted(
        format_preferences(*input_dfs, BRACKET_TEMPLATE, turns_per_part),
        "conv_id",
        "part",
    )
    assert {row["conv_id"] for row in rows} == {turn[0] for turn in chosen + rejected}
    for conv_id in {row["conv_id"] for row in rows}:
        parts = [row for row in rows if row["conv_id"] == conv_id]
        chosen_turns, rejected_turns = get_sorted_turns(
            chosen, conv_id
        ), get_sorted_turns(rejected, conv_id)
        prefix_len = [
            *(a == b for a, b in zip(chosen_turns, rejected_turns)),
            False,
        ].index(False)
        assert "".join(row["prompt"] for row in parts) == render(
            chosen_turns[:prefix_len]
        )
        for side, completion in (
            ("chosen", chosen_turns[prefix_len:]),
            ("rejected", rejected_turns[prefix_len:]),
        ):
            assert "".join(row[side] for row in parts) == render(completion)
            expected_spans = [
                f"{text}]" for role, text in completion if role == "assistant"
            ]
            assert [
                span for row in parts for span in get_masked_spans(row, side)
            ] == expected_spans
            assert all(
                r["prompt_turns"] + r[f"{side}_turns"] <= turns_per_part for r in parts
            )


def test_empty_input_returns_empty_result(spark):
    assert format_preferences(
        table(spark, TURNS_SCHEMA, []), table(spark, TURNS_SCHEMA, [])
    ).isEmpty()
