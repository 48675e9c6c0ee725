import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from codeweft.llm import queries
from codeweft.llm.mixing import cyclic_weights, mix_sources, plan_mixture
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_sorted,
    table,
    with_extra_columns,
)
from tests.support import to_multiset, read_table, to_sorted_rows

SIZED = "doc_id long, source string, words long"
DOCS = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    """Compute targets from cyclic weights 1, 2, 3, redistributing any excess over three epochs."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if weights[name] * scale > 3 * sizes[name]
        }
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_exact_budgets(rows: list[tuple]) -> None:
    """Assert that each source meets its word budget with at most one truncated document.

    Each row is ``(source, size, source_size, target, taken)``.
    """
    sizes = Counter()
    taken = Counter()
    truncated = Counter()
    for source, size, _, _, words in rows:
        sizes[source] += size
        taken[source] += words
        truncated[source] += size > 0 and words % size > 0
    targets = compute_capped_targets(sizes)
    for source, size, source_size, target, words in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert (
            words <= 3 * size
            and abs(words - size * target / max(source_size, 1)) <= size
        )
    assert all(
        abs(taken[name] - targets[name]) <= 0.5 and truncated[name] <= 1
        for name in sizes
    )


def test_every_source_gets_its_exact_budget(spark, many_partitions):
    rng = random.Random(4)
    counts = {"hot": 3000, "a": 3, "B": 150, "é": 400, "": 60, None: 30, "z": 1}
    sources = [name for name, count in counts.items() for _ in range(count)]
    docs = [
        (n, name, rng.choice([0, None, 5, 5, 80, 900]))
        for n, name in enumerate(sources)
    ]
    docs = table(spark, SIZED, [*docs, (-1, "empty", 0), (None, "hot", 100_000)])

    def collect_plan(docs, seed=0):
        plan_df = plan_mixture(
            docs, cyclic_weights(docs, (1, 2, 3)), F.col("words"), seed=seed
        )
        return to_sorted_rows(plan_df.select("doc_id", "source", "mix.*"))

    rows = collect_plan(docs)
    assert_exact_budgets([row[1:] for row in rows])
    assert collect_plan(docs.repartition(7)) == rows != collect_plan(docs, seed=1)


def test_mix_sources_repeats_and_truncates_texts(spark):
    docs = [
        (1, "a", " one\ttwo  three four\n"),
        (2, "b", "x " * 20_000),
        (3, "b", None),
    ]
    docs += [
        (4, None, "p q r s"),
        (4, None, "p q r s"),
        (5, "unweighted", "u"),
        (6, "a", " "),
    ]
    weights = table(spark, WEIGHTS_SCHEMA, [("a", 11.0), ("b", 19_998.0), (None, 4.0)])
    mixed = collect_sorted(
        mix_sources(with_extra_columns(table(spark, DOCS, docs)), weights),
        "doc_id",
        "text",
    )
    assert [row["text"] for row in mixed] == [
        " one\ttwo  three",
        *[" one\ttwo  three four\n"] * 2,
        ("x " * 19_998).rstrip(),
        *["p q"] * 2,
    ]
    assert_extra_columns_preserved(mixed)


@pytest.mark.parametrize("docs", [[], [(1, "a", 0), (2, None, None)]])
def test_plan_mixture_handles_empty_or_zero_size_input(spark, docs):
    sized_df = table(spark, SIZED, docs)
    plan_df = plan_mixture(sized_df, cyclic_weights(sized_df, (1, 2)), F.col("words"))
    assert to_sorted_rows(plan_df, "mix.*") == [(0, 0, 0.0, 0)] * len(docs)


def test_source_mix_meets_budgets_on_sample_data(spark, sample):
    mix_df = queries.source_mix(spark, sample)
    assert to_multiset(mix_df, "doc_id", "size") == Counter(
        (doc["doc_id"], len(doc["text"].encode().split()))
        for doc in read_table(sample, "documents")
    )
    assert_exact_budgets(
        to_sorted_rows(mix_df, "source", "size", "source_size", "target", "taken")
    )
