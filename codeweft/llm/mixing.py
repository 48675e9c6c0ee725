"""Mix data sources according to target weights, with an exact token budget per source.

Each source is repeated for as many full epochs as its budget allows. For the final partial epoch,
documents are range-partitioned and sorted by a pseudorandom hash key. A distributed running sum
of their sizes finds the document that exhausts the budget. Only keys and sizes are sorted, which
avoids shuffling the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.frames import join_lookup
from codeweft.llm.words import first_words, word_count
from codeweft.operators.joins import skew_join, unique_column_name
from codeweft.operators.ordering import (
    assign_ids,
    assign_blocks_by_range,
    with_running_sum,
)
from codeweft.storage.scratch import materialize, materialize_with_metric, release


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.select("source").distinct()
    numbered = assign_ids(sources, [F.col("source").asc_nulls_last()], "number")
    weight = F.lit([float(value) for value in cycle])[
        (F.col("number") - 1) % len(cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    token_fraction: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    output_col: str = "mix",
) -> DataFrame:
    """Add or replace ``output_col``, a struct of ``size``, ``source_size``, ``target``, ``taken``.

    ``docs`` must have ``doc_id`` and ``source``; ``weights`` must have ``source`` and ``weight``.
    ``token_fraction`` of all tokens is allocated to the sources by weight. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed to other sources.
    ``taken`` is the number of tokens a row contributes, including repeats; per source, it sums to
    the rounded target.

    Null is treated as a regular source, and sources without a positive weight get no tokens. Null
    or negative sizes count as 0. Rows with the same source, ID and size form a group (``lot``) and
    get the same allocation, so a cutoff inside a group may undershoot the target by less than one
    token per row.
    """
    size = F.greatest(size.cast("long"), F.lit(0))

    def group_key(size: Column) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), "doc_id", size).alias("key"), size.alias("size")
        )

    doc_sizes = docs.select("source", "doc_id", size.alias("size"))
    doc_groups = materialize(
        doc_sizes.groupBy("source", group_key(F.col("size")).alias("lot")).count()
    )
    sources = _compute_source_targets(doc_groups, weights, token_fraction, max_epochs)
    plans = join_lookup(
        sources, _compute_epoch_cutoffs(doc_groups, sources), number=F.col("number")
    )
    plan_col = unique_column_name("plan", docs)
    plans = materialize(plans.select("source", F.struct("*").alias(plan_col)))
    release(doc_groups, sources)

    size_col = unique_column_name("size", docs)
    joined = join_lookup(docs.withColumn(size_col, size), plans, source=F.col("source"))
    doc_size, plan = F.col(size_col), F.col(plan_col)
    partial_epoch_tokens = F.when(group_key(doc_size) < plan["cut"], doc_size).when(
        group_key(doc_size) == plan["cut"], plan["cut_after"]
    )
    mix = F.struct(
        doc_size.alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (doc_size * plan["epochs"] + F.zeroifnull(partial_epoch_tokens)).alias("taken"),
    )
    return joined.withColumn(output_col, mix).drop(plan_col, size_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    token_fraction: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture planned by :func:`plan_mixture`, using word counts as sizes.

    The result has the columns of ``docs``, with each row repeated once per epoch that includes it.
    At a budget cutoff, ``text`` is truncated after the last included word. Rows without words
    contribute nothing and are dropped.
    """
    mix_col = unique_column_name("mix", docs)
    epoch_col = unique_column_name("epoch", docs)
    planned = plan_mixture(
        docs,
        weights,
        word_count(F.col("text")),
        token_fraction,
        max_epochs,
        seed,
        mix_col,
    )
    size = F.col(mix_col)["size"]
    allocated_words = F.col(mix_col)["taken"]
    epochs = F.when(
        allocated_words > 0, F.sequence(F.lit(0), F.ceil(allocated_words / size) - 1)
    )
    remaining_words = allocated_words - F.col(epoch_col) * size
    text = F.when(
        remaining_words < size, first_words(F.col("text"), remaining_words)
    ).otherwise(F.col("text"))
    return (
        planned.withColumn(epoch_col, F.explode(epochs))
        .withColumn("text", text)
        .drop(mix_col, epoch_col)
    )


def _compute_source_targets(
    doc_groups: DataFrame, weights: DataFrame, token_fraction: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ID (``number``), size, target, full ``epochs`` and remainder (``rest``)."""
    sizes = doc_groups.groupBy("source").agg(
        F.expr("sum(lot.size * count) AS source_size")
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = join_lookup(sizes, weights, source=F.col("source"))
    weighted = weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    sources, total_tokens = materialize_with_metric(weighted, F.sum("source_size"))

    # Water-filling: raise the tokens per unit of weight until no further source reaches its cap.
    weight = F.col("weight")
    token_cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * tokens_per_weight >= token_cap)
        sums = F.sum(F.when(is_capped, token_cap)), F.sum(F.when(~is_capped, weight))
        capped_tokens, uncapped_weight = sources.agg(*sums).first()
        next_tokens_per_weight = (
            ((total_tokens or 0) * token_fraction - (capped_tokens or 0))
            / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = next_tokens_per_weight

    budget = F.least(F.round("target"), F.floor(token_cap)).cast("long")
    divisor = F.greatest("source_size", F.lit(1))
    return materialize(
        sources.withColumn(
            "target", F.least(weight * tokens_per_weight, token_cap)
        ).withColumns(
            {
                "number": F.monotonically_increasing_id(),
                "epochs": F.call_function("div", budget, divisor),
                "rest": budget % divisor,
            }
        )
    )


def _compute_epoch_cutoffs(doc_groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the cutoff group (``cut``) and its tokens per row (``cut_after``) for each partial epoch."""
    partial_sources = sources.filter("rest > 0").select(
        F.struct("source").alias("source"), "number", "rest"
    )
    doc_groups = skew_join(
        doc_groups.withColumn("source", F.struct("source")), partial_sources, "source"
    )
    group_tokens = F.col("lot.size") * F.col("count")
    blocks = assign_blocks_by_range(doc_groups.drop("source"), ["number"], ["lot"])
    running_totals = with_running_sum(
        blocks, ["number"], ["lot"], group_tokens, "through"
    )
    remaining_budget = F.col("rest") - (F.col("through") - group_tokens)
    return running_totals.filter(
        (remaining_budget > 0) & (remaining_budget <= group_tokens)
    ).select(
        "number",
        F.col("lot").alias("cut"),
        F.call_function("div", remaining_budget, F.col("count")).alias("cut_after"),
    )
