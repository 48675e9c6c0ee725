"""Suggest codes for a list based on similar lists.

Uses MinHash collaborative filtering, following Das et al., "Google News Personalization" (2007).
Each hash function assigns a list to the cluster of its minimum code hash, so two lists collide
with probability equal to their Jaccard similarity. The model stores every code of every cluster.
Oversized clusters are split further, which keeps the cost linear in the number of lines.

Every code fans out to all clusters of its list, and then to all lists in those clusters, so codes
are packed before they are shuffled. Packed rows are smallest when lists and codes are numeric IDs
and ``members`` is sorted by list.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeweft.operators.compact import aggregate_packed_rows, pack_rows
from codeweft.operators.joins import skew_join, union_by_name, with_group_size
from codeweft.storage.scratch import materialize

NUM_HASH_FUNCTIONS = 16
LISTS_PER_CLUSTER = 12


def assign_clusters(members: DataFrame) -> DataFrame:
    """Return one row per list and ``cluster``, given rows of ``list_path`` and ``code``.

    An oversized cluster is split by its lists' next MinHash value, which keeps similar lists
    together. A split that is still oversized holds near-duplicates and is split again by path hash.
    """
    min_hashes = [
        F.min(F.xxhash64(F.lit(seed), "code")) for seed in range(NUM_HASH_FUNCTIONS + 1)
    ]
    hash_pairs = [
        F.struct(a.alias("cluster"), b.alias("next")) for a, b in pairwise(min_hashes)
    ]
    signatures = members.groupBy("list_path").agg(
        F.array(*hash_pairs).alias("signature")
    )
    assignments = signatures.select("list_path", F.inline("signature"))
    for split_key in ("next", "list_path"):
        bucket = F.pmod(
            F.xxhash64("cluster", split_key), F.ceil(F.col("lists") / LISTS_PER_CLUSTER)
        )
        with_sizes = with_group_size(materialize(assignments), "cluster", "lists")
        assignments = with_sizes.withColumn(
            "cluster", F.xxhash64("cluster", bucket)
        ).drop("lists")
    return assignments.select("list_path", "cluster")


def train(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the ``share`` of lists that contain each code, per cluster of two or more lists."""
    shared_clusters = materialize(
        with_group_size(assignments, "cluster", "lists").filter("lists > 1")
    )
    cluster_codes = skew_join(_pack_list_codes(members), shared_clusters, "list_path")
    share = (F.count("*") / F.max("lists")).alias("share")
    model = aggregate_packed_rows(cluster_codes, "cluster", "code", share)
    return model.sortWithinPartitions("cluster", "share", "code")


def suggest_codes(
    model: DataFrame, members: DataFrame, assignments: DataFrame, top_k: int
) -> DataFrame:
    """Return each list's ``top_k`` new codes. ``score`` is the mean share across its clusters."""
    candidates = skew_join(assignments, pack_rows(model, "code"), "cluster")
    scored = aggregate_packed_rows(
        union_by_name(candidates, _pack_list_codes(members)),
        "list_path",
        "code",
        F.round(F.sum("share") / NUM_HASH_FUNCTIONS, 9).alias("score"),
        F.bool_or(F.isnull("share")).alias("listed"),
    )
    rank = F.row_number().over(
        Window.partitionBy("list_path").orderBy(F.desc("score"), "code")
    )
    return (
        scored.filter(~F.col("listed"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= top_k)
        .select(
            "list_path",
            F.col("rank").cast("long").alias("suggestion_rank"),
            "code",
            "score",
        )
    )


def _pack_list_codes(members: DataFrame) -> DataFrame:
    return pack_rows(members.select("list_path", "code"), "code")
