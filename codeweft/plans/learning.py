"""Machine learning jobs over the library. Training jobs save a model and report holdout metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft import libraries
from codeweft.concurrency import run_concurrently
from codeweft.functions.text import empty_to_null
from codeweft.models import (
    categories,
    disambiguation,
    product_matching,
    suggestions,
    topics,
)
from codeweft.operators.compact import OrdinalEncoding
from codeweft.operators.joins import skew_join, with_group_size
from codeweft.operators.lists import drop_blank_keys, filter_visible_coded_lines
from codeweft.sources.inputs import SourceLike, open_inputs, open_job
from codeweft.storage.output import OutputLike
from codeweft.storage.scratch import (
    materialize,
    materialize_all,
    materialize_with_metric,
)

MIN_EVAL_LIST_SIZE = 5


def predict_code_category(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Train a classifier on Aurum terms to predict missing categories.

    Returns predictions for unlabeled entries and for a 20% holdout of the labeled ones.
    The report compares holdout accuracy with a majority-class baseline.
    """
    inputs, output = open_job(spark, source, output_root)
    known_category = empty_to_null("emiscodecategoryid").alias("known_category")
    is_training = F.col("known_category").isNotNull() & ~_is_held_out("medcodeid")
    entries, training_count = materialize_with_metric(
        inputs.table("aurum_medcode")
        .select("medcodeid", "term", known_category)
        .distinct(),
        F.count_if(is_training),
    )
    if not training_count:
        return entries.drop("term").withColumn(
            "predicted_category", F.lit(None).cast("string")
        )

    model = output.write_table(
        "category_model", categories.train(entries.filter(is_training))
    )
    predictions = materialize(
        categories.predict(model, entries.filter(~is_training)).drop("term")
    )
    majority_category = categories.get_majority_category(model)
    report = predictions.dropna(subset="known_category").agg(
        F.count("*").alias("held_out"),
        _fraction_true(F.expr("predicted_category = known_category")).alias("accuracy"),
        _fraction_true(F.col("known_category") == majority_category).alias(
            "baseline_accuracy"
        ),
    )
    output.write_table("category_model_report", report)
    return predictions


def learn_product_matches(
    spark: SparkSession, source: SourceLike, output_root: OutputLike = None
) -> DataFrame:
    """Train a GOLD-to-Aurum product matching model, using shared dm+d codes as labels.

    Returns the best Aurum match for each GOLD product without a dm+d code and for a 20% holdout
    of those with one. The match is null if no Aurum product has a similar description.
    """
    inputs, output = open_job(spark, source, output_root)
    aurum_prodcode = inputs.table("aurum_prodcode")
    gold, aurum = materialize_all(
        product_matching.describe_gold(inputs.table("gold_prodcode")),
        product_matching.describe_aurum(aurum_prodcode),
    )
    pairs = materialize(product_matching.generate_candidate_pairs(gold, aurum))

    has_dmd_code = empty_to_null("dmdcode").isNotNull()
    is_training = has_dmd_code & ~_is_held_out("prodcode")
    model = product_matching.train(pairs.filter(is_training))
    best_matches = product_matching.predict_best_matches(
        model, pairs.filter(~is_training)
    )
    targets = gold.filter(~is_training).select(
        "prodcode", "dmdcode", has_dmd_code.alias("held_out")
    )
    predictions = materialize(targets.join(best_matches, "prodcode", "left"))

    labels = drop_blank_keys(aurum_prodcode, "dmdid").selectExpr(
        "dmdid AS dmdcode", "prodcodeid"
    )
    labeled_predictions = skew_join(
        predictions, labels.select("dmdcode").distinct(), "dmdcode"
    )
    true_matches = labels.distinct().withColumn("right", F.lit(True))
    report = skew_join(labeled_predictions, true_matches, labels.columns, "left").agg(
        F.count("*").alias("held_out"),
        _fraction_true(F.col("right").isNotNull()).alias("accuracy"),
    )
    run_concurrently(
        spark,
        lambda: output.write_model("product_model", model),
        lambda: output.write_table("product_model_report", report),
    )
    return predictions.drop("dmdcode")


def suggest_list_codes(
    spark: SparkSession,
    source: SourceLike,
    output_root: OutputLike = None,
    count: int = 10,
) -> DataFrame:
    """Train a recommender on the whole library to suggest additional codes for each Aurum list.

    The first code of each list with at least five codes is held out. The report gives the hit
    rate: the fraction of held-out codes that appear in their list's suggestions.
    """
    inputs, output = open_job(spark, source, output_root)
    lines = drop_blank_keys(inputs.lines(libraries.AURUM_LISTS), "code")
    codes = materialize(
        lines.groupBy("list_path", "code").agg(F.min("line_no").alias("line_no"))
    )
    holdout = (
        codes.groupBy("list_path")
        .agg(F.min_by("code", "line_no").alias("code"), F.count("*").alias("size"))
        .filter(F.col("size") >= MIN_EVAL_LIST_SIZE)
    )
    key_cols = ["list_path", "code"]
    train_df = materialize(codes.select(*key_cols).join(holdout, key_cols, "left_anti"))

    path_encoding = OrdinalEncoding(train_df, "list_path")
    code_encoding = OrdinalEncoding(train_df, "code")
    clusters, encoded_df = materialize_all(
        path_encoding.encode(suggestions.assign_clusters(train_df)),
        code_encoding.encode(path_encoding.encode(train_df)).sort(*key_cols),
    )
    model = materialize(suggestions.train(encoded_df, clusters))
    output.write_table("suggestion_model", code_encoding.decode(model))
    top_codes = suggestions.suggest_codes(model, encoded_df, clusters, count)
    suggested_codes = materialize(path_encoding.decode(code_encoding.decode(top_codes)))
    report = holdout.join(suggested_codes, key_cols, "left").agg(
        F.count("*").alias("withheld"),
        _fraction_true(F.col("score").isNotNull()).alias("share_found"),
    )
    output.write_table("suggestion_model_report", report)
    return suggested_codes


def resolve_ambiguous_codes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Disambiguate Read codes that match multiple Aurum entries, using their list as context.

    Returns every candidate with its evidence, its ``score`` and a ``chosen`` flag.
    """
    inputs = open_inputs(spark, source)
    lines = inputs.lines(libraries.READ_LISTS)
    return disambiguation.disambiguate_codes(
        lines, *inputs.tables("aurum_medcode", "gold_medcode")
    )


def cluster_lists_by_topic(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster lists by medical condition across folders and coding systems.

    Returns one row per medical list with its topic (a SNOMED concept), a ``proposed_group`` name
    for the catalog, and the number of lists in the topic. These are null if no topic dominates.
    """
    inputs = open_inputs(spark, source)
    graph_tables = inputs.tables("concept", "concept_relationship")
    lines = filter_visible_coded_lines(inputs.table("list_rows"))
    lines = lines.filter(F.col("library").isin(*topics.CODE_SYSTEMS))
    lists = materialize(lines.select("list_path", "library").distinct())
    path_encoding = OrdinalEncoding(lists, "list_path")
    concepts = topics.get_list_concepts(
        path_encoding.encode(lines), inputs.table("aurum_medcode"), *graph_tables
    )
    assignments = materialize(topics.assign_topics(concepts, *graph_tables))
    assignments_with_size = with_group_size(assignments, "topic_id", "topic_lists")

    label = F.lower(F.concat_ws(" ", "concept_name", "concept_code"))
    topic_names = inputs.table("concept").select(
        F.col("concept_id").alias("topic_id"),
        F.col("concept_name").alias("topic_name"),
        F.regexp_replace(label, r"[^\p{L}\p{Nd}]+", "_").alias("proposed_group"),
    )
    list_topics = path_encoding.decode(
        skew_join(assignments_with_size, topic_names, "topic_id")
    )
    return lists.join(list_topics, "list_path", "left").select(
        *lists.columns, *topic_names.columns, "topic_lists", "focus"
    )


def _is_held_out(id_col: str) -> Column:
    """Flag ids ending in 0 or 5, giving a deterministic holdout of about 20%."""
    return F.col(id_col).endswith("0") | F.col(id_col).endswith("5")


def _fraction_true(condition: Column) -> Column:
    return F.avg(condition.cast("double"))
