"""Predict an Aurum entry's category from the words of its term, with naive Bayes.

The model is a table with one row per observed (word, category) pair, and terms are scored with a
join. The vocabulary therefore needs no size limit, however large the dictionary is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeweft.functions.text import words
from codeweft.operators.joins import skew_join, union_by_name
from codeweft.storage.scratch import materialize


def train(entries: DataFrame) -> DataFrame:
    """Train the model on ``term`` and ``known_category``. Requires at least one row.

    A category's score is its ``prior``, plus ``per_word`` for each in-vocabulary word of a term,
    plus the ``weight`` of each word that co-occurred with the category in training.
    """
    tokenized = _tokenize_terms(entries).withColumnRenamed("known_category", "category")
    tokens = tokenized.select("category", F.explode("words").alias("word"))
    counts = materialize(tokens.groupBy("word", "category").count())
    vocabulary_size = counts.select("word").distinct().count()
    category_stats = tokenized.groupBy("category").agg(
        _fixed_point_log(F.count("*")).alias("prior"),
        (-_fixed_point_log(F.sum(F.size("words")) + vocabulary_size)).alias("per_word"),
    )
    weights = counts.select(
        "word", "category", _fixed_point_log(F.col("count") + 1).alias("weight")
    )
    return skew_join(weights, category_stats, "category")


def get_majority_category(model: DataFrame) -> str:
    """Return the category with the most training entries."""
    return model.agg(F.expr("min_by(category, (-prior, category))")).first()[0]


def predict(model: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``predicted_category``: the top-scoring category seen with any word of the term.

    Terms with no in-vocabulary words fall back to the majority category.
    """
    tokenized = _tokenize_terms(entries).withColumn(
        "wording", F.md5(F.array_join("words", " "))
    )
    tokens = (
        tokenized.select("wording", "words")
        .distinct()
        .selectExpr("wording", "explode(words) word")
    )
    # The extra rows with a null category are used to count each term's in-vocabulary words.
    token_weights = skew_join(
        tokens, union_by_name(model, model.select("word").distinct()), "word"
    )
    weight_sums = token_weights.groupBy("wording", "category", "prior", "per_word").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("known")
    )
    known_word_count = F.max("known").over(Window.partitionBy("wording"))
    top_categories = (
        weight_sums.withColumn(
            "score",
            F.col("prior") + F.col("weight") + known_word_count * F.col("per_word"),
        )
        .dropna(subset="category")
        .groupBy("wording")
        .agg(F.expr("min_by(category, (-score, category)) AS predicted_category"))
    )
    predictions = skew_join(tokenized, top_categories, "wording", "left").drop(
        "wording", "words"
    )
    return predictions.fillna(get_majority_category(model), "predicted_category")


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log as an integer scaled by 1e9, so that sums are order-independent."""
    return F.round(F.log(value) * 1e9).cast("long")


def _tokenize_terms(entries: DataFrame) -> DataFrame:
    """Add ``words``. Terms with no words get an empty token, so the vocabulary is never empty."""
    tokens = words("term")
    return entries.withColumn(
        "words", F.when(F.size(tokens) > 0, tokens).otherwise(F.lit([""]))
    )
