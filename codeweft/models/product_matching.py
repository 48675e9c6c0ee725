"""Match GOLD to Aurum products by their descriptions, with logistic regression.

Candidate pairs are generated by blocking on names and attributes, and the model scores each pair
from its similarity features. IDs and dm+d codes are used only as labels.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.text import normalize_product_name, empty_to_null
from codeweft.operators.edit_distance import edit_distance_join
from codeweft.operators.joins import skew_join, union_by_name, tiled_join
from codeweft.operators.lists import drop_blank_keys
from codeweft.storage.scratch import materialize

ATTRIBUTES = (
    "drugsubstancename",
    "substancestrength",
    "formulation",
    "routeofadministration",
)
MAX_EDIT_DISTANCE = 2
# Truncating words to this length makes them match their abbreviations, e.g. "tablets" and "tabs".
STEM_LENGTH = 3


def describe_gold(gold_prodcode: DataFrame) -> DataFrame:
    """Return distinct GOLD products as ``prodcode``, ``dmdcode`` and a ``gold`` description."""
    products = gold_prodcode.select(
        "prodcode", "dmdcode", "productname", *ATTRIBUTES
    ).distinct()
    return products.select(
        "prodcode", "dmdcode", _build_description("productname").alias("gold")
    )


def describe_aurum(aurum_prodcode: DataFrame) -> DataFrame:
    """Return one product per distinct ``aurum`` description, using both of a product's names.

    Products with identical descriptions are indistinguishable, so the lowest ID is kept.
    """
    product_names = aurum_prodcode.withColumn(
        "name", F.explode(F.array("productname", "termfromemis"))
    )
    product = F.struct("prodcodeid", "dmdid")
    return (
        product_names.groupBy(_build_description("name").alias("aurum"))
        .agg(F.min(product).alias("product"))
        .select("aurum", "product.*")
    )


def generate_candidate_pairs(gold: DataFrame, aurum: DataFrame) -> DataFrame:
    """Return the candidate pairs to score, with their ``features``.

    A product is paired with every description that has a similar name (see
    :func:`_match_similar_names`). If there is none, it is paired with every description of the same
    ``kind``: substance, strength and formulation.
    """
    sources = gold.withColumn("source_name", F.col("gold.name"))
    name_matches = skew_join(
        sources, materialize(_match_similar_names(gold, aurum)), "source_name", "left"
    )
    gold_key = F.expr("coalesce('name ' || target_name, 'kind ' || gold.kind)")
    aurum_keys = F.expr("explode(array('name ' || aurum.name, 'kind ' || aurum.kind))")
    pairs = tiled_join(
        name_matches.withColumn("key", gold_key),
        aurum.withColumn("key", aurum_keys),
        "key",
    )
    return (
        pairs.select(*gold.columns, *aurum.columns)
        .distinct()
        .withColumn(
            "features",
            F.array(*_build_similarity_features(F.col("gold"), F.col("aurum"))),
        )
        .drop("gold", "aurum")
    )


def train(pairs: DataFrame) -> LogisticRegressionModel:
    """Train the model on the candidate pairs in which both products have a dm+d code."""
    labeled_pairs = drop_blank_keys(pairs, "dmdcode", "dmdid")
    examples = labeled_pairs.selectExpr("features", "double(dmdcode = dmdid) AS label")
    # Add a synthetic all-ones match and all-zeros non-match, in case the data is empty or has
    # only one class.
    num_features = len(_build_similarity_features(F.col("gold"), F.col("aurum")))
    prior = pairs.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(double(id), {num_features}) AS features", "double(id) AS label"
    )
    training_data = (
        union_by_name(examples, prior)
        .groupBy("features", "label")
        .agg(F.count("*").alias("weight"))
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=20, tol=1e-4
    )
    return estimator.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )


def predict_best_matches(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Return the top ``prodcodeid`` and its ``score`` for each ``prodcode`` with candidates."""
    # Evaluate the model as a native column expression so that it stays in whole-stage codegen.
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return pairs.groupBy("prodcode").agg(
        F.min_by("prodcodeid", F.struct(-score, "prodcodeid")).alias("prodcodeid"),
        F.round(F.max(score), 6).alias("score"),
    )


def _match_similar_names(gold: DataFrame, aurum: DataFrame) -> DataFrame:
    """Pair names by small edit distance, by equal stems, or by equal substance and initials."""

    def explode_blocking_keys(products: DataFrame, side: str) -> DataFrame:
        keys = F.explode(F.array(f"{side}.stems", f"{side}.initials"))
        return products.select(f"{side}.name", keys).distinct()

    key_matches = tiled_join(
        explode_blocking_keys(gold, "gold").toDF("source_name", "key"),
        explode_blocking_keys(aurum, "aurum").toDF("target_name", "key"),
        "key",
    )
    fuzzy_matches = edit_distance_join(
        gold.select("gold.name"), aurum.select("aurum.name"), MAX_EDIT_DISTANCE
    )
    return (
        union_by_name(fuzzy_matches, key_matches)
        .select("source_name", "target_name")
        .distinct()
    )


def _build_description(name_column: str) -> Column:
    """Build a struct of the normalized name and attribute forms to compare; blanks become null."""
    tokens = F.regexp_extract_all(
        F.lower(name_column), F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0
    )
    joined_tokens = empty_to_null(F.array_join(tokens, " "))
    attributes = [
        empty_to_null(normalize_product_name(attribute)) for attribute in ATTRIBUTES
    ]
    initials = F.regexp_replace(joined_tokens, r"(?<=\p{L})\p{L}+", "")
    return F.struct(
        empty_to_null(normalize_product_name(name_column)).alias("name"),
        F.regexp_replace(
            joined_tokens, rf"(?<= \p{{L}}{{{STEM_LENGTH}}})\p{{L}}+", ""
        ).alias("stems"),
        F.concat(attributes[0], F.lit("|"), initials).alias("initials"),
        F.regexp_replace(joined_tokens, r"\p{L}+| ", "").alias("numbers"),
        F.concat(
            attributes[0], F.lit("|"), attributes[1], F.lit("|"), attributes[2]
        ).alias("kind"),
        F.array(*attributes).alias("attributes"),
    )


def _build_similarity_features(left: Column, right: Column) -> list[Column]:
    """Build features ranging from -1 or 0 (mismatch) to 1 (match), or 0 if either side is blank."""

    def levenshtein_similarity(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y))

    def exact_match_score(x: Column, y: Column) -> Column:
        return (x == y).cast("double") * 2 - 1

    first_words = [F.substring_index(side["stems"], " ", 1) for side in (left, right)]
    features = [
        levenshtein_similarity(left["name"], right["name"]),
        levenshtein_similarity(left["stems"], right["stems"]),
        levenshtein_similarity(*first_words),
        *[
            exact_match_score(left[field], right[field])
            for field in ("name", "stems", "numbers")
        ],
        *[
            exact_match_score(left["attributes"][i], right["attributes"][i])
            for i in range(len(ATTRIBUTES))
        ],
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]
