"""Infer the clinical condition that each list describes, regardless of its coding system.

Codes are mapped to SNOMED, whose hierarchy has concepts at every level of granularity. The level
that represents a condition is inferred from the library: some lists for a condition cover a large
fraction of its descendant concepts, whereas no list covers much of a whole chapter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.operators.concepts import get_parent_edges
from codeweft.operators.graph import shortest_paths
from codeweft.operators.joins import (
    get_latest_records,
    skew_join,
    union_by_name,
    with_group_size,
)
from codeweft.operators.vocabulary import (
    ICD_VOCABULARIES,
    classify_patterns,
    filter_valid_edges,
    find_edges_between,
    filter_by_vocabulary,
    match_code_patterns,
)
from codeweft.storage.scratch import materialize

# The coding system of each library. Product lists are excluded: they hold drugs, not conditions.
CODE_SYSTEMS = {
    "readcode": "Read",
    "read_export": "Read",
    "snomed": "Aurum",
    "snomed_export": "SNOMED",
    "icd10": "ICD10",
    "icd_patterns": "ICD10",
    "opcs4": "OPCS4",
}
# A concept is a candidate topic for a list if its subtree has this fraction of the list's concepts.
MIN_FOCUS = 0.2
# The list counts as "thorough" if it contains this fraction of all listed concepts in that subtree.
MIN_BREADTH = 0.4
# A concept qualifies as a topic if this fraction of the lists it is a candidate for are thorough.
MIN_THOROUGH = 0.1


def get_list_concepts(
    lines: DataFrame,
    aurum_medcode: DataFrame,
    concept: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    """Return the distinct SNOMED ``concept_id`` values that each list's codes map to."""
    coding_by_library = F.create_map(
        *[F.lit(name) for pair in CODE_SYSTEMS.items() for name in pair]
    )
    is_pattern = F.col("library") == "icd_patterns"
    # A pattern expands to all the codes that it matches, plus their parent category.
    category = F.regexp_replace(F.upper("code"), r"\.?X*\z", "")
    codes = lines.filter(F.col("library").isin(*CODE_SYSTEMS)).select(
        "list_path",
        coding_by_library[F.col("library")].alias("coding"),
        F.when(is_pattern, category).otherwise(F.col("code")).alias("code"),
    )
    patterns = classify_patterns(lines.filter(is_pattern))
    matched = match_code_patterns(
        patterns, filter_by_vocabulary(concept, *ICD_VOCABULARIES)
    )
    codes = union_by_name(
        codes, matched.selectExpr("list_path", "'ICD10' coding", "concept_code code")
    )
    concept_lookup = _map_codes_to_concepts(aurum_medcode, concept, relationships)
    mapped = skew_join(codes, concept_lookup, ["coding", "code"])
    return mapped.select("list_path", "concept_id").distinct()


def assign_topics(
    members: DataFrame, concept: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return each list's ``topic_id`` and ``focus``, the fraction of its concepts under that topic.

    The topic that covers the most of a list's concepts is selected. Ties go to the broadest, so
    narrow lists are grouped with others for the same condition. Lists that are too heterogeneous
    for any topic are dropped.
    """
    members = materialize(members.withColumnRenamed("concept_id", "origin"))
    ancestors = shortest_paths(members, get_parent_edges(concept, relationships))
    ancestors = with_group_size(
        ancestors.selectExpr("origin", "node AS topic_id"), "topic_id", "below"
    )
    coverage = (
        skew_join(with_group_size(members, "list_path", "size"), ancestors, "origin")
        # Coverage cannot exceed a topic's subtree size, so prune small topics before aggregating.
        .filter(F.expr("below / size") >= MIN_FOCUS)
        .groupBy("list_path", "size", "topic_id", "below")
        .agg(F.count("*").alias("covered"))
        .withColumn("focus", F.expr("covered / size"))
    )
    candidates = materialize(coverage.filter(F.col("focus") >= MIN_FOCUS))
    is_thorough = (F.expr("covered / below") >= MIN_BREADTH).cast("int")
    thorough_ratios = candidates.groupBy("topic_id").agg(
        F.avg(is_thorough).alias("thorough")
    )
    eligible = skew_join(
        candidates,
        thorough_ratios.filter(F.col("thorough") >= MIN_THOROUGH),
        "topic_id",
    )
    best_topics = get_latest_records(
        eligible, "list_path", ["covered", "below", "topic_id"]
    )
    return best_topics.select("list_path", "topic_id", "focus")


def _map_codes_to_concepts(
    aurum_medcode: DataFrame, concept: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Build a lookup table from ``coding`` and ``code`` to each matching SNOMED ``concept_id``."""
    snomed = filter_by_vocabulary(concept, "SNOMED").select(
        "concept_id", "concept_code"
    )
    source_concepts = filter_by_vocabulary(concept, "Read", "ICD10", "ICD10CM", "OPCS4")
    mapped = skew_join(
        find_edges_between(
            filter_valid_edges(relationships, "Maps to"), source_concepts, snomed
        ),
        source_concepts.withColumnRenamed("concept_id", "source"),
        "source",
    )
    entries = aurum_medcode.withColumnRenamed("snomedctconceptid", "concept_code")
    return union_by_name(
        snomed.selectExpr("'SNOMED' AS coding", "concept_code AS code", "concept_id"),
        mapped.replace("ICD10CM", "ICD10", "vocabulary_id").selectExpr(
            "vocabulary_id AS coding", "concept_code AS code", "target AS concept_id"
        ),
        skew_join(entries, snomed, "concept_code").selectExpr(
            "stack(2, 'Aurum', medcodeid, 'Read', cleansedreadcode) AS (coding, code)",
            "concept_id",
        ),
    ).distinct()
