"""Match ICD-10 patterns against the vocabulary, and follow its edges to other coding systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweft.functions.patterns import match_kind, get_match_prefix
from codeweft.functions.text import concat_distinct_sorted
from codeweft.operators.joins import compute_set_membership, skew_join
from codeweft.operators.lists import select_distinct_keys, lookup_codes, select_keys
from codeweft.schemas import SCHEMAS

ICD_VOCABULARIES = ("ICD10", "ICD10CM")
# The vocabularies traversed, in order, to map from ICD to each target.
TARGET_ROUTES = {"SNOMED": ("SNOMED",), "Read": ("SNOMED", "Read")}
MAX_PATTERN_LENGTH = 10
LINK_COLUMNS = (
    "source_icd10",
    "icd10",
    "icd10_term",
    *SCHEMAS["concept"].names,
    "preferences",
)

_MATCH_KEYS = ["match_kind", "stem"]


def filter_by_vocabulary(concept: DataFrame, *vocabularies: str) -> DataFrame:
    """Return the concepts in the given vocabularies, including invalid ones."""
    return concept.filter(F.col("vocabulary_id").isin(*vocabularies))


def filter_valid_edges(relationships: DataFrame, relationship_id: str) -> DataFrame:
    """Return the valid edges of the given relationship type."""
    return relationships.filter(
        (F.col("relationship_id") == relationship_id) & F.col("invalid_reason").isNull()
    )


def find_edges_between(
    relationships: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the distinct ``source`` and ``target`` ids of edges from ``sources`` to ``targets``."""
    edges = relationships.selectExpr("concept_id_1 AS source", "concept_id_2 AS target")
    for id_col, concepts in (("source", sources), ("target", targets)):
        edges = skew_join(
            edges,
            concepts.select(F.col("concept_id").alias(id_col)),
            id_col,
            "left_semi",
        )
    return edges.distinct()


def classify_patterns(lines: DataFrame, wildcard: str = "all") -> DataFrame:
    """Return each list's distinct patterns with their ``match_kind`` and the ``stem`` to match."""
    return (
        select_keys(lines, icd_pattern="code")
        .distinct()
        .withColumn("match_kind", match_kind("icd_pattern"))
        .withColumn("stem", get_match_prefix("icd_pattern", wildcard))
    )


def apply_vocabulary_preference(
    concept: DataFrame, vocabularies: Sequence[str]
) -> DataFrame:
    """Keep each code's concepts from the first vocabulary that has it; ``preference`` is 0-based.

    A pattern that matches a code matches it in every vocabulary, so the preference can be
    resolved once on the concept table instead of once per list.
    """
    if not vocabularies or isinstance(vocabularies, str):
        raise ValueError("give a sequence of one or more source vocabularies")
    rank = F.array_position(F.lit(list(vocabularies)), F.col("vocabulary_id")) - 1
    sources = filter_by_vocabulary(concept, *vocabularies).withColumn(
        "preference", rank
    )
    if len(vocabularies) == 1:
        return sources
    preferred = sources.groupBy("concept_code").agg(
        F.min("preference").alias("preference")
    )
    return skew_join(sources, preferred, ["concept_code", "preference"], "left_semi")


def match_code_patterns(patterns: DataFrame, concepts: DataFrame) -> DataFrame:
    """Join each classified pattern to the concepts that it matches.

    A ``startswith`` condition would be planned as a nested loop join. Exploding each code into
    all its prefixes makes it an equi-join.
    """
    return skew_join(patterns, _explode_match_keys(concepts), _MATCH_KEYS).drop("stem")


def follow_relationships(
    df: DataFrame, relationships: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Replace each ``concept_id`` with those one hop away, regardless of edge type or validity."""
    edges = find_edges_between(relationships, sources, targets)
    joined = skew_join(df.withColumnRenamed("concept_id", "source"), edges, "source")
    return joined.drop("source").withColumnRenamed("target", "concept_id").distinct()


def build_icd_links(
    patterns: DataFrame,
    concept: DataFrame,
    relationships: DataFrame,
    target: str,
    vocabularies: Sequence[str] = ICD_VOCABULARIES,
) -> DataFrame:
    """Return the patterns and ICD codes that map to each ``target`` code, per list.

    Routes are computed once per matched concept and reused across all lists.
    """
    if target not in TARGET_ROUTES:
        raise ValueError(
            f"target must be one of {sorted(TARGET_ROUTES)}, not {target!r}"
        )
    icd = apply_vocabulary_preference(concept, vocabularies)
    current_concepts = filter_by_vocabulary(concept, *vocabularies)
    stems = patterns.select(*_MATCH_KEYS).distinct()
    matched_icd = skew_join(_explode_match_keys(icd), stems, _MATCH_KEYS, "left_semi")
    routes = matched_icd.select(F.col("concept_id").alias("icd_id"), "concept_id")
    for vocabulary in TARGET_ROUTES[target]:
        next_concepts = filter_by_vocabulary(concept, vocabulary)
        routes = follow_relationships(
            routes, relationships, current_concepts, next_concepts
        )
        current_concepts = next_concepts

    matches = match_code_patterns(patterns, icd).select(
        "list_path",
        "icd_pattern",
        "preference",
        F.col("concept_id").alias("icd_id"),
        F.col("concept_code").alias("icd_code"),
        F.col("concept_name").alias("icd_term"),
    )
    return rollup_provenance(
        skew_join(matches, skew_join(routes, current_concepts, "concept_id"), "icd_id")
    )


def rollup_provenance(routes: DataFrame) -> DataFrame:
    """Aggregate to one row per list and target code, with provenance and each attribute's max."""
    attributes = SCHEMAS["concept"].names
    return (
        routes.groupBy("list_path", "concept_code")
        .agg(
            concat_distinct_sorted("icd_pattern", "; ").alias("source_icd10"),
            concat_distinct_sorted("icd_code", "; ").alias("icd10"),
            concat_distinct_sorted("icd_term", "; ").alias("icd10_term"),
            concat_distinct_sorted(F.col("preference").cast("string"), "; ").alias(
                "preferences"
            ),
            *[F.max(name).alias(name) for name in attributes if name != "concept_code"],
        )
        .select("list_path", *LINK_COLUMNS)
    )


def audit_patterns(lines: DataFrame, concept: DataFrame) -> DataFrame:
    """Count the codes that each list's patterns match under both modes of the X wildcard."""
    codes = (
        filter_by_vocabulary(concept, *ICD_VOCABULARIES)
        .select("concept_code")
        .distinct()
    )
    counts = _explode_match_keys(codes).groupBy(*_MATCH_KEYS).count()

    audited = classify_patterns(lines)
    for count_col, wildcard in (
        ("match_count", "all"),
        ("trailing_match_count", "trailing"),
    ):
        with_stem = audited.withColumn(
            "stem", get_match_prefix("icd_pattern", wildcard)
        )
        audited = skew_join(
            with_stem, counts.withColumnRenamed("count", count_col), _MATCH_KEYS, "left"
        )
    return audited.fillna(0).select(
        "list_path",
        "icd_pattern",
        "match_kind",
        "match_count",
        "trailing_match_count",
        (F.length("icd_pattern") > MAX_PATTERN_LENGTH).alias("too_long"),
    )


def find_mapping_gaps(
    patterns: DataFrame,
    concept: DataFrame,
    relationships: DataFrame,
    gold_medcode: DataFrame,
) -> DataFrame:
    """Return each list's ICD concepts with no GOLD mapping; ``gap`` names the missing step.

    Each concept's progress is propagated backwards from GOLD, so routes are never enumerated.
    """

    def with_progress(sources: DataFrame, targets: DataFrame) -> DataFrame:
        target_progress = targets.select(
            F.col("concept_id").alias("concept_id_2"), "progress"
        )
        max_progress = (
            skew_join(relationships, target_progress, "concept_id_2")
            .groupBy(F.col("concept_id_1").alias("concept_id"))
            .agg((F.max("progress") + 1).alias("progress"))
        )
        return sources.join(max_progress, "concept_id", "left").fillna(0, "progress")

    gold_codes = select_distinct_keys(gold_medcode, "readcode").toDF("concept_code")
    gold_codes = gold_codes.withColumn("progress", F.lit(1))
    read = skew_join(
        filter_by_vocabulary(concept, "Read"), gold_codes, "concept_code", "left"
    )
    snomed = with_progress(
        filter_by_vocabulary(concept, "SNOMED"), read.fillna(0, "progress")
    )
    icd = with_progress(apply_vocabulary_preference(concept, ICD_VOCABULARIES), snomed)

    gap = F.get(F.lit(["no_snomed", "no_read", "no_gold"]), F.col("progress"))
    unmapped = icd.withColumn("gap", gap).filter(F.col("gap").isNotNull())
    columns = ["list_path", "concept_id", "concept_code", "vocabulary_id", "gap"]
    return match_code_patterns(patterns, unmapped).select(*columns).distinct()


def compare_routes(
    patterns: DataFrame,
    concept: DataFrame,
    relationships: DataFrame,
    aurum_medcode: DataFrame,
    gold_medcode: DataFrame,
) -> DataFrame:
    """Return each list's GOLD codes with their mapping ``route``: vocabulary, dictionary or both."""
    icd = apply_vocabulary_preference(concept, ICD_VOCABULARIES)
    snomed = filter_by_vocabulary(concept, "SNOMED")
    read = filter_by_vocabulary(concept, "Read")
    matched_icd = match_code_patterns(patterns, icd).select("list_path", "concept_id")
    mapped_snomed = follow_relationships(matched_icd, relationships, icd, snomed)

    read_codes = read.selectExpr("concept_id AS target", "concept_code AS readcode")
    vocabulary_pairs = skew_join(
        find_edges_between(relationships, snomed, read), read_codes, "target"
    )
    dictionary_pairs = select_distinct_keys(
        aurum_medcode, "snomedctconceptid", "cleansedreadcode"
    )
    snomed_to_read = compute_set_membership(
        ["concept_id", "readcode"],
        vocabulary=vocabulary_pairs.withColumnRenamed("source", "concept_id"),
        dictionary=skew_join(
            snomed, dictionary_pairs.toDF("concept_code", "readcode"), "concept_code"
        ),
    )

    route = (
        F.when(~F.bool_or("dictionary"), "vocabulary")
        .when(~F.bool_or("vocabulary"), "dictionary")
        .otherwise("both")
    )
    grouped_codes = skew_join(mapped_snomed, snomed_to_read, "concept_id").groupBy(
        "list_path", "readcode"
    )
    gold = gold_medcode.select("medcode", "readcode")
    return lookup_codes(
        grouped_codes.agg(route.alias("route")), gold, "readcode"
    ).select("list_path", "medcode", "readcode", "route")


def recover_missing_codes(
    lines: DataFrame,
    aurum_medcode: DataFrame,
    concept: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    """Propose Aurum entries for listed Read codes missing from Aurum, via their SNOMED mappings."""

    def select_id_and_code(
        concepts: DataFrame, id_alias: str, code_alias: str
    ) -> DataFrame:
        return concepts.select(
            F.col("concept_id").alias(id_alias), F.col("concept_code").alias(code_alias)
        )

    aurum_codes = select_distinct_keys(aurum_medcode, "cleansedreadcode").toDF(
        "concept_code"
    )
    missing = skew_join(
        filter_by_vocabulary(concept, "Read"), aurum_codes, "concept_code", "left_anti"
    )
    snomed = filter_by_vocabulary(concept, "SNOMED")
    mapped = find_edges_between(
        filter_valid_edges(relationships, "Maps to"), missing, snomed
    )
    mapped = skew_join(
        mapped, select_id_and_code(missing, "source", "readcode"), "source"
    )
    mapped = skew_join(
        mapped, select_id_and_code(snomed, "target", "snomedctconceptid"), "target"
    )

    list_codes = select_keys(lines, readcode="code")
    list_codes = lookup_codes(
        list_codes, mapped.select("readcode", "snomedctconceptid"), "readcode"
    )
    entries = aurum_medcode.select("medcodeid", "term", "snomedctconceptid")
    candidates = lookup_codes(list_codes, entries, "snomedctconceptid")
    return candidates.select("list_path", "readcode", *entries.columns)


def _explode_match_keys(concepts: DataFrame) -> DataFrame:
    """Explode each concept into one exact-match row and one row per prefix, even the empty one."""
    code = F.upper("concept_code")
    length = F.col("_length")
    is_exact = length > F.length(code)
    return (
        concepts.withColumn(
            "_length", F.explode(F.sequence(F.lit(0), F.length(code) + 1))
        )
        .withColumn("match_kind", F.when(is_exact, "exact").otherwise("prefix"))
        .withColumn("stem", F.left(code, length))
        .drop("_length")
    )
