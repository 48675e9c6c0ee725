"""DuckDB reference queries for the vocabulary graph jobs. Traversals advance one hop at a time."""

from codeweft.plans.scopes_sql import CONCEPT_LIST

_GRAPH_CTE = f"""
WITH RECURSIVE snomed AS (FROM concept WHERE vocabulary_id = 'SNOMED'),
edges AS (
    SELECT DISTINCT relationship_id AS kind, concept_id_1 AS source, concept_id_2 AS target,
           s.invalid_reason IS NOT NULL AS from_retired
    FROM concept_relationship e
    JOIN snomed s ON s.concept_id = concept_id_1 JOIN snomed t ON t.concept_id = concept_id_2
    WHERE e.invalid_reason IS NULL
), listed AS (
    SELECT DISTINCT list_path, snomed.* FROM list_rows JOIN snomed ON concept_code = code
    WHERE {CONCEPT_LIST} AND code <> ''
)"""

_TRAVERSAL_TEMPLATE = """
walk(origin, node, distance) USING KEY (origin, node) AS (
    SELECT DISTINCT {origin}, concept_id, 0::BIGINT FROM {starts}
    UNION ALL
    SELECT DISTINCT w.origin, e.{onto}, w.distance + 1
    FROM walk w JOIN edges e ON e.{off} = w.node AND {usable}
    WHERE NOT EXISTS (FROM recurring.walk r WHERE r.origin = w.origin AND r.node = e.{onto})
)"""

_ANCESTORS_CTE = _TRAVERSAL_TEMPLATE.format(
    origin="concept_id",
    starts="snomed",
    off="source",
    onto="target",
    usable="kind = 'Is a'",
)
_DESCENDANTS_CTE = _TRAVERSAL_TEMPLATE.format(
    origin="list_path",
    starts="listed",
    off="target",
    onto="source",
    usable="kind = 'Is a'",
)
_SUCCESSORS_CTE = _TRAVERSAL_TEMPLATE.format(
    origin="concept_id",
    starts="listed",
    off="source",
    onto="target",
    usable="kind = 'Concept replaced by' AND from_retired",
)

CONCEPT_ANCESTORS = f"""{_GRAPH_CTE}, {_ANCESTORS_CTE}
SELECT node AS ancestor_id, origin AS descendant_id, distance FROM walk WHERE distance > 0
"""

DESCENDANT_EXPANSION = f"""{_GRAPH_CTE}, {_DESCENDANTS_CTE}
SELECT origin AS list_path, concept_id, concept_code, concept_name, distance
FROM walk JOIN snomed ON concept_id = node
"""

RESOLVE_RETIRED_CONCEPTS = f"""{_GRAPH_CTE}, {_SUCCESSORS_CTE}
SELECT list_path, l.concept_id AS retired_id, l.concept_code AS retired_code,
       c.concept_id AS current_id, c.concept_code AS current_code, distance
FROM listed l JOIN walk ON origin = l.concept_id JOIN snomed c ON c.concept_id = node
WHERE l.invalid_reason IS NOT NULL AND c.invalid_reason IS NULL
"""

CODE_EQUIVALENCE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT cleansedreadcode AS readcode, snomedctconceptid AS concept FROM aurum_medcode
    WHERE cleansedreadcode <> '' AND snomedctconceptid <> ''
), connected(readcode, other) AS (
    SELECT readcode, readcode FROM links
    UNION
    SELECT c.readcode, b.readcode
    FROM connected c JOIN links a ON a.readcode = c.other JOIN links b ON b.concept = a.concept
), named AS (
    SELECT readcode, min(other) AS group_code FROM connected GROUP BY readcode
)
SELECT *, count(*) FILTER (coding = 'read') OVER (PARTITION BY group_code) AS read_count,
       count(*) FILTER (coding = 'snomed') OVER (PARTITION BY group_code) AS concept_count
FROM (
    SELECT 'read' AS coding, readcode AS code, group_code FROM named
    UNION SELECT 'snomed', concept, group_code FROM named JOIN links USING (readcode)
)
"""
