"""DuckDB SQL equivalents of the study jobs."""

from codeweft.plans.concepts_sql import CONCEPT_ANCESTORS
from codeweft.plans.scopes_sql import AURUM_ENTRY, AURUM_LIST, READ_CODES

_AURUM_IDS_SUBQUERY = (
    f"(SELECT list_path, code FROM list_rows WHERE {AURUM_LIST} AND code <> '')"
)
_RELATIVE_PATH = "substr(list_path, instr(list_path, '/') + 1)"
_TOKENIZE_TEMPLATE = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{Nd}}]+')"

SEARCH_CODELISTS = f"""
WITH specified AS (
    SELECT *, {_TOKENIZE_TEMPLATE.format("c1")} AS wanted FROM sheet_rows
    WHERE sheet_kind = 'category' AND c0 <> ''
), entries AS (
    SELECT *, {_TOKENIZE_TEMPLATE.format("term")} AS words FROM (
        SELECT 'aurum' AS dictionary, medcodeid AS entry_id, term FROM aurum_medcode
        UNION SELECT 'gold', medcode, readterm FROM gold_medcode
    )
), by_concept AS (
    SELECT 'aurum' AS dictionary, medcodeid AS entry_id, snomedctconceptid FROM aurum_medcode
    UNION SELECT 'gold', medcode, snomedctconceptid
    FROM gold_medcode JOIN aurum_medcode ON cleansedreadcode = readcode AND readcode <> ''
), found AS (
    SELECT sheet, c0 AS category, dictionary, entry_id, term, min(row_no) AS first_row_no
    FROM specified JOIN entries ON len(wanted) > 0 AND list_has_all(words, wanted) GROUP BY ALL
)
SELECT *, EXISTS (
    FROM specified s JOIN by_concept c ON c.snomedctconceptid = s.c3 AND s.c3 <> ''
    WHERE (s.sheet, s.c0, c.dictionary, c.entry_id) = (f.sheet, category, f.dictionary, f.entry_id)
) AS covered
FROM found f
"""

PUBLISH_AURUM_LIBRARY = f"""
WITH candidates AS (
    SELECT {_RELATIVE_PATH} AS relative_path, {AURUM_ENTRY},
           if(min(way) = max(way), min(way), 'both') AS origin
    FROM (
        SELECT *, 'translated' AS way
        FROM {READ_CODES} JOIN aurum_medcode ON cleansedreadcode = code
        UNION SELECT *, 'hand_kept' FROM {_AURUM_IDS_SUBQUERY} JOIN aurum_medcode ON medcodeid = code
    ) GROUP BY ALL
)
SELECT *, (
    SELECT min(x.relative_path) FROM candidates x
    WHERE x.medcodeid = c.medcodeid
      AND split_part(x.relative_path, '/', 1) = split_part(c.relative_path, '/', 1)
      AND regexp_matches(x.relative_path, '(^|/)exclusions/')
      AND NOT regexp_matches(c.relative_path, '(^|/)exclusions/')
) AS excluded_by
FROM candidates c
"""

HOSPITAL_CODELISTS = f"""
WITH ancestors AS ({CONCEPT_ANCESTORS}), starts AS (
    SELECT DISTINCT list_path, concept_id AS start_id
    FROM {_AURUM_IDS_SUBQUERY} JOIN aurum_medcode ON medcodeid = code
    JOIN concept ON concept_code = snomedctconceptid AND concept_code <> ''
    WHERE vocabulary_id = 'SNOMED'
), stand_ins AS (
    SELECT start_id, start_id AS node, 0 AS distance FROM starts
    UNION SELECT descendant_id, ancestor_id, distance FROM ancestors
    WHERE ancestor_id IN (SELECT descendant_id FROM ancestors)
), given AS (
    FROM stand_ins JOIN concept_relationship e ON concept_id_2 = node
    JOIN concept ON concept_id = concept_id_1 AND vocabulary_id IN ('ICD10', 'OPCS4')
    WHERE relationship_id = 'Maps to' AND e.invalid_reason IS NULL
    QUALIFY distance = min(distance) OVER (PARTITION BY start_id)
)
SELECT list_path, vocabulary_id, concept_code, max(concept_name) AS concept_name,
       min(distance) AS distance, count(DISTINCT start_id) AS start_count
FROM starts JOIN given USING (start_id) GROUP BY ALL
"""
