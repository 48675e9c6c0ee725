"""DuckDB SQL queries that define the expected results of the ICD jobs."""

from codeweft.plans.scopes_sql import DEPTH, NAME, PATTERN_LIST

_ROUTES_CTE = f"""
WITH patterns AS (
    SELECT DISTINCT list_path, code AS icd_pattern,
           if(contains(code, '.') AND NOT ends_with(upper(code), 'X'), 'exact', 'prefix')
               AS match_kind
    FROM list_rows WHERE {PATTERN_LIST} AND code <> ''
), icd AS (
    FROM concept WHERE vocabulary_id IN ('ICD10', 'ICD10CM')
), matches AS (
    SELECT *, (vocabulary_id = 'ICD10CM')::BIGINT AS flag
    FROM patterns JOIN icd ON if(
        match_kind = 'exact',
        upper(concept_code) = upper(icd_pattern),
        starts_with(upper(concept_code), replace(upper(icd_pattern), 'X', ''))
    )
), kept AS (
    FROM matches QUALIFY flag = min(flag) OVER (PARTITION BY list_path, concept_code)
), to_snomed AS (
    SELECT k.list_path, k.icd_pattern, k.flag, k.concept_id AS icd_id, k.concept_code AS icd_code,
           k.concept_name AS icd_name, t.*
    FROM kept k JOIN concept_relationship ON concept_id_1 = k.concept_id
    JOIN concept t ON t.concept_id = concept_id_2 AND t.vocabulary_id = 'SNOMED'
), to_read AS (
    SELECT s.list_path, s.icd_pattern, s.flag, s.icd_id, s.icd_code, s.icd_name, t.*
    FROM to_snomed s JOIN concept_relationship ON concept_id_1 = s.concept_id
    JOIN concept t ON t.concept_id = concept_id_2 AND t.vocabulary_id = 'Read'
)
"""

_PROVENANCE_COLUMNS = """list_path,
       string_agg(DISTINCT icd_pattern, '; ' ORDER BY icd_pattern) AS source_icd10,
       string_agg(DISTINCT icd_code, '; ' ORDER BY icd_code) AS icd10,
       coalesce(string_agg(DISTINCT icd_name, '; ' ORDER BY icd_name), '') AS icd10_term,
       max(concept_id) AS concept_id, max(concept_name) AS concept_name"""
_ATTRIBUTE_COLUMNS = """max(domain_id) AS domain_id, vocabulary_id,
       max(concept_class_id) AS concept_class_id, max(valid_start_date) AS valid_start_date,
       max(valid_end_date) AS valid_end_date, max(invalid_reason) AS invalid_reason"""
_FLAGS_COLUMN = (
    "string_agg(DISTINCT flag::VARCHAR, '; ' ORDER BY flag::VARCHAR) AS icd10cm"
)

ICD_LINKS_SNOMED = f"""{_ROUTES_CTE}
SELECT {_PROVENANCE_COLUMNS}, concept_code AS snomedctconceptid, {_ATTRIBUTE_COLUMNS}, {_FLAGS_COLUMN}
FROM to_snomed GROUP BY list_path, vocabulary_id, concept_code
"""

ICD_LINKS_READ = f"""{_ROUTES_CTE}
SELECT {_PROVENANCE_COLUMNS}, concept_code AS readcode, {_ATTRIBUTE_COLUMNS}, {_FLAGS_COLUMN}
FROM to_read GROUP BY list_path, vocabulary_id, concept_code
"""

ICD_LINKS_ONE_VOCABULARY = f"""{_ROUTES_CTE}
SELECT {_PROVENANCE_COLUMNS}, concept_code, {_ATTRIBUTE_COLUMNS}
FROM (FROM to_snomed UNION ALL FROM to_read) WHERE flag = 0
GROUP BY list_path, vocabulary_id, concept_code
"""

ICD_TO_AURUM = f"""{_ROUTES_CTE}
SELECT DISTINCT list_path, a.*
FROM to_snomed JOIN aurum_medcode a ON snomedctconceptid = concept_code WHERE concept_code <> ''
"""

ICD_TO_GOLD = f"""{_ROUTES_CTE}
SELECT DISTINCT list_path, g.*
FROM to_read JOIN gold_medcode g ON readcode = concept_code WHERE concept_code <> ''
"""

ICD_PATTERN_MATCHES = f"""{_ROUTES_CTE}
SELECT list_path, icd_pattern, match_kind, concept_id, concept_code, concept_name, flag AS icd10cm
FROM kept
"""

ICD_PATTERN_AUDIT = f"""{_ROUTES_CTE}
SELECT *,
       (SELECT count(DISTINCT concept_code) FROM matches m WHERE m.icd_pattern = p.icd_pattern)
           AS match_count,
       (SELECT count(DISTINCT concept_code) FROM icd WHERE if(
            match_kind = 'exact',
            upper(concept_code) = upper(icd_pattern),
            starts_with(upper(concept_code), rtrim(upper(icd_pattern), 'X'))
       )) AS trailing_match_count,
       length(icd_pattern) > 10 AS too_long
FROM patterns p
"""

ICD_MAPPING_GAPS = f"""{_ROUTES_CTE}
SELECT DISTINCT list_path, concept_id, concept_code, vocabulary_id,
       CASE WHEN concept_id NOT IN (SELECT icd_id FROM to_snomed) THEN 'no_snomed'
            WHEN concept_id NOT IN (SELECT icd_id FROM to_read) THEN 'no_read'
            ELSE 'no_gold' END AS gap
FROM kept
WHERE concept_id NOT IN (
    SELECT icd_id FROM to_read JOIN gold_medcode ON readcode = concept_code WHERE readcode <> ''
)
"""

ICD_ROUTE_COMPARISON = f"""{_ROUTES_CTE}
SELECT list_path, medcode, readcode, if(count(DISTINCT way) = 2, 'both', min(way)) AS route
FROM (
    SELECT list_path, concept_code AS readcode, 'vocabulary' AS way FROM to_read
    UNION
    SELECT list_path, cleansedreadcode, 'dictionary'
    FROM to_snomed JOIN aurum_medcode ON snomedctconceptid = concept_code WHERE concept_code <> ''
) JOIN gold_medcode USING (readcode)
WHERE readcode <> ''
GROUP BY list_path, medcode, readcode
"""

CONSOLIDATE_ICD_LISTS = f"""
SELECT id, {NAME} AS filename, line_no, term, code AS icd10
FROM (
    SELECT list_path, row_number() OVER (ORDER BY list_path) AS id FROM list_files
    WHERE NOT is_folder AND starts_with(list_path, 'icd_patterns/') AND {DEPTH} = 2
) JOIN list_rows USING (list_path)
"""
