"""DuckDB SQL equivalents of the quality jobs."""

from codeweft.plans.scopes_sql import (
    AURUM_LIST,
    HIERARCHY_PRODUCT_LIST,
    READ_CODES,
    READ_LIST,
)
from codeweft.plans.translation_sql import (
    PRODUCTS_BY_CODE,
    PRODUCTS_BY_CODE_OR_NAME,
    PRODUCTS_BY_HIERARCHY,
    READ_TO_AURUM,
)

_CONVERTIBLE_CONDITION = "EXISTS (FROM aurum_medcode WHERE cleansedreadcode = code)"
_EVENT_COUNT_SUBQUERY = """(
    SELECT coalesce(sum(coalesce(clinicalevents, 0) + coalesce(immunisationevents, 0)
                        + coalesce(referralevents, 0) + coalesce(testevents, 0)), 0)::BIGINT
    FROM (SELECT DISTINCT * FROM gold_medcode) g WHERE g.readcode = code
)"""

READ_AMBIGUOUS_ROWS = f"""
SELECT *, count(*) OVER (PARTITION BY list_path, cleansedreadcode) AS candidates
FROM ({READ_TO_AURUM}) QUALIFY candidates > 1
"""

MISSING_CODE_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY list_count DESC, event_count DESC, readcode) AS priority
FROM (
    SELECT code AS readcode, count(DISTINCT list_path) AS list_count, count(*) AS line_count,
           {_EVENT_COUNT_SUBQUERY} AS event_count
    FROM {READ_CODES} WHERE NOT {_CONVERTIBLE_CONDITION} GROUP BY code
)
"""

EVENT_WEIGHTED_COVERAGE = f"""
SELECT list_path, count(*) AS code_count, count(*) FILTER (converts) AS converted_codes,
       sum(events)::BIGINT AS total_events,
       sum(if(converts, events, 0))::BIGINT AS converted_events,
       converted_events / nullif(total_events, 0) AS coverage
FROM (
    SELECT list_path, {_CONVERTIBLE_CONDITION} AS converts, {_EVENT_COUNT_SUBQUERY} AS events
    FROM (SELECT DISTINCT * FROM {READ_CODES})
)
GROUP BY list_path
"""

RECOVER_MISSING_CODES = f"""
SELECT DISTINCT list_path, code AS readcode, a.medcodeid, a.term, a.snomedctconceptid
FROM (FROM {READ_CODES} WHERE NOT {_CONVERTIBLE_CONDITION})
JOIN concept r ON r.concept_code = code AND r.vocabulary_id = 'Read'
JOIN concept_relationship e ON e.concept_id_1 = r.concept_id
JOIN concept s ON s.concept_id = e.concept_id_2 AND s.vocabulary_id = 'SNOMED'
JOIN aurum_medcode a ON a.snomedctconceptid = s.concept_code
WHERE e.relationship_id = 'Maps to' AND e.invalid_reason IS NULL AND a.snomedctconceptid <> ''
"""

READ_ROUND_TRIP = f"""
WITH setting_out AS (SELECT DISTINCT *, true AS at_start FROM {READ_CODES}),
coming_back AS (
    SELECT DISTINCT list_path, b.cleansedreadcode AS code, true AS at_end
    FROM setting_out s
    JOIN aurum_medcode a ON a.cleansedreadcode = s.code AND a.snomedctconceptid <> ''
    JOIN aurum_medcode b ON b.snomedctconceptid = a.snomedctconceptid AND b.cleansedreadcode <> ''
    JOIN gold_medcode g ON g.readcode = b.cleansedreadcode
)
SELECT list_path, count(*) FILTER (at_start AND at_end) AS kept,
       count(*) FILTER (at_end IS NULL) AS lost, count(*) FILTER (at_start IS NULL) AS gained
FROM setting_out FULL JOIN coming_back USING (list_path, code)
GROUP BY list_path
"""

STALE_LIST_LINES = f"""
SELECT * FROM (
    SELECT list_path, line_no, code,
           CASE WHEN coalesce(code, '') = '' THEN 'no_id'
                WHEN a.medcodeid IS NULL THEN 'unknown_id'
                WHEN coalesce(l.snomedctconceptid, '') <> coalesce(a.snomedctconceptid, '')
                    THEN 'concept'
                WHEN coalesce(l.alt_code, '') <> coalesce(a.cleansedreadcode, '') THEN 'read_code'
                WHEN coalesce(l.term, '') <> coalesce(a.term, '') THEN 'term' END AS finding,
           CASE finding WHEN 'concept' THEN l.snomedctconceptid WHEN 'read_code' THEN l.alt_code
                        WHEN 'term' THEN l.term END AS list_value,
           CASE finding WHEN 'concept' THEN a.snomedctconceptid
                        WHEN 'read_code' THEN a.cleansedreadcode
                        WHEN 'term' THEN a.term END AS dictionary_value
    FROM list_rows l LEFT JOIN (SELECT DISTINCT * FROM aurum_medcode) a ON a.medcodeid = l.code
    WHERE {AURUM_LIST}
) WHERE finding IS NOT NULL
"""

_MATCH_RULE_TEMPLATE = """
SELECT list_path, line_no, l.code, min(d.code) AS repaired_code, '{1}' AS clue, {0} AS rank
FROM damaged l JOIN dictionary d ON {2}
GROUP BY list_path, line_no, l.code HAVING count(DISTINCT d.code) = 1
"""
_REPAIR_TEMPLATE = """
WITH dictionary AS (SELECT *, {code} AS code FROM {table} WHERE {code} <> ''),
damaged AS (FROM list_rows ANTI JOIN dictionary USING (code) WHERE {scope})
SELECT * EXCLUDE (rank) FROM ({clues})
QUALIFY rank = min(rank) OVER (PARTITION BY list_path, line_no)
"""

REPAIR_READ_CODES = _REPAIR_TEMPLATE.format(
    code="readcode",
    table="gold_medcode",
    scope=READ_LIST,
    clues="UNION ALL".join(
        [
            _MATCH_RULE_TEMPLATE.format(1, "padding", "d.code = trim(l.code, ' ')"),
            _MATCH_RULE_TEMPLATE.format(
                2, "medcode", "d.medcode = nullif(l.alt_code, '')"
            ),
            _MATCH_RULE_TEMPLATE.format(
                3, "term_suffix", "d.code = trim(l.code, ' ') || '00'"
            ),
            _MATCH_RULE_TEMPLATE.format(
                4, "case", "lower(d.code) = lower(trim(l.code, ' '))"
            ),
        ]
    ),
)

REPAIR_AURUM_IDS = _REPAIR_TEMPLATE.format(
    code="medcodeid",
    table="aurum_medcode",
    scope=AURUM_LIST,
    clues="UNION ALL".join(
        [
            _MATCH_RULE_TEMPLATE.format(
                1,
                "description_id",
                "d.snomedctdescriptionid = nullif(l.snomedctdescriptionid, '')",
            ),
            _MATCH_RULE_TEMPLATE.format(
                2,
                "concept_and_term",
                "d.snomedctconceptid = nullif(l.snomedctconceptid, '') "
                "AND d.term = nullif(l.term, '')",
            ),
        ]
    ),
)

COMPARE_CODELISTS = """
WITH files AS (
    SELECT list_path FROM list_files WHERE NOT is_folder AND list_path LIKE 'readcode/%.txt'
), sides AS (
    SELECT *, row_number() OVER (PARTITION BY list_path, sign ORDER BY line_no) AS place,
           sum(if(code <> '', sign, 0)) OVER (PARTITION BY list_path) = 0 AS even
    FROM (
        SELECT f.list_path, 1 AS sign, line_no, coalesce(code, '') AS code
        FROM files f JOIN list_rows USING (list_path)
        UNION ALL
        SELECT f.list_path, -1, line_no, coalesce(alt_code, '')
        FROM files f JOIN list_rows r ON r.list_path = 'snomed/' || substr(f.list_path, 10)
    )
)
SELECT list_path, if(sum(sign) > 0, 'read_only', 'aurum_only') AS finding, code,
       abs(sum(sign))::BIGINT AS n
FROM sides WHERE NOT even GROUP BY list_path, code HAVING sum(sign) <> 0
UNION ALL
SELECT l.list_path, 'position', l.code, count(*)
FROM sides l LEFT JOIN sides r ON r.list_path = l.list_path AND r.place = l.place AND r.sign = -1
WHERE l.even AND l.sign = 1 AND l.code <> coalesce(r.code, '')
GROUP BY l.list_path, l.code
"""

PRODUCT_STRATEGY_COMPARISON = f"""
WITH reached AS (
    SELECT list_path, prodcodeid, list(way) AS ways FROM (
        SELECT list_path, prodcodeid, 'code' AS way FROM ({PRODUCTS_BY_CODE})
        UNION SELECT list_path, prodcodeid, 'name' FROM ({PRODUCTS_BY_CODE_OR_NAME})
        UNION SELECT list_path, prodcodeid, 'hierarchy' FROM ({PRODUCTS_BY_HIERARCHY})
    ) GROUP BY list_path, prodcodeid
)
SELECT f.list_path,
       (SELECT count(*) FROM list_rows r WHERE r.list_path = f.list_path AND code <> '')
           AS original_count,
       count(*) FILTER (list_contains(ways, 'code')) AS by_code,
       count(*) FILTER (list_contains(ways, 'name')) AS by_code_or_name,
       count(*) FILTER (list_contains(ways, 'hierarchy')) AS by_hierarchy,
       count(*) FILTER (len(ways) = 3) AS in_all, count(prodcodeid) AS in_any
FROM list_files f LEFT JOIN reached USING (list_path)
WHERE NOT is_folder AND {HIERARCHY_PRODUCT_LIST}
GROUP BY f.list_path
"""
