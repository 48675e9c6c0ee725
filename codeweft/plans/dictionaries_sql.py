"""DuckDB SQL queries that define the expected results of the dictionary jobs."""

from codeweft.plans.scopes_sql import AURUM_ENTRY, AURUM_LIST, READ_CODES

VALID_CHANGES = """(
    SELECT DISTINCT * FROM medcode_updates
    WHERE medcodeid IS NOT NULL AND issued_at IS NOT NULL AND change_type IN ('upsert', 'delete')
)"""

DICTIONARY_SNAPSHOT = "SELECT COLUMNS(*)::VARCHAR FROM gold_medcode"

DICTIONARY_UPSERT = f"""
WITH winners AS (
    FROM {VALID_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY medcodeid ORDER BY issued_at DESC, update_id DESC) = 1
)
SELECT {AURUM_ENTRY}, update_id FROM winners WHERE change_type = 'upsert'
UNION
SELECT *, NULL FROM aurum_medcode WHERE medcodeid NOT IN (SELECT medcodeid FROM winners)
"""

DICTIONARY_HISTORY = f"""
WITH states AS (
    SELECT medcodeid, issued_at,
           if(change_type = 'upsert', [cleansedreadcode, snomedctconceptid], []) AS state
    FROM {VALID_CHANGES} QUALIFY update_id = max(update_id) OVER (PARTITION BY medcodeid, issued_at)
    UNION
    SELECT medcodeid, NULL, [cleansedreadcode, snomedctconceptid] FROM aurum_medcode
), merged AS (
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY medcodeid ORDER BY issued_at NULLS FIRST)
), periods AS (
    SELECT *, lead(issued_at) OVER (PARTITION BY medcodeid ORDER BY issued_at NULLS FIRST)
        AS valid_to
    FROM merged
)
SELECT medcodeid,
       row_number() OVER (PARTITION BY medcodeid ORDER BY issued_at NULLS FIRST) AS version_no,
       state[1] AS cleansedreadcode, state[2] AS snomedctconceptid,
       issued_at AS valid_from, valid_to
FROM periods WHERE len(state) > 0
"""

DICTIONARY_CHANGE_IMPACT = f"""
SELECT list_path, medcodeid, min(effect) AS effect, min(code) AS readcode
FROM {READ_CODES} JOIN (
    SELECT medcodeid, cleansedreadcode, 'lost' AS effect FROM aurum_medcode
    UNION SELECT medcodeid, cleansedreadcode, 'gained' FROM ({DICTIONARY_UPSERT})
) ON cleansedreadcode = code
GROUP BY list_path, medcodeid HAVING count(DISTINCT effect) = 1
"""

_CHECK_TEMPLATE = """
SELECT '{0}' AS check_name, {1}::VARCHAR AS bad_value, count(*) AS row_count
FROM {2} checked
WHERE {1}::VARCHAR <> '' AND NOT EXISTS (FROM {4} known WHERE known.{3} = checked.{1})
GROUP BY {1}
"""

DICTIONARY_INTEGRITY = "UNION ALL".join(
    _CHECK_TEMPLATE.format(*check)
    for check in [
        (
            "read_not_in_gold",
            "cleansedreadcode",
            "aurum_medcode",
            "readcode",
            "gold_medcode",
        ),
        (
            "concept_unknown",
            "snomedctconceptid",
            "aurum_medcode",
            "concept_code",
            "(FROM concept WHERE vocabulary_id = 'SNOMED')",
        ),
        ("gold_dmd_unknown", "dmdcode", "gold_prodcode", "dmd_id", "dmd_products"),
        ("aurum_dmd_unknown", "dmdid", "aurum_prodcode", "dmd_id", "dmd_products"),
        (
            "vmp_missing",
            "vpid",
            "(FROM dmd_products WHERE dmd_level = 'AMP')",
            "dmd_id",
            "(FROM dmd_products WHERE dmd_level = 'VMP')",
        ),
        (
            "edge_source_unknown",
            "concept_id_1",
            "concept_relationship",
            "concept_id",
            "concept",
        ),
        (
            "edge_target_unknown",
            "concept_id_2",
            "concept_relationship",
            "concept_id",
            "concept",
        ),
    ]
)

REFRESH_AURUM_LISTS = f"""
WITH earlier AS (SELECT DISTINCT * FROM aurum_medcode),
later AS (SELECT {AURUM_ENTRY} FROM ({DICTIONARY_UPSERT})),
ids AS (
    SELECT DISTINCT list_path, code AS medcodeid FROM list_rows WHERE {AURUM_LIST} AND code <> ''
), concepts AS (
    SELECT DISTINCT list_path, snomedctconceptid FROM ids JOIN earlier USING (medcodeid)
    WHERE snomedctconceptid <> ''
)
SELECT list_path, i.medcodeid, n.* EXCLUDE (medcodeid),
       CASE WHEN n.medcodeid IS NULL THEN if(o.medcodeid IS NULL, 'unknown', 'deleted')
            WHEN o IS NOT DISTINCT FROM n THEN 'unchanged' ELSE 'updated' END AS action
FROM ids i LEFT JOIN earlier o ON o.medcodeid = i.medcodeid
LEFT JOIN later n ON n.medcodeid = i.medcodeid
UNION ALL
SELECT list_path, n.*, 'added' FROM concepts c JOIN later n USING (snomedctconceptid)
WHERE NOT EXISTS (FROM ids i WHERE i.list_path = c.list_path AND i.medcodeid = n.medcodeid)
  AND NOT EXISTS (
    FROM earlier o JOIN concepts had USING (snomedctconceptid)
    WHERE had.list_path = c.list_path AND o.medcodeid = n.medcodeid
)
"""
