"""DuckDB SQL queries that define the expected results of the expansion jobs."""

from codeweft.plans.scopes_sql import AURUM_LIST, FOLDER, NAME, PRODUCT_LIST
from codeweft.plans.translation_sql import READ_TO_AURUM

EXPAND_BY_CONCEPT = f"""
WITH counted AS (FROM list_rows WHERE {AURUM_LIST} AND code <> '' AND snomedctconceptid <> '')
SELECT DISTINCT l.list_path, left(l.list_path, -4) || '_extra.txt' AS extra_path, a.*
FROM counted l JOIN aurum_medcode a ON a.snomedctconceptid = l.snomedctconceptid
WHERE NOT EXISTS (FROM counted c WHERE c.list_path = l.list_path AND c.code = a.medcodeid)
"""

EXPANSION_REPORT = f"""
WITH extras AS (SELECT list_path, {FOLDER} AS folder, medcodeid AS code FROM ({EXPAND_BY_CONCEPT})),
others AS (
    SELECT list_path AS other_path, {FOLDER} AS folder, {NAME} AS other, code
    FROM list_rows WHERE {AURUM_LIST}
), texts AS (
    SELECT list_path, other, other || ':' || string_agg(code, ',' ORDER BY code) AS text
    FROM extras JOIN others USING (folder, code) WHERE other_path <> list_path
    GROUP BY list_path, other
)
SELECT list_path, left({NAME}, -4) || '_extra.txt' AS name,
       (SELECT count(*) FROM extras e WHERE e.list_path = f.list_path) AS extra_count,
       (SELECT coalesce(string_agg(text, ';' ORDER BY other), '') FROM texts t
        WHERE t.list_path = f.list_path) AS present_in_other_files
FROM list_files f WHERE NOT is_folder AND {AURUM_LIST}
"""

CONVERT_AND_EXPAND = f"""
WITH converted AS ({READ_TO_AURUM})
SELECT *, 'converted' AS origin FROM converted
UNION ALL
SELECT *, 'extra' FROM (
    SELECT c.list_path, a.*
    FROM converted c JOIN aurum_medcode a ON a.snomedctconceptid = c.snomedctconceptid
    WHERE a.snomedctconceptid <> ''
    EXCEPT FROM converted
)
"""

EXCLUDE_CODES = """
SELECT list_path, line_no, code AS medcodeid, term, originalreadcode, alt_code AS cleansedreadcode,
       snomedctconceptid, snomedctdescriptionid, release_tag, emiscodecategoryid
FROM list_rows l
WHERE list_path LIKE 'snomed/%' AND ends_with(list_path, '_extra.txt') AND code IS NOT NULL
  AND NOT EXISTS (
      FROM list_rows s WHERE s.list_path = left(l.list_path, -10) || '.txt' AND s.code = l.code
  )
"""

EXPAND_BY_SUBSTANCE = f"""
WITH listed AS (SELECT list_path, code FROM list_rows WHERE {PRODUCT_LIST} AND code <> '')
SELECT DISTINCT l.list_path, b.prodcode, b.productname, lower(b.drugsubstancename) AS substance
FROM listed l
JOIN gold_prodcode a ON a.prodcode = l.code AND a.drugsubstancename <> ''
JOIN gold_prodcode b ON lower(b.drugsubstancename) = lower(a.drugsubstancename)
WHERE NOT EXISTS (FROM listed o WHERE o.list_path = l.list_path AND o.code = b.prodcode)
"""
