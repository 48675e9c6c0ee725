"""DuckDB SQL equivalents of the translation jobs."""

from codeweft.plans.crosswalks_sql import (
    PRODUCT_NAME_CROSSWALK,
    PRODUCT_TIERED_CROSSWALK,
)
from codeweft.plans.scopes_sql import (
    AURUM_LIST,
    CONCEPT_LIST,
    HIERARCHY_PRODUCT_LIST,
    NAME,
    PRODUCT_LIST,
    READ_CODES,
    READ_EXPORT,
    READ_LIST,
)

READ_TO_AURUM = f"""
SELECT DISTINCT l.list_path, a.*
FROM {READ_CODES} l JOIN aurum_medcode a ON a.cleansedreadcode = l.code
"""

READ_CONVERSION_AUDIT = f"""
WITH codes AS (
    SELECT list_path, code, count(*) AS lines,
           (SELECT count(DISTINCT medcodeid) FROM aurum_medcode
            WHERE cleansedreadcode = code) AS entries
    FROM {READ_CODES} GROUP BY list_path, code
)
SELECT list_path, {NAME} AS name,
       coalesce(sum(entries), 0)::BIGINT AS converted,
       coalesce(sum(lines) - sum(entries), 0)::BIGINT AS not_converted,
       count(*) FILTER (entries = 0) AS missing_count,
       coalesce(string_agg(code, ';' ORDER BY code) FILTER (entries = 0), '') AS missing_readcodes,
       coalesce(string_agg(code, ';' ORDER BY code) FILTER (entries > 1), '')
           AS duplicated_readcodes
FROM list_files LEFT JOIN codes USING (list_path)
WHERE NOT is_folder AND {READ_LIST}
GROUP BY list_path
"""

SNOMED_TO_GOLD = f"""
SELECT DISTINCT l.list_path, a.snomedctconceptid, g.*
FROM list_rows l
JOIN aurum_medcode a ON a.snomedctconceptid = l.code
JOIN gold_medcode g ON g.readcode = a.cleansedreadcode
WHERE {CONCEPT_LIST} AND l.code <> '' AND g.readcode <> ''
"""

SNOMED_CONVERSION_REPORT = f"""
WITH reached AS (
    SELECT list_path, count(*) AS pairs, count(DISTINCT snomedctconceptid) AS found
    FROM ({SNOMED_TO_GOLD}) GROUP BY list_path
), listed AS (
    SELECT list_path, count(*) AS lines, count(DISTINCT code) AS codes
    FROM list_rows WHERE code <> '' GROUP BY list_path
)
SELECT list_path, {NAME} AS name, coalesce(pairs, 0) AS converted,
       coalesce(lines, 0) - coalesce(pairs, 0) AS not_converted,
       coalesce(codes, 0) - coalesce(found, 0) AS missing_count
FROM list_files LEFT JOIN listed USING (list_path) LEFT JOIN reached USING (list_path)
WHERE NOT is_folder AND {CONCEPT_LIST}
"""

READ_TO_GOLD = f"""
SELECT DISTINCT l.list_path, g.*
FROM list_rows l JOIN gold_medcode g ON g.readcode = l.code
WHERE {READ_EXPORT} AND l.code <> ''
"""

SNOMED_TO_AURUM = f"""
SELECT DISTINCT l.list_path, a.*
FROM list_rows l JOIN aurum_medcode a ON a.snomedctconceptid = l.code
WHERE {CONCEPT_LIST} AND l.code <> ''
"""

AURUM_TO_GOLD = f"""
SELECT DISTINCT l.list_path, g.*
FROM list_rows l
JOIN aurum_medcode a ON a.medcodeid = l.code
JOIN gold_medcode g ON g.readcode = a.cleansedreadcode
WHERE {AURUM_LIST} AND l.code <> '' AND g.readcode <> ''
"""

PRODUCTS_BY_CODE = f"""
SELECT DISTINCT l.list_path, a.*
FROM list_rows l JOIN aurum_prodcode a ON a.dmdid = l.alt_code
WHERE {PRODUCT_LIST} AND l.alt_code <> ''
"""

PRODUCTS_BY_CODE_OR_NAME = f"""
SELECT DISTINCT l.list_path, x.prodcode, a.*
FROM list_rows l
JOIN ({PRODUCT_NAME_CROSSWALK}) x ON x.prodcode = l.code
JOIN aurum_prodcode a ON a.prodcodeid = x.prodcodeid
WHERE {PRODUCT_LIST} AND l.code <> ''
"""

PRODUCTS_BY_HIERARCHY = f"""
SELECT DISTINCT l.list_path, a.*
FROM list_rows l
JOIN ({PRODUCT_TIERED_CROSSWALK}) x ON x.prodcode = l.code
JOIN aurum_prodcode a ON a.prodcodeid = x.prodcodeid
WHERE {HIERARCHY_PRODUCT_LIST} AND l.code <> ''
"""
