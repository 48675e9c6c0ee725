"""DuckDB SQL equivalents of the exact library statistics jobs."""

from codeweft.plans.scopes_sql import (
    AURUM_LIST,
    FOLDER,
    LIBRARY,
    READ_CODES,
    READ_LIST,
    VISIBLE,
)

_OVERLAPS_SUBQUERY = """(
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY list_path) AS size FROM (
            SELECT DISTINCT {pool} AS pool, list_path, code FROM list_rows
            WHERE {scope} AND code <> ''
        )
    )
    SELECT a.list_path AS path_a, b.list_path AS path_b, a.size AS size_a, b.size AS size_b,
           count(*) AS shared_count
    FROM members a JOIN members b USING (pool, code) WHERE a.list_path < b.list_path GROUP BY ALL
)"""
_SIMILARITY_CONDITION = "5 * shared_count >= 4 * (size_a + size_b - shared_count)"

CODE_USAGE_INDEX = f"""
WITH lines AS (
    SELECT {LIBRARY} AS library, list_path, code, nullif(term, '') AS term FROM list_rows
    WHERE {VISIBLE} AND code <> ''
), usual AS (
    SELECT library, code, term AS usual_term FROM lines WHERE term IS NOT NULL
    GROUP BY library, code, term
    QUALIFY row_number() OVER (
        PARTITION BY library, code ORDER BY count(DISTINCT list_path) DESC, term
    ) = 1
)
SELECT library, code, count(DISTINCT list_path) AS list_count, count(*) AS line_count,
       count(DISTINCT term) AS term_count, usual_term, min(list_path) AS first_list
FROM lines LEFT JOIN usual USING (library, code) GROUP BY library, code, usual_term
"""

DUPLICATE_LISTS = f"""
SELECT list_path, min(list_path) OVER same AS keeper_path, count(*) OVER same AS copies,
       len(codes) AS code_count
FROM (
    SELECT list_path, list(DISTINCT code ORDER BY code) AS codes FROM list_rows
    WHERE {VISIBLE} AND code <> '' GROUP BY list_path
)
WINDOW same AS (PARTITION BY {LIBRARY}, codes) QUALIFY copies > 1
"""

NEAR_DUPLICATE_LISTS = f"""
SELECT path_a, path_b, shared_count / (size_a + size_b - shared_count) AS similarity
FROM {_OVERLAPS_SUBQUERY.format(pool=LIBRARY, scope=VISIBLE)} WHERE {_SIMILARITY_CONDITION}
"""

LIST_FAMILIES = f"""
WITH RECURSIVE links AS (
    SELECT unnest([path_a, path_b]) AS here, unnest([path_b, path_a]) AS there
    FROM {_OVERLAPS_SUBQUERY.format(pool=LIBRARY, scope=READ_LIST)} WHERE {_SIMILARITY_CONDITION}
), related(list_path, other) AS (
    SELECT list_path, list_path FROM {READ_CODES}
    UNION SELECT list_path, there FROM related JOIN links ON here = other
)
SELECT list_path, min(other) AS family_path, count(*) AS family_size FROM related GROUP BY list_path
"""

FOLDER_LIST_OVERLAP = f"""
SELECT *, CASE WHEN shared_count = size_a AND shared_count = size_b THEN 'equal'
               WHEN shared_count = size_a THEN 'a_in_b'
               WHEN shared_count = size_b THEN 'b_in_a' ELSE 'partial' END AS relation
FROM {_OVERLAPS_SUBQUERY.format(pool=FOLDER, scope=AURUM_LIST)}
"""

COMPANION_CODES = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS lists
    FROM (SELECT DISTINCT list_path, code FROM list_rows WHERE {AURUM_LIST} AND code <> '')
)
SELECT a.code, b.code AS companion, a.lists AS code_lists, b.lists AS companion_lists,
       count(*) AS both_lists, count(*) / a.lists AS confidence
FROM members a JOIN members b ON a.list_path = b.list_path AND a.code <> b.code
GROUP BY a.code, b.code, a.lists, b.lists HAVING count(*) >= 5 AND 5 * count(*) >= 4 * a.lists
"""

LIST_OMISSIONS = f"""
WITH members AS (SELECT DISTINCT list_path, code FROM list_rows WHERE {AURUM_LIST})
SELECT list_path, companion AS code, count(*) AS rule_count, max(r.confidence) AS confidence,
       first(r.code ORDER BY r.confidence DESC, r.code) AS because_of
FROM members m JOIN ({COMPANION_CODES}) r ON r.code = m.code
WHERE NOT EXISTS (FROM members o WHERE o.list_path = m.list_path AND o.code = companion)
GROUP BY list_path, companion
"""
