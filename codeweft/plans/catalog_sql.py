"""DuckDB reference queries for the catalog jobs."""

from codeweft.plans.scopes_sql import FOLDER, LIBRARY, NAME

_TREE_CTE = rf"""
WITH entries AS (
    SELECT is_folder, string_split(list_path, '/') AS parts FROM list_files
    WHERE {LIBRARY} IN ('icd10', 'opcs4', 'prodcode', 'readcode')
      AND NOT regexp_matches(list_path, '/[._]')
      AND NOT ({LIBRARY} IN ('opcs4', 'prodcode')
               AND regexp_matches(list_path, '\.(zip|rar|7z)(/|$)'))
      AND (is_folder OR len(parts) > 2)
), nodes AS (
    SELECT DISTINCT parts[1] AS library, parts[:depth] AS own_parts,
           if(is_folder OR depth < len(parts), 'group', 'list') AS node_kind
    FROM (SELECT *, unnest(range(2, len(parts) + 1)) AS depth FROM entries)
), tree AS (
    SELECT library, node_kind, array_to_string(own_parts, '/') AS list_path,
           row_number() OVER (PARTITION BY library, node_kind ORDER BY own_parts) AS node_id
    FROM nodes
), codes AS (
    SELECT library, node_id AS list_id, list_rows.*
    FROM tree JOIN list_rows USING (list_path) WHERE node_kind = 'list'
)
"""

CATALOG_TREE = f"""{_TREE_CTE}
SELECT library, node_kind, node_id, {NAME} AS node_name, list_path, parent_id
FROM tree LEFT JOIN (
    SELECT list_path AS parent_path, node_id AS parent_id FROM tree WHERE node_kind = 'group'
) ON parent_path = {FOLDER}
"""

CATALOG_LOAD_ICD10 = f"""{_TREE_CTE}
SELECT list_id, list_path, line_no, code, term FROM codes WHERE library = 'icd10'
"""

CATALOG_LOAD_OPCS4 = f"""{_TREE_CTE}
SELECT list_id, list_path, line_no, coalesce(code, '') AS code,
       coalesce(alt_code, '') AS alt_code, coalesce(term, '') AS term
FROM codes WHERE library = 'opcs4'
"""

CATALOG_LOAD_PRODUCTS = f"""{_TREE_CTE}
SELECT list_id, list_path, line_no, coalesce(code, '') AS prodcode,
       coalesce(term, '') AS productname, coalesce(drugsubstancename, '') AS drugsubstancename,
       coalesce(substancestrength, '') AS substancestrength,
       coalesce(formulation, '') AS formulation,
       coalesce(routeofadministration, '') AS routeofadministration
FROM codes WHERE library = 'prodcode'
"""

CATALOG_LOAD_READ = f"""{_TREE_CTE}
SELECT list_id, list_path, line_no, code AS readcode, term AS readterm, alt_code AS medcode
FROM codes WHERE library = 'readcode'
"""

CATALOG_ROLLUP = f"""{_TREE_CTE}
SELECT g.list_path AS group_path, len(string_split(g.list_path, '/')) - 1 AS depth,
       count(DISTINCT b.list_path) FILTER (b.node_kind = 'group') AS group_count,
       count(DISTINCT b.list_path) FILTER (b.node_kind = 'list') AS list_count,
       count(c.line_no) AS line_count, count(DISTINCT nullif(c.code, '')) AS code_count
FROM (FROM tree WHERE node_kind = 'group') g
LEFT JOIN tree b ON starts_with(b.list_path, g.list_path || '/')
LEFT JOIN codes c ON c.list_path = b.list_path AND b.node_kind = 'list'
GROUP BY g.list_path
"""
