"""DuckDB SQL equivalents of the spreadsheet jobs."""

_RUNS_CTE = """
WITH slugged AS (
    SELECT sheet, row_no, c3, lower(regexp_replace(c0, ' / | - |/| ', '_', 'g')) AS slug
    FROM sheet_rows WHERE sheet_kind = 'category' AND c0 <> ''
), marked AS (
    SELECT *, slug IS DISTINCT FROM lag(slug) OVER (PARTITION BY sheet ORDER BY row_no) AS starts
    FROM slugged
), matched AS (
    SELECT * FROM (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sheet ORDER BY row_no) AS run_no
        FROM marked
    ) LEFT JOIN aurum_medcode ON snomedctconceptid = c3 AND c3 <> ''
), runs AS (
    SELECT *, run_no < max(if(medcodeid IS NULL, 0, run_no)) OVER (PARTITION BY sheet, slug)
        AS overwritten
    FROM matched
)
"""

CATEGORY_REPORT = f"""{_RUNS_CTE}
SELECT sheet, run_no, slug, count(medcodeid) AS code_count, overwritten
FROM runs GROUP BY sheet, run_no, slug, overwritten
"""

CATEGORY_CODELISTS = f"""{_RUNS_CTE}
SELECT sheet, slug || '.txt' AS file_name, row_no, medcodeid, term, originalreadcode,
       cleansedreadcode, snomedctconceptid, snomedctdescriptionid, release_tag, emiscodecategoryid
FROM runs WHERE medcodeid IS NOT NULL AND NOT overwritten
"""

OUTLINE_PATHS = r"""
WITH stripped AS (
    SELECT sheet, row_no,
           regexp_replace(COLUMNS('^c\d$'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM sheet_rows WHERE sheet_kind = 'outline'
), labelled AS (
    SELECT *, replace(c0, chr(10), '') AS top_label,
           replace(replace(c2 || '_' || coalesce(c1, ''), chr(10), ''), '->', '') AS class_label,
           replace(c3 || '_' || coalesce(c4, ''), chr(10), '') AS leaf_label
    FROM stripped
), named AS (
    SELECT *, left('under_review/'
        || last_value(lower(regexp_replace(top_label, ' - |, |-| ', '_', 'g')) IGNORE NULLS)
           OVER (PARTITION BY sheet ORDER BY row_no)
        || '/' || lower(regexp_replace(class_label, ' - |, |-| ', '_', 'g')), 200) AS own_folder
    FROM labelled
)
SELECT sheet, row_no, c3 AS atc,
       last_value(own_folder IGNORE NULLS) OVER (PARTITION BY sheet ORDER BY row_no) AS folder,
       left(lower(regexp_replace(leaf_label, ' - |, |-[^>-]| ', '_', 'g')), 51) || '.txt'
           AS file_name
FROM named QUALIFY atc IS NOT NULL AND folder IS NOT NULL
"""
