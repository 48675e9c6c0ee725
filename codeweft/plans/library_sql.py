"""DuckDB SQL equivalents of the whole-library jobs."""

from codeweft.plans import scopes_sql as scopes
from codeweft.plans import translation_sql as results

_JOB_MANIFEST_TEMPLATE = """
SELECT list_path, '{job}' AS job, coalesce(n, 0) AS row_count,
       if(n > 0, regexp_replace(list_path, '^[^/]*', '{job}'), NULL) AS output_path
FROM list_files
LEFT JOIN (SELECT list_path, count(*) AS n FROM ({result}) GROUP BY list_path) USING (list_path)
WHERE NOT is_folder AND {scope}
"""

CONVERT_LIBRARY = "UNION ALL".join(
    _JOB_MANIFEST_TEMPLATE.format(job=job, result=query, scope=scope)
    for job, query, scope in [
        ("read_to_aurum", results.READ_TO_AURUM, scopes.READ_LIST),
        ("snomed_to_gold", results.SNOMED_TO_GOLD, scopes.CONCEPT_LIST),
        ("read_to_gold", results.READ_TO_GOLD, scopes.READ_EXPORT),
        (
            "products_by_hierarchy",
            results.PRODUCTS_BY_HIERARCHY,
            scopes.HIERARCHY_PRODUCT_LIST,
        ),
    ]
)

PREVIEW_CONVERSION = f"""
WITH files AS (
    SELECT list_path, {scopes.LIBRARY} AS library, {scopes.NAME} AS name,
           right(list_path, 4) AS ending, lower(left(name, -4)) AS stem,
           substr(list_path, length(library) + 2) AS relative_path
    FROM list_files
    WHERE NOT is_folder AND {scopes.DEPTH} > 1 AND library IN
        ('readcode', 'prodcode', 'snomed', 'snomed_export', 'read_export', 'icd_patterns')
), decided AS (
    SELECT *, CASE
        WHEN NOT ({scopes.VISIBLE}) THEN 'hidden'
        WHEN library IN ('read_export', 'icd_patterns') AND {scopes.DEPTH} > 2 THEN 'subfolder'
        WHEN NOT (ending = '.txt' AND library IN ('readcode', 'prodcode', 'snomed', 'icd_patterns')
               OR ending = '.csv' AND library IN ('snomed_export', 'read_export', 'icd_patterns'))
            THEN 'extension'
        WHEN library || '/' || name IN ('readcode/medcode_20200601.txt',
            'prodcode/prodcode_20200601.txt', 'icd_patterns/icd10_extraction_report.txt')
            THEN 'excluded'
        WHEN library = 'snomed' AND ends_with(name, '_extra.txt') THEN 'derived'
        ELSE 'taken' END AS decision
    FROM files
), placed AS (
    SELECT *, CASE
        WHEN decision <> 'taken' THEN NULL
        WHEN library = 'snomed' THEN left(relative_path, -4) || '_extra.txt'
        WHEN library = 'icd_patterns' THEN stem || '.txt'
        ELSE relative_path END AS output_path
    FROM decided
)
SELECT list_path, decision, output_path,
       if(decision = 'taken' AND library = 'icd_patterns', 'link/' || stem || '_link.txt', NULL)
           AS link_path,
       count(output_path) OVER (PARTITION BY library, output_path) > 1 AS collides
FROM placed
"""

EXPORT_CODELISTS = r"""
WITH records AS (
    SELECT list_path, line_no, array_to_string([
        CASE WHEN regexp_matches(field, '[\t"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
             ELSE coalesce(field, '') END
        FOR field IN [code, term, originalreadcode, alt_code, snomedctconceptid,
                      snomedctdescriptionid, release_tag, emiscodecategoryid]
    ], chr(9)) || chr(10) AS record
    FROM list_rows WHERE list_path LIKE 'snomed/%'
)
SELECT list_path, count(*) AS line_count,
       concat_ws(chr(9), 'MedCodeId', 'Term', 'OriginalReadCode', 'CleansedReadCode',
                 'SnomedCTConceptId', 'SnomedCTDescriptionId', 'Release', 'EmisCodeCategoryId')
           || chr(10) || string_agg(record, '' ORDER BY line_no) AS file_text
FROM records GROUP BY list_path
"""
