"""DuckDB predicates and column lists shared by the jobs' SQL queries."""

VISIBLE = "NOT regexp_matches(list_path, '(^|/)[._][^/]*/')"
NAME = "split_part(list_path, '/', -1)"
LIBRARY = "split_part(list_path, '/', 1)"
FOLDER = "regexp_replace(list_path, '/[^/]*$', '')"
DEPTH = "len(string_split(list_path, '/'))"

READ_LIST = f"list_path LIKE 'readcode/%.txt' AND {NAME} <> 'medcode_20200601.txt' AND {VISIBLE}"
PRODUCT_LIST = f"list_path LIKE 'prodcode/%.txt' AND {NAME} <> 'prodcode_20200601.txt' AND {VISIBLE}"
HIERARCHY_PRODUCT_LIST = f"{PRODUCT_LIST} AND {NAME} <> 'prodcode_20201019.txt'"
AURUM_LIST = f"list_path LIKE 'snomed/%.txt' AND NOT ends_with(list_path, '_extra.txt') AND {VISIBLE}"
CONCEPT_LIST = (
    f"starts_with(list_path, 'snomed_export/') AND list_path LIKE '%.csv' AND {VISIBLE}"
)
READ_EXPORT = (
    f"starts_with(list_path, 'read_export/') AND list_path LIKE '%.csv' AND {DEPTH} = 2"
)
PATTERN_LIST = (
    f"starts_with(list_path, 'icd_patterns/') AND right(list_path, 4) IN ('.csv', '.txt') "
    f"AND {DEPTH} = 2 AND {NAME} <> 'icd10_extraction_report.txt'"
)

READ_CODES = f"(SELECT list_path, code FROM list_rows WHERE {READ_LIST} AND code <> '')"

AURUM_ENTRY = (
    "medcodeid, term, originalreadcode, cleansedreadcode, snomedctconceptid, "
    "snomedctdescriptionid, release_tag, emiscodecategoryid"
)
