"""DuckDB SQL equivalents of the final results of the list streaming jobs."""

from codeweft.plans.scopes_sql import READ_LIST
from codeweft.plans.translation_sql import READ_TO_AURUM

STREAM_READ_TO_AURUM = READ_TO_AURUM

STREAM_CONVERSION_COUNTS = f"""
SELECT list_path, count(*) AS line_count, count(*) FILTER (entries IS NULL) AS empty_lines,
       count(*) FILTER (entries = 0) AS missing_lines,
       count(*) FILTER (entries = 1) AS single_lines,
       count(*) FILTER (entries > 1) AS ambiguous_lines
FROM (
    SELECT list_path, CASE WHEN code <> '' THEN
        (SELECT count(DISTINCT medcodeid) FROM aurum_medcode WHERE cleansedreadcode = code)
    END AS entries
    FROM list_rows WHERE {READ_LIST}
)
GROUP BY list_path
"""
