"""DuckDB SQL equivalents of the final results of the dictionary streaming jobs."""

from codeweft.plans.dictionaries_sql import DICTIONARY_UPSERT, VALID_CHANGES
from codeweft.plans.scopes_sql import AURUM_LIST

STREAM_DICTIONARY_UPSERT = DICTIONARY_UPSERT

STREAM_LIST_ALERTS = f"""
SELECT list_path, medcodeid, count(*) FILTER (change_type = 'delete') AS deletes,
       count(*) FILTER (change_type = 'upsert') AS moves,
       min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at
FROM {VALID_CHANGES} JOIN (
    SELECT list_path, code, list(coalesce(snomedctconceptid, '')) AS concepts
    FROM list_rows WHERE {AURUM_LIST} GROUP BY list_path, code
) ON code = medcodeid
WHERE change_type = 'delete'
   OR snomedctconceptid <> '' AND NOT list_contains(concepts, snomedctconceptid)
GROUP BY list_path, medcodeid
"""
