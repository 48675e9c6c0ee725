"""Reference SQL for the :mod:`codeweft.llm.queries` expressible in plain DuckDB without indexes."""

from codeweft.llm.queries import BLOCKED_PATTERNS, SITE_RULES

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_VALUES_SQL = ", ".join(
    [f"('{rule}', '{verdict}', true)" for rule, verdict in SITE_RULES.items()]
    + [f"('{pattern}', 'block', false)" for pattern in BLOCKED_PATTERNS]
)

URL_VERDICTS = f"""
WITH rules AS (
    SELECT *, replace(split_part(rule, '/', 1), '*', '%') AS hosts,
        replace(regexp_extract(rule, '/.*'), '*', '%') || '%' AS paths
    FROM (VALUES {_RULE_VALUES_SQL}) AS listed(rule, verdict, by_site)
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{_UPPER}', '{_UPPER.lower()}') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, CASE WHEN by_site THEN rule END AS rule,
    coalesce(verdict, 'allow') AS verdict, CASE WHEN NOT by_site THEN winner.rule END AS pattern
FROM parts LEFT JOIN LATERAL (
    SELECT rule, verdict, by_site FROM rules
    WHERE (host LIKE hosts OR host LIKE '%.' || hosts) AND path LIKE paths
    ORDER BY by_site DESC, length(rule) DESC, verdict DESC, rule DESC LIMIT 1
) AS winner ON true
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{_UPPER}', '{_UPPER.lower()}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT ours.doc_id AS a, theirs.doc_id AS b, count(*) AS common
    FROM shingles AS ours JOIN shingles AS theirs USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
), reached AS (
    SELECT a, b FROM links
    UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    coalesce((SELECT min(b) FROM reached WHERE a = doc_id), doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id)
"""
