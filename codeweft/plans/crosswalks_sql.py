"""DuckDB SQL queries that define the expected results of the crosswalk jobs."""

SNOMED_GOLD_CROSSWALK = """
SELECT snomedctconceptid, medcode, readcode, readterm,
       count(DISTINCT medcodeid) AS entry_count,
       count(*) OVER (PARTITION BY snomedctconceptid) AS medcodes_of_concept,
       count(*) OVER (PARTITION BY medcode) AS concepts_of_medcode
FROM aurum_medcode JOIN gold_medcode ON readcode = cleansedreadcode
WHERE snomedctconceptid <> '' AND readcode <> ''
GROUP BY snomedctconceptid, medcode, readcode, readterm
"""

PRODUCT_NAME_CROSSWALK = """
SELECT prodcode, prodcodeid, if(count(*) = 2, 'both', min(way)) AS matched_on
FROM (
    SELECT prodcode, prodcodeid, 'code' AS way
    FROM gold_prodcode JOIN aurum_prodcode ON dmdid = dmdcode WHERE dmdid <> ''
    UNION
    SELECT prodcode, prodcodeid, 'name'
    FROM gold_prodcode g JOIN aurum_prodcode a ON lower(a.productname) = lower(g.productname)
    WHERE dmdid <> ''
)
GROUP BY prodcode, prodcodeid
"""

PRODUCT_TIERED_CROSSWALK = """
WITH amps AS (
    SELECT dmd_id, vpid FROM dmd_products
    WHERE dmd_level = 'AMP' AND vpid IN (SELECT dmd_id FROM dmd_products WHERE dmd_level = 'VMP')
), pairs AS (
    SELECT prodcode, prodcodeid, dmdcode, dmdid, 'direct' AS route
    FROM gold_prodcode JOIN aurum_prodcode ON dmdid = dmdcode
    UNION
    SELECT prodcode, prodcodeid, dmdcode, dmdid, 'parent'
    FROM gold_prodcode JOIN amps ON dmd_id = dmdcode JOIN aurum_prodcode ON dmdid = vpid
    UNION
    SELECT prodcode, prodcodeid, dmdcode, dmdid, 'child'
    FROM gold_prodcode JOIN amps ON vpid = dmdcode JOIN aurum_prodcode ON dmdid = dmd_id
)
SELECT * FROM pairs
WHERE dmdcode <> '' AND dmdid <> ''
  AND (route = 'direct' OR prodcode NOT IN (SELECT prodcode FROM pairs WHERE route = 'direct'))
"""

SIMILAR_TERM_CANDIDATES = r"""
WITH gold_words AS (
    SELECT DISTINCT medcode, unnest(regexp_extract_all(lower(readterm), '[\pL\p{Nd}]+')) AS word
    FROM gold_medcode
    WHERE NOT EXISTS (FROM aurum_medcode WHERE cleansedreadcode = readcode AND readcode <> '')
), aurum_words AS (
    SELECT DISTINCT medcodeid, unnest(regexp_extract_all(lower(term), '[\pL\p{Nd}]+')) AS word
    FROM aurum_medcode
)
SELECT medcode, medcodeid, count(*) / (g.size + a.size - count(*)) AS similarity
FROM (SELECT *, count(*) OVER (PARTITION BY medcode) AS size FROM gold_words) g
JOIN (SELECT *, count(*) OVER (PARTITION BY medcodeid) AS size FROM aurum_words) a USING (word)
GROUP BY medcode, medcodeid, g.size, a.size
HAVING 4 * count(*) >= 3 * (g.size + a.size - count(*))
"""

# DuckDB computes Levenshtein distance on bytes, so each non-ASCII character is first mapped to
# an ASCII character that does not occur in the names.
SIMILAR_PRODUCT_NAMES = """
WITH named AS (
    SELECT DISTINCT true AS is_source, prodcode AS id, replace(lower(productname), ' ', '') AS name
    FROM gold_prodcode WHERE coalesce(dmdcode, '') = ''
    UNION
    SELECT false, prodcodeid, replace(lower(productname), ' ', '')
    FROM aurum_prodcode WHERE dmdid <> ''
), used AS (
    SELECT DISTINCT unnest(regexp_extract_all(name, '(?s).')) AS letter FROM named
), narrowed AS (
    SELECT is_source, id, translate(
        name,
        (SELECT coalesce(string_agg(letter, '' ORDER BY letter), '') FROM used
         WHERE unicode(letter) > 127),
        (SELECT string_agg(chr(n::INT), '' ORDER BY n) FROM range(1, 128) numbers(n)
         WHERE chr(n::INT) NOT IN (FROM used))
    ) AS name
    FROM named WHERE name <> ''
)
SELECT s.id AS prodcode, t.id AS prodcodeid, levenshtein(s.name, t.name) AS distance
FROM narrowed s JOIN narrowed t ON length(t.name) BETWEEN length(s.name) - 2 AND length(s.name) + 2
WHERE s.is_source AND NOT t.is_source AND levenshtein(s.name, t.name) <= 2
"""
