WITH keyed AS (
    SELECT CASE WHEN contains(path, 'segment=') THEN regexp_extract(path, 'segment=([^/]*)', 1) END AS segment,
           regexp_extract(path, '([^/]*)$', 1) AS file_name,
           landed_at, sha256(content) AS digest, octet_length(content) AS n
    FROM quote_archives
)
SELECT segment, file_name, COUNT(*) AS landings, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at,
       (MIN(digest) = MAX(digest) AND MIN(n) = MAX(n)) AS identical
FROM keyed GROUP BY segment, file_name HAVING COUNT(*) >= 2
