WITH named AS (
    SELECT path, landed_at, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM quote_archives
), daily AS (
    SELECT path AS source_path,
           CAST(try_strptime(substr(file_name, 11, 8), '%d%m%Y') AS DATE) AS session_date,
           landed_at
    FROM named WHERE regexp_matches(file_name, '^COTAHIST_D[0-9]{8}\.ZIP$')
)
SELECT source_path, session_date, landed_at,
       CAST(date_diff('day', session_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS delay_days
FROM daily
WHERE session_date IS NOT NULL
  AND date_diff('day', session_date, CAST(timezone('UTC', landed_at) AS DATE)) > 3
