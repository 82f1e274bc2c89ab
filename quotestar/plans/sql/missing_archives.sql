WITH runs AS (
    SELECT DISTINCT CAST(timezone('UTC', logical_date) AS DATE) AS run_date
    FROM load_runs WHERE dag_id = 'daily_reload'
), expected AS (
    SELECT 'COTAHIST_A' || CAST(y AS VARCHAR) || '.ZIP' AS file_name, 'yearly' AS kind FROM range(2018, 2024) t(y)
    UNION
    SELECT 'COTAHIST_D' || strftime(CAST(run_date - CASE isodow(run_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS DATE), '%d%m%Y') || '.ZIP',
           'daily'
    FROM runs
), landed AS (
    SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS file_name FROM quote_archives
)
SELECT file_name, kind FROM expected WHERE file_name NOT IN (SELECT file_name FROM landed)
