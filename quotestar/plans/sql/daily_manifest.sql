WITH runs AS (
    SELECT DISTINCT CAST(timezone('UTC', logical_date) AS DATE) AS run_date
    FROM load_runs WHERE dag_id = 'daily_reload'
), targets AS (
    SELECT run_date,
           CAST(run_date - CASE isodow(run_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS DATE) AS target_date
    FROM runs
)
SELECT run_date, target_date, 'COTAHIST_D' || strftime(target_date, '%d%m%Y') || '.ZIP' AS file_name
FROM targets
