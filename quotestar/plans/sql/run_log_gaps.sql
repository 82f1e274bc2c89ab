WITH daily AS (
    SELECT CAST(timezone('UTC', logical_date) AS DATE) AS run_date, run_id, state
    FROM load_runs WHERE dag_id = 'daily_reload'
), days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM range((SELECT MIN(run_date) FROM daily), (SELECT MAX(run_date) FROM daily) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), per_day AS (
    SELECT run_date, COUNT(*) AS attempts,
           MAX(CASE WHEN state = 'success' THEN 1 ELSE 0 END) AS ok,
           arg_max(state, run_id) AS last_state
    FROM daily GROUP BY run_date
)
SELECT d.run_date, COALESCE(p.attempts, 0) AS attempts, p.last_state
FROM days d LEFT JOIN per_day p ON p.run_date = d.run_date
WHERE COALESCE(p.ok, 0) = 0
