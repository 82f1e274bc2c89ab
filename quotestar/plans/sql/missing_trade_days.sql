WITH days AS (
    SELECT CAST(d AS DATE) AS data_pregao
    FROM range((SELECT MIN(data_pregao) FROM quote_stage),
               (SELECT MAX(data_pregao) FROM quote_stage) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT data_pregao, dayname(data_pregao) AS weekday FROM days
WHERE isodow(data_pregao) <= 5
  AND data_pregao NOT IN (SELECT data_pregao FROM quote_stage WHERE data_pregao IS NOT NULL)
