WITH s AS (SELECT data_pregao, id_pregao FROM quote_stage WHERE data_pregao IS NOT NULL)
SELECT a.data_pregao,
       CAST(SUM(CASE WHEN a.id_pregao > (SELECT MIN(b.id_pregao) FROM s b WHERE b.data_pregao > a.data_pregao) THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       COUNT(*) AS quote_rows
FROM s a GROUP BY a.data_pregao
HAVING SUM(CASE WHEN a.id_pregao > (SELECT MIN(b.id_pregao) FROM s b WHERE b.data_pregao > a.data_pregao) THEN 1 ELSE 0 END) > 0
