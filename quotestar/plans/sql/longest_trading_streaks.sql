WITH sessions AS (
    SELECT data_pregao, row_number() OVER (ORDER BY data_pregao) AS s
    FROM (SELECT DISTINCT data_pregao FROM quote_stage WHERE data_pregao IS NOT NULL)
), pairs AS (
    SELECT DISTINCT cod_negociacao, data_pregao FROM quote_stage
    WHERE cod_negociacao IS NOT NULL AND data_pregao IS NOT NULL
), islands AS (
    SELECT p.cod_negociacao, p.data_pregao, x.s - row_number() OVER (PARTITION BY p.cod_negociacao ORDER BY x.s) AS island
    FROM pairs p JOIN sessions x ON x.data_pregao = p.data_pregao
), runs AS (
    SELECT cod_negociacao, COUNT(*) AS n, MIN(data_pregao) AS streak_start, MAX(data_pregao) AS streak_end
    FROM islands GROUP BY cod_negociacao, island
)
SELECT cod_negociacao, n AS streak_sessions, streak_start, streak_end FROM (
    SELECT *, row_number() OVER (PARTITION BY cod_negociacao ORDER BY n DESC, streak_start ASC) AS rn FROM runs
) WHERE rn = 1
