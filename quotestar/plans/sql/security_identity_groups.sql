WITH RECURSIVE edges AS (
    SELECT DISTINCT cod_negociacao AS t, cod_isin AS i FROM quote_stage
    WHERE cod_negociacao IS NOT NULL AND cod_isin IS NOT NULL
), tickers AS (
    SELECT DISTINCT cod_negociacao AS t FROM quote_stage WHERE cod_negociacao IS NOT NULL
), reach(t, r) AS (
    SELECT t, t FROM tickers
    UNION
    SELECT e2.t, reach.r FROM reach JOIN edges e1 ON e1.t = reach.t JOIN edges e2 ON e2.i = e1.i
), labels AS (
    SELECT t, MIN(r) AS label FROM reach GROUP BY t
), sizes AS (
    SELECT label, COUNT(*) AS tickers FROM labels GROUP BY label
), isins AS (
    SELECT l.label, COUNT(DISTINCT e.i) AS isins FROM labels l JOIN edges e ON e.t = l.t GROUP BY l.label
)
SELECT l.t AS cod_negociacao, l.label AS group_id, COALESCE(i.isins, 0) AS isins, s.tickers
FROM labels l JOIN sizes s ON s.label = l.label LEFT JOIN isins i ON i.label = l.label
