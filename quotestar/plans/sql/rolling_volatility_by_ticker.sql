WITH closes AS (
    SELECT cod_negociacao, data_pregao, arg_min_null(preco_ultimo_negocio, id_pregao)::DOUBLE AS close_price
    FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
    GROUP BY cod_negociacao, data_pregao
),
paired AS (
    SELECT *, CASE WHEN data_pregao IS NOT NULL
                   THEN lag(close_price) OVER (PARTITION BY cod_negociacao, data_pregao IS NULL ORDER BY data_pregao) END AS prev_close
    FROM closes
),
returns AS (
    SELECT cod_negociacao, data_pregao,
           CASE WHEN close_price > 0 AND prev_close > 0 THEN ln(close_price / prev_close) END AS log_return
    FROM paired
),
spreads AS (
    SELECT *, stddev_samp(log_return) OVER latest AS spread, COUNT(log_return) OVER latest AS n
    FROM returns
    WINDOW latest AS (PARTITION BY cod_negociacao, data_pregao IS NULL ORDER BY data_pregao ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
)
SELECT cod_negociacao, data_pregao, log_return,
       CASE WHEN n = 21 AND data_pregao IS NOT NULL THEN CASE WHEN spread < 1e-9 THEN 0 ELSE spread END END AS volatility
FROM spreads
