WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
),
daily AS (
    SELECT cod_negociacao, data_pregao, preco_ultimo_negocio AS close_price FROM (
        SELECT *, row_number() OVER (PARTITION BY cod_negociacao, data_pregao ORDER BY id_pregao) AS rn FROM fact
    ) WHERE rn = 1
), with_prev AS (
    SELECT *, CASE WHEN data_pregao IS NULL THEN NULL ELSE
           lag(close_price) OVER (PARTITION BY cod_negociacao, data_pregao IS NULL ORDER BY data_pregao) END AS prev_close
    FROM daily
)
SELECT cod_negociacao, data_pregao, close_price, prev_close,
       CASE WHEN close_price IS NULL OR prev_close IS NULL OR prev_close = 0 THEN NULL
            ELSE (CAST(close_price AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100 END AS change_pct
FROM with_prev
