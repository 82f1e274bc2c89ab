WITH quotes AS (
    SELECT cod_negociacao, data_pregao, year(data_pregao) * 12 + month(data_pregao) AS m,
           arg_min_null(preco_ultimo_negocio, id_pregao)::DOUBLE AS price,
           arg_min_null(volume_total_negociado, id_pregao) AS volume
    FROM quote_stage
    WHERE tipo_mercado = 10 AND data_pregao IS NOT NULL AND cod_bdi IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
    GROUP BY ALL
),
weights AS (SELECT cod_negociacao, m + 1 AS m, SUM(volume)::DOUBLE AS weight FROM quotes GROUP BY ALL),
priced AS (
    SELECT q.data_pregao, q.price, w.weight, lag(q.price) OVER (PARTITION BY q.cod_negociacao ORDER BY q.data_pregao) AS before
    FROM quotes q LEFT JOIN weights w USING (cod_negociacao, m)
),
daily AS (
    SELECT data_pregao,
           COUNT(*) FILTER (weight > 0 AND price > 0 AND before > 0) AS members,
           SUM(weight * (price / before - 1)) FILTER (weight > 0 AND price > 0 AND before > 0)
             / SUM(weight) FILTER (weight > 0 AND price > 0 AND before > 0) AS index_return
    FROM priced GROUP BY data_pregao
)
SELECT data_pregao, members, index_return,
       1000 * exp(SUM(ln(1 + coalesce(index_return, 0))) OVER (ORDER BY data_pregao)) AS index_value
FROM daily
