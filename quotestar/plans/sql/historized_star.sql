WITH fact AS (
    SELECT *, nome_empresa IS NOT NULL AND cod_isin IS NOT NULL AND num_distribuicao_papel IS NOT NULL AS complete
    FROM quote_stage
    WHERE data_pregao IS NOT NULL AND cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
),
states AS (
    SELECT cod_negociacao, data_pregao,
           arg_min({'n': nome_empresa, 'e': especificacao_papel, 'i': cod_isin, 'd': num_distribuicao_papel}, id_pregao) AS state
    FROM fact WHERE complete GROUP BY ALL
),
changes AS (
    SELECT *, lag(state) OVER (PARTITION BY cod_negociacao ORDER BY data_pregao) AS before FROM states
),
versions AS (
    SELECT cod_negociacao, data_pregao AS valid_from, state,
           row_number() OVER (PARTITION BY cod_negociacao ORDER BY data_pregao) AS version,
           lead(data_pregao) OVER (PARTITION BY cod_negociacao ORDER BY data_pregao) AS following
    FROM changes WHERE before IS NULL OR state <> before
)
SELECT v.cod_negociacao, v.version, v.valid_from, (v.following - 1)::DATE AS valid_to,
       v.state.n AS nome_empresa, v.state.e AS especificacao_papel, v.state.i AS cod_isin, v.state.d AS num_distribuicao_papel,
       COUNT(*) AS quote_rows
FROM versions v JOIN fact f ON f.cod_negociacao = v.cod_negociacao
  AND (f.data_pregao >= v.valid_from OR v.version = 1) AND (v.following IS NULL OR f.data_pregao < v.following)
GROUP BY ALL
