WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
),
companies AS (
    SELECT cod_negociacao, nome_empresa FROM (
        SELECT cod_negociacao, nome_empresa,
               row_number() OVER (PARTITION BY cod_negociacao ORDER BY id_pregao) AS rn
        FROM quote_stage WHERE cod_negociacao IS NOT NULL
    ) WHERE rn = 1
),
counts AS (
    SELECT c.nome_empresa, CAST(year(f.data_pregao) AS INTEGER) AS year, COUNT(*) AS sessions
    FROM fact f JOIN companies c ON f.cod_negociacao = c.cod_negociacao
    GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY nome_empresa ORDER BY sessions DESC, year ASC NULLS LAST) AS INTEGER) AS year_rank
    FROM counts
)
SELECT nome_empresa, year, sessions, year_rank FROM ranked WHERE year_rank <= 5
