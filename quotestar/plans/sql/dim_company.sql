WITH companies AS (
    SELECT cod_negociacao, nome_empresa FROM (
        SELECT cod_negociacao, nome_empresa,
               row_number() OVER (PARTITION BY cod_negociacao ORDER BY id_pregao) AS rn
        FROM quote_stage WHERE cod_negociacao IS NOT NULL
    ) WHERE rn = 1
)
SELECT cod_negociacao, nome_empresa FROM companies
