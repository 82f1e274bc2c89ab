WITH classes AS (
    SELECT especificacao_papel, num_distribuicao_papel, cod_isin FROM (
        SELECT especificacao_papel, num_distribuicao_papel, cod_isin,
               row_number() OVER (PARTITION BY especificacao_papel ORDER BY id_pregao) AS rn
        FROM quote_stage WHERE especificacao_papel IS NOT NULL
    ) WHERE rn = 1
)
SELECT especificacao_papel, num_distribuicao_papel, cod_isin FROM classes
