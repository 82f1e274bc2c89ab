WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
),
classes AS (
    SELECT especificacao_papel, num_distribuicao_papel, cod_isin FROM (
        SELECT especificacao_papel, num_distribuicao_papel, cod_isin,
               row_number() OVER (PARTITION BY especificacao_papel ORDER BY id_pregao) AS rn
        FROM quote_stage WHERE especificacao_papel IS NOT NULL
    ) WHERE rn = 1
)
SELECT k.especificacao_papel, MAX(f.preco_maximo) AS maior_preco_maximo
FROM fact f JOIN classes k ON f.especificacao_papel = k.especificacao_papel
GROUP BY k.especificacao_papel
