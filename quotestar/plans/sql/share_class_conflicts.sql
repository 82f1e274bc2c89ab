WITH classes AS (
    SELECT especificacao_papel, num_distribuicao_papel, cod_isin FROM (
        SELECT especificacao_papel, num_distribuicao_papel, cod_isin,
               row_number() OVER (PARTITION BY especificacao_papel ORDER BY id_pregao) AS rn
        FROM quote_stage WHERE especificacao_papel IS NOT NULL
    ) WHERE rn = 1
),
per_class AS (
    SELECT especificacao_papel,
           COUNT(DISTINCT (COALESCE(CAST(num_distribuicao_papel AS VARCHAR), '<null>') || '|' || COALESCE(cod_isin, '<null>'))) AS variants,
           COUNT(DISTINCT cod_isin) AS isins, COUNT(DISTINCT cod_negociacao) AS tickers
    FROM quote_stage WHERE especificacao_papel IS NOT NULL GROUP BY especificacao_papel
)
SELECT p.especificacao_papel, p.variants, p.isins, p.tickers,
       k.num_distribuicao_papel AS kept_num_distribuicao, k.cod_isin AS kept_isin
FROM per_class p JOIN classes k ON k.especificacao_papel = p.especificacao_papel
WHERE p.variants > 1
