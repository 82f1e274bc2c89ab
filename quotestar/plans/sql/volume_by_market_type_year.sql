WITH fact AS (
    SELECT * FROM quote_stage
    WHERE cod_bdi IS NOT NULL AND tipo_mercado IS NOT NULL
      AND cod_negociacao IS NOT NULL AND especificacao_papel IS NOT NULL
),
market_labels(code, label) AS (
    VALUES
        (10, 'VISTA'),
        (12, 'EXERCICIO DE OPCOESES DE COMPRA'),
        (13, 'EXERCICIO DE OPCOES DE VENDA'),
        (17, 'LEILAO'),
        (20, 'FRACIONARIO'),
        (30, 'TERMO'),
        (50, 'FUTURO COM RETENCAO DE GANHO'),
        (60, 'FUTURO COM MOVIMENTACAO CONTINUA'),
        (70, 'OPCOES DE COMPRA'),
        (80, 'OPCOES DE VENDA')
)
SELECT CAST(year(f.data_pregao) AS INTEGER) AS year, f.tipo_mercado, l.label AS desc_tipo_mercado,
       COUNT(*) AS quote_rows, CAST(SUM(CAST(f.volume_total_negociado AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_volume
FROM fact f LEFT JOIN market_labels l ON l.code = f.tipo_mercado
GROUP BY 1, 2, 3
