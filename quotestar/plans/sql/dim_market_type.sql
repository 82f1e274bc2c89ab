WITH market_labels(code, label) AS (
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
SELECT s.tipo_mercado, l.label AS desc_tipo_mercado
FROM (SELECT DISTINCT tipo_mercado FROM quote_stage WHERE tipo_mercado IS NOT NULL) s
LEFT JOIN market_labels l ON l.code = s.tipo_mercado
