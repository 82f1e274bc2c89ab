SELECT 'id_pregao' AS column_name, CAST(COUNT(*) - COUNT(id_pregao) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'tipo_registro' AS column_name, CAST(COUNT(*) - COUNT(tipo_registro) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'data_pregao' AS column_name, CAST(COUNT(*) - COUNT(data_pregao) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'cod_bdi' AS column_name, CAST(COUNT(*) - COUNT(cod_bdi) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'cod_negociacao' AS column_name, CAST(COUNT(*) - COUNT(cod_negociacao) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'tipo_mercado' AS column_name, CAST(COUNT(*) - COUNT(tipo_mercado) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'nome_empresa' AS column_name, CAST(COUNT(*) - COUNT(nome_empresa) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'especificacao_papel' AS column_name, CAST(COUNT(*) - COUNT(especificacao_papel) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'prazo_dias_merc_termo' AS column_name, CAST(COUNT(*) - COUNT(prazo_dias_merc_termo) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'moeda_referencia' AS column_name, CAST(COUNT(*) - COUNT(moeda_referencia) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'preco_abertura' AS column_name, CAST(COUNT(*) - COUNT(preco_abertura) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'preco_maximo' AS column_name, CAST(COUNT(*) - COUNT(preco_maximo) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'preco_minimo' AS column_name, CAST(COUNT(*) - COUNT(preco_minimo) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'preco_medio' AS column_name, CAST(COUNT(*) - COUNT(preco_medio) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'preco_ultimo_negocio' AS column_name, CAST(COUNT(*) - COUNT(preco_ultimo_negocio) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'preco_melhor_oferta_compra' AS column_name, CAST(COUNT(*) - COUNT(preco_melhor_oferta_compra) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'preco_melhor_oferta_venda' AS column_name, CAST(COUNT(*) - COUNT(preco_melhor_oferta_venda) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'numero_negocios' AS column_name, CAST(COUNT(*) - COUNT(numero_negocios) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'quantidade_papeis_negociados' AS column_name, CAST(COUNT(*) - COUNT(quantidade_papeis_negociados) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'volume_total_negociado' AS column_name, CAST(COUNT(*) - COUNT(volume_total_negociado) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'preco_exercicio' AS column_name, CAST(COUNT(*) - COUNT(preco_exercicio) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'indicador_correcao_precos' AS column_name, CAST(COUNT(*) - COUNT(indicador_correcao_precos) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'data_vencimento' AS column_name, CAST(COUNT(*) - COUNT(data_vencimento) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'fator_cotacao' AS column_name, CAST(COUNT(*) - COUNT(fator_cotacao) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'preco_exercicio_pontos' AS column_name, CAST(COUNT(*) - COUNT(preco_exercicio_pontos) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'cod_isin' AS column_name, CAST(COUNT(*) - COUNT(cod_isin) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
UNION ALL
SELECT 'num_distribuicao_papel' AS column_name, CAST(COUNT(*) - COUNT(num_distribuicao_papel) AS BIGINT) AS null_rows, COUNT(*) AS total_rows FROM quote_stage
