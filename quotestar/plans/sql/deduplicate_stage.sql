SELECT MIN(id_pregao) AS id_pregao, tipo_registro, data_pregao, cod_bdi, cod_negociacao, tipo_mercado, nome_empresa, especificacao_papel, prazo_dias_merc_termo, moeda_referencia, preco_abertura, preco_maximo, preco_minimo, preco_medio, preco_ultimo_negocio, preco_melhor_oferta_compra, preco_melhor_oferta_venda, numero_negocios, quantidade_papeis_negociados, volume_total_negociado, preco_exercicio, indicador_correcao_precos, data_vencimento, fator_cotacao, preco_exercicio_pontos, cod_isin, num_distribuicao_papel
FROM quote_stage
GROUP BY tipo_registro, data_pregao, cod_bdi, cod_negociacao, tipo_mercado, nome_empresa, especificacao_papel, prazo_dias_merc_termo, moeda_referencia, preco_abertura, preco_maximo, preco_minimo, preco_medio, preco_ultimo_negocio, preco_melhor_oferta_compra, preco_melhor_oferta_venda, numero_negocios, quantidade_papeis_negociados, volume_total_negociado, preco_exercicio, indicador_correcao_precos, data_vencimento, fator_cotacao, preco_exercicio_pontos, cod_isin, num_distribuicao_papel
