SELECT id_pregao, 'max_below_min' AS check_name FROM quote_stage WHERE preco_maximo < preco_minimo
UNION ALL SELECT id_pregao, 'open_outside' FROM quote_stage
  WHERE preco_minimo IS NOT NULL AND preco_maximo IS NOT NULL AND (preco_abertura < preco_minimo OR preco_abertura > preco_maximo)
UNION ALL SELECT id_pregao, 'average_outside' FROM quote_stage
  WHERE preco_minimo IS NOT NULL AND preco_maximo IS NOT NULL AND (preco_medio < preco_minimo OR preco_medio > preco_maximo)
UNION ALL SELECT id_pregao, 'last_outside' FROM quote_stage
  WHERE preco_minimo IS NOT NULL AND preco_maximo IS NOT NULL AND (preco_ultimo_negocio < preco_minimo OR preco_ultimo_negocio > preco_maximo)
UNION ALL SELECT id_pregao, 'crossed_offers' FROM quote_stage
  WHERE preco_melhor_oferta_compra > 0 AND preco_melhor_oferta_venda > 0 AND preco_melhor_oferta_compra > preco_melhor_oferta_venda
