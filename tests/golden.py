"""Ten hand-worked staging rows and the results every report must give on them.

The values are made up for the tests; columns not listed take one sample
record's parsed values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quotestar.schemas import STAGE_COLUMNS, STAGE_SCHEMA

SAMPLE = {
    "tipo_registro": 1,
    "prazo_dias_merc_termo": None,
    "moeda_referencia": "R$",
    "preco_abertura": Decimal("23.45"),
    "preco_minimo": Decimal("23.00"),
    "preco_medio": Decimal("23.50"),
    "preco_ultimo_negocio": Decimal("23.90"),
    "preco_melhor_oferta_compra": Decimal("23.89"),
    "preco_melhor_oferta_venda": Decimal("23.91"),
    "quantidade_papeis_negociados": 101,
    "preco_exercicio": Decimal("0.00"),
    "indicador_correcao_precos": "0",
    "data_vencimento": "99991231",
    "fator_cotacao": 1,
    "preco_exercicio_pontos": 0,
    "cod_isin": "BRAAAAACNOR1",
}

# id, date, bdi, ticker, market type, company, class, distribution, high, trades, volume
ROWS = [
    (1, "2018-01-02", 2, "AAAA3", 10, "ALFA", "ON", 101, "10.50", 7, 100),
    (2, "2018-01-02", 2, "BBBB4", 10, "BETA", "PN", 102, "20.00", 900, 100),
    (3, "2019-01-02", 2, "AAAA3", 10, "ALFA", "ON", 101, "11.00", 5, 50),
    (4, "2019-01-02", 96, "AAAA3F", 20, "ALFA", "ON", 101, "11.10", 3, 40),
    (5, "2019-01-02", 2, "BBBB4", 10, "BETA", "PN", 102, "21.00", 2, 60),
    (6, "2020-01-02", 2, "AAAA3", 10, "ALFA", "ON", 101, "12.00", 1, 10),
    (7, "2021-01-04", 2, "AAAA3", 10, "ALFA", "ON", 101, "13.00", 1, 20),
    (8, "2022-01-03", 2, "AAAA3", 10, "ALFA", "ON", 101, "14.00", 1, 30),
    (9, "2023-01-02", 2, "AAAA3", 10, "ALFA NOVA", "ON", 109, "15.00", 1, 40),
    (10, "2023-01-02", 13, "CCCC11", 99, "GAMA", "CI", 103, "99.99", 4, 5),
]


def golden_stage(spark: SparkSession) -> DataFrame:
    records = []
    for i, day, bdi, ticker, market, company, cls, dist, high, trades, volume in ROWS:
        rec = dict(SAMPLE)
        rec.update(
            id_pregao=i,
            data_pregao=dt.date.fromisoformat(day),
            cod_bdi=bdi,
            cod_negociacao=ticker,
            tipo_mercado=market,
            nome_empresa=company,
            especificacao_papel=cls,
            num_distribuicao_papel=dist,
            preco_maximo=Decimal(high),
            numero_negocios=trades,
            volume_total_negociado=volume,
        )
        records.append(tuple(rec[c] for c in STAGE_COLUMNS))
    return spark.createDataFrame(records, STAGE_SCHEMA)
