"""Reports over rows worked out by hand; all quotes are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quotestar.plans import analytics, history, quality
from quotestar.schemas import STAGE_SCHEMA


def staged(spark, rows: list[dict]):
    """Staging rows that enter the fact, with the given values in place of usual ones."""
    usual = {"cod_bdi": 2, "tipo_mercado": 10, "cod_negociacao": "AAAA3", "especificacao_papel": "ON", "nome_empresa": "ALFA", "cod_isin": "BR1", "num_distribuicao_papel": 1}
    full = [usual | {"id_pregao": i + 1} | row for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(name) for name in STAGE_SCHEMA.names) for row in full], STAGE_SCHEMA)


def test_a_price_is_only_checked_against_bounds_that_are_there(spark):
    low, high, price = "preco_minimo", "preco_maximo", "preco_abertura"
    one, two, three = Decimal(1), Decimal(2), Decimal(3)
    rows = [{low: two, high: None, price: one}, {low: None, high: two, price: three}, {low: two, high: three, price: one}, {low: one, high: three, price: None}]
    found = quality.price_sanity_violations(staged(spark, rows)).collect()
    assert [(r.id_pregao, r.check_name) for r in found] == [(3, "open_outside")]


def test_index_weighs_tickers_by_the_month_before(spark):
    quote = lambda ticker, day, price, volume: {
        "cod_negociacao": ticker, "data_pregao": day, "preco_ultimo_negocio": price and Decimal(price), "volume_total_negociado": volume,
    }
    january, first, second = dt.date(2022, 1, 31), dt.date(2022, 2, 1), dt.date(2022, 2, 2)
    rows = [
        quote("AAAA3", january, 10, 300), quote("BBBB3", january, 20, 100),
        quote("AAAA3", first, 11, 5), quote("BBBB3", first, 10, 5), quote("CCCC3", first, 7, 1_000),
        quote("AAAA3", first, 99, 5),  # loaded again with another price: the first one counts
        quote("AAAA3", second, None, 5), quote("CCCC3", second, 14, 5),
    ]
    found = [tuple(r) for r in analytics.liquidity_weighted_index(staged(spark, rows)).orderBy("data_pregao").collect()]
    # 300 parts rise by a tenth and 100 parts halve; on the last day nobody has both a weight and two prices.
    change = (300 * 0.1 - 100 * 0.5) / 400
    assert found == [
        (january, 0, None, 1000.0),
        (first, 2, pytest.approx(change), pytest.approx(1000 * (1 + change))),
        (second, 0, None, pytest.approx(1000 * (1 + change))),
    ]


def test_alerts_need_enough_earlier_sessions_and_more_than_the_factor(spark):
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    rows = [{"data_pregao": day, "volume_total_negociado": volume} for day, volume in zip(days, (10, 1_000, 10, 5_050, 25_301))]
    found = analytics.unusual_volumes(staged(spark, rows), sessions=2, factor=10).collect()
    # 5,050 is ten times the mean of 1,000 and 10, not more; 25,301 is just over ten times that of 10 and 5,050.
    assert [(r.data_pregao, r.mean_volume) for r in found] == [(days[4], 2_530.0)]


def test_a_name_that_returns_begins_a_new_version(spark):
    day = lambda n: dt.date(2022, 1, n)
    names = [(1, None), (3, "ALFA"), (4, "BETA"), (4, "GAMA"), (6, None), (7, "ALFA"), (8, "ALFA")]
    stage = staged(spark, [{"data_pregao": day(n), "nome_empresa": name} for n, name in names])
    versions = history.historized_tickers(history.ticker_days(stage)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.nome_empresa, r.quote_rows) for r in versions] == [
        (1, day(3), day(3), "ALFA", 2), (2, day(4), day(6), "BETA", 3), (3, day(7), None, "ALFA", 2),
    ]


def test_ticker_days_are_not_broadcast_to_the_fact(spark, scratch):
    stage = staged(spark, [{"data_pregao": dt.date(2022, 1, n), "nome_empresa": name} for n, name in ((3, "ALFA"), (4, "BETA"), (4, "BETA"))] + [{}])
    history.ticker_days(stage).write.parquet(f"{scratch}/days")
    fact = history.historized_fact(stage, spark.read.parquet(f"{scratch}/days"))
    assert sorted((r.id_pregao, r.version) for r in fact.collect()) == [(1, 1), (2, 2), (3, 2), (4, None)]
    assert "Broadcast" not in fact._jdf.queryExecution().executedPlan().toString()
