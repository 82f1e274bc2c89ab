"""The star and the five warehouse reports on ten hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from golden import golden_stage
from quotestar.plans import analytics, star


@pytest.fixture(scope="module")
def stage(spark):
    return golden_stage(spark)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_dim_company_keeps_first_name(stage):
    assert sorted(_rows(star.dim_company(stage))) == [
        ("AAAA3", "ALFA"),
        ("AAAA3F", "ALFA"),
        ("BBBB4", "BETA"),
        ("CCCC11", "GAMA"),
    ]


def test_dim_security_keeps_first_row(stage):
    got = sorted((c, n) for c, n, _ in _rows(star.dim_security(stage)))
    assert got == [("CI", 103), ("ON", 101), ("PN", 102)]


def test_code_dimensions_keep_unknown_codes(stage):
    assert sorted(_rows(star.dim_market_type(stage))) == [(10, "VISTA"), (20, "FRACIONARIO"), (99, None)]
    assert sorted(_rows(star.dim_bdi(stage))) == [(2, "LOTE PADRAO"), (13, None), (96, "MERCADO FRACIONARIO")]


def test_fact_has_every_row(stage):
    assert star.fact_quotes(stage).count() == 10


def test_top_volume_ticker_per_year(stage):
    got = _rows(analytics.top_volume_ticker_per_year(star.fact_quotes(stage), star.dim_company(stage)))
    assert [(y, t, v) for _, t, y, v in got] == [
        ("2018", "AAAA3", Decimal(100)),
        ("2018", "BBBB4", Decimal(100)),
        ("2019", "BBBB4", Decimal(60)),
        ("2020", "AAAA3", Decimal(10)),
        ("2021", "AAAA3", Decimal(20)),
        ("2022", "AAAA3", Decimal(30)),
        ("2023", "AAAA3", Decimal(40)),
    ]


def test_top_companies_by_sessions_cuts_sixth_year(stage):
    got = _rows(analytics.top_companies_by_sessions(star.fact_quotes(stage), star.dim_company(stage)))
    assert got == [("ALFA", Decimal(6)), ("BETA", Decimal(2)), ("GAMA", Decimal(1))]


def test_quotes_per_company_counts_rows(stage):
    got = _rows(analytics.quotes_per_company(star.fact_quotes(stage), star.dim_company(stage)))
    assert got == [("ALFA", 7), ("BETA", 2), ("GAMA", 1)]


def test_highest_price_class(stage):
    got = _rows(analytics.highest_price_class(star.fact_quotes(stage)))
    assert got == [("CI", Decimal("99.99"))]


def test_busiest_days_break_ties_by_date(stage):
    got = _rows(analytics.busiest_days(star.fact_quotes(stage)))
    assert got == [
        (dt.date(2019, 1, 2), 3),
        (dt.date(2018, 1, 2), 2),
        (dt.date(2023, 1, 2), 2),
        (dt.date(2020, 1, 2), 1),
        (dt.date(2021, 1, 4), 1),
        (dt.date(2022, 1, 3), 1),
    ]


def test_repartitioning_changes_nothing(stage):
    a = sorted(_rows(analytics.quotes_per_company(star.fact_quotes(stage), star.dim_company(stage))))
    shuffled = stage.repartition(7)
    b = sorted(_rows(analytics.quotes_per_company(star.fact_quotes(shuffled), star.dim_company(shuffled))))
    assert a == b


def test_star_join_matches_the_null_filter_and_drops_unresolved_keys(spark, stage):
    dims = {
        "dim_cod_bdi": star.dim_bdi(stage),
        "dim_tipo_mercado": star.dim_market_type(stage),
        "dim_empresas": star.dim_company(stage),
        "dim_papeis": star.dim_security(stage),
    }
    joined = sorted(_rows(star.star_join(stage, dims)))
    assert joined == sorted(_rows(star.fact_rows(stage)))
    dims["dim_papeis"] = dims["dim_papeis"].where("especificacao_papel <> 'CI'")
    assert sorted(r[0] for r in _rows(star.star_join(stage, dims))) == list(range(1, 10))
