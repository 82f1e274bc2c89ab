"""Plan shape: filters reach the scan, columns are pruned, no Python after unzipping."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from quotestar import jobs

STAGE_REPORTS = [
    "top_volume_ticker_per_year",
    "top_companies_by_sessions",
    "quotes_per_company",
    "highest_price_class",
    "busiest_days",
    "monthly_ohlc",
    "daily_close_change",
    "company_volume_rank_per_year",
    "stage_duplicate_records",
    "longest_trading_streaks",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", STAGE_REPORTS)
def test_reports_stay_in_the_jvm(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for python_node in ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_fact_filters_reach_the_scan_and_columns_are_pruned(spark, root):
    text = plan_text(jobs.busiest_days(spark, root))
    assert "PushedFilters: [IsNotNull(cod_bdi), IsNotNull(tipo_mercado), IsNotNull(cod_negociacao), IsNotNull(especificacao_papel)]" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "preco_medio" not in read and "cod_isin" not in read


def test_top_k_and_group_limits(spark, root):
    assert "TakeOrderedAndProject" in plan_text(jobs.busiest_days(spark, root))
    assert "WindowGroupLimit" in plan_text(jobs.top_volume_ticker_per_year(spark, root))
    assert "WindowGroupLimit" in plan_text(jobs.top_tickers_per_month(spark, root))


def test_only_unzipping_runs_python(spark, root):
    text = plan_text(jobs.parse_quotes(spark, root))
    assert text.count("MapInArrow (") == 1
