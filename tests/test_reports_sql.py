"""Every plan with an SQL statement returns what the statement returns.

The statement runs on DuckDB over the same Parquet tables; the plan runs on
Spark. Both the regular tables and the copy with NULLs, repeated rows and
repeated keys are checked.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duckdb_rows, spark_rows
from quotestar import jobs
from quotestar.plans import plan_sql, plan_sql_names

ORDERED = {"top_volume_ticker_per_year", "busiest_days", "top_companies_by_sessions", "quotes_per_company"}
# Estimates: compared with the exact statement under the stated error bound instead.
APPROXIMATE = {"approx_distinct_tickers_per_year"}
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", [n for n in plan_sql_names() if n not in APPROXIMATE])
def test_plan_matches_its_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    actual = spark_rows(getattr(jobs, name)(spark, root))
    expected = duckdb_rows(root, plan_sql(name))
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_bound(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = dict(spark_rows(jobs.approx_distinct_tickers_per_year(spark, root))[1])
    exact = dict(duckdb_rows(root, plan_sql("approx_distinct_tickers_per_year"))[1])
    assert set(got) == set(exact)
    for year, n in exact.items():
        if n < 100:
            assert got[year] == n
        else:
            assert abs(got[year] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_ranks_within_bound(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r[0]: r[1:] for r in spark_rows(jobs.approx_price_quantiles_by_class(spark, root))[1]}
    _, prices = duckdb_rows(
        root,
        "SELECT especificacao_papel, preco_medio FROM quote_stage "
        "WHERE especificacao_papel IS NOT NULL AND preco_medio IS NOT NULL",
    )
    by_class: dict[str, list] = {}
    for cls, p in prices:
        by_class.setdefault(cls, []).append(p)
    assert set(got) == set(by_class)
    for cls, values in by_class.items():
        values.sort()
        n = len(values)
        rows, p50, p99 = got[cls]
        assert rows == n
        for q, target in ((p50, 0.5 * n), (p99, 0.99 * n)):
            # Ranks (1 = smallest) that hold value q; one of them must be near the target.
            lo = sum(1 for v in values if v < q) + 1
            hi = sum(1 for v in values if v <= q)
            assert lo <= hi, (cls, q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cls, q, lo, hi, target)
