"""A warehouse that is set up once and continued night after night."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotestar import jobs
from quotestar.__main__ import main
from quotestar.plans import analytics
from quotestar.schemas import PARSED_COLUMNS
from quotestar.sources import archives as zips
from quotestar.sources import fixed_width
from quotestar.sources.tables import read_archives


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def archives(spark, root):
    return read_archives(spark, root, "setup_archives")


def test_every_staging_row_names_the_line_it_came_from(spark, root, archives):
    lineage = jobs.staged_row_lineage(spark, root)
    rows = lineage.orderBy("id_pregao").collect()
    assert [r.id_pregao for r in rows] == list(range(1, len(rows) + 1))
    assert len({(r.source_path, r.line_no) for r in rows}) == len(rows)
    order = [(r.run_date or dt.date.min, r.source_path if r.run_date else r.source_path[-8:], r.line_no) for r in rows]
    assert [o[0] for o in order] == sorted(o[0] for o in order)
    parsed = fixed_width.parse_quotes(zips.drop_header_and_trailer(zips.read_zip_lines(archives)))
    assert lineage.join(parsed, ["source_path", "line_no"]).count() == len(rows)
    # Yearly archives load in full, but for the damaged one, which landed again.
    yearly = parsed.where(F.col("source_path").contains("/yearly/"))
    assert yearly.count() == sum(r.run_date is None for r in rows)
    assert set(PARSED_COLUMNS) <= set(parsed.columns)


def test_command_line_continues_a_warehouse(root, scratch, capsys):
    common = ["warehouse_setup_and_nights", root, "--target", scratch, "--first-year", "2023", "--last-year", "2023"]
    main([*common, "--run-date", "2024-01-03"])
    main([*common, "--run-date", "2024-01-05"])
    shown = capsys.readouterr().out
    assert shown.count("2024-01-03") == 2 and shown.count("2024-01-05") == 1
    with pytest.raises(SystemExit):
        main(["busiest_days", root, "--run-date", "2024-01-03"])


def test_reports_add_up_each_part_of_the_fact_once(spark):
    """Made-up quotes in three parts; a maximum or a volume may be missing, and so may a date."""
    quote = lambda part, ticker, kind, day, price, volume: (part, ticker, kind, day and dt.date.fromisoformat(day), price, volume)
    rows = [
        quote("a", "X1", "ON", "2022-01-03", 5, 10), quote("a", "X1", "ON", "2022-01-04", 7, None), quote("a", "Y1", "PN", None, None, 4),
        quote("b", "X1", "PN", "2022-01-04", None, 1), quote("b", "Y1", "ON", "2023-01-04", 9, 30), quote("c", "Y1", "ON", "2023-01-04", 8, 2),
    ]
    schema = "part string, cod_negociacao string, especificacao_papel string, data_pregao date, preco_maximo decimal(13,2), volume_total_negociado long"
    fact = spark.createDataFrame([(*row[:4], row[4] and Decimal(row[4]), row[5]) for row in rows], schema)
    companies = spark.createDataFrame([("X1", "ALFA"), ("Y1", "BETA")], "cod_negociacao string, nome_empresa string")
    sums = analytics.condensed(fact, "part")
    for parts in (["a"], ["a", "b"], ["a", "b", "c"]):
        own = lambda rows: rows.where(F.col("part").isin(parts))
        for report in (analytics.top_volume_ticker_per_year, analytics.top_companies_by_sessions, analytics.quotes_per_company):
            assert report(own(sums["ticker_years"]), companies).collect() == report(own(fact), companies).collect()
        assert analytics.highest_price_class(own(sums["classes"])).collect() == analytics.highest_price_class(own(fact)).collect()
        assert analytics.busiest_days(own(sums["days"])).collect() == analytics.busiest_days(own(fact)).collect()
