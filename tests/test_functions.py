"""Scalar functions, code labels and the calendar."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quotestar.functions import (
    blank_to_null,
    format_date,
    implied_decimal,
    parse_trade_date,
    previous_weekday,
    whole_units,
)
from quotestar.plans import star


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0].r


def test_implied_decimal_is_exact(spark):
    assert _one(spark, implied_decimal("v"), "0000000002345") == Decimal("23.45")
    assert _one(spark, implied_decimal("v"), "9999999999999") == Decimal("99999999999.99")


def test_whole_units_truncates(spark):
    assert _one(spark, whole_units("v"), "000000000000000199") == 1
    assert _one(spark, whole_units("v"), "9" * 18) == 9999999999999999
    assert _one(spark, whole_units("v"), "000000000000237350") == 2373


def test_parse_trade_date_rejects_impossible_days(spark):
    assert _one(spark, parse_trade_date("v"), "20230102") == dt.date(2023, 1, 2)
    assert _one(spark, parse_trade_date("v"), "20230231") is None
    assert _one(spark, parse_trade_date("v"), "2023010") is None
    assert _one(spark, parse_trade_date("v"), "2023-1-2") is None


def test_blank_to_null(spark):
    assert _one(spark, blank_to_null("v"), "   ") is None
    assert _one(spark, blank_to_null("v"), "  AB C ") == "AB C"
    assert _one(spark, blank_to_null("v"), "") is None


def test_previous_weekday(spark):
    cases = {
        dt.date(2023, 12, 9): dt.date(2023, 12, 8),  # Saturday -> Friday
        dt.date(2023, 12, 10): dt.date(2023, 12, 8),  # Sunday -> Friday
        dt.date(2023, 12, 11): dt.date(2023, 12, 8),  # Monday -> Friday
        dt.date(2023, 12, 12): dt.date(2023, 12, 11),  # Tuesday -> Monday
    }
    for day, expected in cases.items():
        assert _one(spark, previous_weekday("v"), day, "v date") == expected
    assert _one(spark, format_date(previous_weekday("v"), "compact"), dt.date(2023, 12, 11), "v date") == "08122023"


def test_calendar(spark):
    cal = star.dim_calendar(spark, dt.date(2018, 1, 1), dt.date(2023, 12, 31))
    assert cal.count() == 2191
    assert star.dim_calendar(spark, dt.date(2023, 1, 2), dt.date(2023, 1, 1)).count() == 0
    row = cal.where(F.col("date") == dt.date(2020, 5, 17)).collect()[0]
    assert (row.year, row.quarter, row.month, row.day) == (2020, 2, 5, 17)
