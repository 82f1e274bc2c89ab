"""A star with a memory: what a ticker was called and stood for on each trade date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ("nome_empresa", "especificacao_papel", "cod_isin", "num_distribuicao_papel")


def ticker_days(fact: DataFrame) -> DataFrame:
    """Per ticker and trade date: its version, its state on that day (NULL without one) and its fact rows.

    The state comes from the first loaded row that has all of STATE. A day whose
    state differs from the one before begins a version, counted from 1; days
    without a state, and those before the first, belong to the version around them.
    """
    complete = F.when(F.greatest(*[F.col(c).isNull().cast("int") for c in STATE]) == 0, F.col("id_pregao"))
    dated = fact.where(F.col("data_pregao").isNotNull())
    days = dated.groupBy("cod_negociacao", "data_pregao").agg(
        F.min_by(F.struct(*STATE), complete).alias("state"), F.count(F.lit(1)).alias("quote_rows")
    )
    by_day = Window.partitionBy("cod_negociacao").orderBy("data_pregao")  # one ticker's trade dates
    before = F.last("state", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("state").isNotNull() & (before.isNull() | (F.col("state") != before))
    counted = days.withColumn("begins", begins).withColumn("version", F.count_if("begins").over(by_day))
    return counted.withColumn("version", F.greatest("version", F.lit(1)).cast("long"))


def historized_tickers(days: DataFrame) -> DataFrame:
    """One row per ticker and version, with the days on which it was valid; tickers that never had a state have none."""
    first = F.min(F.when(F.col("begins"), F.col("data_pregao")))
    versions = days.groupBy("cod_negociacao", "version").agg(
        first.alias("valid_from"), F.min_by("state", F.when(F.col("begins"), F.col("data_pregao"))).alias("state"), F.sum("quote_rows").alias("quote_rows")
    )
    following = F.lead("valid_from").over(Window.partitionBy("cod_negociacao").orderBy("version"))
    return versions.where(F.col("valid_from").isNotNull()).select(
        "cod_negociacao", "version", "valid_from", F.date_sub(following, 1).alias("valid_to"), "state.*", "quote_rows"
    )


def historized_fact(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Fact rows with the version of their ticker on their trade date; NULL without a trade date.

    There are nearly as many ticker days as quotes, but their files are so small that
    Spark would take them for a table to broadcast; both sides are shuffled instead.
    """
    versions = days.select("cod_negociacao", "data_pregao", "version").hint("merge")
    return fact.join(versions, ["cod_negociacao", "data_pregao"], "left")
