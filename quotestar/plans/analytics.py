"""Analytical queries over the quote fact.

Company-level reports aggregate the fact per ticker first and only then
attach the company name: the join then moves one row per ticker (and
period) instead of one row per quote, and a company with many option
tickers is already combined inside each task.

Sums of volumes and counts are exact decimal(38,0): a long can overflow
once many 18-digit volumes add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.labels import bdi_label, market_type_label
from quotestar.functions.scalar import exact_sum
from quotestar.operators.relational import first_by_key, rank_within, top_k, top_n_within


def _year():
    return F.year("data_pregao").cast("int")


def _quotes(fact: DataFrame):
    """How many quotes there are: rows of the fact, or what the rows of `condensed` stand for."""
    return F.sum("quote_rows") if "quote_rows" in fact.columns else F.count(F.lit(1))


def condensed(fact: DataFrame, of: str) -> dict[str, DataFrame]:
    """What the reports of the warehouse need of the fact, added up for each value of `of`.

    Put together, the rows of some values give the same reports as their quotes: those
    of `ticker_years`, `classes` and `days` stand for the fact in the reports by
    ticker, class and day. Each keeps the names of the fact's columns.
    """
    rows = F.count(F.lit(1)).alias("quote_rows")
    years = fact.groupBy(of, "cod_negociacao", _year().alias("year")).agg(
        F.min("data_pregao").alias("data_pregao"), exact_sum("volume_total_negociado").alias("volume_total_negociado"), rows
    )
    return {
        "ticker_years": years.drop("year"),
        "classes": fact.groupBy(of, "especificacao_papel").agg(F.max("preco_maximo").alias("preco_maximo")),
        "days": fact.groupBy(of, "data_pregao").agg(rows),
    }


def _name_by_ticker(per_ticker: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach nome_empresa by ticker. Every fact ticker has a dimension row."""
    return per_ticker.join(companies.select("cod_negociacao", "nome_empresa"), "cod_negociacao", "inner")


# --- the five reports of the warehouse ------------------------------------


def volume_by_ticker_year(fact: DataFrame) -> DataFrame:
    """Total traded volume per ticker and calendar year."""
    return fact.groupBy("cod_negociacao", _year().alias("year")).agg(
        exact_sum("volume_total_negociado").alias("total_volume")
    )


def top_volume_ticker_per_year(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """For each year the ticker(s) with the largest total volume; ties are all kept.

    The rank filter lets Spark cut every year down to its top totals inside
    each task (a window group limit) before the rows meet in one partition
    per year, so the window never sees more than a few rows per year.
    """
    totals = volume_by_ticker_year(fact)
    w = Window.partitionBy("year").orderBy(F.col("total_volume").desc())
    top = totals.withColumn("r", F.rank().over(w)).where(F.col("r") == 1)
    named = _name_by_ticker(top, companies)
    return named.orderBy(F.col("year").asc_nulls_last(), F.col("total_volume").desc(), "cod_negociacao").select(
        "nome_empresa",
        "cod_negociacao",
        F.col("year").cast("string").alias("ano_formatado"),
        "total_volume",
    )


def _company_year_counts(fact: DataFrame, companies: DataFrame) -> DataFrame:
    per_ticker = fact.groupBy("cod_negociacao", _year().alias("year")).agg(_quotes(fact).alias("n"))
    named = _name_by_ticker(per_ticker, companies)
    return named.groupBy("nome_empresa", "year").agg(F.sum("n").cast("long").alias("sessions"))


def busiest_years_per_company(fact: DataFrame, companies: DataFrame, years: int = 5) -> DataFrame:
    """Per company name its `years` years with the most fact rows, numbered 1.."""
    counts = _company_year_counts(fact, companies)
    ranked = top_n_within(
        counts,
        ["nome_empresa"],
        [F.col("sessions").desc(), F.col("year").asc_nulls_last()],
        years,
        name="year_rank",
    )
    return ranked.select("nome_empresa", "year", "sessions", "year_rank")


def top_companies_by_sessions(fact: DataFrame, companies: DataFrame, years: int = 5, k: int = 5) -> DataFrame:
    """The k companies with the most fact rows, counting only each one's busiest years."""
    kept = busiest_years_per_company(fact, companies, years)
    totals = kept.groupBy("nome_empresa").agg(exact_sum("sessions").alias("total_pregoes"))
    return top_k(totals, k, [F.col("total_pregoes").desc(), F.col("nome_empresa").asc_nulls_last()])


def quotes_per_company(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Fact rows per company name, largest first (rows, not trades)."""
    per_ticker = fact.groupBy("cod_negociacao").agg(_quotes(fact).alias("n"))
    named = _name_by_ticker(per_ticker, companies)
    totals = named.groupBy("nome_empresa").agg(F.sum("n").cast("long").alias("total_negociacoes"))
    return totals.orderBy(F.col("total_negociacoes").desc(), F.col("nome_empresa").asc_nulls_last())


def max_price_per_class(fact: DataFrame) -> DataFrame:
    """Highest daily high per share class; every class of the fact is in its dimension."""
    return fact.groupBy("especificacao_papel").agg(F.max("preco_maximo").alias("maior_preco_maximo"))


def highest_price_class(fact: DataFrame) -> DataFrame:
    """The share class with the highest daily high; a NULL maximum ranks first."""
    return top_k(
        max_price_per_class(fact),
        1,
        [F.col("maior_preco_maximo").desc_nulls_first(), F.col("especificacao_papel").asc()],
    )


def rows_per_trade_date(fact: DataFrame) -> DataFrame:
    """Fact rows on every trade date."""
    return fact.groupBy("data_pregao").agg(_quotes(fact).alias("total_negociacoes"))


def busiest_days(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k trade dates with the most fact rows; ties go to the earlier date."""
    return top_k(rows_per_trade_date(fact), k, [F.col("total_negociacoes").desc(), F.col("data_pregao").asc_nulls_last()])


# --- volume and price reports ---------------------------------------------


def _company_year_volume(fact: DataFrame, companies: DataFrame) -> DataFrame:
    per_ticker = fact.groupBy("cod_negociacao", _year().alias("year")).agg(
        exact_sum("volume_total_negociado").alias("v")
    )
    named = _name_by_ticker(per_ticker, companies)
    return named.groupBy("year", "nome_empresa").agg(F.sum("v").cast("decimal(38,0)").alias("total_volume"))


def company_volume_rank_per_year(fact: DataFrame, companies: DataFrame, k: int = 10) -> DataFrame:
    """Per year the companies ranked 1..k by volume, ties sharing a rank (1, 1, 3)."""
    totals = _company_year_volume(fact, companies)
    ranked = rank_within(totals, ["year"], [F.col("total_volume").desc()], name="volume_rank")
    return ranked.where(F.col("volume_rank") <= k).select("year", "nome_empresa", "total_volume", "volume_rank")


def company_market_share_by_year(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Each company's share of its year's total volume.

    The yearly total is a window over the per-(year, company) totals: one
    row per company of the year, so the plan aggregates the fact only once.
    """
    totals = _company_year_volume(fact, companies)
    year_volume = F.sum("total_volume").over(Window.partitionBy("year"))
    share = F.when(year_volume != 0, F.col("total_volume").cast("double") / year_volume.cast("double"))
    return totals.select("year", "nome_empresa", "total_volume", share.alias("share"))


def year_over_year_company_volume(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Each company's yearly volume beside the previous calendar year's, with growth.

    The window holds one row per year of one company, so it is small
    whatever the size of the fact.
    """
    totals = _company_year_volume(fact, companies)
    w = Window.partitionBy("nome_empresa").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("total_volume").over(w)
    with_prev = totals.select(
        "nome_empresa",
        "year",
        "total_volume",
        F.when(prev_year == F.col("year") - 1, prev_total).alias("prev_volume"),
    )
    growth = F.when(
        F.col("prev_volume").isNotNull() & (F.col("prev_volume") != 0),
        ((F.col("total_volume") - F.col("prev_volume")).cast("double") / F.col("prev_volume").cast("double")) * 100.0,
    )
    return with_prev.withColumn("growth_pct", growth)


def top_tickers_per_month(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k tickers with the largest volume in each calendar month."""
    totals = fact.groupBy(
        _year().alias("year"), F.month("data_pregao").cast("int").alias("month"), "cod_negociacao"
    ).agg(exact_sum("volume_total_negociado").alias("total_volume"))
    ranked = top_n_within(
        totals,
        ["year", "month"],
        [F.col("total_volume").desc(), F.col("cod_negociacao").asc()],
        k,
        name="position",
    )
    return ranked.select("year", "month", "cod_negociacao", "total_volume", "position")


def volume_by_market_type_year(fact: DataFrame) -> DataFrame:
    """Volume and rows per year and market type, with the market type's label."""
    totals = fact.groupBy(_year().alias("year"), "tipo_mercado").agg(
        F.count(F.lit(1)).alias("quote_rows"), exact_sum("volume_total_negociado").alias("total_volume")
    )
    label = market_type_label("tipo_mercado").alias("desc_tipo_mercado")
    return totals.select("year", "tipo_mercado", label, "quote_rows", "total_volume")


def rows_by_bdi_category(fact: DataFrame) -> DataFrame:
    """Rows, trades and volume per bulletin category, with the category label."""
    totals = fact.groupBy("cod_bdi").agg(
        F.count(F.lit(1)).alias("quote_rows"),
        exact_sum("numero_negocios").alias("total_trades"),
        exact_sum("volume_total_negociado").alias("total_volume"),
    )
    return totals.select("cod_bdi", bdi_label("cod_bdi").alias("desc_cod_bdi"), "quote_rows", "total_trades", "total_volume")


def quarterly_volume_by_company(fact: DataFrame, companies: DataFrame, calendar: DataFrame) -> DataFrame:
    """Volume and rows per year, quarter and company, through the calendar dimension.

    The fact is reduced to one row per ticker and day before it meets the
    calendar (bounded by the days of its span: broadcast) and the companies.
    """
    daily = fact.groupBy("cod_negociacao", "data_pregao").agg(
        exact_sum("volume_total_negociado").alias("v"), F.count(F.lit(1)).alias("n")
    )
    dated = daily.join(
        F.broadcast(calendar.select(F.col("date").alias("data_pregao"), "year", "quarter")), "data_pregao", "inner"
    )
    named = _name_by_ticker(dated, companies)
    return named.groupBy("year", "quarter", "nome_empresa").agg(
        F.sum("v").cast("decimal(38,0)").alias("total_volume"), F.sum("n").cast("long").alias("quote_rows")
    )


def volume_rollup_year_market(fact: DataFrame) -> DataFrame:
    """Volume by year and market type with yearly subtotals and a grand total.

    The rollup runs over the per-(year, market type) totals, not over the
    fact, so the grouping-set expansion multiplies a small table.
    """
    base = fact.groupBy(_year().alias("year"), "tipo_mercado").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("volume_total_negociado").alias("v")
    )
    rolled = base.rollup("year", "tipo_mercado").agg(
        F.sum("n").cast("long").alias("quote_rows"),
        F.sum("v").cast("decimal(38,0)").alias("total_volume"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "year_market").when(F.col("gid") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "year", "tipo_mercado", "quote_rows", "total_volume")


def yearly_vwap_by_ticker(fact_with_quantity: DataFrame) -> DataFrame:
    """Volume-weighted average price per ticker and year: value / quantity."""
    totals = fact_with_quantity.groupBy("cod_negociacao", _year().alias("year")).agg(
        exact_sum("volume_total_negociado").alias("total_volume"),
        exact_sum("quantidade_papeis_negociados").alias("total_quantity"),
    )
    vwap = F.when(
        F.col("total_quantity") != 0, F.col("total_volume").cast("double") / F.col("total_quantity").cast("double")
    )
    return totals.withColumn("vwap", vwap)


def monthly_ohlc(fact: DataFrame) -> DataFrame:
    """Monthly open, high, low, close, volume and sessions per ticker.

    Two aggregations instead of a distinct count: first one row per ticker
    and day (the day's first row by id gives its open and close), then one
    row per ticker and month.
    """
    daily = fact.groupBy("cod_negociacao", "data_pregao").agg(
        F.min_by("preco_abertura", "id_pregao").alias("open_d"),
        F.min_by("preco_ultimo_negocio", "id_pregao").alias("close_d"),
        F.max("preco_maximo").alias("high_d"),
        F.min("preco_minimo").alias("low_d"),
        exact_sum("volume_total_negociado").alias("vol_d"),
    )
    month = F.trunc("data_pregao", "month").alias("month_start")
    # Orderings are structs so that rows without a date (their own group) still pick a row.
    earliest = F.struct(F.col("data_pregao").isNull(), F.col("data_pregao"))
    latest = F.struct(F.col("data_pregao").isNotNull(), F.col("data_pregao"))
    return daily.groupBy("cod_negociacao", month).agg(
        F.min_by("open_d", earliest).alias("open_price"),
        F.max("high_d").alias("high_price"),
        F.min("low_d").alias("low_price"),
        F.max_by("close_d", latest).alias("close_price"),
        F.sum("vol_d").cast("decimal(38,0)").alias("total_volume"),
        F.count("data_pregao").alias("sessions"),
    )


def daily_close_change(fact: DataFrame) -> DataFrame:
    """Each ticker's close against its previous trading session, in percent.

    The close of a day is the last price on its lowest-id row. The window
    is per ticker over one row per session, so its size is bounded by the
    number of sessions, not by the number of quotes.
    """
    daily = fact.groupBy("cod_negociacao", "data_pregao").agg(
        F.min_by("preco_ultimo_negocio", "id_pregao").alias("close_price")
    )
    w = Window.partitionBy("cod_negociacao", F.col("data_pregao").isNull()).orderBy("data_pregao")
    prev = F.when(F.col("data_pregao").isNotNull(), F.lag("close_price").over(w))
    with_prev = daily.select("cod_negociacao", "data_pregao", "close_price", prev.alias("prev_close"))
    change = F.when(
        F.col("prev_close").isNotNull() & F.col("close_price").isNotNull() & (F.col("prev_close") != 0),
        ((F.col("close_price") - F.col("prev_close")).cast("double") / F.col("prev_close").cast("double")) * 100.0,
    )
    return with_prev.withColumn("change_pct", change)


def rolling_volatility_by_ticker(fact: DataFrame, returns: int = 21) -> DataFrame:
    """Sample standard deviation of each ticker's latest `returns` daily log returns, on each session.

    NULL until there are enough sessions, and while one of the returns is
    missing because a price is missing or not above 0.
    """
    close, prev = F.col("close_price").cast("double"), F.col("prev_close").cast("double")
    changes = daily_close_change(fact).withColumn("log_return", F.when((close > 0) & (prev > 0), F.ln(close / prev)))
    latest = Window.partitionBy("cod_negociacao", F.col("data_pregao").isNull()).orderBy("data_pregao").rowsBetween(1 - returns, 0)
    spread = F.stddev_samp("log_return").over(latest)
    full = (F.count("log_return").over(latest) == returns) & F.col("data_pregao").isNotNull()
    # Equal returns leave a rounding error of the sums behind.
    volatility = F.when(full, F.when(spread < 1e-9, 0.0).otherwise(spread))
    return changes.select("cod_negociacao", "data_pregao", "log_return", volatility.alias("volatility"))


def daily_market_breadth(fact: DataFrame) -> DataFrame:
    """Per trade date, how many tickers closed up, down or flat against their previous session.

    Built on daily_close_change: a ticker's first session, or a session
    whose change cannot be computed, counts in `tickers` only.
    """
    changes = daily_close_change(fact)
    return changes.where(F.col("data_pregao").isNotNull()).groupBy("data_pregao").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count(F.when(F.col("change_pct") > 0, 1)).alias("advancers"),
        F.count(F.when(F.col("change_pct") < 0, 1)).alias("decliners"),
        F.count(F.when(F.col("change_pct") == 0, 1)).alias("unchanged"),
    )


def average_daily_volume_by_ticker_year(fact: DataFrame) -> DataFrame:
    """Per ticker and year: sessions traded, total volume and the mean volume per session.

    Two aggregations keep the distinct-session count exact without a
    distinct aggregate: one row per ticker and day first, then per year.
    """
    daily = fact.groupBy("cod_negociacao", "data_pregao").agg(exact_sum("volume_total_negociado").alias("v"))
    yearly = daily.where(F.col("data_pregao").isNotNull()).groupBy("cod_negociacao", _year().alias("year")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("v").cast("decimal(38,0)").alias("total_volume")
    )
    return yearly.withColumn("avg_daily_volume", F.col("total_volume").cast("double") / F.col("sessions").cast("double"))


def liquidity_weighted_index(fact: DataFrame, start: float = 1000.0, market: int = 10) -> DataFrame:
    """An index over all tickers of a market (the cash market), weighted by the volume of the month before.

    A ticker counts on a date if it traded in the month before and both its last
    price and the one of its nearest earlier quote are above 0. Only the first
    loaded quote of a ticker and date counts, so sessions loaded again change
    nothing. A date without members keeps the value of the date before.
    """
    quotes = first_by_key(
        fact.where((F.col("tipo_mercado") == market) & F.col("data_pregao").isNotNull()),
        ["cod_negociacao", "data_pregao"], ["preco_ultimo_negocio", "volume_total_negociado"], "id_pregao",
    )
    ticker = Window.partitionBy("cod_negociacao")
    month = F.year("data_pregao") * 12 + F.month("data_pregao")
    weight = F.sum("volume_total_negociado").over(ticker.orderBy(month).rangeBetween(-1, -1)).cast("double")
    price = F.col("preco_ultimo_negocio").cast("double")
    priced = quotes.select("data_pregao", weight.alias("weight"), price.alias("price"), F.lag(price).over(ticker.orderBy("data_pregao")).alias("before"))
    member = (F.col("weight") > 0) & (F.col("price") > 0) & (F.col("before") > 0)
    gain = F.sum(F.when(member, F.col("weight") * (F.col("price") / F.col("before") - 1)))
    daily = priced.groupBy("data_pregao").agg(
        F.count_if(member).alias("members"), (gain / F.sum(F.when(member, F.col("weight")))).alias("index_return")
    )
    so_far = Window.orderBy("data_pregao").rowsBetween(Window.unboundedPreceding, 0)  # a row for each trade date
    value = start * F.product(F.coalesce(F.col("index_return"), F.lit(0.0)) + 1).over(so_far)
    return daily.select("data_pregao", "members", "index_return", value.alias("index_value"))


def unusual_volumes(rows: DataFrame, sessions: int = 20, factor: int = 10) -> DataFrame:
    """A ticker's dates with more than `factor` times the mean volume of its `sessions` nearest earlier dates.

    Only the first loaded row of a ticker and date counts. There is no alert
    before a ticker has that many earlier dates.
    """
    dated = rows.where(F.col("cod_negociacao").isNotNull() & F.col("data_pregao").isNotNull())
    days = first_by_key(dated, ["cod_negociacao", "data_pregao"], ["volume_total_negociado"], "id_pregao")
    earlier = Window.partitionBy("cod_negociacao").orderBy("data_pregao").rowsBetween(-sessions, -1)
    volume = F.col("volume_total_negociado").cast("decimal(28,0)")
    summed = days.withColumns({"total": F.sum(volume).over(earlier), "n": F.count(F.lit(1)).over(earlier)})
    unusual = summed.where((F.col("n") == sessions) & (volume * sessions > F.col("total") * factor))
    mean = F.col("total").cast("double") / sessions
    return unusual.select("cod_negociacao", "data_pregao", "volume_total_negociado", mean.alias("mean_volume"))
