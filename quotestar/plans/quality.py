"""Data-quality reports over the staging table.

They answer what the star silently collapses or drops: names that changed,
share classes that span several securities, codes without a label, days
without quotes, prices that contradict each other, records loaded twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.labels import BDI_LABELS, MARKET_TYPE_LABELS, is_labelled
from quotestar.functions.scalar import exact_sum
from quotestar.schemas import STAGE_COLUMNS

RECORD_COLUMNS = tuple(c for c in STAGE_COLUMNS if c != "id_pregao")


def company_name_history(stage: DataFrame) -> DataFrame:
    """Every name a ticker carried, with the first and last date seen under it."""
    per_name = (
        stage.where(F.col("cod_negociacao").isNotNull())
        .groupBy("cod_negociacao", "nome_empresa")
        .agg(
            F.min("data_pregao").alias("first_date"),
            F.max("data_pregao").alias("last_date"),
            F.count(F.lit(1)).alias("quote_rows"),
        )
    )
    # One row per (ticker, name) here, so counting non-NULL names is a distinct count.
    w = Window.partitionBy("cod_negociacao")
    return per_name.withColumn("names", F.count("nome_empresa").over(w))


def share_class_conflicts(stage: DataFrame) -> DataFrame:
    """Share classes whose rows disagree on distribution number or ISIN."""
    classed = stage.where(F.col("especificacao_papel").isNotNull())
    pairs = classed.groupBy("especificacao_papel", "num_distribuicao_papel", "cod_isin").agg(
        F.min("id_pregao").alias("first_id")
    )
    per_class = pairs.groupBy("especificacao_papel").agg(
        F.count(F.lit(1)).alias("variants"),
        F.countDistinct("cod_isin").alias("isins"),
        F.min_by(F.struct("num_distribuicao_papel", "cod_isin"), "first_id").alias("kept"),
    )
    tickers = (
        classed.where(F.col("cod_negociacao").isNotNull())
        .groupBy("especificacao_papel", "cod_negociacao")
        .agg(F.lit(1).alias("one"))
        .groupBy("especificacao_papel")
        .agg(F.count(F.lit(1)).alias("tickers"))
    )
    conflicts = per_class.where(F.col("variants") > 1).join(tickers, "especificacao_papel", "left")
    return conflicts.select(
        "especificacao_papel",
        "variants",
        "isins",
        F.coalesce(F.col("tickers"), F.lit(0)).cast("long").alias("tickers"),
        F.col("kept.num_distribuicao_papel").alias("kept_num_distribuicao"),
        F.col("kept.cod_isin").alias("kept_isin"),
    )


def unlabeled_codes(stage: DataFrame) -> DataFrame:
    """Market-type and bulletin codes found in staging that have no label."""
    both = stage.select(
        F.explode(
            F.array(
                F.struct(F.lit("tipo_mercado").alias("code_type"), F.col("tipo_mercado").alias("code")),
                F.struct(F.lit("cod_bdi").alias("code_type"), F.col("cod_bdi").alias("code")),
            )
        ).alias("c")
    ).select("c.code_type", "c.code")
    counted = both.where(F.col("code").isNotNull()).groupBy("code_type", "code").agg(F.count(F.lit(1)).alias("quote_rows"))
    unknown = (
        (F.col("code_type") == "tipo_mercado") & ~is_labelled(MARKET_TYPE_LABELS, "code")
    ) | ((F.col("code_type") == "cod_bdi") & ~is_labelled(BDI_LABELS, "code"))
    return counted.where(unknown)


def missing_trade_days(stage: DataFrame) -> DataFrame:
    """Weekdays inside the staged date span with no quote (holidays included)."""
    span = stage.agg(F.min("data_pregao").alias("lo"), F.max("data_pregao").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("data_pregao"))
    weekdays = days.where(~F.dayofweek("data_pregao").isin(1, 7))
    # One row per staged day: bounded by the days of the span.
    staged = stage.select("data_pregao").where(F.col("data_pregao").isNotNull()).distinct()
    missing = weekdays.join(staged, "data_pregao", "left_anti")
    return missing.select("data_pregao", F.date_format("data_pregao", "EEEE").alias("weekday"))


def _outside(price: str) -> Column:
    """Whether a price lies outside the day's range; not checked unless all three prices are there."""
    low, high = F.col("preco_minimo"), F.col("preco_maximo")
    return low.isNotNull() & high.isNotNull() & ((F.col(price) < low) | (F.col(price) > high))


def price_checks() -> tuple:
    """(check name, condition) for every price contradiction."""
    return (
        ("max_below_min", F.col("preco_maximo") < F.col("preco_minimo")),
        ("open_outside", _outside("preco_abertura")),
        ("average_outside", _outside("preco_medio")),
        ("last_outside", _outside("preco_ultimo_negocio")),
        (
            "crossed_offers",
            (F.col("preco_melhor_oferta_compra") > 0)
            & (F.col("preco_melhor_oferta_venda") > 0)
            & (F.col("preco_melhor_oferta_compra") > F.col("preco_melhor_oferta_venda")),
        ),
    )


def price_sanity_violations(stage: DataFrame) -> DataFrame:
    """One row per staging row and price check it fails, in one pass over staging.

    A comparison with a NULL is NULL, which never matches, so checks on
    missing values are skipped as required.
    """
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in price_checks()])
    exploded = stage.select("id_pregao", F.explode(flags).alias("check_name"))
    return exploded.where(F.col("check_name").isNotNull())


def late_loaded_sessions(stage: DataFrame) -> DataFrame:
    """Trade dates with rows staged after rows of a later trade date.

    Per date the least id is one row per day; the least id of all later
    days is a running minimum over those few rows, joined back by date
    (bounded by days, so broadcast).
    """
    dated = stage.where(F.col("data_pregao").isNotNull()).select("data_pregao", "id_pregao")
    per_day = dated.groupBy("data_pregao").agg(F.min("id_pregao").alias("day_min"))
    later = Window.orderBy(F.col("data_pregao").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_day.select("data_pregao", F.min("day_min").over(later).alias("later_min"))
    flagged = dated.join(F.broadcast(bounds), "data_pregao")
    counts = flagged.groupBy("data_pregao").agg(
        F.sum(F.when(F.col("id_pregao") > F.col("later_min"), 1).otherwise(0)).cast("long").alias("late_rows"),
        F.count(F.lit(1)).alias("quote_rows"),
    )
    return counts.where(F.col("late_rows") > 0)


def ticker_activity_span(stage: DataFrame) -> DataFrame:
    """First and last session, sessions, rows and trades per ticker."""
    daily = (
        stage.where(F.col("cod_negociacao").isNotNull() & F.col("data_pregao").isNotNull())
        .groupBy("cod_negociacao", "data_pregao")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("numero_negocios").alias("t"))
    )
    return daily.groupBy("cod_negociacao").agg(
        F.min("data_pregao").alias("first_date"),
        F.max("data_pregao").alias("last_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n").cast("long").alias("quote_rows"),
        F.sum("t").cast("decimal(38,0)").alias("total_trades"),
    )


def null_field_report(stage: DataFrame) -> DataFrame:
    """NULL count of every staging column, from one pass over the table."""
    cols = stage.columns
    counts = stage.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_rows)", "_total as total_rows")


def stage_duplicate_records(stage: DataFrame) -> DataFrame:
    """Records staged more than once: equal in every column but the surrogate key.

    Grouping keeps a partial aggregate, so even one record copied into a
    third of the table is counted inside each task before the shuffle.
    """
    groups = stage.groupBy(*RECORD_COLUMNS).agg(
        F.min("id_pregao").alias("min_id"), F.max("id_pregao").alias("max_id"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("min_id", "max_id", "copies", "data_pregao", "cod_negociacao")


def deduplicate_stage(stage: DataFrame) -> DataFrame:
    """One row per distinct record, the earliest loaded, otherwise unchanged."""
    kept = stage.groupBy(*RECORD_COLUMNS).agg(F.min("id_pregao").alias("id_pregao"))
    return kept.select(*STAGE_COLUMNS)
