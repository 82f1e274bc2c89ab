"""The star schema: five dimensions and the quote fact, built from staging.

The dimensions have natural keys and no history. Each builder is a pure
function of the staging DataFrame, so the whole star is one lazy plan that
Spark can prune and share scans across.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.functions.labels import bdi_label, market_type_label
from quotestar.functions.scalar import date_parts
from quotestar.operators.relational import distinct_members, first_by_key
from quotestar.schemas import CALENDAR_SCHEMA, FACT_COLUMNS, FACT_DIMENSION_KEYS

CALENDAR_START = dt.date(2018, 1, 1)


def _with_parts(days: DataFrame) -> DataFrame:
    parts = date_parts("date")
    return days.select("date", *[parts[p].alias(p) for p in ("year", "quarter", "month", "day")])


def dim_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from `start` through `end`, weekends included.

    An end before the start gives no rows (a descending sequence would
    otherwise count backwards). Days are generated by spark.range, so the
    work is spread over tasks rather than built in one row.
    """
    n = (end - start).days + 1
    if n <= 0:
        return spark.createDataFrame([], CALENDAR_SCHEMA)
    days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return _with_parts(days)


def calendar_through_data(stage: DataFrame, start: dt.date = CALENDAR_START) -> DataFrame:
    """The calendar from `start` through the greatest trade date in `stage`.

    Stays lazy: the end date is an aggregate of the same plan, not a value
    collected to the Spark driver. The calendar is bounded by the number of days
    in the span, so it is safe to broadcast.
    """
    end = stage.agg(F.max("data_pregao").alias("end"))
    days = end.where(F.col("end") >= F.lit(start)).select(
        F.explode(F.sequence(F.lit(start), F.col("end"))).alias("date")
    )
    return _with_parts(days)


def dim_market_type(stage: DataFrame) -> DataFrame:
    """Market types present in staging with their fixed label (NULL when unknown)."""
    codes = distinct_members(stage.where(F.col("tipo_mercado").isNotNull()), ["tipo_mercado"])
    return codes.select("tipo_mercado", market_type_label("tipo_mercado").alias("desc_tipo_mercado"))


def dim_bdi(stage: DataFrame) -> DataFrame:
    """Bulletin codes present in staging with their fixed label (NULL when unknown)."""
    codes = distinct_members(stage.where(F.col("cod_bdi").isNotNull()), ["cod_bdi"])
    return codes.select("cod_bdi", bdi_label("cod_bdi").alias("desc_cod_bdi"))


def dim_company(stage: DataFrame) -> DataFrame:
    """One company name per ticker: the name on its earliest loaded row."""
    return first_by_key(stage, "cod_negociacao", ["nome_empresa"], "id_pregao")


def dim_security(stage: DataFrame) -> DataFrame:
    """One row per share class: distribution number and ISIN of its earliest row."""
    return first_by_key(stage, "especificacao_papel", ["num_distribuicao_papel", "cod_isin"], "id_pregao")


def fact_rows(stage: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows that enter the fact: all four dimension keys present.

    The dimensions are built from this same staging table, so every
    non-NULL key resolves by construction; checking for NULL is the join.
    `extra` carries more staging columns along for reports that need them,
    instead of joining the fact back to staging by id.
    """
    cond = None
    for k in FACT_DIMENSION_KEYS:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return stage.where(cond).select(*FACT_COLUMNS, *[c for c in extra if c not in FACT_COLUMNS])


def star_join(stage: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of `stage` whose four keys resolve in the given dimensions.

    Used when the dimensions come from elsewhere (for example a published
    star). Semi joins add no columns and cannot fan out. The code
    dimensions are bounded by their code width (at most 1000 rows), so they
    are broadcast; the ticker and class dimensions are left to the planner.
    """
    df = stage.where(F.col("cod_bdi").isNotNull() & F.col("tipo_mercado").isNotNull())
    df = df.join(F.broadcast(dims["dim_cod_bdi"].select("cod_bdi")), "cod_bdi", "left_semi")
    df = df.join(F.broadcast(dims["dim_tipo_mercado"].select("tipo_mercado")), "tipo_mercado", "left_semi")
    df = df.join(dims["dim_empresas"].select("cod_negociacao"), "cod_negociacao", "left_semi")
    df = df.join(dims["dim_papeis"].select("especificacao_papel"), "especificacao_papel", "left_semi")
    return df.select(*FACT_COLUMNS)


def fact_quotes(stage: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """The quote fact: one row per staging row whose dimension keys resolve."""
    if dims is None:
        return fact_rows(stage)
    return star_join(stage, dims)


def build_star(spark: SparkSession, stage: DataFrame, as_of: dt.date, start: dt.date = CALENDAR_START) -> dict[str, DataFrame]:
    """All six star tables as lazy DataFrames, keyed by table name."""
    return {
        "dim_calendar": dim_calendar(spark, start, as_of),
        "dim_tipo_mercado": dim_market_type(stage),
        "dim_empresas": dim_company(stage),
        "dim_papeis": dim_security(stage),
        "dim_cod_bdi": dim_bdi(stage),
        "fato_pregao": fact_quotes(stage),
    }
