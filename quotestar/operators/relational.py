"""Relational building blocks shared by the star builders and the reports.

Each is a plain DataFrame-to-DataFrame function. Aggregations keep a
partial (map-side) step so a key holding a large share of the rows is
reduced inside every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """SELECT DISTINCT over `cols`."""
    return df.select(*cols).distinct()


def first_by_key(df: DataFrame, key: str | Sequence[str], attrs: Sequence[str], order: str | Column) -> DataFrame:
    """One row per non-NULL key carrying `attrs` of the row with the least `order`.

    All attributes come from that one row (NULLs kept), so a pair such as
    (distribution number, ISIN) is never mixed from two rows. min_by has a
    partial aggregate, so hot keys are combined before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    kept = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
    picked = kept.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(a) for a in attrs]), order_col).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{a}").alias(a) for a in attrs])


def insert_if_absent(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    attrs: Sequence[str],
    order: str | Column,
) -> DataFrame:
    """Upsert that never changes an existing key (INSERT ... ON CONFLICT DO NOTHING).

    New keys take the attributes of their incoming row with the least
    `order`. The anti join only moves one row per new key.
    """
    fresh = first_by_key(incoming, key, attrs, order)
    added = fresh.join(existing.select(key), on=key, how="left_anti")
    return existing.select(key, *attrs).unionByName(added.select(key, *attrs))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """RANK() within `by`: ties share a rank and the next rank skips."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def top_n_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """ROW_NUMBER() within `by`, keeping numbers 1..n.

    A filter on row_number lets Spark insert a per-partition group limit
    before the shuffle, so only n rows per group travel.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """Global ORDER BY ... LIMIT k, planned as a take-ordered (top-k) operator."""
    return df.orderBy(*order).limit(k)
