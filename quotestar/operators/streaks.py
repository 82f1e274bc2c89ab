"""Longest runs of consecutive sessions (gaps and islands).

Sessions are numbered once (one row per trading day, so a bounded
broadcast). A key's rows at consecutive session numbers share the value
number - row_number, which identifies each run without any self join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_runs(df: DataFrame, key: str, day: str) -> DataFrame:
    """Per key, the longest run of consecutive sessions with a row; the earliest on ties.

    Sessions are the distinct non-NULL `day` values of `df`.
    """
    days = df.where(F.col(day).isNotNull()).select(day).distinct()
    numbered = days.select(day, F.row_number().over(Window.orderBy(day)).alias("s"))
    pairs = df.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, day).distinct()
    indexed = pairs.join(F.broadcast(numbered), day)
    w = Window.partitionBy(key).orderBy("s")
    islands = indexed.withColumn("island", F.col("s") - F.row_number().over(w))
    runs = islands.groupBy(key, "island").agg(
        F.count(F.lit(1)).alias("n"), F.min(day).alias("start"), F.max(day).alias("end")
    )
    best = runs.groupBy(key).agg(
        F.max_by(F.struct("n", "start", "end"), F.struct(F.col("n"), -F.unix_date("start"))).alias("b")
    )
    return best.select(
        key,
        F.col("b.n").cast("long").alias("streak_sessions"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
    )
