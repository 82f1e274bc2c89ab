"""Approximate aggregates with stated error bounds.

Each keeps a fixed-size summary per group (a HyperLogLog++ register set, the most
frequent items, a quantile summary), merged across tasks, so memory per group does not grow
with the rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers: a relative standard deviation below 1 %. A sketch lists its
# values while they are few, so small counts are exact.
SKETCH_SIZE = 14
# Groups of tasks whose summaries of frequent items are merged before all are.
MERGED_AT_ONCE = 256


def approx_distinct_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Estimated distinct non-NULL `value` per `group`, from one HyperLogLog sketch each."""
    sketch = F.hll_sketch_agg(value, F.lit(SKETCH_SIZE))
    return df.groupBy(group).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("n"))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys that hold at least `share` of all rows, with estimated counts (NULL keys count in the total only).

    Each task keeps the most frequent keys in a summary of fixed size, so memory
    and shuffle do not grow with the number of rare keys. Summaries are merged in
    groups first, so the last task has a bounded number of them too. Counts are too
    high by at most a fiftieth of the threshold: every key at the threshold is found,
    and none below 98 % of it.
    """
    tracked = 1 << math.ceil(math.log2(50 * 3.5 / share))  # the error is at most 3.5 / tracked of all rows
    name = key.replace("`", "``")
    group = F.pmod(F.spark_partition_id(), F.lit(MERGED_AT_ONCE)).alias("part")
    parts = df.groupBy(group).agg(
        F.expr(f"approx_top_k_accumulate(`{name}`, {tracked}) FILTER (WHERE `{name}` IS NOT NULL)").alias("summary"),
        F.count(F.lit(1)).alias("n"),
    )
    whole = parts.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"), F.sum("n").alias("n"))
    most = math.ceil(1.1 / share)  # more keys than can reach 98 % of the threshold
    found = whole.select("n", F.explode(F.expr(f"approx_top_k_estimate(summary, {most})")).alias("found"))
    hitters = found.where(F.col("found.count") >= F.col("n") * F.lit(Decimal(str(share))))
    return hitters.select(F.col("found.item").alias(key), F.col("found.count").alias("rows"))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: tuple[float, ...], accuracy: int = 10000) -> DataFrame:
    """Per group, values of `value` at the given ranks, with rank error at most n / accuracy."""
    kept = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    agg = kept.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, list(probs), accuracy).alias("q"),
    )
    return agg.select(group, "rows", *[F.col("q")[i].alias(f"q{i}") for i in range(len(probs))])
