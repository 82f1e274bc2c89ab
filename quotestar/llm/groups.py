"""Joining rows with what is known of their groups when one group may hold much of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups that hold more than this part of all rows are sent to every task; there are fewer than this.
HOT_PART = 1000


def with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, spread: Column) -> DataFrame:
    """`rows` with a struct `group`: the row of `groups` with the same text in `key`, or null.

    `groups` has a row for each key and in `size` how many of `total` rows have it.
    It is read twice, so it should be a written table. Rows of a hot group find it
    in the task where they are. In the shuffle for the others they go by `spread`,
    which should differ from row to row, so no task gets a large group.
    """
    whole = F.struct(*groups.columns)
    hot = groups.where(F.col(size) * HOT_PART > total).select(F.col(key).alias("hot key"), whole.alias("hot group"))
    routed = rows.join(F.broadcast(hot), F.col(key) == F.col("hot key"), "left")
    # A key begins with "=", which no spread value does.
    route = F.when(F.col("hot key").isNull(), F.concat(F.lit("="), key)).otherwise(spread.cast("string"))
    others = groups.select(F.concat(F.lit("="), key).alias("route"), whole.alias("other group"))
    found = F.coalesce("hot group", "other group").alias("group")
    return routed.withColumn("route", route).join(others, "route", "left").select(*rows.columns, found)
