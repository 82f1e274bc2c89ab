"""Numbering rows in a stated order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.llm.storage import shared_copy

ROWS_BITS = 33  # of the numbers that monotonically_increasing_id gives, these count rows within a partition


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """`rows` with a column `name`: their place, from 0 and without gaps, in the order of `order`.

    Each task sorts its own range of rows. How many rows lie in earlier
    ranges comes from one count for each range. Rows that are equal in all of
    `order` follow each other in some fixed order.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    held = shared_copy(ranged.withColumn(name, F.monotonically_increasing_id()), "numbered_rows")
    part = F.shiftright(name, ROWS_BITS)
    counts = held.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    begins = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows before"))
    place = F.col("rows before") + F.col(name) - F.shiftleft("part", ROWS_BITS)
    joined = held.join(F.broadcast(begins), part == F.col("part"))
    return joined.select(*rows.columns, place.alias(name))
