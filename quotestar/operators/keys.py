"""Surrogate keys that continue a sequence, in a stated order, without gaps.

Rows are cut into blocks of consecutive lines of one archive. Block sizes
are counted (one small row per block). Running sums over the archives, and over
the blocks of each archive, give each block's first key, and a row number
inside the block adds the rest.
No window ever holds more than one block, so a single huge archive (or
one archive holding a third of all rows) never lands in one task, and the
keys do not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def next_key_after(existing: DataFrame, key: str = "id_pregao") -> Column:
    """The greatest existing key (0 when empty), as a scalar subquery."""
    return existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()


def assign_ids(
    rows: DataFrame,
    order: Sequence[str],
    start: Column | int = 0,
    key: str = "id_pregao",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Number rows start+1, start+2, ... in the order of `order`.

    The last column of `order` is the line number inside a group formed by
    the others (for example archive path, line number). Any existing `key`
    column is replaced in place.
    """
    *groups, line = order
    blocked = rows.withColumn("_blk", F.floor(F.col(line) / F.lit(block_rows)))
    block_keys = [*groups, "_blk"]
    sizes = blocked.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"))
    # Where each group begins, from one row per group; where each block begins, within its group.
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = sizes.groupBy(*groups).agg(F.sum("_n").alias("_n"))
    begins = totals.select(*groups, before(Window.orderBy(*[F.col(c).asc_nulls_first() for c in groups])).alias("_begin"))
    within = sizes.select(*block_keys, before(Window.partitionBy(*groups).orderBy("_blk")).alias("_in"))
    offsets = within.join(begins, groups).select(*block_keys, (F.col("_begin") + F.col("_in")).alias("_off"))
    inner = Window.partitionBy(*block_keys).orderBy(F.col(line))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = blocked.join(offsets, block_keys).withColumn(
        "_id", (start_col + F.col("_off") + F.row_number().over(inner)).cast("long")
    )
    cols = [F.col("_id").alias(key) if c == key else F.col(c) for c in rows.columns]
    if key not in rows.columns:
        cols.append(F.col("_id").alias(key))
    return numbered.select(*cols)
