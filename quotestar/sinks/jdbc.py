"""Appending staging or star tables to an external relational database.

A plain Spark JDBC write: each task opens its own connection and inserts
its partition in batches, so the database sees as many writers as the
DataFrame has partitions; `partitions` caps that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partitions: int | None = None,
    batch_size: int = 10000,
) -> None:
    """Append `df` to `table` at `url` (mode append; the table is created when absent)."""
    out = df.coalesce(partitions) if partitions else df
    opts = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url=url, table=table, mode="append", properties=opts)


def export_star(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Append every given table (name -> DataFrame) to the database under its own name."""
    for name, df in tables.items():
        write_jdbc(df, url, name, properties)
