"""Scans of stored tables with their declared schemas.

Every read names its schema: Parquet column pruning and filter pushdown
work the same, and a file whose types drift fails at the scan instead of
changing results further down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.schemas import ARCHIVE_SCHEMA, LOAD_RUNS_SCHEMA, STAGE_SCHEMA

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "quote_stage": STAGE_SCHEMA,
    "quote_archives": ARCHIVE_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Where table `name` lives under a table folder: `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan table `name` under `root` with its declared schema."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_stage(spark: SparkSession, root: str) -> DataFrame:
    """The staging table: one row per loaded quote record."""
    return read_table(spark, root, "quote_stage")


def read_archives(spark: SparkSession, root: str, name: str = "quote_archives") -> DataFrame:
    """The landed archives: one row per landed file with its bytes.

    `stored_in` names the file of the table that holds a row. Together with the
    path it makes a catalogue that costs no bytes of content to read, and a
    filter on it keeps a scan from opening other files.
    """
    return read_table(spark, root, name, ARCHIVE_SCHEMA).withColumn("stored_in", F.col("_metadata.file_path"))


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The scheduler's run log."""
    return read_table(spark, root, "load_runs")
