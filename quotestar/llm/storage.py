"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quotestar.session import new_work_dir


def shared_copy(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to the shared folder and return it as read from there.

    The copy cuts the lineage: what a task numbered or wrote is fixed, and a
    lost executor costs a read, not the work before it.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_uri(spark: SparkSession, job: str) -> str:
    """A new folder for binary files, as an absolute URI that every task can open."""
    path = spark._jvm.org.apache.hadoop.fs.Path(new_work_dir(spark, job))
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    return path.getFileSystem(hadoop).makeQualified(path).toUri().toString()


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds `uri` and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
