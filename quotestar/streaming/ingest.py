"""Continuous ingestion of landing archives with Structured Streaming.

Archives are read as a file stream (each new file of archive rows is new
input; the stream's checkpoint remembers which files were consumed). Every
micro-batch goes through `foreachBatch`, which unzips and checks its archives (in
parallel, like a batch load) and keeps their lines as a backlog. The backlog is
then settled:

1. keep a record only if no earlier-landed archive of the same segment
   folder delivered that trade date and the base staging table has no row
   on it (a re-landed Friday file, a late redelivery and the December
   sessions of a later yearly file all add nothing),
2. number the kept rows after the greatest key so far, in order of
   landing time, path and line,
3. append them to the staging table as one committed batch, and fold the
   batch into running totals.

A query that drains a table settles once, when all that has landed is in the
backlog. Neither the number nor the order of the table's files then decides which
archive comes first, and a drain that stops halfway has lost one micro-batch. A
query that keeps running settles after each micro-batch, so archives count in the
order in which it takes them.

Each step is keyed by the checkpoint's own id and the micro-batch number, and
skipped when already committed, so a restart that replays the last micro-batch
changes nothing. A new checkpoint over the same staging table reads all files
again and adds only sessions that the table lacks.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.functions.scalar import exact_sum, segment_folder
from quotestar.operators.keys import assign_ids
from quotestar.plans import archive_reports
from quotestar.plans.loads import ParsedArchives, parse_archives
from quotestar.schemas import ARCHIVE_SCHEMA
from quotestar.sinks.warehouse import StagingTable, path_exists, small_table

TOTALS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("unit", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
    ]
)

# Where the lines of each micro-batch are.
BACKLOG_SCHEMA = T.StructType([T.StructField("unit", T.StringType(), False), T.StructField("folder", T.StringType(), False)])

# Files of archive rows that one micro-batch takes.
FILES_PER_BATCH = 100


def archive_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Archive rows (path, run_date, landed_at, size_bytes, content) from the files of a table, as they land.

    The table may be a folder of part files or a single file.
    """
    reader = spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    # Spark takes a plain path for a folder; a pattern may match a file as well.
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/[{name[0]}]{name[1:]}")


class RunningTotals:
    """Totals per key that grow batch by batch and survive restarts.

    Each merge writes a new version (previous totals plus the batch's
    partial totals, re-aggregated) and logs it under the batch's unit; the
    table is as small as its key space, not as the rows behind it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], measures: dict[str, Callable[[], Column]]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.measures = measures

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def _log(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], TOTALS_LOG_SCHEMA)
        return self.spark.read.schema(TOTALS_LOG_SCHEMA).parquet(self.log_path)

    def current(self) -> DataFrame | None:
        """The latest totals, or None before the first batch."""
        latest = self._log().orderBy(F.col("seq").desc()).first()
        return latest and self.spark.read.parquet(latest.path)

    def merge(self, rows: DataFrame, unit: str) -> None:
        if not self._log().where(F.col("unit") == unit).isEmpty():
            return
        partial = rows.groupBy(*self.keys).agg(*[fn().alias(name) for name, fn in self.measures.items()])
        previous = self.current()
        if previous is not None:
            partial = previous.unionByName(partial).groupBy(*self.keys).agg(
                *[F.sum(name).cast(partial.schema[name].dataType).alias(name) for name in self.measures]
            )
        version = f"{self.path}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        partial.write.mode("errorifexists").parquet(version)
        entry = self.spark.createDataFrame([(time.time_ns(), unit, version)], TOTALS_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)


def rows_per_trade_date_totals(spark: SparkSession, path: str) -> RunningTotals:
    return RunningTotals(spark, path, ["data_pregao"], {"quote_rows": lambda: F.count(F.lit(1))})


def volume_by_ticker_year_totals(spark: SparkSession, path: str) -> RunningTotals:
    return RunningTotals(
        spark,
        path,
        ["cod_negociacao", "year"],
        {"total_volume": lambda: exact_sum("volume_total_negociado"), "quote_rows": lambda: F.count(F.lit(1))},
    )


def ticker_year_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("cod_negociacao").isNotNull()).withColumn("year", F.year("data_pregao").cast("int"))


class ArchiveIngest:
    """What happens to a stream's micro-batches: parse, then keep first deliveries, key, append and total.

    `totals` are kept up to date with what is appended, after its rows went
    through the function beside them.
    """

    def __init__(self, staging: StagingTable, totals: Sequence[tuple[RunningTotals, Callable[[DataFrame], DataFrame]]] = ()):
        self.staging = staging
        self.totals = totals

    def handle(self, batch: DataFrame, unit: str) -> None:
        """Take a micro-batch and settle it at once."""
        self.take(batch, unit)
        self.settle(unit)

    @property
    def backlog_path(self) -> str:
        return f"{self.staging.path}/backlog"

    def _backlog(self) -> dict[str, str]:
        """The folder of each micro-batch taken so far."""
        log = f"{self.backlog_path}/_log"
        if not path_exists(self.staging.spark, log):
            return {}
        return dict(map(tuple, self.staging.spark.read.schema(BACKLOG_SCHEMA).parquet(log).collect()))

    def take(self, batch: DataFrame, unit: str) -> None:
        """Unzip and check the archives of a micro-batch, and keep their lines until they are settled."""
        if unit in self._backlog() or self.staging.has_unit(unit):
            return
        folder = f"{self.backlog_path}/{uuid.uuid4().hex}"
        parse_archives(batch, f"{folder}/lines")
        batch.select(F.col("path").alias("source_path"), "landed_at").write.parquet(f"{folder}/landed")
        small_table(self.staging.spark, [(unit, folder)], BACKLOG_SCHEMA).write.mode("append").parquet(f"{self.backlog_path}/_log")

    def settle(self, stream: str) -> None:
        """Append what the backlog of a stream, or of one of its micro-batches, adds to the staging table."""
        committed = {row.unit for row in self.staging.commits()}
        waiting = {
            unit: folder
            for unit, folder in self._backlog().items()
            if unit not in committed and (unit == stream or unit.startswith(f"{stream} batch "))
        }
        if waiting:
            read = lambda part: self.staging.spark.read.parquet(*[f"{folder}/{part}" for folder in waiting.values()])
            self._append(ParsedArchives(read("lines")), read("landed"), sorted(waiting))
        commits = self.staging.commits()
        if commits:  # a stop may have come between the latest commit and its totals
            latest = max(commits, key=lambda row: row.seq).batch
            unit = min(row.unit for row in commits if row.batch == latest)
            for table, prepare in self.totals:
                table.merge(prepare(self.staging.appended_with_source(unit)), unit)

    def _append(self, found: ParsedArchives, landed: DataFrame, units: Sequence[str]) -> None:
        segment = segment_folder("source_path").alias("segment")
        # A row for each archive and session from here on, as tasks count before they shuffle.
        sessions = found.rows.select("source_path", segment, "data_pregao").distinct().join(landed, "source_path")
        first = sessions.groupBy("segment", "data_pregao").agg(F.min(F.struct("landed_at", "source_path")).alias("first"))
        seen = self.staging.sessions().select(segment, "data_pregao").distinct()
        new = first.join(seen, ["segment", "data_pregao"], "left_anti")
        if self.staging.base is not None:
            base = self.staging.spark.read.parquet(self.staging.base).select("data_pregao").distinct()
            new = new.join(base, "data_pregao", "left_anti")
        picked = new.select("data_pregao", "first.source_path", "first.landed_at")
        kept = found.rows.join(picked, ["source_path", "data_pregao"])
        keyed = assign_ids(kept, ["landed_at", "source_path", "line_no"], self.staging.max_id())
        self.staging.append(keyed, units, found.rejected, found.status)


def _checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query writes into its checkpoint when it first starts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def run_ingest(
    stream: DataFrame,
    ingest: ArchiveIngest,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the ingestion query; with `available_now` it drains what has landed, settles it and stops."""

    def handle(batch: DataFrame, number: int) -> None:
        unit = f"{_checkpoint_id(batch.sparkSession, checkpoint)} batch {number}"
        (ingest.take if available_now else ingest.handle)(batch, unit)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        ingest.settle(_checkpoint_id(ingest.staging.spark, checkpoint))
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_late_alerts(stream: DataFrame, out: str, checkpoint: str, max_delay_days: int = 3):
    """Stream daily archives landing more than `max_delay_days` after their session to a Parquet sink.

    Stateless, so the file sink's own commit log gives exactly-once output.
    """
    alerts = archive_reports.late_archives(stream.select("path", "landed_at"), max_delay_days)
    query = (
        alerts.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
