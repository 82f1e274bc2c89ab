"""Tables that only ever grow: an append-only staging table and a versioned star.

Parquet folders have no transactions, so every change here is an append
of new files plus one small row in a commit log; nothing is overwritten or
deleted.

Staging table (`StagingTable`): rows live under `<path>/data`, partitioned
by trade year and by the batch that wrote them. A batch becomes visible
only when its row is appended to `<path>/_log`; a load that dies midway
leaves a batch folder no reader ever looks at, and its retry writes a new
one. A reset is a log row too: batches committed before it are ignored.
An optional `base` table (for example the staging table filled by earlier
loads elsewhere) is read as it is and never modified.

Rows that are set aside stay in their files; their keys are listed, and reads
leave them out.

Star (`StarCatalog`): a table is a set of parts, each written once. A rebuild
writes one new part for every table, a refresh only adds parts with what is new,
and publishing appends one commit (one file) naming the parts of all six
tables, so readers switch from one complete star to the next at once.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quotestar.functions.scalar import file_name
from quotestar.schemas import STAGE_COLUMNS, STAGE_SCHEMA, STAR_SCHEMAS

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("unit", T.StringType(), True),
        T.StructField("batch", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("max_id", T.LongType(), True),
        T.StructField("archives", T.LongType(), True),
        T.StructField("unreadable", T.LongType(), True),
    ]
)

# Staged rows keep where they came from, for audits and for resuming loads.
BATCH_SCHEMA = T.StructType(
    list(STAGE_SCHEMA.fields)
    + [
        T.StructField("source_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("trade_year", T.IntegerType(), True),
        T.StructField("batch", T.StringType(), True),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("batch", T.StringType(), True),
    ]
)

# What a batch found in its archives: one row per archive and trade date, at the
# size of the calendar instead of the rows, and one without a date for an
# archive that gave no rows. Where it says so, also whether an archive is whole.
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType(), True),
        T.StructField("data_pregao", T.DateType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("max_id", T.LongType(), True),
        T.StructField("is_zip", T.BooleanType(), True),
        T.StructField("has_member", T.BooleanType(), True),
        T.StructField("is_whole", T.BooleanType(), True),
        T.StructField("batch", T.StringType(), True),
    ]
)

MISSING_SCHEMA = T.StructType(
    [T.StructField("run_date", T.DateType()), T.StructField("file_name", T.StringType()), T.StructField("kind", T.StringType())]
)

SET_ASIDE_SCHEMA = T.StructType([*STAGE_SCHEMA.fields, T.StructField("failed_keys", T.ArrayType(T.StringType()), True)])

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("parts", T.ArrayType(T.StringType(), False), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("max_id", T.LongType(), True),
        T.StructField("as_of", T.DateType(), True),
    ]
)


@dataclass(frozen=True)
class LoadedUnit:
    """What a load did for one archive or run date."""

    rows: int = 0
    archives: int = 0
    unreadable: int = 0


# Files that a batch writes for each trade year.
FILES_PER_YEAR = 8


def _seq() -> int:
    return time.time_ns()


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A few rows that the Spark driver holds, as a local table: using it starts no job of its own."""
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    named = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(named, to_arrow_schema(schema)), schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was ever written to `path`; any other trouble with it is an error."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


class StagingTable:
    """An append-only staging table with an optional read-only base table."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self._base_max: int | None = None

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def quarantine_path(self) -> str:
        return f"{self.path}/quarantine"

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    @property
    def index_path(self) -> str:
        return f"{self.path}/index"

    @property
    def set_aside_path(self) -> str:
        return f"{self.path}/set_aside"

    def _append_log(self, rows: list[tuple]) -> None:
        """One file, so all rows become visible together."""
        small_table(self.spark, [(*row, *[None] * (len(LOG_SCHEMA) - len(row))) for row in rows], LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def commits(self) -> list[Row]:
        """The log since the latest reset: a row for each archive or run date that was loaded."""
        if not path_exists(self.spark, self.log_path):
            return []
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
        last_reset = max((row.seq for row in log if row.kind == "reset"), default=-1)
        return [row for row in log if row.kind == "append" and row.seq > last_reset]

    def log(self) -> DataFrame:
        """`commits` as a table."""
        return small_table(self.spark, self.commits(), LOG_SCHEMA)

    def has_unit(self, unit: str) -> bool:
        """Whether a batch with this unit was committed."""
        return any(row.unit == unit for row in self.commits())

    def base_max_id(self) -> int:
        """Greatest key of the base table (0 without one); one scan, then remembered."""
        if self._base_max is None:
            if self.base is None:
                self._base_max = 0
            else:
                base = self.spark.read.schema(STAGE_SCHEMA).parquet(self.base)
                self._base_max = int(base.agg(F.coalesce(F.max("id_pregao"), F.lit(0))).collect()[0][0])
        return self._base_max

    def max_id(self) -> int:
        """Greatest key of the whole table, from the base and the commit log."""
        return max([self.base_max_id(), *(row.max_id or 0 for row in self.commits())])

    def reset(self) -> None:
        """Make the table empty: later reads ignore every batch committed so far."""
        self._append_log([(_seq(), "reset", None, None, None, None)])

    def batches(self, schema: T.StructType, path: str, unit: str | None = None) -> DataFrame:
        """What committed batches wrote under `path`, or only the batch of one unit."""
        if not path_exists(self.spark, path):
            return small_table(self.spark, [], schema)  # no batch has had such rows yet
        visible = {row.batch for row in self.commits() if unit in (None, row.unit)}
        # Batches are folders, so those of others are not opened.
        return self.spark.read.schema(schema).parquet(path).where(F.col("batch").isin(list(visible)))

    def appended_with_source(self, unit: str | None = None) -> DataFrame:
        """Committed appended rows with source_path, line_no and run_date, without those set aside."""
        rows = self.batches(BATCH_SCHEMA, self.data_path, unit)
        if not path_exists(self.spark, self.set_aside_path):
            return rows
        return rows.join(self.set_aside().select("id_pregao"), "id_pregao", "left_anti").select(rows.columns)

    def appended(self) -> DataFrame:
        """Rows appended by committed batches, in the staging schema."""
        return self.appended_with_source().select(*STAGE_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Lines rejected by committed batches."""
        return self.batches(QUARANTINE_SCHEMA, self.quarantine_path).drop("batch")

    def unreadable(self) -> DataFrame:
        """Archives that committed batches could not read to the end, and why."""
        found = self.batches(INDEX_SCHEMA, self.index_path).where("not is_whole")
        return found.select("source_path", file_name("source_path").alias("file_name"), "is_zip", "has_member")

    def sessions(self) -> DataFrame:
        """(source_path, data_pregao, rows, max_id) of every committed batch: small, per archive and day."""
        found = self.batches(INDEX_SCHEMA, self.index_path).where("rows > 0")
        return found.select("source_path", "data_pregao", "rows", "max_id")

    def set_aside(self) -> DataFrame:
        """Rows that were taken out of the table, with the keys that failed."""
        if not path_exists(self.spark, self.set_aside_path):
            return small_table(self.spark, [], SET_ASIDE_SCHEMA)
        return self.spark.read.schema(SET_ASIDE_SCHEMA).parquet(self.set_aside_path)

    def put_aside(self, rows: DataFrame) -> int:
        """Take `rows` (staging columns and failed_keys) out of the table and keep them apart; return how many there are.

        The files appear together when the write is committed, and from then on
        reads leave these rows out. Loads still count their sessions as loaded.
        """
        before = self.set_aside().count()
        rows.select(SET_ASIDE_SCHEMA.names).write.mode("append").parquet(self.set_aside_path)
        return self.set_aside().count() - before

    def rows(self) -> DataFrame:
        """The whole staging table: base rows and committed appended rows."""
        appended = self.appended()
        if self.base is None:
            return appended
        base = self.spark.read.schema(STAGE_SCHEMA).parquet(self.base)
        return base.unionByName(appended)

    def append(
        self,
        rows: DataFrame | None,
        units: Sequence[str] | Mapping[str, LoadedUnit],
        rejected: DataFrame | None = None,
        status: DataFrame | None = None,
        replace: bool = False,
        index: Sequence[tuple] | None = None,
    ) -> int:
        """Write `rows` (staging columns plus source_path, line_no and perhaps run_date) as one batch, then commit it.

        The log gets one row for each unit. With `replace`, the same commit
        makes all earlier batches invisible, so readers see either the old rows
        or the new ones. Returns the number of rows written. A load that has
        counted its rows passes them as `index`, rows of INDEX_SCHEMA without the
        batch; otherwise they are counted in the written files.
        """
        batch = uuid.uuid4().hex
        tagged = F.lit(batch).alias("batch")
        if rows is not None:
            year = F.year("data_pregao").cast("int").alias("trade_year")
            run_date = F.col("run_date") if "run_date" in rows.columns else F.lit(None).cast("date").alias("run_date")
            out = rows.select(*STAGE_COLUMNS, "source_path", "line_no", run_date, year, tagged)
            # A year's rows go to a few tasks, however many tasks made them.
            spread = F.pmod(F.xxhash64("id_pregao"), F.lit(FILES_PER_YEAR))
            out.repartition("trade_year", spread).write.mode("append").partitionBy("trade_year", "batch").parquet(self.data_path)
        if rejected is not None:
            lines = rejected.select("source_path", "line_no", "reason", "line", tagged)
            lines.write.mode("append").partitionBy("batch").parquet(self.quarantine_path)
        if index is None:
            n, top = self._index_batch(batch, status)
        else:
            n, top = sum(row[2] for row in index), max((row[3] for row in index if row[3] is not None), default=None)
            if index:
                small_table(self.spark, [(*row, batch) for row in index], INDEX_SCHEMA).write.mode("append").partitionBy("batch").parquet(self.index_path)
        counted = units if isinstance(units, Mapping) else {unit: LoadedUnit(0 if i else n) for i, unit in enumerate(units)}
        seq = _seq()
        reset = [(seq, "reset")] if replace else []
        self._append_log(reset + [(seq + 1, "append", unit, batch, did.rows, top, did.archives, did.unreadable) for unit, did in counted.items()])
        return n

    def _index_batch(self, batch: str, status: DataFrame | None) -> tuple[int, int | None]:
        """Write the index of a batch from its files; return its number of rows and greatest key."""
        tagged, nothing = F.lit(batch).alias("batch"), lambda name: F.lit(None).cast(INDEX_SCHEMA[name].dataType).alias(name)
        if status is not None:
            found = status.select("source_path", nothing("data_pregao"), F.lit(0).cast("long").alias("rows"), nothing("max_id"), "is_zip", "has_member", "is_whole", tagged)
            found.write.mode("append").partitionBy("batch").parquet(self.index_path)
        if path_exists(self.spark, self.data_path):
            mine = self.spark.read.schema(BATCH_SCHEMA).parquet(self.data_path).where(F.col("batch") == batch)
            sessions = mine.groupBy("source_path", "data_pregao").agg(F.count(F.lit(1)).alias("rows"), F.max("id_pregao").alias("max_id"))
            flags = [nothing(name) for name in ("is_zip", "has_member", "is_whole")]
            sessions.select("*", *flags, tagged).write.mode("append").partitionBy("batch").parquet(self.index_path)
        if not path_exists(self.spark, self.index_path):
            return 0, None
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(self.index_path).where(F.col("batch") == batch)
        return tuple(index.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.max("max_id")).first())

    def record_missing(self, missing: Sequence[tuple]) -> DataFrame:
        """Keep the names of archives that a load awaited in vain (run_date, file_name, kind), and return them."""
        report = small_table(self.spark, missing, MISSING_SCHEMA)
        if missing:
            report.withColumn("reported_seq", F.lit(_seq())).write.mode("append").parquet(f"{self.path}/reports/missing")
        return report


@dataclass(frozen=True)
class PublishedTable:
    """The parts of a star table, its rows, and what it covers: staging keys up to `max_id`, days up to `as_of`."""

    parts: tuple[str, ...]
    rows: int
    max_id: int | None = None
    as_of: dt.date | None = None


class StarCatalog:
    """Versioned star tables under one folder, published all together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def catalog_path(self) -> str:
        return f"{self.path}/_catalog"

    def write_parts(self, name: str, df: DataFrame, by: str, partition_by: Sequence[str] = ()) -> dict[int, tuple[str, int]]:
        """Write the rows of one table as new parts, one for each value of the column `by`.

        Returns each value's part and how many rows it has. No reader sees a
        part before it is published.
        """
        write = f"{_seq()}-{uuid.uuid4().hex[:8]}-"
        rows = df.withColumn("part", F.concat(F.lit(write), F.col(by).cast("string"))).drop(by)
        path = f"{self.path}/{name}"
        rows.write.mode("append").partitionBy("part", *partition_by).parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path).where(F.col("part").startswith(write))
        counts = written.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()
        return {int(row.part.rpartition("-")[2]): (row.part, row.n) for row in counts}

    def read_parts(self, name: str, parts: Sequence[str], with_part: bool = False) -> DataFrame:
        """The rows of these parts, with the column `part` if wanted; others are not opened."""
        path = f"{self.path}/{name}"
        names = STAR_SCHEMAS[name].names
        schema = T.StructType([*STAR_SCHEMAS[name].fields, T.StructField("part", T.StringType())])
        if not parts or not path_exists(self.spark, path):
            stored = small_table(self.spark, [], schema)
        else:
            stored = self.spark.read.schema(schema).parquet(path).where(F.col("part").isin(list(parts)))
        return stored.select(*names, *["part"] * with_part)

    def publish(self, versions: Sequence[Mapping[str, PublishedTable]]) -> list[int]:
        """Make the last of these versions of the star current, in one commit (a single small file).

        The ones before it can be read by their numbers, which are returned.
        """
        seq = _seq()
        rows = [
            (seq + i, name, list(table.parts), table.rows, table.max_id, table.as_of)
            for i, version in enumerate(versions)
            for name, table in version.items()
        ]
        if rows:
            small_table(self.spark, rows, CATALOG_SCHEMA).write.mode("append").parquet(self.catalog_path)
        return [seq + i for i in range(len(versions))]

    def current(self, seq: int | None = None) -> dict[str, PublishedTable]:
        """The published tables by name, as of commit `seq` or now (empty when nothing is published)."""
        if not path_exists(self.spark, self.catalog_path):
            return {}
        commits = self.spark.read.schema(CATALOG_SCHEMA).parquet(self.catalog_path)
        if seq is not None:
            commits = commits.where(F.col("seq") <= seq)
        latest = commits.groupBy("table_name").agg(F.max_by(F.struct("parts", "rows", "max_id", "as_of"), "seq").alias("table"))
        return {r.table_name: PublishedTable(tuple(r.table.parts), *r.table[1:]) for r in latest.collect()}

    def table(self, name: str, seq: int | None = None) -> DataFrame:
        """A published table, as of commit `seq` or now."""
        return self.read_parts(name, self.current(seq)[name].parts)
