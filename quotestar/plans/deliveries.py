"""Sessions that were delivered more than once: which delivery counts, and how the others differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.functions.scalar import segment_of
from quotestar.schemas import PARSED_COLUMNS

def _session() -> Column:
    """What a delivery is compared by: the segment that it belongs to, and the trade date."""
    return F.struct(segment_of("source_path").alias("segment"), "data_pregao").alias("session")


def newest_deliveries(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Per session, the path that landed last of those with a valid line of it.

    `rows` are parsed record lines. Of paths landed at the same time, the
    greater one counts. Lines are reduced to a row per archive and session first.
    """
    landed = archives.select(F.col("path").alias("source_path"), "landed_at")
    delivered = rows.select(_session(), "source_path").distinct().join(landed, "source_path")
    newest = F.max(F.struct("landed_at", "source_path"))["source_path"]
    return delivered.groupBy("session").agg(newest.alias("newest_path"))


def restated_rows(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """The lines of each session's newest delivery; older deliveries leave none."""
    newest = newest_deliveries(rows, archives).select("session.data_pregao", F.col("newest_path").alias("source_path"))
    return rows.join(newest, ["data_pregao", "source_path"], "left_semi").select(rows.columns)


def delivery_differences(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Compare each older delivery of a session with its newest one, record by record.

    Copies count. A record travels as the SHA-256 of its parsed fields, and the
    copies in each delivery are counted before deliveries meet.
    """
    fields = F.struct(*[c for c in PARSED_COLUMNS if c not in ("source_path", "line_no", "id_pregao")])
    record = F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256).alias("record")
    held = rows.groupBy(_session(), "source_path", record).agg(F.count(F.lit(1)).alias("n"))
    held = held.join(newest_deliveries(rows, archives), "session")
    is_newest = F.col("source_path") == F.col("newest_path")
    # A record meets in a row for each delivery of its session.
    met = held.groupBy("session", "record").agg(
        F.coalesce(F.max(F.when(is_newest, F.col("n"))), F.lit(0)).alias("newest_n"),
        F.collect_list(F.when(~is_newest, F.struct("source_path", "n"))).alias("older"),
    )
    older = met.select("session", "newest_n", F.explode("older").alias("older"))
    common = older.groupBy("session", F.col("older.source_path").alias("source_path")).agg(
        F.sum("older.n").alias("record_count"), F.sum(F.least("newest_n", "older.n")).alias("common")
    )
    newest = held.where(is_newest).groupBy("session", "newest_path").agg(F.sum("n").alias("newest_record_count"))
    return common.join(newest, "session").select(
        "session.*",
        "source_path",
        "newest_path",
        "record_count",
        "newest_record_count",
        (F.col("newest_record_count") - F.col("common")).alias("missing"),
        (F.col("record_count") - F.col("common")).alias("extra"),
    )
