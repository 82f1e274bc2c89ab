"""Reports on the landing area and the scheduler's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.functions.scalar import file_name, segment_of, utc_date
from quotestar.schemas import RECORD_TYPE_TRAILER
from quotestar.sources.archives import is_record
from quotestar.sources.fixed_width import rejection_reason
from quotestar.sources.manifest import DAILY_DAG


def archive_audit(read: DataFrame) -> DataFrame:
    """Per landed archive: readable, member present, line count, trailer check, bad lines.

    `read` is the result of `read_archives`; its lines and status rows meet in
    one group per archive, which tasks reduce before they shuffle. The trailer's
    characters 32 to 42 hold the member's line count, header and trailer
    included. A member that cannot be read to its end has no lines.
    """
    per_path = read.groupBy("source_path").agg(
        F.max("is_zip").alias("is_zip"),
        F.max("has_member").alias("has_member"),
        F.count("line_no").alias("n_lines"),
        F.max_by("line", "line_no").alias("last_line"),
        F.count(F.when(is_record(), rejection_reason())).alias("n_bad"),
    )
    has, n_lines = F.col("has_member"), F.col("n_lines")
    stated = F.trim(F.substring("last_line", 32, 11))
    states_count = F.col("last_line").startswith(RECORD_TYPE_TRAILER) & (stated.try_cast("long") == n_lines)
    return per_path.select(
        "source_path",
        file_name("source_path").alias("file_name"),
        "is_zip",
        "has_member",
        F.when(has, n_lines).alias("line_count"),
        F.when(has, F.greatest(n_lines - 2, F.lit(0))).alias("record_count"),
        F.when(has, F.coalesce(states_count & stated.rlike("^[0-9]+$"), F.lit(False))).alias("trailer_ok"),
        F.col("n_bad").alias("bad_lines"),
    )


def repeated_archive_landings(archives: DataFrame) -> DataFrame:
    """Files landed more than once in one segment, and whether the copies are identical.

    Copies are compared by SHA-256 and length, so the shuffle carries a
    fixed-size digest per archive instead of its bytes.
    """
    keyed = archives.select(
        segment_of("path").alias("segment"),
        file_name("path").alias("file_name"),
        "landed_at",
        F.sha2("content", 256).alias("digest"),
        F.length("content").alias("n"),
    )
    groups = keyed.groupBy("segment", "file_name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        ((F.min("digest") == F.max("digest")) & (F.min("n") == F.max("n"))).alias("identical"),
    )
    return groups.where(F.col("landings") >= 2)


def run_log_gaps(runs: DataFrame) -> DataFrame:
    """Days of the daily schedule's span without a successful daily run.

    The span is one row per calendar day, so the join to the per-day run
    summary is small.
    """
    daily = runs.where(F.col("dag_id") == DAILY_DAG).select(
        utc_date("logical_date").alias("run_date"), "run_id", "state"
    )
    per_day = daily.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("state") == "success", 1).otherwise(0)).alias("ok"),
        F.max_by("state", "run_id").alias("last_state"),
    )
    span = daily.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    joined = days.join(per_day, "run_date", "left")
    return joined.where(F.coalesce(F.col("ok"), F.lit(0)) == 0).select(
        "run_date",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        "last_state",
    )


DAILY_NAME = r"^COTAHIST_D([0-9]{8})\.ZIP$"


def archive_delays(archives: DataFrame) -> DataFrame:
    """Daily archives with their session date and whole days from session to landing (UTC)."""
    name = file_name("path")
    digits = F.regexp_extract(name, DAILY_NAME, 1)
    session = F.try_to_date(digits, "ddMMyyyy")
    daily = archives.where(name.rlike(DAILY_NAME)).select(
        F.col("path").alias("source_path"), session.alias("session_date"), "landed_at"
    )
    return daily.where(F.col("session_date").isNotNull()).withColumn(
        "delay_days", F.datediff(utc_date("landed_at"), F.col("session_date")).cast("int")
    )


def late_archives(archives: DataFrame, max_delay_days: int = 3) -> DataFrame:
    """Daily archives that landed more than `max_delay_days` after their session."""
    return archive_delays(archives).where(F.col("delay_days") > max_delay_days)
