"""Streaming ingestion: first deliveries only, keys in landing order, restarts change nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotestar import jobs
from quotestar.functions.scalar import segment_folder
from quotestar.plans import archive_reports
from quotestar.sinks.warehouse import StagingTable
from quotestar.sources import archives as zips
from quotestar.sources import fixed_width
from quotestar.schemas import ARCHIVE_SCHEMA
from quotestar.sources.tables import table_path
from quotestar.streaming import ingest


@pytest.fixture(scope="module")
def landing_dir(data_dir):
    """A landing folder holding one file of archive rows (a copy of the small table)."""
    folder = tempfile.mkdtemp(prefix="quotestar-landing-")
    shutil.copy(table_path(os.path.join(data_dir, "sf0.001"), "quote_archives"), os.path.join(folder, "batch-0001.parquet"))
    return folder


def _expected(spark, landing_dir, base):
    """Plain-Python statement of what the stream must append, from parsed records."""
    archives = spark.read.schema(ARCHIVE_SCHEMA).parquet(landing_dir)
    meta = {r.path: r.landed_at for r in archives.select("path", "landed_at").collect()}
    parsed = fixed_width.parse_quotes(zips.drop_header_and_trailer(zips.read_zip_lines(archives)))
    recs = parsed.select("source_path", "line_no", "data_pregao", segment_folder("source_path").alias("seg")).collect()
    base_days = {r.data_pregao for r in spark.read.parquet(base).select("data_pregao").distinct().collect()}
    first: dict = {}
    for r in recs:
        key = (r.seg, r.data_pregao)
        cand = (meta[r.source_path], r.source_path)
        if key not in first or cand < first[key]:
            first[key] = cand
    kept = [r for r in recs if first[(r.seg, r.data_pregao)][1] == r.source_path and r.data_pregao not in base_days]
    kept.sort(key=lambda r: (meta[r.source_path], r.source_path, r.line_no))
    return [(r.source_path, r.line_no) for r in kept]


def test_stream_appends_first_deliveries_and_survives_restart(spark, data_dir, landing_dir, scratch):
    base = table_path(os.path.join(data_dir, "sf0.001"), "quote_stage")
    staging = StagingTable(spark, os.path.join(scratch, "stage"), base=base)
    per_day = ingest.rows_per_trade_date_totals(spark, os.path.join(scratch, "per_day"))
    body = ingest.ArchiveIngest(staging, [(per_day, lambda df: df)])
    checkpoint = os.path.join(scratch, "ckpt")
    ingest.run_ingest(ingest.archive_stream(spark, landing_dir), body, checkpoint)

    got = staging.appended_with_source().orderBy("id_pregao").collect()
    assert [(r.source_path, r.line_no) for r in got] == _expected(spark, landing_dir, base)
    start = spark.read.parquet(base).agg(F.max("id_pregao")).collect()[0][0]
    assert [r.id_pregao for r in got] == list(range(start + 1, start + 1 + len(got)))

    totals = {r.data_pregao: r.quote_rows for r in per_day.current().collect()}
    counts = {r.data_pregao: r["count"] for r in staging.appended().groupBy("data_pregao").count().collect()}
    assert totals == counts

    # Restart from the checkpoint: nothing new has landed, nothing changes.
    ingest.run_ingest(ingest.archive_stream(spark, landing_dir), body, checkpoint)
    assert staging.appended().count() == len(got)
    # A new checkpoint reads all files again and finds every session in place.
    ingest.run_ingest(ingest.archive_stream(spark, landing_dir), body, f"{checkpoint}-new")
    assert staging.appended().count() == len(got)
    # Replaying an already committed micro-batch is a no-op too.
    first = staging.log().first().unit
    body.handle(spark.read.parquet(landing_dir), first)
    assert staging.appended().count() == len(got)
    assert {r.data_pregao: r.quote_rows for r in per_day.current().collect()} == totals


def test_late_alerts_stream(spark, landing_dir, scratch):
    out, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    ingest.run_late_alerts(ingest.archive_stream(spark, landing_dir), out, ckpt, 3)
    got = sorted(r.source_path for r in spark.read.parquet(out).collect())
    batch = spark.read.parquet(landing_dir)
    expected = sorted(r.source_path for r in archive_reports.late_archives(batch, 3).collect())
    assert got == expected
    assert all("redelivery" in p for p in got)


def test_files_landing_over_time_give_the_same_result(spark, data_dir, scratch):
    """Archives landing in three files across restarts: same rows and keys as one batch."""
    small = os.path.join(data_dir, "sf0.001")
    base = table_path(small, "quote_stage")
    archives = spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(small, "quote_archives"))
    times = sorted(r.landed_at for r in archives.select("landed_at").collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    parts = [
        archives.where(F.col("landed_at") < cuts[0]),
        archives.where((F.col("landed_at") >= cuts[0]) & (F.col("landed_at") < cuts[1])),
        archives.where(F.col("landed_at") >= cuts[1]),
    ]

    def run(landing, staging_path, checkpoint):
        staging = StagingTable(spark, staging_path, base=base)
        ingest.run_ingest(ingest.archive_stream(spark, landing, files_per_batch=1), ingest.ArchiveIngest(staging), checkpoint)
        return staging

    # All at once.
    whole = tempfile.mkdtemp(prefix="quotestar-landing-")
    archives.coalesce(1).write.mode("append").parquet(whole)
    one = run(whole, os.path.join(scratch, "one"), os.path.join(scratch, "ckpt-one"))
    expected = [tuple(r) for r in one.appended().orderBy("id_pregao").collect()]

    # One file at a time, restarting the query from its checkpoint after each landing.
    landing = tempfile.mkdtemp(prefix="quotestar-landing-")
    staged = os.path.join(scratch, "many")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        many = run(landing, staged, os.path.join(scratch, "ckpt-many"))
    got = [tuple(r) for r in many.appended().orderBy("id_pregao").collect()]
    assert got == expected


def test_files_out_of_landing_order_give_first_deliveries(spark, data_dir, scratch):
    """A table whose latest archives are in its oldest files, read with one file per batch."""
    small = os.path.join(data_dir, "sf0.001")
    base = table_path(small, "quote_stage")
    archives = spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(small, "quote_archives"))
    times = sorted(r.landed_at for r in archives.select("landed_at").collect())
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], None]
    landing = os.path.join(scratch, "landing")
    for low, high in reversed(list(zip(cuts, cuts[1:]))):
        part = archives.where(F.col("landed_at") >= low)
        part = part if high is None else part.where(F.col("landed_at") < high)
        part.coalesce(1).write.mode("append").parquet(landing)
    staging = StagingTable(spark, os.path.join(scratch, "stage"), base=base)
    stream = ingest.archive_stream(spark, landing, files_per_batch=1)
    totals = ingest.rows_per_trade_date_totals(spark, os.path.join(scratch, "totals"))
    body, checkpoint = ingest.ArchiveIngest(staging, [(totals, lambda rows: rows)]), os.path.join(scratch, "checkpoint")
    # A drain that stops in its last micro-batch: the others are in the backlog, and nothing is staged yet.
    take, taken = body.take, []

    def stop_at_the_third(batch, unit):
        taken.append(unit)
        if len(taken) == 3:
            raise RuntimeError("stopped")
        take(batch, unit)

    body.take = stop_at_the_third
    with pytest.raises(StreamingQueryException):
        ingest.run_ingest(stream, body, checkpoint)
    assert not staging.commits()
    body.take = lambda batch, unit: (taken.append(unit), take(batch, unit))
    ingest.run_ingest(stream, body, checkpoint)
    assert len(taken) == 4 and len(set(taken)) == 3  # only the micro-batch at work is repeated
    got = staging.appended_with_source().orderBy("id_pregao").collect()
    assert [(r.source_path, r.line_no) for r in got] == _expected(spark, landing, base)
    assert sum(r.quote_rows for r in totals.current().collect()) == len(got)


def test_a_new_checkpoint_loses_no_file(spark, data_dir, scratch):
    """Files that landed after the first query stopped are read by one with a new checkpoint."""
    small = os.path.join(data_dir, "sf0.001")
    base = table_path(small, "quote_stage")
    archives = spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(small, "quote_archives"))
    early = F.col("run_date") < "2024-02-01"
    landing, staging = os.path.join(scratch, "landing"), StagingTable(spark, os.path.join(scratch, "stage"), base=base)
    totals = ingest.volume_by_ticker_year_totals(spark, os.path.join(scratch, "totals"))
    for i, part in enumerate((archives.where(early), archives.where(~early))):
        part.coalesce(1).write.mode("append").parquet(landing)
        body = ingest.ArchiveIngest(staging, [(totals, ingest.ticker_year_rows)])
        ingest.run_ingest(ingest.archive_stream(spark, landing), body, os.path.join(scratch, f"checkpoint-{i}"))
    rows = staging.appended_with_source().select("source_path", "line_no").collect()
    assert sorted(map(tuple, rows)) == sorted(_expected(spark, landing, base))
    sums = staging.appended().where("cod_negociacao is not null").groupBy("cod_negociacao", F.year("data_pregao").alias("year"))
    want = {(r.cod_negociacao, r.year): (r.v, r.n) for r in sums.agg(F.sum("volume_total_negociado").alias("v"), F.count("*").alias("n")).collect()}
    assert {(r.cod_negociacao, r.year): (r.total_volume, r.quote_rows) for r in totals.current().collect()} == want


@pytest.mark.parametrize("job", ["stream_landed_archives", "late_archive_alerts"])
def test_a_table_in_many_files_gives_what_one_file_gives(spark, data_dir, scratch, job):
    small = os.path.join(data_dir, "sf0.001")
    for name in ("quote_stage", "quote_archives"):
        spark.read.parquet(table_path(small, name)).repartition(5).write.parquet(table_path(scratch, name))
    one, many = (sorted(map(str, getattr(jobs, job)(spark, root).collect())) for root in (small, scratch))
    assert one == many and one
