"""The append-only staging table: commits, resets, empty and orphaned batches."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from golden import golden_stage
from quotestar.sinks.warehouse import BATCH_SCHEMA, StagingTable


def _with_source(df):
    return df.select("*", F.lit("p").alias("source_path"), F.col("id_pregao").alias("line_no"))


def test_empty_batch_commits_and_reads_back(spark, scratch):
    table = StagingTable(spark, scratch)
    empty = spark.createDataFrame([], BATCH_SCHEMA).drop("trade_year", "batch")
    assert table.append(empty, ["nothing"]) == 0
    assert table.appended().count() == 0
    assert table.sessions().count() == 0
    assert table.max_id() == 0


def test_reset_hides_earlier_batches_and_orphans_are_ignored(spark, scratch):
    table = StagingTable(spark, scratch)
    rows = _with_source(golden_stage(spark))
    assert table.append(rows, ["first"]) == 10
    assert table.max_id() == 10
    table.reset()
    assert table.appended().count() == 0
    assert table.append(rows.where("id_pregao <= 3"), ["second"]) == 3
    # Files of a batch that never committed.
    orphan = rows.select("*", F.lit(2018).alias("trade_year"), F.lit(uuid.uuid4().hex).alias("batch"))
    orphan.write.mode("append").partitionBy("trade_year", "batch").parquet(table.data_path)
    assert sorted(r.id_pregao for r in table.appended().collect()) == [1, 2, 3]
    sessions = {(r.data_pregao, r.rows) for r in table.sessions().collect()}
    assert sessions == {(dt.date(2018, 1, 2), 2), (dt.date(2019, 1, 2), 1)}
    # A fresh handle on the same folder sees the same committed state.
    again = StagingTable(spark, scratch)
    assert again.max_id() == 3 and [r.unit for r in again.log().collect()] == ["second"]


def test_base_table_is_read_not_changed(spark, scratch):
    base = f"{scratch}/base"
    golden_stage(spark).write.parquet(base)
    table = StagingTable(spark, f"{scratch}/stage", base=base)
    extra = _with_source(golden_stage(spark).where("id_pregao = 1").withColumn("id_pregao", F.lit(11).cast("long")))
    table.append(extra, ["one"])
    assert table.rows().count() == 11
    assert spark.read.parquet(base).count() == 10
    assert table.max_id() == 11


def test_replacing_hides_the_old_rows_only_with_the_commit(spark, scratch, monkeypatch):
    table = StagingTable(spark, scratch)
    rows = _with_source(golden_stage(spark))
    table.append(rows, ["old"])
    monkeypatch.setattr(table, "_append_log", lambda entries: seen.append((entries, table.appended().count())))
    seen: list = []
    table.append(rows.where("id_pregao = 1"), ["new"], replace=True)
    # Everything is written, and readers still see the old table until one log file appears.
    assert len(seen) == 1 and seen[0][1] == 10
    monkeypatch.undo()
    table._append_log(seen[0][0])
    assert [r.id_pregao for r in table.appended().collect()] == [1]
