"""Restated sessions and delivery differences against plain Python over the same parsed lines."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from quotestar import jobs
from quotestar.schemas import STAGE_COLUMNS
from quotestar.sources.tables import read_archives


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def deliveries(request, spark, data_dir):
    """The folder, and per segment and trade date the records of each path with its landing time."""
    root = os.path.join(data_dir, request.param)
    landed = {r.path: r.landed_at for r in read_archives(spark, root).select("path", "landed_at").collect()}
    found: dict = defaultdict(lambda: defaultdict(list))
    for row in jobs.parse_quotes(spark, root).collect():
        segment = row.source_path.split("segment=")[1].split("/")[0]
        record = tuple(row[c] for c in STAGE_COLUMNS if c != "id_pregao")
        found[segment, row.data_pregao][landed[row.source_path], row.source_path].append((row.line_no, record))
    return root, found


def test_each_session_comes_from_its_newest_delivery(spark, deliveries):
    root, found = deliveries
    lines = []
    for (_, day), paths in found.items():
        newest = max(paths)
        lines += [(day, newest[1], line_no, record) for line_no, record in paths[newest]]
    want = [(path, line_no, i, *record) for i, (_, path, line_no, record) in enumerate(sorted(lines, key=lambda x: x[:3]), 1)]
    assert sorted(map(tuple, jobs.restate_sessions(spark, root).collect()), key=lambda r: r[2]) == want


def test_differences_count_copies(spark, deliveries):
    root, found = deliveries
    want = set()
    for (segment, day), paths in found.items():
        newest = max(paths)
        records = Counter(record for _, record in paths[newest])
        for path in paths.keys() - {newest}:
            own = Counter(record for _, record in paths[path])
            missing, extra = (records - own).total(), (own - records).total()
            want.add((segment, day, path[1], newest[1], own.total(), records.total(), missing, extra))
    assert {tuple(r) for r in jobs.session_delivery_differences(spark, root).collect()} == want and want
