"""Keys, components and runs against brute-force versions on small made-up inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quotestar.operators.graph import component_labels, component_sizes
from quotestar.operators.keys import assign_ids
from quotestar.operators.relational import insert_if_absent
from quotestar.operators.sketches import heavy_hitters
from quotestar.operators.streaks import longest_runs


def test_assign_ids_is_consecutive_and_partitioning_free(spark):
    rows = [(f"p{p}", n) for p in range(5) for n in range(1, 40) if (p * n) % 7 != 3]
    df = spark.createDataFrame(rows, "source_path string, line_no long")
    expected = {r: 100 + i + 1 for i, r in enumerate(sorted(rows))}
    for parts in (1, 3, 11):
        got = assign_ids(df.repartition(parts), ["source_path", "line_no"], 100, block_rows=4).collect()
        assert {(r.source_path, r.line_no): r.id_pregao for r in got} == expected


def test_heavy_hitters_among_many_rare_keys(spark):
    """One key in a tenth of all rows, one at the threshold, one below it and 200,000 rare ones."""
    common = {"often": 50_000, "exactly": 5_000, "below": 4_800}
    n = 500_000
    i = F.col("id")
    key = F.when(i < 50_000, "often").when(i < 55_000, "exactly").when(i < 59_800, "below").when(i < 100_000, None).otherwise(F.concat(F.lit("rare"), i % 200_000))
    rows = spark.range(n).select(key.alias("a key")).repartition(20)
    got = {r["a key"]: r["rows"] for r in heavy_hitters(rows, "a key", 0.01).collect()}
    assert set(got) == {"often", "exactly"}
    assert all(0 <= found - common[k] <= 0.001 * n for k, found in got.items())
    assert heavy_hitters(rows.where("false"), "a key", 0.01).count() == 0
    assert heavy_hitters(rows.where("`a key` is null"), "a key", 0.01).count() == 0


def _union_find(tickers, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t in tickers:
        find(("t", t))
    for t, i in edges:
        a, b = find(("t", t)), find(("i", i))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        ts = sorted(n[1] for n in members if n[0] == "t")
        isins = sum(1 for n in members if n[0] == "i")
        for t in ts:
            out[t] = (ts[0], isins, len(ts))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(7)
    tickers = [f"T{i:03d}" for i in range(60)]
    edges = sorted({(rng.choice(tickers), f"I{rng.randrange(45):03d}") for _ in range(70)})
    # A long chain, so that several rounds are needed.
    edges += [(f"C{k:02d}", f"J{k:02d}") for k in range(12)] + [(f"C{k + 1:02d}", f"J{k:02d}") for k in range(11)]
    tickers += [f"C{k:02d}" for k in range(13)]
    nodes = spark.createDataFrame([(t,) for t in tickers], "t string")
    e = spark.createDataFrame(edges, "t string, i string")
    labels = component_labels(nodes, e, "t", "i")
    got = {r.t: (r.label, r.rights, r.lefts) for r in component_sizes(labels, e, "t", "i").collect()}
    assert got == _union_find(tickers, edges)


def test_longest_runs_brute_force(spark):
    rng = random.Random(3)
    days = list(range(1, 40))
    rows = [(f"K{k}", d) for k in range(6) for d in days if rng.random() < 0.6]
    df = spark.createDataFrame(rows, "k string, d int").withColumn("day", F.date_add(F.lit("2020-01-01").cast("date"), F.col("d")))
    sessions = sorted({d for _, d in rows})
    got = {r.k: (r.streak_sessions, r.streak_start) for r in longest_runs(df, "k", "day").collect()}
    for k in {k for k, _ in rows}:
        mine = {d for kk, d in rows if kk == k}
        best, best_start, run, start = 0, None, 0, None
        for s in sessions:
            if s in mine:
                run, start = run + 1, start if run else s
                if run > best:
                    best, best_start = run, start
            else:
                run = 0
        assert got[k][0] == best
        assert (got[k][1] - __import__("datetime").date(2020, 1, 1)).days == best_start


def test_insert_if_absent_keeps_existing(spark):
    existing = spark.createDataFrame([("A", "old")], "k string, v string")
    incoming = spark.createDataFrame([("A", "new", 5), ("B", "b2", 9), ("B", "b1", 7), (None, "x", 1)], "k string, v string, o long")
    got = sorted(tuple(r) for r in insert_if_absent(existing, incoming, "k", ["v"], "o").collect())
    assert got == [("A", "old"), ("B", "b1")]
