"""Features, weights and the draw against a plain count."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from odd_documents import SCHEMA, odd_documents, odd_rows, prose

from quotestar.llm.importance_resampling import resample, run_hashes, run_pattern


def plain_runs(text: str | None, size: int) -> list[int]:
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i : i + size]).encode()) for i in range(len(words) - size + 1)]


@pytest.mark.parametrize("text", [None, "", "...", "a", "It's 2 o'clock, ÉCOLE École—x", "a b\x00c  d\ne_f", prose(1, 300)])
def test_overlapping_matches_are_all_word_runs(text):
    for size in (1, 2, 3):
        assert run_hashes(text, [run_pattern(size)])[0].tolist() == plain_runs(text, size)


def plain_draw(rows: list[tuple], target: list[str], percent: int, least: int, most: int, buckets: int) -> list[tuple]:
    features = lambda text: [h % buckets for size in range(1, most + 1) for h in plain_runs(text, size)]
    raw, wanted = (Counter(b for text in texts for b in features(text)) for texts in ([row[1] for row in rows], target))
    of_raw, of_target = sum(raw.values()) + buckets, sum(wanted.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * of_raw / ((raw[b] + 1) * of_target)))
    scored = []
    for doc_id, text, *_ in rows:
        digest = hashlib.sha256(f"2024:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))
        weight = sum(map(gain, features(text)))
        scored.append((doc_id, len(features(text)), weight, weight + noise, len(plain_runs(text, 1)) >= least))
    enough = sorted((row for row in scored if row[4]), key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    drawn = len(enough) * percent // 100
    ranked = [(*row[:4], i + 1 if i < drawn else None) for i, row in enumerate(enough)]
    return ranked + [(*row[:4], None) for row in scored if not row[4]]


@pytest.mark.parametrize("percent, most_words", [(10, 1), (50, 2), (100, 1)])
def test_draw_matches_a_plain_count(spark, percent, most_words):
    rows = odd_rows() + [(100 + i, prose(i, 15 + i), "en", "a", 1) for i in range(30)]
    target = [prose(1_000), prose(1_001), None, ""]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumnsRenamed({"lang": "score", "source": "features"})
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, most_words, 500)
    want = plain_draw(rows, target, percent, 20, most_words, 500)
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_documents_like_the_target_are_drawn_first(spark):
    # Invented texts: one in ten uses the words of the target.
    rows = [(i, ("sun moon star " if i % 10 == 0 else "rock sand clay ") * 20, "en", "a", 1) for i in range(200)]
    target = spark.createDataFrame([("moon sun star",)] * 5, "text string")
    drawn = resample(spark.createDataFrame(rows, SCHEMA), target).where("rank is not null").collect()
    assert {row.doc_id for row in drawn} == set(range(0, 200, 10))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(empty, empty).count() == 0
    assert resample(odd_documents(spark), empty).count() == len(odd_rows())
