"""Exact de-duplication against a plain grouping, also with a filter that is far too small."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from odd_documents import SCHEMA, odd_documents, odd_rows

from pyspark.sql import functions as F

from quotestar.llm import groups
from quotestar.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def digest(text: str | None) -> str:
    return hashlib.sha256((text or "").encode().translate(None, b" \t\n\r\x0b\x0c")).hexdigest()


def expected() -> dict[str, tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows():
        groups[digest(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    return {key: (min(rows)[2] if not min(rows)[1] else None, len(rows)) for key, rows in groups.items()}


@pytest.mark.parametrize("filter_bits", [None, 1 << 27, 1 << 15, 64])
def test_groups_match_a_plain_grouping(spark, filter_bits):
    rows = exact_duplicates(odd_documents(spark, lang="kept", source="row_no"), filter_bits=filter_bits).collect()
    assert Counter((r.doc_id, r.text_sha256) for r in rows) == Counter((i, digest(t)) for i, t, *_ in odd_rows())
    want = expected()
    assert all((r.keep_id, r.group_size) == want[r.text_sha256] for r in rows)
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(want.keys())


@pytest.mark.parametrize("hot_part", [1000, 2, 1])
def test_a_text_in_a_third_of_all_rows(spark, monkeypatch, hot_part):
    """Hot or not, a group gives the same result."""
    monkeypatch.setattr(groups, "HOT_PART", hot_part)
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 1, "hot").otherwise(F.concat(F.lit("t"), F.floor(F.col("id") / 3))).alias("text"))
    for row in exact_duplicates(docs).collect():
        hot = row.doc_id % 3 == 1
        assert (row.keep_id, row.group_size) == ((1, 200) if hot else (row.doc_id // 3 * 3, 2))
        assert row.kept == (row.doc_id == row.keep_id)


def test_one_whole_row_of_each_group_stays(spark):
    docs = odd_documents(spark, lang="document", source="row_no")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert Counter(digest(r.text) for r in rows) == Counter(expected().keys())
    assert all(r.doc_id == expected()[digest(r.text)][0] for r in rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == 0
    assert drop_exact_duplicates(empty).count() == 0
