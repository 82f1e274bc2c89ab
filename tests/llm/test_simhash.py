"""Fingerprints bit by bit, and groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from odd_documents import SCHEMA, odd_documents, odd_rows, prose

from quotestar.llm import simhash
from quotestar.llm.simhash import BKTree, drop_near_duplicates, fingerprint, near_duplicates


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(values: list[int], radius: int) -> dict[int, int]:
    """The least member of each value's group."""
    group = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("text", [None, "", "a", "A b C", "É b É c d e", prose(1), prose(2, 3_000)])
def test_fingerprint_bit_by_bit(text):
    assert fingerprint(text) == plain_fingerprint(text)


def near_values(seed: int, n: int) -> list[int]:
    pick = random.Random(seed)
    values = [pick.getrandbits(64) for _ in range(n // 10)]
    while len(values) < n:
        values.append(pick.choice(values) ^ sum(1 << pick.randrange(64) for _ in range(pick.randint(1, 6))))
    return [value % 2**64 for value in dict.fromkeys(values)]


def test_tree_groups_match_all_pairs():
    values = near_values(1, 200)
    want = plain_groups(values, 4)
    groups = list(BKTree(values).groups(4))
    assert sorted(v for g in groups for v in g) == sorted(values)
    assert all({want[v] for v in group} == {min(group)} for group in groups)


@pytest.mark.parametrize("shard_rows", [4_096, 8])
def test_shards_lose_no_link_even_when_they_are_split(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    values = near_values(2, 200)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame(pa.table({"id": range(len(values)), "fingerprint": signed}).to_pandas())
    found = {r.fingerprint % 2**64: r.group_id for r in simhash._groups(rows, 4).collect()}
    want = plain_groups(values, 4)
    least = {}
    for i, value in enumerate(values):
        least.setdefault(want[value], i)
    assert found == {value: least[want[value]] for value in values}


def test_groups_of_odd_documents(spark):
    rows = near_duplicates(odd_documents(spark, lang="group_id", source="row_no")).collect()
    values = {text: plain_fingerprint(text) for _, text, *_ in odd_rows()}
    group = plain_groups(list(set(values.values())), 4)
    least = {}
    for doc_id, text, *_ in odd_rows():
        if doc_id is not None:
            least[group[values[text]]] = min(doc_id, least.get(group[values[text]], doc_id))
    want = Counter((i, f"{values[t]:016x}", least[group[values[t]]]) for i, t, *_ in odd_rows())
    assert Counter(map(tuple, rows)) == want


def test_one_row_of_each_group_stays(spark):
    docs = odd_documents(spark, lang="document", source="fingerprint")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = near_duplicates(docs).select("component_id").distinct().collect()
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.component_id for r in groups)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
