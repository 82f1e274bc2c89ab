"""Groups against a comparison of all pairs, and how well sketches estimate."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_documents import SCHEMA, odd_documents, odd_rows, prose

from quotestar.llm import setsketch
from quotestar.llm.setsketch import estimate_similarity, linked_sets, shingles, similar_documents, sketch


def plain_shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_groups(rows: list[tuple], size: int, percent: int) -> Counter:
    """How often each (id, number of shingles, least id of the group, kept) occurs."""
    sets = [plain_shingles(row[1], size) for row in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return Counter((row[0], len(s), least[g], row[0] == least[g]) for row, s, g in zip(rows, sets, group))


def edited(text: str, seed: int, share: float) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.random()}" if pick.random() < share else word for word in text.split())


@pytest.mark.parametrize("size", [1, 2, 5])
@pytest.mark.parametrize("text", [None, " \n", "One", "a A b", "a b a b a b a", "É é É", prose(1, 400)])
def test_distinct_shingles(text, size):
    assert len(shingles(text, size)) == len(plain_shingles(text, size))


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.95])
def test_estimates_stay_within_the_margin(similarity):
    random_ = np.random.default_rng(1)
    for size in (40, 400, 9_000):
        shared = round(2 * size * similarity / (1 + similarity))
        values = random_.integers(0, 1 << 64, 2 * size - shared, np.uint64)
        one, other = sketch(values[:size]), sketch(values[size - shared :])
        (estimate,) = estimate_similarity(one, size, other[None], np.array([size]))
        assert abs(estimate - shared / (2 * size - shared)) < setsketch.MARGIN


def test_the_sketch_of_a_union_is_the_greater_of_two_registers():
    values = np.random.default_rng(2).integers(0, 1 << 64, 10_000, np.uint64)
    assert (np.maximum(sketch(values[:6_000]), sketch(values[5_000:])) == sketch(values)).all()


def test_groups_are_found_over_several_steps():
    # Each set shares 90 of 110 values with the next one and less with the others.
    sets = [np.arange(i * 10, i * 10 + 100, dtype=np.uint64) for i in range(6)] + [np.empty(0, np.uint64)] * 2
    assert linked_sets(sets, 80).tolist() == [0] * 6 + [6, 7]


@pytest.mark.parametrize("most_sketches, most_shingles", [(8_192, 4_000_000), (3, 500)])
def test_groups_match_all_pairs_even_when_they_are_split(spark, monkeypatch, most_sketches, most_shingles):
    monkeypatch.setattr(setsketch, "MOST_SKETCHES", most_sketches)
    monkeypatch.setattr(setsketch, "MOST_SHINGLES", most_shingles)
    rows = odd_rows()
    for i in range(60):  # copies of five texts with up to a tenth of the words replaced
        rows.append((1_000 - i, edited(prose(50 + i % 5, 120), i, i / 600), "en", "a", 1))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumnsRenamed({"lang": "set_no", "source": "sketch"})
    assert Counter(map(tuple, similar_documents(docs, 2).collect())) == plain_groups(rows, 2, 80)


def test_repeated_null_ids_and_the_usual_five_words(spark):
    rows = [(None, row[1], *row[2:]) for row in odd_rows()]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(map(tuple, found)) == plain_groups(rows, 5, 80)
    assert Counter(map(tuple, similar_documents(odd_documents(spark)).collect())) == plain_groups(odd_rows(), 5, 80)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
