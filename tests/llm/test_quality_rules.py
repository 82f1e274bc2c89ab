"""Counts against plain Python, and rules that find what made documents bad. All documents are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_documents import SCHEMA, odd_documents, odd_rows, prose

from quotestar.llm.quality_rules import (
    BASE_FAILED,
    COUNTS, Condition, drop_low_quality, fit_quality_rules, judge_quality, learn_rules, rules_expression, text_counts,
)


def plain_counts(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)), "n_repeat_words": len(covered),
    }


@pytest.mark.parametrize(
    "text", ["", "a", "é # |\n\n \né # |\né # |", "a b c d e f g h " * 2, "x " * 30, prose(1) + " " + prose(2) + "\n" + prose(1), "a\x1cb\x85c"],
)
def test_counts(text):
    assert dict(zip(COUNTS, text_counts(text))).items() >= plain_counts(text).items()


def test_rules_describe_what_is_bad():
    random = np.random.default_rng(0)
    values = {name: random.random(3_000) for name in ("words", "upper_share", "repeat_share")}
    bad = (values["upper_share"] > 0.8) | (values["repeat_share"] > 0.7) & (values["words"] <= 0.5)
    rules = learn_rules(values, bad)
    found = np.any([np.all([c.holds(values) for c in rule], axis=0) for rule in rules], axis=0)
    assert (found == bad).mean() > 0.98
    assert len(rules) <= 6


def test_nothing_is_learned_without_both_kinds():
    values = {"words": np.arange(100.0)}
    assert learn_rules(values, np.zeros(100, bool)) == []
    assert learn_rules({"words": np.empty(0)}, np.empty(0, bool)) == []


def test_learned_rules_judge_documents(spark):
    pick = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        text, bad = prose(i, 40 + i % 50), pick.random() < 0.3
        rows.append((i, " ".join(w + "%%%" for w in text.split()) if bad else text))
        labels.append((i, 0 if bad else 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rules = fit_quality_rules(docs, spark.createDataFrame([*labels, (None, 0), (3, None)], "doc_id long, quality int"))
    kept = {r.doc_id: r.kept for r in judge_quality(docs, rules).collect()}
    assert kept == {i: quality == 1 for i, quality in labels}
    assert drop_low_quality(docs, rules).count() == sum(kept.values())


def test_the_order_of_rows_changes_nothing(spark):
    # Every seventh document is bad and half of the others come close to it.
    rows = [(i, prose(i, 60) + " $" * (i % 7 == 0) * (20 + i % 9) + " $" * (i % 2) * (i % 23), i % 7 != 0) for i in range(300)]
    rules = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame([row[:2] for row in order], "doc_id long, text string").repartition(1 + len(rules) * 4)
        labels = spark.createDataFrame([(i, int(good)) for i, _, good in order], "doc_id long, quality int")
        rules.append(fit_quality_rules(docs, labels))
    assert rules[0] == rules[1] != []


@pytest.mark.parametrize(
    "words, repeated, failed", [(19, 0, True), (20, 0, False), (100, 30, False), (100, 31, True)]
)
def test_base_rules_at_their_limits(spark, words, repeated, failed):
    counts = spark.createDataFrame([(words, repeated)], "n_words long, n_repeat_words long")
    assert counts.selectExpr(BASE_FAILED).first()[0] == failed


def test_odd_documents_are_each_judged(spark):
    docs = odd_documents(spark, lang="n_words", source="document")
    rules = [(Condition("chars_per_word", True, 1e9),)]
    rows = judge_quality(docs, rules).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, *_ in odd_rows())
    assert all(r.kept != r.base_failed for r in rows)
    kept = drop_low_quality(docs, rules)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert judge_quality(spark.createDataFrame([], SCHEMA), []).count() == 0
    assert spark.range(1).select(rules_expression([])).first()[0] is True
