"""Trees and proofs against a plain construction, level by level."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from odd_documents import SCHEMA, odd_documents, odd_rows
from pyspark.sql import functions as F

from quotestar.llm import merkle
from quotestar.llm.merkle import build_manifest, fold_proof, prove_records, record_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in tree[:-1]:
        begin = place // 3 * 3
        steps.append(("".join(nodes[begin:place]), "".join(nodes[place + 1 : begin + 3])))
        place //= 3
    return steps


def plain_proofs(rows: list[tuple]) -> tuple[str, Counter]:
    """The root, and (id, leaf, subroot, proof) of every row."""
    groups: dict = {}
    for doc_id, text, lang, source, n_chars in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, lang, n_chars, text), doc_id))
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = [levels([row[2] for row in sorted(groups[source], key=lambda row: row[:3])]) for source in order]
    top = levels([tree[-1][0] for tree in trees])
    found = Counter()
    for number, (source, tree) in enumerate(zip(order, trees)):
        for place, row in enumerate(sorted(groups[source], key=lambda row: row[:3])):
            found[row[3], row[2], tree[-1][0], tuple(siblings(tree, place) + siblings(top, number))] += 1
    return top[-1][0], found


def proofs(docs):
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return prove_records(build_manifest(docs, record_digest(*fields), "source", "doc_id"))


@pytest.mark.parametrize("levels_at_once, part_leaves", [(6, 1_000), (1, 4), (2, 1)])
def test_proofs_match_a_plain_construction(spark, monkeypatch, levels_at_once, part_leaves):
    monkeypatch.setattr(merkle, "LEVELS", levels_at_once)
    monkeypatch.setattr(merkle, "PART_LEAVES", part_leaves)
    rows = odd_rows() + [(100 + i, f"text {i}", "en", "c" if i < 31 else f"s{i}", i) for i in range(40)]
    found = proofs(spark.createDataFrame(rows, SCHEMA).repartition(3)).select("*", fold_proof(F.col("digest"), F.col("proof")).alias("folded")).collect()
    root, want = plain_proofs(rows)
    assert {row.root for row in found} == {row.folded for row in found} == {root}
    assert Counter((r.record.doc_id, r.digest, r.subroot, tuple(map(tuple, r.proof))) for r in found) == want


def test_a_changed_record_does_not_fold_to_the_root(spark):
    proved = proofs(odd_documents(spark))
    changed = proved.select("root", fold_proof(F.sha2(F.lit("changed"), 256), F.col("proof")).alias("folded"))
    assert changed.where("folded = root").isEmpty()


def test_columns_may_be_named_like_those_of_the_manifest(spark):
    docs = odd_documents(spark, lang="tree", n_chars="digest")
    proved = prove_records(build_manifest(docs, record_digest("doc_id", "text"), "source", "doc_id"))
    assert proved.select("record.*").columns == docs.columns
    assert proved.count() == len(odd_rows())


def test_one_record_is_its_own_root_and_no_record_has_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", "x", 1)], SCHEMA)
    (row,) = proofs(docs).collect()
    assert row.digest == row.subroot == row.root and row.proof == []
    assert proofs(docs.limit(0)).count() == 0
