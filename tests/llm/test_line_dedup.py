"""Removed lines against a plain scan of all windows in order."""

from __future__ import annotations

import re

import pytest
from odd_documents import SCHEMA, odd_documents, odd_rows

from quotestar.llm import line_dedup
from quotestar.llm.line_dedup import dedup_lines


def parts(line: str) -> list[str]:
    """A line in parts of 50 to 100 characters that end with a sentence, else at a space."""
    out = []
    while line:
        least = 50 + (line[0] == "\n" and len(line) > 1)
        ends = [m.end() for m in re.finditer(r"[.!?…][\"'’”»)\]]*[ \t\n\x0b\f\r]+|[。！？]", line) if least <= m.start() <= least + 50]
        spaces = [i for i in range(least, least + 51) if line[i - 1 : i] in set(" \t\n\x0b\f\r")]
        at = ends[0] if ends else len(line) if len(line) <= least + 50 else spaces[-1] if spaces else least + 50
        out.append(line[:at])
        line = line[at:]
    return out or [""]


def plain(rows: list[tuple]) -> list[tuple]:
    """(id, text, lines, removed) for (id, text) rows in order."""
    seen, out = set(), []
    for doc_id, text in rows:
        lines = [part for line in re.split(r"(?!\A)(?=\n[^\S\n]*\S)", text or "", flags=re.ASCII) for part in parts(line)]
        gone: set[int] = set()
        for i in range(max(len(lines) - 2, 1)):
            window = tuple(line.strip(" \t\n\x0b\f\r") for line in lines[i : i + 3])
            if window in seen and any(window):
                gone |= set(range(i, min(i + 3, len(lines))))
            seen.add(window)
        left = ""
        for i, line in enumerate(lines):
            if i not in gone:
                cut = i and i - 1 in gone
                left += ("\n" if cut and left else "") + (line.removeprefix("\n") if cut else line)
        out.append((doc_id, left, len(lines), len(gone)))
    return out


@pytest.mark.parametrize("most_places", [64 << 20, -1])
@pytest.mark.parametrize("most_pieces", [16_384, 0])
def test_odd_documents(spark, monkeypatch, most_pieces, most_places):
    monkeypatch.setattr(line_dedup, "MOST_PIECES", most_pieces)
    monkeypatch.setattr(line_dedup, "MOST_PLACES", most_places)
    rows = sorted(((i, t) for i, t, *_ in odd_rows()), key=lambda r: (r[0] is None, r[0] or 0))
    found = dedup_lines(odd_documents(spark, lang="n_lines", source="row_no")).collect()
    # Two rows share id 13, and either may come first.
    same = lambda rows: sorted((r for r in rows if r[0] != 13), key=str)
    assert same(map(tuple, found)) == same(plain(rows))
    assert sum(r.n_removed > 0 for r in found) >= 3


def test_passages_inside_and_across_documents(spark):
    rows = [
        (1, "head\na\nb\nc\nd\ntail"),
        (2, "a\nb\nc\nx\n\n b\nc \nd\ny"),
        (3, "a\nb\nother\nc\nd"),
        (4, "r\nr\nr\nr\nr\nend"),
        (5, "c\nd\ntail\na\nb\nc\nkept"),
        (6, "a\nb\nc"),
        (7, "tail\na"),
    ]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == plain(rows)
    left = {r.doc_id: r.text for r in found}
    assert left[2] == "x\n\ny".replace("\n\n", "\n") or left[2] == "x\n\ny"
    assert (left[3], left[4], left[6], left[7]) == (rows[2][1], "r\nend" if left[4].startswith("r") else "end", "", "tail\na")


def test_long_passages_on_one_line_and_copies_of_short_texts(spark):
    # Made-up sentences.
    passage = " ".join(f"Sentence {i} of this passage tells how the harbour looked on day {i}." for i in range(9))
    endless = " ".join(f"word{i}" for i in range(90))
    unspaced = "".join(map(str, range(150)))
    rows = [
        (1, f"Title\n{passage}"),
        (2, f"Another title\n{passage}\nAn end of its own"),
        (3, f"This opening sentence is new, and it is long enough to stand alone. {passage} This closing one is new as well."),
        (4, "A short note.\nSigned"),
        (5, "A short note.\nSigned"),
        (6, "A short note.\nSigned\nby another"),
        (7, endless),
        (8, f"Title\n{endless}"),
        (9, " "),
        (10, " "),
        (11, None),
        (12, unspaced),
        (13, f"Title\n{unspaced}"),
    ]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == plain(rows)
    left = {r.doc_id: r.text for r in found}
    assert left[2] == "Another title\nAn end of its own"
    assert left[3].split("\n") == ["This opening sentence is new, and it is long enough to stand alone. ", "This closing one is new as well."]
    assert (left[4], left[5], left[6], left[8], left[13]) == (rows[3][1], "", rows[5][1], "Title", "Title")


def test_texts_are_not_shuffled_to_meet_their_passages(spark):
    # Made-up lines; every third text holds the same passage twice.
    passage = lambda i: "\n".join(f"line {j} of passage {i}" for j in range(4))
    rows = [(i, f"own {i}\n{passage(i % 3 and i)}\nown too {i}\nand {i}\nmore {i}\n{passage(i % 3 and -i)}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "doc_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        found = dedup_lines(docs)
        assert sorted(map(tuple, found.collect())) == plain(rows)
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).count() == 0
