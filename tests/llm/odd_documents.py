"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti") for c in ("", "n", "sta", "ble")]


def prose(seed: int, words: int = 60) -> str:
    """Invented prose with a line break about every eight words."""
    pick = random.Random(seed)
    return "".join(pick.choice(VOCABULARY) + ("\n" if pick.random() < 0.12 else " ") for _ in range(words)).strip()


def odd_rows() -> list[tuple]:
    """Nulls in each column, empty and blank texts, copies, repeated rows and ids, other scripts and a long text."""
    text = prose(1)
    return [
        (5, text, "en", "a", len(text)),
        (3, text.replace(" ", "  "), "en", "a", None),
        (3, text.replace(" ", "  "), "en", "a", None),
        (7, text, None, None, len(text)),
        (None, text, "en", "b", 1),
        (8, None, "en", "b", 0),
        (9, "", "en", "b", 0),
        (10, " \n\t ", "en", "b", 4),
        (11, "Größe, naïve café 東京    x <|endoftext|>", "de", "b", 30),
        (12, prose(2, 20_000), "en", "b", 1),
        (13, prose(3), "en", "a", 1),
        (13, prose(4), "en", "a", 1),
        (14, prose(3) + " kara", "en", "a", 1),
        (15, "one", "en", "a", 3),
    ]


def odd_documents(spark, **renamed: str):
    """The odd rows as a table, with columns renamed so that they clash with an operator's own."""
    docs = spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)
    return docs.withColumnsRenamed(renamed)
