"""Quality rules that are learned from labelled documents and run as Spark expressions.

Simple statistics are counted for each text. Sequential covering learns a
decision list from those of labelled documents: it grows a conjunction of
thresholds that singles out bad documents, prunes it on documents it has not
seen, removes what it covers, and goes on with the rest. The list is short
enough to read, and it becomes one ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.texts import map_texts

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct_words", "n_marks",
)
# What the rules look at, as SQL over the counts.
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
SYMBOLS, MARKS, SPACES, UPPER = b"#*$%&|<>", b"!?", b" \t\n\r\x0b\x0c", bytes(range(65, 91))
WINDOW = 8
# Labelled documents that are collected for learning.
SAMPLE_ROWS = 20_000


def _repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of 8 words that the text holds twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    steps = np.zeros(len(words) + 1, np.int64)
    steps[starts] += 1
    steps[starts + WINDOW] -= 1
    return int((np.cumsum(steps) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts in COUNTS; words are runs of anything but ASCII white space, and lines need one."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda some: len(data) - len(data.translate(None, some))
    return (
        len(words), len(text) - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)), _repeated_words(words),
        len(lines), without(UPPER), len(set(words)), without(MARKS),
    )


def with_counts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] | None = None) -> DataFrame:
    """The columns in `keep`, or all in a struct `document`, and the counts of each whole text; a null text is empty."""

    def count(texts: list[str | None]) -> list[pa.Array]:
        found = np.array([text_counts(text) for text in texts], np.int64).reshape(-1, len(COUNTS))
        return [pa.array(column) for column in found.T]

    return map_texts(docs, text_col, ", ".join(f"{name} long" for name in COUNTS), count, keep)


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(condition.holds(values) for condition in rule)])


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition that gains most information until no good document is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad & inside).any():
        before = np.log2((bad & inside).sum() / inside.sum())
        best, gain = None, 0.0
        for name, column in values.items():
            own, own_bad = column[inside], bad[inside]
            order = np.argsort(own)
            own, own_bad = own[order], own_bad[order]
            cuts = np.flatnonzero(np.diff(own) > 0)
            below = np.stack([np.cumsum(own_bad), np.arange(1, len(own) + 1)])[:, cuts]
            whole = np.array([[own_bad.sum()], [len(own)]])
            for above, (hits, n) in ((False, below), (True, whole - below)):
                gains = hits * (np.log2(np.maximum(hits, 1e-9) / n) - before)
                if len(gains) and gains.max() > gain + 1e-9:
                    at = cuts[gains.argmax()]
                    gain, best = gains.max(), Condition(name, above, float((own[at] + own[at + 1]) / 2))
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(values)
    return rule


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_conditions: int = 4, precision: float = 0.9
) -> list[Rule]:
    """A decision list whose rules each describe bad documents; what no rule covers is good.

    Two thirds of the documents grow a rule and the others prune it. A rule
    must be right for the share `precision` of the latter, or learning ends.
    """
    random, rules = np.random.default_rng(0), []
    left = np.arange(len(bad))
    while len(rules) < most_rules:
        left = random.permutation(left)
        grow, prune = np.split(left, [len(left) * 2 // 3])
        if not bad[grow].any() or not bad[prune].any():
            break
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow], most_conditions)
        unseen = {k: v[prune] for k, v in values.items()}

        def worth(short: Rule) -> tuple[float, int]:
            inside = _covered(short, unseen, len(prune))
            hits = (bad[prune] & inside).sum()
            return (2 * hits - inside.sum()) / max(1, inside.sum()), -len(short)

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())
        inside = _covered(rule, unseen, len(prune))
        if not rule or (bad[prune] & inside).sum() < max(1, precision * inside.sum()):
            break
        rules.append(rule)
        left = left[~_covered(rule, {k: v[left] for k, v in values.items()}, len(left))]
    return rules


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Learn from at most `sample_rows` labelled documents, chosen by a hash of their id.

    `labels` has the id column and quality (1 good, 0 bad); rows with a null in
    either are left out, and an id that is labelled both ways is bad. Documents that fail the base rules are not learned
    from. Without labels of both kinds there are no rules.
    """
    usable = labels.select(F.col(id_col).alias("id"), (F.col("quality") == 0).alias("bad")).dropna()
    sample = usable.groupBy("id").agg(F.max("bad").alias("bad")).withColumn("place", F.xxhash64("id"))
    sample = sample.orderBy("place", "id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    counted = with_counts(texts, keep=("place", "bad")).where(f"not ({BASE_FAILED})")
    rows = counted.select("place", "bad", *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]).collect()
    # Learning depends on the order of the documents, so they take one that does not depend on files or tasks.
    table = np.array([row[1:] for row in sorted(rows, key=tuple)], float).reshape(-1, len(FEATURES) + 1)
    return learn_rules(dict(zip(FEATURES, table[:, 1:].T)), table[:, 0] == 1)


def rules_expression(rules: list[Rule]) -> Column:
    """Whether a document is good, over the columns in COUNTS: the first rule that holds rejects it."""
    cases = [f"when {' and '.join(map(str, rule))} then false" for rule in rules]
    return F.expr(f"case {' '.join(cases)} else true end" if cases else "true")


def judge_quality(docs: DataFrame, rules: list[Rule], text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in `keep`, the counts of each text, base_failed, and kept by the base rules and `rules`."""
    failed = F.expr(BASE_FAILED)
    judged = {"base_failed": failed, "kept": ~failed & rules_expression(rules)}
    return with_counts(docs, text_col, keep).withColumns(judged)


def drop_low_quality(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    good = ~F.expr(BASE_FAILED) & rules_expression(rules)
    return with_counts(docs, text_col).where(good).select("document.*")
