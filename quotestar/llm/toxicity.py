"""Toxic texts by a small convolutional text classifier.

A text is a row of words. Each word is hashed to an embedding, filters of
several widths slide over the embeddings, and each filter passes on its highest
response anywhere in the text. A text of any length so gives as many numbers
as there are filters, and one insult in a long text is found as well as in a
short one. The model is trained in numpy on a bounded sample of labelled
texts. Embeddings start from how much more often a word occurs in toxic
texts, which the filters then refine.

Languages differ in how far their clean texts score, so the boundary between
clean and toxic is set for each language on labelled texts that the training
did not use. The language is guessed from function words of the text itself.
A score is shifted such that the boundary lies at 0.5 for every language.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.texts import map_texts

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 20, 8, 8, (1, 2, 3)
PADDING = max(WIDTHS) - 1
# Long texts are read in parts of so many words, with the next words as context, and short ones together.
PART_WORDS, TOGETHER = 50_000, 500
# Labelled texts that are collected for training and calibration.
SAMPLE_ROWS = 10_000
# Frequent function words of each language.
FUNCTION_WORDS = {
    "de": "der die und das den ist nicht ein eine zu von mit sich des auf für im dem",
    "en": "the of and to in is that it for was on are as with at be this by",
    "es": "el los las que y del una un por con no para su es al lo como más",
    "fr": "le les et des une du que qui dans pour pas sur au il est par plus ce",
}
# ASCII letters in lower case; other ASCII characters separate words, and bytes of other scripts stay.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def word_buckets(text: str | None) -> np.ndarray:
    """The bucket of each word; bucket 0 is padding and belongs to no word."""
    words = (text or "").encode().translate(LETTERS).split()
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % (BUCKETS - 1) + 1


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in one row, each followed by padding, and where each begins and ends; an empty one is a word of padding."""
    lengths = np.array([max(1, len(t)) for t in texts])
    starts = np.cumsum(lengths + PADDING) - lengths - PADDING
    row = np.zeros(lengths.sum() + PADDING * (len(texts) + 1), np.int64)
    for start, text in zip(starts, texts):
        row[start : start + len(text)] = text
    return row, starts, starts + lengths


@dataclass
class TextCnn:
    """The classifier. `boundaries` holds the boundary of each language; the last one is for all others."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width x SIZE x FILTERS
    biases: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    boundaries: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def responses(self, row: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The response of each filter at each word, and its highest response in each text."""
        # A matrix product may round a word's sum differently beside other texts. It is taken in doubles, so that rounding to floats levels this.
        vectors, n = self.embeddings[row].astype(np.float64), len(row) - PADDING
        found = [sum(vectors[j : n + j] @ kernel[j] for j in range(len(kernel))).astype(np.float32) for kernel in self.filters]
        found = np.concatenate(found, axis=1) + self.biases
        bounds = np.stack([starts, ends], axis=1).ravel()
        return found, np.maximum(np.maximum.reduceat(found, bounds)[::2], 0)

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        highest = np.zeros((len(texts), len(self.output)))
        parts = [(i, text[a : a + PART_WORDS + PADDING]) for i, text in enumerate(texts) for a in range(0, max(1, len(text)), PART_WORDS)]
        while parts:
            n = 1 + np.searchsorted(np.cumsum([len(part) for _, part in parts[:TOGETHER]]), PART_WORDS)
            some, parts = parts[:n], parts[n:]
            np.maximum.at(highest, [i for i, _ in some], self.responses(*_joined([part for _, part in some]))[1])
        return (highest * self.output).sum(axis=1) + self.offset

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """From 0 to 1; a text is taken for toxic from 0.5 on."""
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) - self.boundaries[languages(texts)], -30, 30)))


LANGUAGE_OF = np.full(BUCKETS, -1, np.int8)
for _number, _words in enumerate(FUNCTION_WORDS.values()):
    LANGUAGE_OF[np.concatenate([word_buckets(_word)[:1] for _word in _words.split()])] = _number


def languages(texts: list[np.ndarray]) -> np.ndarray:
    """The number of each text's language by its function words; the last number stands for none."""
    counts = [np.bincount(LANGUAGE_OF[text] + 1, minlength=len(FUNCTION_WORDS) + 1)[1:] for text in texts]
    return np.array([c.argmax() if c.any() else len(FUNCTION_WORDS) for c in counts], np.int64)


def _association(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much more often each bucket occurs in toxic texts, from -1 to 1, by the two shares' distance in standard deviations."""
    counts = np.zeros((2, BUCKETS))
    for text, label in zip(texts, toxic):
        counts[int(label), np.unique(text)] += 1
    n = np.array([[max(1, (~toxic).sum())], [max(1, toxic.sum())]])
    shares, overall = counts / n, (counts.sum(axis=0) + 1) / n.sum()
    deviations = (shares[1] - shares[0]) / np.sqrt(overall * (1 / n[0] + 1 / n[1]))
    # Relative to the clearest few; the third power keeps what is left to chance near zero.
    return np.clip(deviations / max(1, np.partition(deviations, -10)[-10]), -1, 1) ** 3


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.01) -> TextCnn:
    """Fit the classifier with Adam; every fifth text is left out for the boundaries."""
    random = np.random.default_rng(0)
    held = np.arange(len(texts)) % 5 == 4
    chosen = np.flatnonzero(~held)
    embeddings = np.zeros((BUCKETS, SIZE), np.float32)
    embeddings[:, 0] = _association([texts[i] for i in chosen], toxic[chosen])
    embeddings[0] = 0
    shape = (SIZE, FILTERS)
    kernels = [random.normal(0, 0.3, (width, *shape)).astype(np.float32) for width in WIDTHS]
    model = TextCnn(embeddings, kernels, np.zeros(FILTERS * len(WIDTHS), np.float32), random.normal(0, 0.3, FILTERS * len(WIDTHS)))
    weight = np.sqrt((~toxic).sum() / max(1, toxic.sum()))  # toxic texts are rare
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (*model.filters, model.biases, model.output, np.zeros(1))]
    step = 0
    for _ in range(epochs if len(chosen) else 0):
        for part in np.array_split(random.permutation(chosen), -(-len(chosen) // batch)):
            step += 1
            row, starts, ends = _joined([texts[i] for i in part])
            found, highest = model.responses(row, starts, ends)
            error = 1 / (1 + np.exp(-(highest @ model.output + model.offset))) - toxic[part]
            error *= np.where(toxic[part], weight, 1) / len(part)
            gradient = error[:, None] * model.output * (highest > 0)
            at = np.array([found[a:b].argmax(axis=0) + a for a, b in zip(starts, ends)])
            changes, moved = [], np.zeros((len(row), SIZE), np.float32)
            for k, kernel in enumerate(model.filters):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                change = np.zeros_like(kernel)
                for j in range(len(kernel)):
                    words, g = at[:, own] + j, gradient[:, own]
                    change[j] = np.einsum("bf,bfs->sf", g, model.embeddings[row[words]])
                    np.add.at(moved, words, g[:, :, None] * kernel[j].T[None])
                changes.append(change)
            changes += [gradient.sum(axis=0), highest.T @ error, np.array([error.sum()])]
            offset = np.array([model.offset])
            for value, change, moment in zip((*model.filters, model.biases, model.output, offset), changes, moments):
                moment[0] += 0.1 * (change - moment[0])
                moment[1] += 0.001 * (change**2 - moment[1])
                value -= rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
            model.offset = float(offset[0])
            touched = np.flatnonzero(moved.any(axis=1) & (row > 0))
            np.add.at(model.embeddings, row[touched], -moved[touched])
    _set_boundaries(model, [texts[i] for i in np.flatnonzero(held)], toxic[held])
    return model


def _best_boundary(logits: np.ndarray, toxic: np.ndarray) -> float:
    """Where the fewest texts are on the wrong side, in the middle of the widest such gap."""
    order = np.argsort(logits)
    logits, toxic = logits[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + (~toxic).sum() - np.concatenate([[0], np.cumsum(~toxic)])
    edges = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    widths = np.diff(np.concatenate([[logits[0] - 2], logits, [logits[-1] + 2]]))
    return float(edges[np.where(wrong == wrong.min(), widths, -1).argmax()])


def _set_boundaries(model: TextCnn, texts: list[np.ndarray], toxic: np.ndarray, least: int = 10) -> None:
    """A boundary for each language with at least `least` toxic and clean texts, and a common one for the rest."""
    if not toxic.any() or toxic.all():
        return
    logits, spoken = model.logits(texts), languages(texts)
    model.boundaries[:] = _best_boundary(logits, toxic)
    for number in range(len(FUNCTION_WORDS)):
        own = spoken == number
        if min(toxic[own].sum(), (~toxic[own]).sum()) >= least:
            model.boundaries[number] = _best_boundary(logits[own], toxic[own])


def held_out(id_column: Column) -> Column:
    """Whether a row is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> TextCnn:
    """Train on at most `sample_rows` labelled texts that are not `held_out`, chosen by a hash of their id.

    `labels` has the id column and toxic (0 or 1); rows with a null in either
    are left out; an id that is labelled both ways is toxic. Without any label, or with one class only, the scores mean
    nothing, but they are defined.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("boolean").alias("toxic")).where(
        F.col("id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("id"))
    )
    sample = usable.groupBy("id").agg(F.max("toxic").alias("toxic")).withColumn("place", F.xxhash64("id"))
    sample = sample.orderBy("place", "id").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(found: list[str | None]) -> list[pa.Array]:
        return [pa.array([word_buckets(text).astype(np.int32) for text in found], pa.list_(pa.int32()))]

    # Hashed words take a fraction of the driver's memory that texts would.
    rows = map_texts(texts.join(F.broadcast(sample), "id"), "text", "buckets array<int>", hashed, ["toxic", "place"]).toArrow()
    buckets, toxic = rows["buckets"].combine_chunks(), rows["toxic"].to_numpy().astype(bool)
    words, bounds = buckets.values.to_numpy(), buckets.offsets.to_numpy()
    found = [words[a:b] for a, b in zip(bounds, bounds[1:])]
    # Training depends on the order of its texts, so they take one that does not depend on files or tasks.
    places = rows["place"].to_pylist()
    order = sorted(range(len(found)), key=lambda i: (places[i], found[i].tobytes()))
    return train([found[i] for i in order], toxic[order])


def score_toxicity(docs: DataFrame, model: TextCnn, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns in `keep` and a score from 0 to 1 for each whole text; from 0.5 on it is taken for toxic.

    Null and empty texts get a score like any other.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    score = lambda texts: [pa.array(sent.value.scores([word_buckets(text) for text in texts]), pa.float64())]
    return map_texts(docs, text_col, "score double", score, keep)


def drop_toxic(docs: DataFrame, model: TextCnn, text_col: str = "text") -> DataFrame:
    """The rows that are not taken for toxic, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    judge = lambda texts: [pa.array(sent.value.scores([word_buckets(text) for text in texts]) < 0.5)]
    return map_texts(docs, text_col, "clean boolean", judge).where("clean").select("document.*")
