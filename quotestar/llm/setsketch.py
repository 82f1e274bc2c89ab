"""Near-duplicate documents by SetSketch registers, with every link confirmed on the full sets.

A document is the set of its word shingles. Each register of its sketch holds
the smallest of the exponentially distributed values that the shingles draw for
that register, rounded to a power of a base near 1 and truncated. The sketch
of a union is the greater of two registers each time, so long texts are
sketched piece by piece. The more two sets share, the more registers agree.

Registers are banded: documents that agree on all registers of a band meet in a
bucket. There a likelihood estimate from all registers says which of them are
possibly similar, and those form loose groups. The full sets of each loose group are
then compared, and the links that hold make up the final groups.

A group is searched by walking from member to member: whatever a member links
to is taken out before the next one looks. So a thousand copies that are alike
cost little more than a thousand comparisons and give a thousand rows, not all
pairs. Large groups are split into parts, and every two parts meet in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.llm.storage import shared_copy
from quotestar.llm.texts import map_texts
from quotestar.operators.graph import component_labels

# Two sets that share four fifths agree on a given band with a chance of 0.26, and on none of them with 3 in a million.
BANDS, BAND_REGISTERS = 42, 6
REGISTERS = BANDS * BAND_REGISTERS
# Registers count in powers of BASE, from RATE times the number of shingles on, and end at MOST.
BASE, RATE, MOST = 1.001, 20.0, 65_535
# The estimate of a similarity is off by more than this in one of a billion cases.
MARGIN = 0.15
PIECE = 4_096  # shingles that are sketched at a time
# What one task holds of a group at a time: sketches in a bucket, shingles in a loose group.
MOST_SKETCHES, MOST_SHINGLES = 8_192, 4_000_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SEEDS = np.random.default_rng(42).integers(0, 1 << 32, (REGISTERS, 1), np.uint32)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def shingles(text: str | None, size: int = 2) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle is one shingle; without words it has none.
    """
    words = (text or "").encode().translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(max(0, len(words) - size + 1) if size else 0, size, np.uint64)
    for i in range(size):
        runs = _mixed(runs + hashes[i : i + len(runs)])
    return np.unique(runs)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes; an empty set has zeros."""
    least = np.full(REGISTERS, (1 << 32) - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), PIECE):
        drawn = short[start : start + PIECE] ^ _SEEDS
        drawn *= np.uint32(0x9E3779B1)
        drawn ^= drawn >> np.uint32(15)
        drawn *= np.uint32(0x2C1B3C6D)
        np.minimum(least, drawn.min(axis=1), out=least)
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, MOST).astype(np.uint16)


def estimate_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The likeliest similarity of one set to each of several, from their sketches and sizes.

    What is likeliest follows from how many registers are greater in one set,
    greater in the other, and equal. For a base near 1 it is the root of a
    quadratic equation.
    """
    greater, equal = (one > others).sum(axis=1), (one == others).sum(axis=1)
    less = REGISTERS - greater - equal
    u = size / (size + sizes)
    v = 1 - u
    middle = equal * (u * u + v * v) + greater * v * v + less * u * u
    inside = np.maximum(middle * middle - 4 * (u * v) ** 2 * REGISTERS * equal, 0)
    return (middle - np.sqrt(inside)) / (2 * u * v * REGISTERS)


def walk_groups(n: int, links: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of the group of each of `n` items; `links(item, others)` says to which others an item links."""
    group, left = np.arange(n), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            linked = links(waiting.pop(), left)
            group[left[linked]] = start
            waiting += left[linked].tolist()
            left = left[~linked]
    return group


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """`walk_groups` of sets that share at least `percent` of their union; empty sets stay alone."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    ends = np.cumsum(sizes)
    terms, numbers = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_inverse=True)
    marked = np.zeros(len(terms), np.int32)

    def links(item: int, others: np.ndarray) -> np.ndarray:
        own = numbers[ends[item] - sizes[item] : ends[item]]
        marked[own] = 1
        sums = np.concatenate([[0], np.cumsum(marked[numbers])])
        marked[own] = 0
        shared = sums[ends[others]] - sums[ends[others] - sizes[others]]
        return (shared > 0) & (100 * shared >= percent * (sizes[item] + sizes[others] - shared))

    return walk_groups(len(sets), links)


def likely_linked_sets(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """`walk_groups` of sets that may share `percent` of their union, by their sketches."""

    def links(item: int, others: np.ndarray) -> np.ndarray:
        return estimate_similarity(sketches[item], sizes[item], sketches[others], sizes[others]) >= percent / 100 - MARGIN

    return walk_groups(len(sizes), links)


def _in_parts(members: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """The members of groups of two and more, with `task`.

    All members of a group share one task; if they weigh over `most` together,
    the group is split and every two of its parts share one.
    """
    whole = Window.partitionBy(group)
    sized = members.withColumns({"members": F.count("*").over(whole), "parts": F.ceil(F.sum(weight).over(whole) / most)})
    part = F.pmod(F.xxhash64("set_no"), F.col("parts"))
    met = sized.where("members > 1").withColumns({"part": part, "other": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))})
    task = F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))
    return met.select(task.alias("task"), *members.columns)


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """The rows of batches sorted by their first column, cut only where its value changes, and where each value begins."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            if not batch.num_rows:
                continue
            held.append(batch)
            if held[0].column(0)[0] == batch.column(0)[-1]:
                continue  # one value still
        if held:
            table = pa.Table.from_batches(held)
            values = table.column(0).to_numpy()
            begins = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
            if batch is not None:
                begins.pop()  # the last value may go on
            yield table.slice(0, begins[-1]), begins
            held = table.slice(begins[-1]).to_batches()


def _links(members: DataFrame, column: str, find: Callable[[list, np.ndarray], Callable[[int, int], np.ndarray]]) -> DataFrame:
    """Pairs (set_no, root) that connect what is linked within each task.

    `find` takes the values of `column` and the set sizes, and returns what
    gives the groups of a range of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in _whole_runs(batches):
            numbers, groups = table["set_no"].to_numpy(), find(table[column].to_pylist(), table["n_shingles"].to_numpy())
            roots = np.concatenate([a + groups(a, b) for a, b in zip(begins, begins[1:])])
            linked = np.bincount(roots, minlength=len(roots))[roots] > 1
            yield pa.RecordBatch.from_arrays([pa.array(numbers[linked]), pa.array(numbers[roots[linked]])], ["set_no", "root"])

    gathered = members.select("task", "set_no", "n_shingles", column).repartition("task").sortWithinPartitions("task")
    return gathered.mapInArrow(run, "set_no long, root long").distinct()


def _components(links: DataFrame) -> DataFrame:
    """(set_no, label) for every set that has a link; linked sets share a label."""
    links = shared_copy(links, "setsketch_links")
    return component_labels(links.select("set_no").distinct(), links, "set_no", "root")


def _sketched(docs: DataFrame, shingle_words: int) -> DataFrame:
    """id, text_no, n_shingles, set_key (equal for equal sets) and sketch of each text."""

    def add(texts: list[str | None]) -> list[pa.Array]:
        sets = [shingles(text, shingle_words) for text in texts]
        keys = [xxhash.xxh3_128_digest(found.tobytes()) for found in sets]
        sketches = [sketch(found).tobytes() for found in sets]
        return [pa.array([len(found) for found in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())]

    return map_texts(docs, "text", "n_shingles long, set_key binary, sketch binary", add, ["id", "text_no"])


def _loose_groups(values: DataFrame, percent: int) -> DataFrame:
    """(set_no, label) for all sets that may be linked to others."""
    width = BAND_REGISTERS * 2
    bands = [F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(BANDS)]
    dealt = values.select("set_no", F.explode(F.array(*bands)).alias("bucket"))
    met = _in_parts(dealt, "bucket", F.lit(1), MOST_SKETCHES).join(values.select("set_no", "n_shingles", "sketch"), "set_no")

    def find(sketches: list[bytes], sizes: np.ndarray) -> Callable[[int, int], np.ndarray]:
        registers = np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, REGISTERS)
        return lambda a, b: likely_linked_sets(registers[a:b], sizes[a:b], percent)

    return _components(_links(met, "sketch", find))


def _confirmed_groups(docs: DataFrame, values: DataFrame, loose: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(set_no, label) for all sets linked to others, by their full sets."""
    members = loose.join(values.drop("sketch"), "set_no").select("set_no", "n_shingles", "label", "id", "text_no")
    met = _in_parts(members, "label", F.col("n_shingles"), MOST_SHINGLES)
    texts = docs.select(F.col("id").alias("text id"), F.col("text_no").alias("number"), "text")
    read = met.join(texts, F.col("id").eqNullSafe(F.col("text id")) & (F.col("text_no") == F.col("number")))

    def find(texts: list[str], _: np.ndarray) -> Callable[[int, int], np.ndarray]:
        return lambda a, b: linked_sets([shingles(text, shingle_words) for text in texts[a:b]], percent)

    return _components(_links(read, "text", find))


def similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles share at least `percent` of their union.

    Returns one row per row: the id column, n_shingles (in the set),
    component_id, the smallest id that can be reached over links, and kept, which
    is true where the two are the same. A null id is only the smallest where
    there is no other. Null, empty and blank texts have no shingles and are
    linked to nothing. Rows that repeat an id are all kept or none. Other columns
    are ignored.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_no"))
    rows = shared_copy(_sketched(named, shingle_words), "setsketch_rows")
    first = F.min(F.struct(F.col("id").isNull().alias("no id"), "id", "text_no", "n_shingles", "sketch")).alias("first")
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(first)
    fields = [f"first.{name}" for name in ("id", "text_no", "n_shingles", "sketch")]
    values = shared_copy(sets.select(F.monotonically_increasing_id().alias("set_no"), "set_key", *fields), "setsketch_sets")
    labels = _confirmed_groups(named, values, _loose_groups(values, percent), shingle_words, percent)
    linked = values.select("set_no", "set_key", "id").join(labels, "set_no", "left")
    least = linked.groupBy("label").agg(F.min("id").alias("least")).where("label is not null")
    own = linked.join(least, "label", "left").select("set_key", F.coalesce("least", "id").alias("component_id"))
    grouped = rows.drop("sketch").join(shared_copy(own, "setsketch_groups"), "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return grouped.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
