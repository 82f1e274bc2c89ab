"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents are linked when their 64-bit fingerprints differ in a few bits, and
documents linked through others form a group.

A BK-tree holds fingerprints in such a way that the children of a node are
keyed by their distance to it. To find all within `r` bits of a fingerprint
that is `d` bits from a node, only children keyed `d - r` to `d + r` need a
look. One tree over all fingerprints would fit neither the driver nor a task,
so the fingerprints are dealt into shards, each with its own tree. The bits are
cut into more blocks than may differ, so two linked fingerprints agree on some
blocks whole. A shard holds the fingerprints that agree on such blocks, and
every link lies within a shard. Shards that are still large are split, and
each part is sent to the trees of the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import shared_copy
from quotestar.llm.texts import map_texts
from quotestar.operators.graph import component_labels

SEED = 42
# Blocks that the bits are cut into beyond those that may differ: linked fingerprints agree on so many.
AGREEING = 2
# A shard with more fingerprints than this is split into parts of about this size.
SHARD_ROWS = 4_096
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit SimHash of a text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set if it is set in the hashes of over half the shingles. A text
    with fewer words than a shingle has one shingle; one without words has
    fingerprint zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - shingle_words + 1)
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = (digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist()))
    while len(part := np.fromiter(islice(hashes, 65_536), np.uint64)):
        counts += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, text_col: str, *others: Column) -> DataFrame:
    """The columns in `others` and fingerprint, as a signed 64-bit integer."""

    def add(texts: list[str | None]) -> list[pa.Array]:
        found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
        return [pa.array(found.view(np.int64))]

    return map_texts(docs, text_col, "fingerprint long", add, others)


class BKTree:
    """Fingerprints by distance; what was taken out is not found again."""

    def __init__(self, values: Iterable[int]):
        self._values: list[int] = []
        self._children: list[dict[int, int]] = []
        self._parent: list[int] = []
        self._left: list[int] = []  # in the subtree and not yet taken
        self._taken: list[bool] = []
        for value in values:
            self._insert(value)

    def _insert(self, value: int) -> None:
        new, node, parent = len(self._values), 0, -1
        while self._values and node is not None:
            self._left[node] += 1
            parent, key = node, (self._values[node] ^ value).bit_count()
            node = self._children[parent].get(key)
        if parent >= 0:
            self._children[parent][key] = new
        self._values.append(value)
        self._children.append({})
        self._parent.append(parent)
        self._left.append(1)
        self._taken.append(False)

    def take(self, value: int, radius: int) -> list[int]:
        """Take out and return everything within `radius` bits of `value`."""
        found, look = [], [0] if self._values else []
        while look:
            node = look.pop()
            if not self._left[node]:
                continue
            distance = (self._values[node] ^ value).bit_count()
            if distance <= radius and not self._taken[node]:
                found.append(node)
            for key, child in self._children[node].items():
                if distance - radius <= key <= distance + radius:
                    look.append(child)
        for node in found:
            self._taken[node] = True
            while node >= 0:
                self._left[node] -= 1
                node = self._parent[node]
        return [self._values[node] for node in found]

    def groups(self, radius: int) -> Iterator[list[int]]:
        """Everything in the tree, in groups linked by steps of at most `radius` bits."""
        for start, value in enumerate(self._values):
            if not self._taken[start]:
                group = self.take(value, radius)
                for member in group:  # grows meanwhile
                    group.extend(self.take(member, radius))
                yield group


def _block_masks(max_distance: int) -> list[int]:
    """For each choice of AGREEING blocks, the bits of these blocks as a signed integer."""
    bounds = np.linspace(0, 64, max_distance + AGREEING + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, AGREEING)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _links(values: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (fingerprint, root) that connect what is linked, for the distinct fingerprints in `values`.

    A group of n linked fingerprints in a shard gives n pairs, not all of its links.
    """
    value = F.col("fingerprint")
    shards = [F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(mask))) for i, mask in enumerate(_block_masks(max_distance))]
    dealt = values.select("fingerprint", F.explode(F.array(*shards)).alias("shard"))
    large = dealt.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_ROWS)
    parts = F.coalesce(F.ceil(F.col("n") / SHARD_ROWS), F.lit(1))
    sized = dealt.join(large, "shard", "left").select("fingerprint", "shard", parts.alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    met = sized.select("fingerprint", "shard", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    pair = F.struct(F.least("part", "other"), F.greatest("part", "other"))
    keyed = met.select("fingerprint", F.xxhash64("shard", pair).alias("shard"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_of = rest = np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rest_of = np.concatenate([rest_of, batch.column(0).to_numpy()])
                rest = np.concatenate([rest, batch.column(1).to_numpy()])
            bounds = np.append(np.flatnonzero(np.diff(rest_of, prepend=rest_of[:1] - 1)), len(rest))
            whole = len(bounds) - 1 if batch is None else max(0, len(bounds) - 2)  # the last shard may go on
            found, roots = [], []
            for i in np.flatnonzero(np.diff(bounds[: whole + 1]) > 1):
                members = rest[bounds[i] : bounds[i + 1]].view(np.uint64).tolist()
                for group in BKTree(members).groups(max_distance):
                    if len(group) > 1:
                        found += group
                        roots += [min(group)] * len(group)
            rest_of, rest = rest_of[bounds[whole] :], rest[bounds[whole] :]
            signed = [pa.array(np.array(column, np.uint64).view(np.int64)) for column in (found, roots)]
            yield pa.RecordBatch.from_arrays(signed, ["fingerprint", "root"])

    gathered = keyed.select("shard", "fingerprint").repartition("shard").sortWithinPartitions("shard")
    return gathered.mapInArrow(search, "fingerprint long, root long").distinct()


def _groups(rows: DataFrame, max_distance: int) -> DataFrame:
    """The group_id of each fingerprint in `rows` (id, fingerprint): the smallest id of its group."""
    values = shared_copy(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash_values")
    links = shared_copy(_links(values, max_distance), "simhash_links")
    labels = component_labels(links.select("fingerprint").distinct(), links, "fingerprint", "root")
    linked = labels.join(values, "fingerprint")
    least = linked.groupBy("label").agg(F.min("least").alias("group_id"))
    grouped = labels.join(least, "label").select("fingerprint", "group_id")
    return values.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("group_id", "least").alias("group_id"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `max_distance` bits.

    Returns one row per row: the id column, fingerprint (16 hexadecimal
    digits) and component_id, the smallest id in the group. Null and empty
    texts have fingerprint zero and are linked like others. A null id is never
    the smallest unless its group has no other. Other columns are ignored.
    """
    rows = shared_copy(fingerprints(docs, shingle_words, text_col, F.col(id_col).alias("id")), "simhash_rows")
    return rows.join(_groups(rows, max_distance), "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("group_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one row of each group of `near_duplicates`, with all its columns.

    The row with the smallest id stays; a null id comes last, and of rows that
    share the id one stays.
    """
    held = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_no"))
    held = shared_copy(held, "simhash_documents")
    named = fingerprints(held, shingle_words, f"document.{text_col}", F.col(f"document.{id_col}").alias("id"), F.col("row_no"))
    rows = shared_copy(named, "simhash_rows")
    grouped = rows.join(_groups(rows, max_distance), "fingerprint")
    # Groups by their id alone would leave all rows without one together.
    group = ["group_id", F.when(F.col("group_id").isNull(), F.col("fingerprint"))]
    stays = grouped.groupBy(*group).agg(F.min(F.struct(F.col("id").isNull(), "id", "row_no")).alias("first"))
    return held.join(stays.select("first.row_no"), "row_no", "left_semi").select("document.*")
