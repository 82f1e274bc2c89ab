"""A Merkle manifest of a dataset, and proofs that a record belongs to it.

Every record is a leaf. The leaves of each group of records (such as those of
one source) form a tree, and the roots of these trees form a tree of their own,
whose root stands for the whole dataset. Three neighbours share a parent.

A proof lists the siblings on the way from a leaf to the root. Proofs of
neighbouring leaves share nearly all of them, so they are not looked up one by
one. A part of consecutive leaves works out which nodes it can't derive from its
own leaves: a few at either end. It fetches each of them once, derives everything
between, and expands the proofs of all its leaves from that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.llm.ordering import numbered
from quotestar.llm.storage import shared_copy

ARITY = 3
# Levels that one task derives from neighbouring nodes while the trees are built.
LEVELS = 6
# Consecutive leaves that are proved together.
PART_LEAVES = 1_000
# The tree over the roots of all groups; the trees of groups count from 0.
TOP = -1
NODES = "tree long, level int, place long, size long, digest string"

Nodes = dict[tuple[int, int], str]  # digests by level (leaves are level 0) and place in the level
Proof = list[tuple[str, str]]  # for each level, the siblings to the left, joined, and those to the right


def record_digest(*columns: str | Column) -> Column:
    """The digest of a record: each value is led by its length in bytes, so no two records are written alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def parents(size: int) -> int:
    """How many parents a level of `size` nodes has."""
    return -(-size // ARITY)


def missing_nodes(first: int, last: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and place of every node that the proofs of leaves `first` to `last` need besides what lies above these leaves.

    The tree has `size` leaves.
    """
    level = 0
    while size > 1:
        yield from ((level, place) for place in range(first - first % ARITY, first))
        yield from ((level, place) for place in range(last + 1, min(last - last % ARITY + ARITY, size)))
        first, last, size, level = first // ARITY, last // ARITY, parents(size), level + 1


def derive_nodes(nodes: Nodes, first: int, last: int, size: int, levels: int | None = None) -> int:
    """Add what lies above leaves `first` to `last`, up to the root or for so many levels; return the highest level."""
    level = 0
    while size > 1 and level != levels:
        first, last = first // ARITY, last // ARITY
        for place in range(first, last + 1):
            run = range(place * ARITY, min(place * ARITY + ARITY, size))
            nodes[level + 1, place] = hashlib.sha256("".join([nodes[level, at] for at in run]).encode()).hexdigest()
        size, level = parents(size), level + 1
    return level


def expand_proof(nodes: Nodes, known: dict[tuple[int, int], Proof], place: int, size: int, level: int = 0) -> Proof:
    """The proof of a node in a level of `size` nodes; `known` remembers those already worked out."""
    if size == 1:
        return []
    if (level, place) not in known:
        begin = place - place % ARITY
        join = lambda start, end: "".join([nodes[level, at] for at in range(start, end)])
        step = join(begin, place), join(place + 1, min(begin + ARITY, size))
        known[level, place] = [step, *expand_proof(nodes, known, place // ARITY, parents(size), level + 1)]
    return known[level, place]


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root to which a leaf's digest and its proof lead."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


@dataclass
class Manifest:
    """The trees of a dataset."""

    leaves: DataFrame  # record, digest, number (over all leaves), tree, place, size (leaves in the tree)
    nodes: DataFrame  # tree, level, place, size (nodes in the level), digest: all nodes, leaves included
    trees: int
    root: str | None  # none without records


def _grow(leaves: DataFrame) -> DataFrame | None:
    """All nodes above `leaves` (tree, place, size, digest), or none if every tree is a single leaf."""

    def grow(table: pa.Table) -> pa.Table:
        tree, size = table["tree"][0].as_py(), table["size"][0].as_py()
        nodes = {(0, place): digest for place, digest in zip(table["place"].to_pylist(), table["digest"].to_pylist())}
        places = [place for _, place in nodes]
        derive_nodes(nodes, min(places), max(places), size, LEVELS)
        sizes = [size]
        while len(sizes) <= LEVELS:
            sizes.append(parents(sizes[-1]))
        rows = [(tree, level, place, sizes[level], digest) for (level, place), digest in nodes.items() if level]
        return pa.table([pa.array(column) for column in zip(*rows)], ["tree", "level", "place", "size", "digest"]).cast(arrow)

    arrow = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
    grown, done, below = None, 0, leaves.select("tree", "place", "size", "digest")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        run = F.floor(F.col("place") / ARITY**LEVELS).alias("run")
        above = shared_copy(below.where("size > 1").groupBy("tree", run).applyInArrow(grow, NODES), "merkle_nodes")
        below = above.where(F.col("level") == LEVELS).drop("level")
        above = above.withColumn("level", F.col("level") + done)
        grown = above if grown is None else grown.unionByName(above)
        largest, done = -(-largest // ARITY**LEVELS), done + LEVELS
    return grown


def _with_nodes_above(leaves: DataFrame) -> DataFrame:
    level = F.lit(0).alias("level")
    own, above = leaves.select("tree", level, "place", "size", "digest"), _grow(leaves)
    return own if above is None else own.unionByName(above)


def build_manifest(records: DataFrame, digest: Column, group_col: str, id_col: str) -> Manifest:
    """Build the trees over all records.

    Groups follow each other by `group_col` and the leaves of a group by
    `id_col`, nulls first; records without a group form one. Leaves that share
    an id follow by their digest. All columns of a record are kept in `record`.
    """
    rows = records.select(F.struct("*").alias("record"), digest.alias("digest"))
    order = [F.col(f"record.{group_col}"), F.col(f"record.{id_col}"), F.col("digest")]
    leaves = numbered(shared_copy(rows, "merkle_records"), order, "number")
    groups = leaves.groupBy(order[0].alias("group")).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = shared_copy(numbered(groups, [F.col("group")], "tree"), "merkle_trees")
    placed = leaves.join(trees, order[0].eqNullSafe(F.col("group")))
    leaves = shared_copy(
        placed.select("record", "digest", "number", "tree", (F.col("number") - F.col("first")).alias("place"), "size"), "merkle_leaves"
    )
    nodes, n_trees = _with_nodes_above(leaves), trees.count()
    roots = nodes.where("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).cast("long").alias("size"), "digest"
    )
    top = _with_nodes_above(roots)
    root = top.where("size = 1").first()
    return Manifest(leaves, nodes.unionByName(top), n_trees, root and root.digest)


def prove_records(manifest: Manifest) -> DataFrame:
    """The proof of every record: record, digest, subroot (of its group), root and proof.

    `fold_proof` leads from the digest and the proof to the root. An empty
    manifest gives no rows.
    """
    n_trees = manifest.trees
    part = F.floor(F.col("number") / PART_LEAVES).alias("part")
    runs = manifest.leaves.groupBy(part, "tree").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.max("size").alias("size"))

    def need(table: pa.Table) -> pa.Table:
        trees = table["tree"].to_pylist()
        wanted = [(TOP, *node) for node in missing_nodes(min(trees), max(trees), n_trees)]
        for row in table.to_pylist():
            wanted += [(row["tree"], *node) for node in missing_nodes(row["first"], row["last"], row["size"])]
        columns = [pa.array([node[i] for node in wanted], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int64()))]
        return pa.table([pa.array([table["part"][0].as_py()] * len(wanted), pa.int64()), *columns], ["part", "tree", "level", "place"])

    needed = runs.groupBy("part").applyInArrow(need, "part long, tree long, level int, place long")
    fetched = needed.join(manifest.nodes.drop("size"), ["tree", "level", "place"])

    def prove(leaves: pa.Table, others: pa.Table) -> pa.Table:
        nodes: dict[int, Nodes] = {TOP: {}}
        for row in others.to_pylist():
            nodes.setdefault(row["tree"], {})[row["level"], row["place"]] = row["digest"]
        own: dict[tuple[int, int], list[int]] = {}
        trees, places = leaves["tree"].to_pylist(), leaves["place"].to_pylist()
        for tree, place, size, digest in zip(trees, places, leaves["size"].to_pylist(), leaves["digest"].to_pylist()):
            nodes.setdefault(tree, {})[0, place] = digest
            own.setdefault((tree, size), []).append(place)
        for (tree, size), among in own.items():
            top = derive_nodes(nodes[tree], min(among), max(among), size)
            nodes[TOP][0, tree] = nodes[tree][top, 0]
        derive_nodes(nodes[TOP], min(trees), max(trees), n_trees)
        sizes, known = dict(own.keys()), {tree: {} for tree in nodes}
        left, right, ends = [], [], [0]
        for tree, place in zip(trees, places):
            for steps in (
                expand_proof(nodes[tree], known[tree], place, sizes[tree]),
                expand_proof(nodes[TOP], known[TOP], tree, n_trees),
            ):
                left += [step[0] for step in steps]
                right += [step[1] for step in steps]
            ends.append(len(left))
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        subroots = pa.array([nodes[TOP][0, tree] for tree in trees], pa.string())
        proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
        return leaves.select(["record", "digest"]).append_column("subroot", subroots).append_column("proof", proofs)

    fields = T._parse_datatype_string("subroot string, proof array<struct<left: string, right: string>>").fields
    schema = T.StructType([manifest.leaves.schema["record"], manifest.leaves.schema["digest"], *fields])
    parts = manifest.leaves.withColumn("part", part).groupBy("part").cogroup(fetched.groupBy("part"))
    proved = parts.applyInArrow(prove, schema)
    return proved.select("record", "digest", "subroot", F.lit(manifest.root).alias("root"), "proof")
