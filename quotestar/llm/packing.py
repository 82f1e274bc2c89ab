"""Best-fit packing of documents into training sequences of a fixed length.

Packing needs no document to know another one, only how many pieces there are
of each length. A plan is therefore made over the length histogram, which has
at most `max_tokens` rows whatever the input: it says which sequences and
places the pieces of a length take, by their rank within that length. Pieces
then take their places by a join on length and rank.

Ranks come without sorting all pieces of a length. A task numbers its own
pieces per length while it encodes; where a task's numbers begin follows from
the counts per length and task.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.llm.storage import shared_copy
from quotestar.llm.texts import small_batches
from quotestar.llm.tokens import word_encoder

SLOTS = "length int, first_rank long, last_rank long, per_sequence long, first_sequence long, place long"


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Encode each text, add `end_id`, and cut what is longer than `max_tokens`.

    Returns per piece: the id column, piece (from 0), start (the document's ids
    before it), length, ids_crc32 (of the ids as little-endian 32-bit
    integers), token_ids if `with_ids`, and task and task_rank, which number
    the pieces of a length. All pieces of a document but the first are full.

    A null or empty text is one piece that holds only the end id. Rows with a
    null or repeated id are documents of their own. Other columns are ignored.
    """
    fields = [
        T.StructField(id_col, docs.schema[id_col].dataType),
        *T._parse_datatype_string("piece int, start long, length int, ids_crc32 long, task int, task_rank long").fields,
        *([T.StructField("token_ids", T.ArrayType(T.IntegerType()))] if with_ids else []),
    ]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer_file, end_id), TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        for batch in small_batches(batches):
            ids, ends = encoder.encode(batch.column(1).to_pylist())
            tokens = np.diff(ends, prepend=0)
            pieces = -(-tokens // max_tokens)
            of = np.repeat(np.arange(len(tokens)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = tokens[of] - (pieces[of] - 1 - piece) * max_tokens
            start = np.maximum(end - max_tokens, 0)
            length, begin = end - start, (ends - tokens)[of]
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=max_tokens + 1)
            rank = np.empty(len(of), np.int64)
            rank[order] = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            rank += seen[length]
            seen += counts
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin + start, begin + end)]
            columns = [
                batch.column(0).take(pa.array(of)),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int32()),
                pa.array(crc, pa.int64()),
                pa.array(np.full(len(of), task), pa.int32()),
                pa.array(rank, pa.int64()),
            ]
            if with_ids:
                bounds = pa.array(np.append(begin + start, ends[-1]), pa.int32())
                columns.append(pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    texts = docs.select(F.col(id_col), F.col(text_col).alias("packed text"))
    return texts.mapInArrow(cut, T.StructType(fields))


def plan_slots(counts: dict[int, int], max_tokens: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over how many pieces there are of each length.

    Sequences that are filled alike stay together as one group, so a step
    places a whole run of pieces. Each returned row says: the pieces of
    `length` ranked first_rank..last_rank go `per_sequence` to a sequence, from
    sequence `first_sequence` on, beginning at `place`.
    """
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
    spaces: list[int] = []
    slots, sequences = [], 0

    def put(space: int, first: int, count: int) -> None:
        if count and space:
            if not groups[space]:
                insort(spaces, space)
            groups[space].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = groups[space].pop()
                if not groups[space]:
                    spaces.pop(at)
            else:
                space, first, count = max_tokens, sequences, -(-left // (max_tokens // length))
                sequences += count
            each = min(space // length, left)
            used = min(count, left // each)
            slots.append((length, rank, rank + used * each - 1, each, first, max_tokens - space))
            put(space - each * length, first, used)
            put(space, first + used, count - used)
            rank, left = rank + used * each, left - used * each
    return slots


def pack(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Give each piece of `token_pieces` its sequence_id and its offset there.

    Sequences are filled from offset 0 without gaps. An empty table packs to
    an empty table.
    """
    pieces = shared_copy(pieces, "packing")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    totals = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(plan_slots(totals, max_tokens), SLOTS)
    ranked = pieces.join(begins, ["length", "task"]).withColumn("rank", F.col("first") + F.col("task_rank"))
    # At most a few rows for each possible length, whatever the input.
    placed = ranked.join(
        F.broadcast(slots.withColumnRenamed("length", "slot_length")),
        (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    )
    kept = [c for c in pieces.columns if c not in ("task", "task_rank", "token_ids")]
    return placed.select(
        *kept,
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias("sequence_id"),
        F.expr("place + (rank - first_rank) % per_sequence * length").alias("offset"),
        *[c for c in pieces.columns if c == "token_ids"],
    )


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The training sequences of pieces packed with their ids: sequence_id and token_ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(parts["token_ids"]).alias("token_ids"))
