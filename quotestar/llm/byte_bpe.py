"""Byte-level BPE by a file of ranks: whole words by perfect hash, the rest by merging.

A text is cut into pre-tokens. One that is itself in the vocabulary is found by
a minimal perfect hash, which has one slot for each entry: a first hash names
a bucket, the bucket holds the displacement that sends each of its entries to
a slot of its own. Any other pre-token starts as a linked row of bytes, and a
heap yields the neighbours that merge next.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.llm.texts import small_batches
from quotestar.llm.tokens import WordEncoder, take_runs

# How this vocabulary's texts are cut into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BUCKET_ENTRIES = 4
# Words that a worker remembers; decoding runs beside it in a worker of its own.
MOST_WORDS = 400_000
STEP = 0x9E3779B97F4A7C15  # odd, so that every displacement gives another slot order
BITS = (1 << 64) - 1


class PerfectHash:
    """The position of each of `entries`, all different, with one slot for each."""

    def __init__(self, entries: list[bytes]):
        self._entries, n = entries, len(entries)
        hashes = np.array([xxhash.xxh64_intdigest(entry) for entry in entries], np.uint64)
        self._buckets = -(-n // BUCKET_ENTRIES)
        self._displacements = np.zeros(self._buckets, np.uint64)
        self._at = np.full(n, -1)
        members: list[list[int]] = [[] for _ in range(self._buckets)]
        for i, bucket in enumerate((hashes % np.uint64(self._buckets)).tolist()):
            members[bucket].append(i)
        taken, plain = bytearray(n), hashes.tolist()
        for bucket in sorted(range(self._buckets), key=lambda b: -len(members[b])):
            displacement, slots = 0, [0] * 2
            while members[bucket]:
                slots = [self._slot(plain[i], displacement, n) for i in members[bucket]]
                if len(set(slots)) == len(slots) and not any(taken[slot] for slot in slots):
                    break
                displacement += 1
            self._displacements[bucket] = displacement
            for i, slot in zip(members[bucket], slots):
                taken[slot], self._at[slot] = 1, i

    @staticmethod
    def _slot(value: int, displacement: int, n: int) -> int:
        mixed = ((value ^ (displacement * STEP & BITS)) * STEP) & BITS
        return (mixed >> 32) % n

    def find(self, words: list[bytes]) -> np.ndarray:
        """The position of each word among the entries, or -1."""
        if not words or not self._entries:
            return np.full(len(words), -1)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        moved = self._displacements[hashes % np.uint64(self._buckets)] * np.uint64(STEP)
        slots = ((hashes ^ moved) * np.uint64(STEP) >> np.uint64(32)) % np.uint64(len(self._entries))
        found = self._at[slots]
        same = np.fromiter((self._entries[i] == word for i, word in zip(found.tolist(), words)), bool, len(words))
        return np.where(same, found, -1)


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The tokens of a file that has a base64 token and its rank on each line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes words by the ranks of a file."""

    def __init__(self, ranks_file: str, pattern: str = PATTERN):
        ranks = read_ranks(ranks_file)
        self._pattern = regex.compile(pattern)
        self._tokens = list(ranks)
        self._ranks = np.array(list(ranks.values()), np.uint32)
        self._whole = PerfectHash(self._tokens)
        self._bytes = [ranks[bytes([b])] for b in range(256)]
        # The rank of each pair of tokens that makes a token.
        self._pairs = {
            (ranks[token[:i]], ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }

    def merge(self, word: bytes) -> list[int]:
        """Merge the bytes of `word`, always the pair with the lowest rank and of equal ones the first."""
        ids, pairs = [self._bytes[b] for b in word], self._pairs
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(pairs[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in pairs]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j == len(ids) or ids[j] != right:
                continue  # one of the two has merged otherwise since
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if (merged := pairs.get((rank, ids[k]))) is not None:
                    heapq.heappush(heap, (merged, i, rank, ids[k]))
            if (h := before[i]) >= 0 and (merged := pairs.get((ids[h], rank))) is not None:
                heapq.heappush(heap, (merged, h, ids[h], rank))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, joined, and how many each has."""
        cut = [self._pattern.findall(word) for word in words]
        parts = [part.encode() for word in cut for part in word]
        found = self._whole.find(parts)
        ids = [np.array(self.merge(parts[i]), np.uint32) for i in np.flatnonzero(found < 0)]
        counts = np.ones(len(parts), np.int64)
        counts[found < 0] = [len(some) for some in ids]
        joined = np.empty(counts.sum(), np.uint32)
        whole = np.repeat(found >= 0, counts)
        joined[whole] = self._ranks[found[found >= 0]]
        joined[~whole] = np.concatenate([np.empty(0, np.uint32), *ids])
        ends = np.concatenate([[0], np.cumsum(counts)])
        last = np.cumsum([len(word) for word in cut])
        return joined, np.diff(ends[last], prepend=0)


@lru_cache(maxsize=2)
def word_encoder(ranks_file: str) -> WordEncoder:
    """This worker's encoder, which remembers words."""
    return WordEncoder(ByteBpe(ranks_file).encode_words, most_words=MOST_WORDS)


class TokenBytes:
    """What each id stands for."""

    def __init__(self, ranks_file: str):
        tokens = {rank: token for token, rank in read_ranks(ranks_file).items()}
        ordered = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        self._flat = np.frombuffer(b"".join(ordered), np.uint8)
        self._ends = np.concatenate([[0], np.cumsum([len(token) for token in ordered])])

    def decode(self, ids: np.ndarray) -> bytes:
        return take_runs(self._flat, self._ends, ids)[0].tobytes()


@lru_cache(maxsize=2)
def token_bytes(ranks_file: str) -> TokenBytes:
    """This worker's table for decoding."""
    return TokenBytes(ranks_file)


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and token_ids of each text; a null or empty text has no ids. Other columns are ignored."""
    schema = T.StructType([docs.schema[id_col], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, ends = word_encoder(ranks_file).encode(batch.column(1).to_pylist())
            bounds = pa.array(np.concatenate([[0], ends]), pa.int32())
            lists = pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], schema.names)

    return docs.select(id_col, F.col(text_col).alias("encoded text")).mapInArrow(encode, schema)


def decode_ids(
    tokens: DataFrame, ranks_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded"
) -> DataFrame:
    """`tokens` with the bytes that its ids stand for; null ids give null. A column called `bytes_col` is replaced."""
    rows = tokens.drop(bytes_col)
    schema = T.StructType([*rows.schema.fields, T.StructField(bytes_col, T.BinaryType())])
    at = rows.columns.index(ids_col)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens = token_bytes(ranks_file)
            found = [tokens.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], schema.names)

    return rows.mapInArrow(decode, schema)
