"""Packing keeps every token once, cuts only long documents and wastes little room."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from odd_documents import SCHEMA, odd_documents, odd_rows
from tokenizers import Tokenizer

from quotestar.llm.packing import pack, packed_sequences, plan_slots, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_pieces_are_the_documents_and_sequences_have_no_gaps(spark):
    docs = odd_documents(spark, lang="sequence_id", source="length")
    placed = pack(token_pieces(docs, TOKENIZER, max_tokens=64, with_ids=True), max_tokens=64)
    rows = placed.collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, np.uint32).tobytes())
        assert len(row.token_ids) == row.length <= 64
        assert row.piece == 0 or row.length == 64
        found[row.doc_id].append((row.piece, row.start, row.token_ids))
        sequences[row.sequence_id].append((row.offset, row.token_ids))
    for doc_id, text, *_ in odd_rows():
        if [r[0] for r in odd_rows()].count(doc_id) == 1:
            pieces = sorted(found[doc_id])
            ids = [i for _, _, part in pieces for i in part]
            assert ids == token_ids(text)
            assert [start for _, start, _ in pieces] == [sum(len(p) for _, _, p in pieces[:k]) for k in range(len(pieces))]
    joined = {row.sequence_id: row.token_ids for row in packed_sequences(placed).collect()}
    for number, parts in sequences.items():
        ids = []
        for offset, part in sorted(parts):
            assert offset == len(ids)
            ids += part
        assert joined[number] == ids and len(ids) <= 64


def test_an_empty_table_packs_to_an_empty_table(spark):
    assert pack(token_pieces(spark.createDataFrame([], SCHEMA), TOKENIZER)).count() == 0


def plain_best_fit(counts: dict[int, int], size: int) -> int:
    """How many sequences best fit takes when it places one piece after the other, the longest first."""
    spaces: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [space for space in spaces if space >= length]
            if fitting:
                spaces.remove(min(fitting))
            spaces.append(min(fitting, default=size) - length)
    return len(spaces)


@pytest.mark.parametrize("seed", range(5))
def test_plan_gives_each_piece_a_place_of_its_own(seed):
    random = np.random.default_rng(seed)
    counts = {int(length): int(random.integers(1, 50)) for length in random.integers(1, 101, 40)}
    ranks, used = defaultdict(set), defaultdict(set)
    for length, first_rank, last_rank, per_sequence, first_sequence, place in plan_slots(counts, 100):
        for k, rank in enumerate(range(first_rank, last_rank + 1)):
            start = place + k % per_sequence * length
            tokens = set(range(start, start + length))
            assert not used[first_sequence + k // per_sequence] & tokens and start + length <= 100
            used[first_sequence + k // per_sequence] |= tokens
            assert rank not in ranks[length]
            ranks[length].add(rank)
    assert {length: len(found) for length, found in ranks.items()} == counts
    assert len(used) == plain_best_fit(counts, 100)
