"""Byte-level BPE against the tiktoken library, and back to the text."""

from __future__ import annotations

import base64
import os
import random

import tiktoken
from odd_documents import SCHEMA, odd_documents, odd_rows

from quotestar.llm.byte_bpe import PATTERN, PerfectHash, decode_ids, encode_texts, word_encoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def reference() -> tiktoken.Encoding:
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_perfect_hash_finds_its_entries_and_nothing_else():
    entries = [str(i).encode() for i in range(5_000)]
    table = PerfectHash(entries)
    assert table.find(entries).tolist() == list(range(5_000))
    assert table.find([b"x", b"", b"5000"]).tolist() == [-1, -1, -1]
    assert PerfectHash([]).find([b"x"]).tolist() == [-1]


def test_ids_of_random_texts():
    pick, expected = random.Random(3), reference()
    alphabet = "aabcdeeiot  \n\t\r'sTHE019.,!#é東  \x1c"
    texts = ["".join(pick.choice(alphabet) for _ in range(pick.randint(0, 60))) for _ in range(3_000)]
    ids, ends = word_encoder(RANKS).encode(texts)
    found = [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)]
    assert found == [expected.encode_ordinary(text) for text in texts]


def test_tables_come_back(spark):
    docs = odd_documents(spark, lang="token_ids", source="decoded")
    rows = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    expected = reference()
    want = [(i, expected.encode_ordinary(text or ""), (text or "").encode()) for i, text, *_ in odd_rows()]
    assert sorted(((r.doc_id, r.token_ids, bytes(r.decoded)) for r in rows), key=str) == sorted(want, key=str)
    assert encode_texts(spark.createDataFrame([], SCHEMA), RANKS).count() == 0
    nothing = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert {r.decoded if r.decoded is None else bytes(r.decoded) for r in decode_ids(nothing, RANKS).collect()} == {None, b""}
