"""Token files hold every id in order, and any block can be read alone."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from odd_documents import SCHEMA, odd_documents, odd_rows
from test_packing import token_ids

from quotestar.llm.token_files import BLOCK, TokenFile, TokenFileWriter, compress_block, read_documents, restore_block, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_blocks_survive_compression(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, np.uint32)
    assert (restore_block(compress_block(ids)) == ids).all()


def test_documents_longer_than_a_block_and_direct_access():
    ids = np.arange(2 * BLOCK + 5, dtype=np.uint32)
    stream = io.BytesIO()
    writer = TokenFileWriter(stream)
    writer.add(ids[:3])
    writer.add(ids[3:])
    writer.finish(pa.table({"id": ["x", "y"], "n_tokens": [3, len(ids) - 3]}))
    file = TokenFile(stream, stream.tell())
    assert [np.concatenate(list(parts)).tolist() for parts in file.texts()] == [[0, 1, 2], ids[3:].tolist()]
    assert file.block(1).tolist() == ids[BLOCK : 2 * BLOCK].tolist()
    with pytest.raises(ValueError):
        TokenFile(io.BytesIO(bytes(100)), 100)


def test_whole_tables_come_back_in_order(spark):
    docs = odd_documents(spark, lang="path", source="n_ids")
    rows = read_documents(write_token_files(docs, TOKENIZER), docs.schema["doc_id"].dataType).collect()
    rows.sort(key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    sums = lambda text: (len(token_ids(text)), zlib.crc32(np.array(token_ids(text), np.uint32).tobytes()))
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in rows) == sorted((str(i), *sums(t)) for i, t, *_ in odd_rows())


def test_empty_table(spark):
    files = write_token_files(spark.createDataFrame([], SCHEMA), TOKENIZER)
    assert read_documents(files, files.schema["n_ids"].dataType).count() == 0
