"""Token ids in compact binary files, written and read in parallel.

Ids are stored in blocks of `BLOCK` ids. A block is shuffled into byte planes
(all lowest bytes, then all second bytes, and so on), because bytes of one
significance resemble each other more than their neighbours do, and each plane
is compressed with zstandard by itself. For ids below 65,536 the upper planes
are all zero and take almost no room.

A file holds, in this order: the compressed planes of its blocks; the block
index, an Arrow table with `first_id`, `n_ids`, `position` and the size of
each plane; the document index, an Arrow table with each document's id and
`n_tokens`; and a footer of three little-endian 64-bit integers: where each
index begins, and `MAGIC`. Any block can so be read without the others.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.llm.storage import open_store, shared_copy, work_uri
from quotestar.llm.texts import small_batches
from quotestar.llm.tokens import word_encoder

BLOCK = 65_536
PLANES = 4
MAGIC = int.from_bytes(b"TOKENIDS", "little")
FOOTER = struct.Struct("<QQQ")


def _ipc(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def compress_block(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block of ids."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T
    return [zstandard.compress(np.ascontiguousarray(plane), 3) for plane in planes]


def restore_block(planes: list[bytes]) -> np.ndarray:
    """The ids of `compress_block`."""
    shuffled = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(shuffled, axis=1)).view("<u4").ravel()


class TokenFileWriter:
    """Writes one file; keeps at most one block and the document index in memory."""

    def __init__(self, stream):
        self._stream, self._waiting, self._n_waiting = stream, [], 0
        self._blocks: list[tuple] = []
        self.n_ids = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= BLOCK:
            ids = np.concatenate(self._waiting)
            whole = len(ids) - len(ids) % BLOCK
            for start in range(0, whole, BLOCK):
                self._write(ids[start : start + BLOCK])
            self._waiting, self._n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = compress_block(ids)
        self._blocks.append((self.n_ids, len(ids), self._stream.tell(), [len(p) for p in planes]))
        self._stream.write(b"".join(planes))
        self.n_ids += len(ids)

    def finish(self, documents: pa.Table) -> None:
        """Write the last block, the indexes and the footer."""
        if self._n_waiting:
            self._write(np.concatenate(self._waiting))
        names = ["first_id", "n_ids", "position", "plane_sizes"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        columns = [pa.array([b[i] for b in self._blocks], kind) for i, kind in enumerate(types)]
        blocks_at = self._stream.tell()
        self._stream.write(_ipc(pa.table(columns, names)))
        documents_at = self._stream.tell()
        self._stream.write(_ipc(documents))
        self._stream.write(FOOTER.pack(blocks_at, documents_at, MAGIC))


class TokenFile:
    """Reads one file, block by block."""

    def __init__(self, source, size: int):
        self._source = source
        blocks_at, documents_at, magic = FOOTER.unpack(self._at(size - FOOTER.size, FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.blocks = pa.ipc.open_stream(self._at(blocks_at, documents_at - blocks_at)).read_all()
        self.documents = pa.ipc.open_stream(self._at(documents_at, size - FOOTER.size - documents_at)).read_all()

    def _at(self, position: int, size: int) -> bytes:
        self._source.seek(position)
        return self._source.read(size)

    def block(self, number: int) -> np.ndarray:
        row = self.blocks.slice(number, 1).to_pylist()[0]
        data, planes = memoryview(self._at(row["position"], sum(row["plane_sizes"]))), []
        for size in row["plane_sizes"]:
            planes.append(data[:size])
            data = data[size:]
        return restore_block(planes)

    def texts(self) -> Iterator[Iterator[np.ndarray]]:
        """For each document in order, its ids in parts of at most one block."""
        number, ids = 0, np.empty(0, np.uint32)

        def parts(left: int) -> Iterator[np.ndarray]:
            nonlocal number, ids
            while left:
                if not len(ids):
                    ids = self.block(number)
                    number += 1
                part, ids = ids[:left], ids[left:]
                left -= len(part)
                yield part

        for n in self.documents["n_tokens"].to_pylist():
            yield parts(n)


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each text, add `end_id`, and write the ids in ascending order of the id column.

    Returns one row per file, in the order of its documents: file_no, path,
    n_bytes, n_ids, n_documents. Only files listed here belong to the output;
    a task that was repeated may have left another one behind.

    A null or empty text is written as its end id alone. Null ids come first,
    and rows that repeat an id follow each other in any order. An empty table
    gives no files. Other columns are ignored.
    """
    folder = work_uri(docs.sparkSession, "token_files")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer_file, end_id), TaskContext.get().partitionId()
        store, base = open_store(folder)
        store.create_dir(base)
        path, documents = f"{base}/{task:06d}-{uuid.uuid4().hex}.ids", []
        stream = writer = None
        for batch in small_batches(batches):
            if stream is None:
                stream = store.open_output_stream(path)
                writer = TokenFileWriter(stream)
            ids, ends = encoder.encode(batch.column(1).to_pylist())
            writer.add(ids)
            documents.append(pa.table([batch.column(0), pa.array(np.diff(ends, prepend=0))], ["id", "n_tokens"]))
        if stream is not None:
            index = pa.concat_tables(documents)
            writer.finish(index)
            size = stream.tell()
            stream.close()
            name = f"{folder}/{path.rpartition('/')[2]}"
            row = {"file_no": task, "path": name, "n_bytes": size, "n_ids": writer.n_ids, "n_documents": len(index)}
            yield pa.RecordBatch.from_pylist([row], pa.schema(FILE_FIELDS))

    ordered = docs.select(F.col(id_col), F.col(text_col).alias("written text"))
    ordered = ordered.repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    return shared_copy(ordered.mapInArrow(write, FILES), "token_file_list")


FILES = "file_no int, path string, n_bytes long, n_ids long, n_documents long"
FILE_FIELDS = [
    ("file_no", pa.int32()), ("path", pa.string()), ("n_bytes", pa.int64()), ("n_ids", pa.int64()), ("n_documents", pa.int64()),
]


def read_documents(files: DataFrame, id_type: T.DataType, id_col: str = "doc_id") -> DataFrame:
    """Read the files of `write_token_files` back, one task to a file.

    Returns per document: the id column, start (ids of all documents before
    it), n_tokens (with the end id) and ids_crc32, the unsigned CRC-32 of its
    ids as little-endian 32-bit integers.
    """
    fields = T._parse_datatype_string("start long, n_tokens long, ids_crc32 long").fields
    schema = T.StructType([T.StructField(id_col, id_type), *fields])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(row["path"])
            with store.open_input_file(path) as source:
                file, sums = TokenFile(source, row["n_bytes"]), []
                for parts in file.texts():
                    crc = 0
                    for part in parts:
                        crc = zlib.crc32(np.ascontiguousarray(part), crc)
                    sums.append(crc)
                tokens = file.documents["n_tokens"].combine_chunks().to_numpy()
                starts = np.cumsum(tokens) - tokens + (row["before"] or 0)
                columns = [file.documents["id"].combine_chunks(), *map(pa.array, (starts, tokens, sums))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    listed = files.withColumn("before", F.sum("n_ids").over(before))
    return listed.repartition(max(1, files.count())).mapInArrow(read, schema)
