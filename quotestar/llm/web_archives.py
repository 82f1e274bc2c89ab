"""Web archives (WARC 1.1) of pages, written with an index and read through it.

Every record is a gzip member of its own, so it can be read without the rest
of its archive. Writing returns an index with the archive, offset, length, URL
and digest of each record. Reading starts from the index: choose rows there
with ordinary filters, and only the chosen records are read. Their byte ranges
are sorted, and ranges that lie close together are read at once.

Of pages with equal content one record holds the content, and the others are
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quotestar.llm.groups import with_groups
from quotestar.llm.storage import open_store, shared_copy, work_uri
from quotestar.llm.texts import small_batches

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
# An archive is closed when it has grown beyond this.
ARCHIVE_BYTES = 1 << 30
# Ranges at most this far apart are read together, up to this much at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
# What one task reads.
TASK_BYTES = 16 << 20


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(value: object) -> str:
    """A value as it may stand in a header: control characters and spaces are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", str(value))


def make_record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One compressed record; it is a revisit record without content if `refers_to` is set."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    record_id = _header_value("" if page_id is None else page_id)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _header_value(url or f"{RECORD_ID}{record_id}"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{RECORD_ID}{_header_value(refers_to)}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the content of one compressed record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    headers = fields(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def write_archives(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = 0,
) -> DataFrame:
    """Write a record per page and return the index, one row per record.

    The index has the id column, url, archive, offset, length, payload_digest
    and record_type. Of pages with equal content of at least `revisit_bytes`
    bytes, the one with the largest id is the response and the others revisit
    it; rows that repeat that id are all responses. A null page is an empty
    one, a page without URL is named by its id, and a page without id is always
    a response. An empty table gives an empty index.
    """
    folder = work_uri(pages.sparkSession, "web_archives")
    content = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), content.alias("page"), F.sha1(content).alias("sha1"))
    # One row for each content that is there more than once; tasks count before they shuffle.
    sizes = pages.select(F.col(id_col).alias("id"), F.sha1(content).alias("sha1"), F.octet_length(content).alias("size"))
    repeated = sizes.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(F.max("id").alias("response"), F.count("*").alias("n"))
    groups = shared_copy(repeated.where("n > 1"), "repeated_pages")
    linked = with_groups(rows, groups, "sha1", "n", pages.count(), F.xxhash64("id", "url"))
    refers = F.when(F.col("id") != F.col("group.response"), F.col("group.response"))
    records = linked.select("id", "url", "page", refers.alias("refers_to"))
    more = "url string, archive string, offset long, length long, payload_digest string, record_type string"
    schema = T.StructType([T.StructField(id_col, pages.schema[id_col].dataType), *T._parse_datatype_string(more).fields])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base)
        stream = name = None
        for batch in small_batches(batches):
            index = []
            for row in batch.to_pylist():
                if stream is None or stream.tell() > ARCHIVE_BYTES:
                    if stream is not None:
                        stream.close()
                    name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    stream = store.open_output_stream(f"{base}/{name}", compression=None)
                payload = row["page"].encode()
                record = make_record(row["id"], row["url"], payload, row["refers_to"], date)
                kind = "response" if row["refers_to"] is None else "revisit"
                index.append((row["url"], f"{folder}/{name}", stream.tell(), len(record), _digest(payload), kind))
                stream.write(record)
            columns = [pa.array(column) for column in zip(*index)]
            columns[0] = batch.column(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)
        if stream is not None:
            stream.close()

    return shared_copy(records.mapInArrow(write, schema), "web_archive_index")


def _ranges(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Runs of index rows, sorted by archive and offset, that one read can serve."""
    run: list[dict] = []
    for row in rows:
        if run:
            first, last = run[0], run[-1]
            near = row["archive"] == last["archive"] and row["offset"] <= last["offset"] + last["length"] + GAP_BYTES
            if not near or row["offset"] + row["length"] - first["offset"] > READ_BYTES:
                yield run
                run = []
        run.append(row)
    if run:
        yield run


def read_archives(index: DataFrame, id_col: str = "page_id", with_page: bool = True) -> DataFrame:
    """Read the records that `index` lists.

    Returns per record: the id column, url, record_type, payload_digest and
    payload_bytes (both of the full content), refers_to (the id of the
    response, else null) and, if asked for, page (null for revisits).
    """
    id_type = index.schema[id_col].dataType
    text = "url string, record_type string, payload_digest string, payload_bytes long, refers_to string"
    fields = T._parse_datatype_string(text + (", page string" if with_page else "")).fields
    schema = T.StructType([T.StructField(id_col, id_type), *fields])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        source = archive = None
        for run in _ranges(rows):
            if run[0]["archive"] != archive:
                if source is not None:
                    source.close()
                archive = run[0]["archive"]
                store, path = open_store(archive)
                source = store.open_input_file(path)
            start, found = run[0]["offset"], []
            source.seek(start)
            data = memoryview(source.read(run[-1]["offset"] + run[-1]["length"] - start))
            for row in run:
                at = row["offset"] - start
                headers, http, payload = parse_record(data[at : at + row["length"]])
                refers = headers.get("WARC-Refers-To")
                # Only a revisit has to be taken at its word; what was read of a damaged page shows in its digest.
                stated = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"])
                digest, size = (_digest(payload), len(payload)) if refers is None else stated
                found.append({
                    id_col: row["id"],
                    "url": row["url"],
                    "record_type": headers["WARC-Type"],
                    "payload_digest": digest,
                    "payload_bytes": size,
                    "refers_to": refers and refers[1:-1].removeprefix(RECORD_ID),
                    "page": payload.decode(errors="replace") if refers is None else None,
                })
            columns = [[row[name] for row in found] for name in schema.names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)
        if source is not None:
            source.close()

    types = [to_arrow_type(field.dataType) for field in schema.fields]
    wanted = index.select(F.col(id_col).alias("id"), "url", "archive", "offset", "length")
    tasks = 1 + (wanted.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    ranges = wanted.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return ranges.mapInArrow(read, schema).withColumn("refers_to", F.col("refers_to").cast(id_type))
