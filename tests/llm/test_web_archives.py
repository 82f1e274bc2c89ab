"""Archives follow the format, and only chosen records are read from them."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import defaultdict

from quotestar.llm.storage import open_store
from quotestar.llm.web_archives import make_record, parse_record, read_archives, write_archives

# Made up for the tests.
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (2, "http://a.example/with space\n", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (4, "http://b.example/", None),
    (5, "http://b.example/", ""),
    (6, "http://c.example/", "é東\r\n\r\n" * 50_000),
    (None, "http://d.example/", "<p>same</p>"),
    (8, "http://e.example/", "only here"),
    (8, "http://e.example/", "only here"),
]
SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_every_page_comes_back(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    rows = read_archives(write_archives(pages)).collect()
    last = defaultdict(lambda: -1)
    for page_id, _, html in PAGES:
        last[digest(html)] = max(last[digest(html)], page_id or -1)
    want = []
    for page_id, url, html in PAGES:
        refers = None if page_id in (None, last[digest(html)]) else last[digest(html)]
        page = (html or "") if refers is None else None
        want.append((page_id, url, "response" if refers is None else "revisit", digest(html), len((html or "").encode()), refers, page))
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_short_pages_are_not_revisited_below_the_least_size(spark):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), revisit_bytes=100)
    assert {r.record_type for r in index.collect()} == {"response"}


def test_chosen_records_are_read_by_their_byte_ranges(spark):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA))
    chosen = index.where("url like '%b.example%' or page_id = 8")
    assert sorted(r.page_id for r in read_archives(chosen).collect()) == [4, 5, 8, 8]
    for row in index.collect():
        store, path = open_store(row.archive)
        with store.open_input_file(path) as source:
            source.seek(row.offset)
            member = source.read(row.length)
        assert gzip.decompress(member).startswith(b"WARC/1.1\r\nWARC-Type: ")
        headers, http, payload = parse_record(member)
        assert headers["WARC-Payload-Digest"] == f"sha1:{row.payload_digest}"
        assert headers["WARC-Type"] == "revisit" or int(http["Content-Length"]) == len(payload)


def test_digest_and_size_are_those_of_the_page_that_was_read(spark, scratch):
    # Made-up damage: a shortened page and one cut within a character, under the headers of the whole ones.
    index, data = [], b""
    for page_id, page, left in [(1, "a whole page", b"a whole"), (2, "caf\u00e9", b"caf\xc3")]:
        record = gzip.decompress(make_record(page_id, None, left, None, "1970-01-01T00:00:00Z"))
        stated = record.replace(base64.b32encode(hashlib.sha1(left).digest()), digest(page).encode())
        member = gzip.compress(stated)
        index.append((page_id, None, f"file:{scratch}/pages.warc.gz", len(data), len(member)))
        data += member
    with open(f"{scratch}/pages.warc.gz", "wb") as file:
        file.write(data)
    table = spark.createDataFrame(index, "page_id long, url string, archive string, offset long, length long")
    found = {r.page_id: (r.payload_digest, r.payload_bytes, r.page) for r in read_archives(table).collect()}
    assert found == {1: (digest("a whole"), 7, "a whole"), 2: (base64.b32encode(hashlib.sha1(b"caf\xc3").digest()).decode(), 4, "caf\ufffd")}


def test_empty_table(spark):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA))).count() == 0
