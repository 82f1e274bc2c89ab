"""Landed ZIP archives as numbered text lines.

An archive holds one text member named like the archive (`X.ZIP` holds
`X.TXT`). Spark cannot split or unzip it, so this is the one step that runs
Python on the executors: each task opens the archives of its input split,
streams the member in fixed-size chunks and yields Arrow batches of raw
line bytes. Decoding, numbering checks and everything after run in the JVM.

A member is unzipped once. It is only used when it can be read to the end,
so a damaged archive gives no lines at all instead of a few. Beside its lines,
every archive gives one status row from the same pass.

Memory per task is bounded by the piece, chunk and batch sizes, neither by the
archives nor by their number: archives reach Python in small pieces, and a large
one and its member wait in temporary files of their task.
"""

from __future__ import annotations

import shutil
import sys
import tempfile
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.functions.scalar import file_name

# The executor-side functions below travel by value, so Python workers
# need only pyarrow, not this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_ENCODING = "ISO-8859-1"
CHUNK_BYTES = 1 << 20
BATCH_LINES = 1 << 14

# Spark sends rows to Python in batches of ten thousand, whatever their size; of these pieces that is 40 MB.
PIECE_BYTES = 4 << 10
# Archives and members up to this size stay in memory while they are read.
SPOOL_BYTES = 8 << 20
# Lines that stay together when lines are spread over tasks.
BLOCK_LINES = 1 << 16

READ_SCHEMA = (
    "source_path string, line_no bigint, is_last boolean, raw binary, is_zip boolean, has_member boolean, is_whole boolean"
)


def member_name(archive_name: str) -> str | None:
    """The text member an archive must hold: its name with .ZIP replaced by .TXT."""
    if archive_name.endswith(".ZIP"):
        return archive_name[: -len(".ZIP")] + ".TXT"
    return None


def in_pieces(archives: DataFrame) -> DataFrame:
    """The content of each archive in consecutive rows of PIECE_BYTES; an empty one has one row."""
    last = F.floor(F.greatest(F.coalesce(F.length("content"), F.lit(0)) - 1, F.lit(0)) / PIECE_BYTES).cast("int")
    numbered = archives.select("path", "content", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    content = F.substring("content", F.col("piece") * PIECE_BYTES + 1, F.lit(PIECE_BYTES))
    return numbered.select("path", content.alias("content"), (F.col("piece") == F.col("last")).alias("ends"))


def _unzip(path: str, content, spool) -> tuple[bool, bool, bool]:
    """Unzip the member of the archive in the file `content` into `spool`; say whether it is a ZIP, has the member, and could be read whole."""
    try:
        archive = zipfile.ZipFile(content)
    except (zipfile.BadZipFile, ValueError, OSError):
        return False, False, False
    wanted = member_name(path.rsplit("/", 1)[-1])
    if wanted is None or wanted not in archive.namelist():
        return True, False, False
    try:
        with archive.open(wanted) as member:
            shutil.copyfileobj(member, spool, CHUNK_BYTES)
    except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, NotImplementedError, OSError):
        # Damaged data, an encrypted member or an unknown compression method.
        return True, True, False
    spool.seek(0)
    return True, True, True


def _split_lines(fh, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Lists of complete lines from a binary stream, chunk by chunk.

    Lines end with LF or CR LF. A final line without terminator is a line and
    keeps a CR at its end; a terminator at the very end starts none.
    """
    rest = b""
    while True:
        data = fh.read(chunk_bytes)
        if not data:
            break
        pieces = (rest + data).split(b"\n")
        rest = pieces.pop()
        if pieces:
            yield [piece.removesuffix(b"\r") for piece in pieces]
    if rest:
        yield [rest]


def _batch(path: str, first_no: int, lines: list[bytes], last: bool) -> pa.RecordBatch:
    n = len(lines)
    rows = {
        "source_path": pa.array([path] * n, pa.string()),
        "line_no": pa.array(range(first_no, first_no + n), pa.int64()),
        "is_last": pa.array([False] * (n - 1) + [last], pa.bool_()),
        "raw": pa.array(lines, pa.binary()),
    }
    return pa.RecordBatch.from_arrays([*rows.values(), *[pa.nulls(n, pa.bool_())] * 3], [*rows, "is_zip", "has_member", "is_whole"])


def _status(path: str, found: tuple[bool, bool, bool]) -> pa.RecordBatch:
    nothing = [pa.nulls(1, kind) for kind in (pa.int64(), pa.bool_(), pa.binary())]
    return pa.RecordBatch.from_arrays(
        [pa.array([path]), *nothing, *[pa.array([value]) for value in found]],
        ["source_path", "line_no", "is_last", "raw", "is_zip", "has_member", "is_whole"],
    )


def _member_batches(path: str, content, chunk_bytes: int, batch_lines: int) -> Iterator[pa.RecordBatch]:
    """The status of the archive in the file `content`, then the lines of its member."""
    with tempfile.SpooledTemporaryFile(SPOOL_BYTES) as member:
        found = _unzip(path, content, member)
        yield _status(path, found)
        if not found[-1]:
            return
        line_no, pending = 1, []
        for pieces in _split_lines(member, chunk_bytes):
            pending.extend(pieces)
            # Keep one line back: only the end of the stream says which line is last.
            while len(pending) > batch_lines:
                out, pending = pending[:batch_lines], pending[batch_lines:]
                yield _batch(path, line_no, out, last=False)
                line_no += len(out)
        if pending:
            yield _batch(path, line_no, pending, last=True)


def _read_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES, batch_lines: int = BATCH_LINES
) -> Iterator[pa.RecordBatch]:
    content = tempfile.SpooledTemporaryFile(SPOOL_BYTES)
    for batch in batches:
        for path, piece, ends in zip(*(batch.column(name) for name in ("path", "content", "ends"))):
            content.write(piece.as_py() or b"")
            if ends.as_py():
                with content:
                    yield from _member_batches(path.as_py(), content, chunk_bytes, batch_lines)
                content = tempfile.SpooledTemporaryFile(SPOOL_BYTES)
    content.close()


def read_archives(archives: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """The lines of every readable archive, and one status row per archive, from one unzip.

    Lines have source_path, line_no (from 1), is_last (the member's final
    line) and line (decoded, terminator removed, otherwise unchanged). A status
    row has a NULL line_no, and says is_zip, has_member (exact case) and
    is_whole (the member can be read to its end; others give no lines).

    Lines are dealt to tasks in blocks, numbered in `block`, so the lines of a
    large archive do not all stay in the task that unzipped it.
    """
    raw = in_pieces(archives).mapInArrow(_read_batches, READ_SCHEMA)
    blocked = raw.withColumn("block", F.floor(F.col("line_no") / F.lit(BLOCK_LINES)))
    dealt = blocked.repartition("source_path", "block")
    return dealt.withColumn("raw", F.decode("raw", encoding)).withColumnRenamed("raw", "line")


def lines_of(read: DataFrame) -> DataFrame:
    """The lines in the result of `read_archives`."""
    return read.where(F.col("line_no").isNotNull()).select("source_path", "line_no", "is_last", "line")


def status_of(read: DataFrame) -> DataFrame:
    """The status rows in the result of `read_archives`, with the file name."""
    status = read.where(F.col("line_no").isNull())
    return status.select("source_path", file_name("source_path").alias("file_name"), "is_zip", "has_member", "is_whole")


def read_zip_lines(archives: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Every line of the expected member of every readable archive."""
    return lines_of(read_archives(archives, encoding))


def drop_header(lines: DataFrame) -> DataFrame:
    """Every line but the first of each member, whatever the first line holds."""
    return lines.where(F.col("line_no") > 1)


def drop_trailer(lines: DataFrame) -> DataFrame:
    """Every line but the last of each member, whatever the last line holds."""
    return lines.where(~F.col("is_last"))


def is_record() -> F.Column:
    """Whether a row is a record line: neither the first nor the last line of its member, nor a status row."""
    return (F.col("line_no") > 1) & ~F.col("is_last")


def drop_header_and_trailer(lines: DataFrame) -> DataFrame:
    """Record lines: every line but the first and the last of each member.

    Content is not inspected, so a header-like line in the middle stays.
    """
    return drop_trailer(drop_header(lines)).select("source_path", "line_no", "line")
