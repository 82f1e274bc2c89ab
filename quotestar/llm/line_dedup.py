"""Remove passages that other documents already hold, by overlapping windows of three lines.

Three consecutive lines make a window, and every line starts one. A window that
is found again anywhere later, in the same document or another one, is removed
there; windows that overlap or touch make up one longer passage. Single lines
that recur by chance, such as headings, stay.

Long lines are first cut at the ends of sentences, so that a passage is found
however its text is dealt over lines. A text shorter than a window is a window
of its own, so a copy of a short document is removed too.

Most windows occur once. A first count of their short hashes gives a bitmap of
those that may occur more often, which every task holds; only these windows are
then compared by their full hashes. A bitmap that is small for its input lets more
of them through and changes nothing else.

A removed line always has an earlier copy, so no line's text is lost
altogether. All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import shared_copy

WINDOW = 3
# 16 MB, whatever the input.
BITMAP_BITS = 1 << 27
# Tasks hold a bitmap of rows of up to 64 MB, in pieces of 4 KB; with more, all texts are shuffled.
MOST_PIECES = 16_384
# Places of repeated passages are sent to every task, for so many rows together, while they take no more than 64 MB.
BLOCK_ROWS, MOST_PLACES = 256, 64 << 20
# A part of a long line: 50 to 100 characters up to the end of a sentence, else up to a space, else as many as there are.
# The line break before it does not count, so a line is cut alike wherever it stands.
PART = (
    r"(?s)\n?(?:.{50,100}?(?:[.!?\u2026][\"'\u2019\u201d\u00bb)\]]*\s+|[\u3002\uff01\uff1f]|\z)"
    r"|.{50,100}(?<=\s)"
    r"|.{1,100})"
)
SPACE = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    """The lines of a text, long ones in parts; put together they are the text.

    A line begins with its line break. One without visible text belongs to the
    line before it.
    """
    whole = F.split(text, r"(?=\n[^\S\n]*\S)")
    parts = lambda line: F.when(line == "", F.array(line)).otherwise(F.regexp_extract_all(line, F.lit(PART), F.lit(0)))
    return F.flatten(F.transform(whole, parts))


def _spans(starts: Column) -> list[Column]:
    """First and last windows of the passages that the windows at the sorted places in `starts` make up."""
    far = lambda a, b: b > a + WINDOW  # window b neither overlaps nor touches window a
    begins = F.filter(starts, lambda s, i: (i == 0) | far(F.get(starts, i - 1), s))
    ends = F.filter(starts, lambda s, i: (i == F.size(starts) - 1) | far(s, F.get(starts, i + 1)))
    return [begins.alias("begins"), ends.alias("ends")]


def _without_spans(lines: Column, begins: Column, ends: Column) -> Column:
    """The runs of `lines` around these passages."""
    gap_starts = F.concat(F.array(F.lit(0)), F.transform(ends, lambda s: F.least(s + WINDOW, F.size(lines))))
    gap_ends = F.concat(begins, F.array(F.size(lines)))
    return F.zip_with(gap_starts, gap_ends, lambda a, b: F.slice(lines, a + 1, b - a))


def _joined(runs: Column) -> Column:
    """The text of all runs, with a line break wherever something between them is gone."""
    text = lambda run, i: F.when(i == 0, F.array_join(run, "")).otherwise(F.regexp_replace(F.array_join(run, ""), r"\A\n", ""))
    return F.array_join(F.filter(F.transform(runs, text), lambda t: t != ""), "\n")


def _bitmap(values: DataFrame, position: Column) -> DataFrame:
    """A bitmap, in pieces (bucket, bits), of the positions of all values; positions count from 1."""
    return values.groupBy(F.bitmap_bucket_number(position).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")
    )


def _marked(rows: DataFrame, bitmap: DataFrame, position: Column) -> DataFrame:
    """`rows` with `marked`: whether the bitmap has their position. Every task holds the bitmap."""
    at = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    met = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(position) == F.col("bucket"), "left")
    return met.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("marked"))


def _block() -> Column:
    """The first row number of a row's block."""
    return F.col("row_no") - F.col("row_no") % BLOCK_ROWS


def _places(spans: DataFrame) -> DataFrame:
    """The spans of each block of consecutive rows as one short text, such as `;7:0,12-3,12;9:4-4`."""
    listed = lambda name: F.array_join(F.col(name).cast("array<string>"), ",")
    entry = F.concat(F.lit(";"), F.col("row_no") % BLOCK_ROWS, F.lit(":"), listed("begins"), F.lit("-"), listed("ends"))
    return spans.groupBy(_block().alias("block")).agg(F.listagg(entry).alias("places"))


def _with_places(held: DataFrame, places: DataFrame) -> DataFrame:
    """The documents with their begins and ends from `places`, which every task holds, so no text is moved."""
    met = held.join(F.broadcast(places), _block() == F.col("block"), "left")
    after = F.split_part("places", F.concat(F.lit(";"), F.col("row_no") % BLOCK_ROWS, F.lit(":")), F.lit(2))
    own = met.select(*held.columns, F.split_part(after, F.lit(";"), F.lit(1)).alias("own"))
    part = lambda i: F.when(F.col("own") != "", F.split(F.split_part("own", F.lit("-"), F.lit(i)), ",").cast("array<int>"))
    return own.select(*held.columns, part(1).alias("begins"), part(2).alias("ends"))


def _with_spans(held: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with the begins and ends of their repeated passages, if they have any.

    The texts stay where they are while these places are few enough for every
    task. With more, a bit for each document says which ones have any, and only
    their texts are shuffled.
    """
    places = shared_copy(_places(spans), "line_dedup_places")
    if (places.agg(F.sum(F.octet_length("places"))).first()[0] or 0) <= MOST_PLACES:
        return _with_places(held, places)
    row = F.col("row_no") + 1
    bitmap = shared_copy(_bitmap(spans, row), "line_dedup_rows")
    if bitmap.count() > MOST_PIECES:
        return held.join(spans, "row_no", "left")
    routed = _marked(held, bitmap, row)
    others = routed.where("not marked").drop("marked")
    return routed.where("marked").drop("marked").join(spans, "row_no").unionByName(others, allowMissingColumns=True)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return each document without the passages that occur earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one; null ids come last, and rows that share an id have some fixed order.
    Lines are compared without white space at their ends. Returns one row per
    row: the id column, text (what is left), n_lines and n_removed, where each
    part of a long line counts as a line. A text of fewer than three lines goes
    only if an earlier text is the same. Null and empty texts stay empty. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), _lines(F.coalesce(text_col, F.lit(""))).alias("lines"))
    held = shared_copy(texts.withColumn("row_no", F.monotonically_increasing_id()), "line_dedup")
    trimmed = F.transform("lines", lambda line: F.trim(line, F.lit(SPACE)))
    lined = held.select("id", "row_no", trimmed.alias("lines")).where(F.exists("lines", lambda line: line != ""))
    places = F.sequence(F.lit(0), F.greatest(F.size("lines") - WINDOW, F.lit(0)))
    held_lines = lambda i: F.slice("lines", i + 1, WINDOW)
    short = F.transform(places, lambda i: F.xxhash64(held_lines(i)))
    counts = lined.select(F.explode(short).alias("short")).groupBy("short").agg(F.count("*").alias("n"))
    bit = lambda value: F.pmod(value, F.lit(BITMAP_BITS)) + 1
    bitmap = shared_copy(_bitmap(counts.where("n > 1"), bit(F.col("short"))), "line_dedup_windows")
    # Together 128 bits, so different passages do not meet.
    hashed = F.transform(places, lambda i: F.struct(F.xxhash64(held_lines(i)).alias("short"), F.xxhash64(F.lit("more"), held_lines(i)).alias("more")))
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_no").alias("row")
    every = lined.select(row, F.posexplode(hashed).alias("place", "window"))
    # Written, since it is read twice and hashing all windows takes far longer than reading these few.
    windows = shared_copy(_marked(every, bitmap, bit(F.col("window.short"))).where("marked").drop("marked"), "line_dedup_repeats")
    at = F.struct("row", "place")
    # Counted before the shuffle, so a window in a third of all documents is a row per task.
    repeated = windows.groupBy("window").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Only what tells places apart goes along with every window.
    found = windows.select("window", "row.row_no", "place")
    firsts = repeated.select("window", F.col("first.row.row_no").alias("first_row"), F.col("first.place").alias("first_place"))
    later = found.join(firsts, "window").where("row_no != first_row or place != first_place")
    starts = later.groupBy("row_no").agg(F.sort_array(F.collect_list("place")).alias("starts"))
    spans = shared_copy(starts.select("row_no", *_spans(F.col("starts"))), "line_dedup_spans")
    left = _with_spans(held, spans)
    runs = F.when(F.col("begins").isNull(), F.array("lines")).otherwise(_without_spans(F.col("lines"), F.col("begins"), F.col("ends")))
    return left.withColumn("runs", runs).select(
        F.col("id").alias(id_col),
        _joined(F.col("runs")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.flatten("runs"))).cast("long").alias("n_removed"),
    )
