"""Exact de-duplication of texts with a Bloom filter of repeated hashes.

Most texts occur once and need not meet any other row. A first pass counts how
often each bit position of a Bloom filter is hit and keeps the positions hit
more than once. In the second pass, a text can have a copy only if all its
positions were kept. Only those rows are shuffled and compared by their full
hash; the rest pass straight through. A false positive costs a little shuffle
and never changes the result, so a filter that is small for its input makes
the job slower, not wrong.

A text that many rows share makes a hot group. There can only be a few of those, so
every task holds what was found of them, and their rows are not shuffled to meet it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.groups import with_groups
from quotestar.llm.storage import shared_copy

# Bits of the filter for each text: about one false positive in 250.
BITS_PER_TEXT = 32
# The filter grows with the table up to 128 MB, which hold that rate for 33 million texts.
MOST_FILTER_BITS = 1 << 30
BITMAP_BITS = 32_768  # of each bitmap that Spark's bitmap functions make


def _filter_bits(texts: int) -> int:
    """The size of a filter for so many texts: a power of two."""
    return min(MOST_FILTER_BITS, max(BITMAP_BITS, 1 << (BITS_PER_TEXT * texts).bit_length()))


def _positions(sha256: Column, filter_bits: int) -> list[Column]:
    """Two independent positions, from 1, from the first 28 hexadecimal digits of a hash."""
    part = lambda start: F.conv(F.substring(sha256, start, 14), 16, 10).cast("long") % filter_bits + 1
    return [part(1), part(15)]


def _text_sha256(text: Column) -> Column:
    """The hash of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _first(id_column: str) -> Column:
    """Of a group, the row that stays: the longest text, then the smallest id, then any one row."""
    return F.min(F.struct(-F.col("n_chars"), F.col(id_column).isNull(), F.col(id_column).alias("id"), "row_no")).alias("first")


def _maybe_repeated(hashes: DataFrame, filter_bits: int):
    """A test for hashes that may occur more than once in `hashes`."""
    hits = hashes.select(F.explode(F.array(*_positions(F.col("text_sha256"), filter_bits))).alias("bit"))
    repeated = hits.groupBy("bit").agg(F.count("*").alias("n")).where("n > 1")
    bitmaps = repeated.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    words = np.zeros(max(filter_bits, BITMAP_BITS) // 8, np.uint8)
    for row in bitmaps.toLocalIterator():  # filter_bits / 8 bytes in all, whatever the input
        start = (row.bucket - 1) * BITMAP_BITS // 8
        words[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    sent = hashes.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def test(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        bits = sent.value
        for columns in parts:
            hit = True
            for column in columns:
                at = column.to_numpy() - 1
                hit = hit & (bits[at >> 3] >> (at & 7) & 1 == 1)
            yield pd.Series(hit)

    return lambda sha256: test(*_positions(sha256, filter_bits))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """Say for each row which row of its group of equal texts stays.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. The row with the most code points stays, then the one
    with the smallest id; a null id comes last, and of rows alike in both one
    stays. Returns one row per row: the id column, keep_id, group_size, kept,
    text_sha256. Other columns are ignored. The filter's size follows the number
    of rows unless `filter_bits` says otherwise.
    """
    text = F.col(text_col)
    hashed = docs.select(
        id_col, F.char_length(F.coalesce(text, F.lit(""))).alias("n_chars"), _text_sha256(text).alias("text_sha256")
    )
    rows = shared_copy(hashed.withColumn("row_no", F.monotonically_increasing_id()), "exact_duplicates")
    texts = rows.count()
    maybe = _maybe_repeated(rows, filter_bits or _filter_bits(texts))(F.col("text_sha256"))
    candidates = rows.where(maybe)
    groups = candidates.groupBy("text_sha256").agg(_first(id_col), F.count("*").alias("group_size"))
    met = with_groups(candidates, shared_copy(groups, "repeated_texts"), "text_sha256", "group_size", texts, F.col("row_no"))
    grouped = met.select(
        id_col,
        F.col("group.first.id").alias("keep_id"),
        "group.group_size",
        (F.col("row_no") == F.col("group.first.row_no")).alias("kept"),
        "text_sha256",
    )
    single = rows.where(~maybe).select(
        id_col, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return single.unionByName(grouped)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """The rows that stay by `exact_duplicates`, with all their columns.

    Only rows that the filter takes for possible copies are written to the
    shared folder and compared. All columns are carried along unread, so their
    names cannot clash with names used here.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(text_col, F.lit(""))).alias("n_chars"),
        _text_sha256(F.col(text_col)).alias("text_sha256"),
    )
    hashes = rows.select("text_sha256")
    maybe = _maybe_repeated(hashes, filter_bits or _filter_bits(docs.count()))(F.col("text_sha256"))
    candidates = shared_copy(rows.where(maybe).withColumn("row_no", F.monotonically_increasing_id()), "repeated_texts")
    stay = candidates.groupBy("text_sha256").agg(_first("id")).select("first.row_no")
    kept = candidates.join(stay, "row_no", "left_semi")
    return rows.where(~maybe).select("document.*").unionByName(kept.select("document.*"))
