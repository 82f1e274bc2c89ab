"""Running Python over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20
# Of the C library, where it has one: for what numpy and the tokenizer freed.
TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Return memory that is free, but still held for later use, to the machine.

    Workers outlive their tasks and each other's stages, so what they hold adds up.
    """
    pa.default_memory_pool().release_unused()
    if TRIM:
        TRIM(0)


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `SLICE_BYTES` at most, so long texts do not fill a worker."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
            release_memory()


def map_texts(
    docs: DataFrame,
    text_col: str,
    fields: str | list[T.StructField],
    compute: Callable[[list[str | None]], list[pa.Array]],
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """The columns in `keep` with what `compute` makes of each text.

    Without `keep`, all columns are carried along in one struct `document`, so
    that their names cannot clash with new ones.
    """
    whole = keep is None
    if whole:
        rows = docs.select(F.struct("*").alias("document"))
        carried = rows.schema.fields
    else:
        rows = docs.select(*keep, F.col(text_col).alias("read text"))
        carried = rows.schema.fields[:-1]
    new = T._parse_datatype_string(fields).fields if isinstance(fields, str) else fields
    schema = T.StructType([*carried, *new])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(0).field(text_col) if whole else batch.columns[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carried)], *compute(texts.to_pylist())], schema.names)

    return rows.mapInArrow(run, schema)
