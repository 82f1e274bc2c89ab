"""Fixed-width quote records as fields, typed staging rows or rejected lines.

The layout is data (schemas.RECORD_LAYOUT); cutting a line is one select of
substrings, so the JVM does all the work and unused fields are pruned.
Every line gets at most one rejection reason, checked in a fixed order, so
valid rows and quarantined rows always add up to all record lines.

Fields are cut from the line's bytes in its single-byte encoding, where a
character position is a byte offset: slicing bytes is constant time, while
a string substring walks the characters up to the field every time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.functions.scalar import blank_to_null, implied_decimal, parse_trade_date, to_integer, whole_units
from quotestar.schemas import PARSED_COLUMNS, RECORD_LAYOUT, RECORD_LENGTH, RECORD_TYPE_QUOTE, Field

REASONS = ("record_type", "short", "numeric", "date")
ENCODING = "ISO-8859-1"


def _raw(f: Field, line: str = "line") -> Column:
    """The field's text, cut from the line's bytes (positions are byte offsets)."""
    return F.decode(F.substring(F.encode(F.col(line), ENCODING), f.start, f.width), ENCODING)


def parse_fixed_width(records: DataFrame, layout: Sequence[Field] = RECORD_LAYOUT) -> DataFrame:
    """Each record line cut into its named fields as trimmed text (blank -> NULL).

    Characters after the layout are ignored; a field cut short by the line
    end keeps what is there; a field wholly past the end is NULL.
    """
    return records.select("source_path", "line_no", *[blank_to_null(_raw(f)).alias(f.name) for f in layout])


def numeric_pattern(layout: Sequence[Field] = RECORD_LAYOUT) -> str:
    """One regular expression that holds when every numeric field is all digits.

    Built from the layout: digits at numeric positions, anything elsewhere;
    characters after the layout are ignored. DOTALL, so a stray control
    character in a text field still counts as a character.
    """
    parts = [f"[0-9]{{{f.width}}}" if f.numeric else f".{{{f.width}}}" for f in layout]
    return "(?s)^" + "".join(parts)


def rejection_reason(layout: Sequence[Field] = RECORD_LAYOUT, line: str = "line") -> Column:
    """The first failing check of a record line, or NULL when it is valid.

    Order: record_type (not starting with 01), short (under 245 characters),
    numeric (a numeric field with a blank or non-digit), date (not a real
    yyyyMMdd day). The numeric check is a single regular expression over
    the line, so no field is cut just to be checked.
    """
    text = F.col(line)
    return (
        F.when(~text.startswith(RECORD_TYPE_QUOTE), F.lit("record_type"))
        .when(F.length(text) < RECORD_LENGTH, F.lit("short"))
        .when(~text.rlike(numeric_pattern(layout)), F.lit("numeric"))
        .when(trade_date(line).isNull(), F.lit("date"))
    )


def _typed(f: Field) -> Column:
    raw = _raw(f)
    if f.kind == "int":
        return to_integer(raw)
    if f.kind == "date":
        # Only lines whose date passed the strict check get here.
        return F.try_to_date(raw, "yyyyMMdd")
    if f.kind == "price":
        return implied_decimal(raw)
    if f.kind == "units":
        return whole_units(raw)
    return blank_to_null(raw)


def classify_records(records: DataFrame) -> DataFrame:
    """Record lines with their rejection reason (NULL for valid lines)."""
    return records.withColumn("reason", rejection_reason())


def trade_date(line: str) -> Column:
    """The trade date of a record line, NULL if it is no real day."""
    field = next(f for f in RECORD_LAYOUT if f.kind == "date")
    return parse_trade_date(F.substring(line, field.start, field.width))


def typed_rows(classified: DataFrame, key: Column | None = None, *others: str) -> DataFrame:
    """Valid classified lines as staging rows with source_path, line_no and `others`; id_pregao is `key` or NULL."""
    valid = classified.where(F.col("reason").isNull())
    cols = {f.name: _typed(f).alias(f.name) for f in RECORD_LAYOUT}
    return valid.select(
        "source_path",
        "line_no",
        *others,
        (F.lit(None) if key is None else key).cast("long").alias("id_pregao"),
        *[cols[c] for c in PARSED_COLUMNS if c in cols],
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Invalid classified lines: source_path, line_no, reason, line."""
    return classified.where(F.col("reason").isNotNull()).select("source_path", "line_no", "reason", "line")


def parse_quotes(records: DataFrame) -> DataFrame:
    """Record lines that pass every check, typed exactly as staging stores them."""
    return typed_rows(classify_records(records))


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Record lines that cannot become staging rows, with the first reason."""
    return rejected_rows(classify_records(records))
