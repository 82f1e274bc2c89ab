"""Column expressions used by the parser, the star builders and the jobs.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotestar.schemas import PRICE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Strip space padding; an all-blank field becomes NULL.

    nullif evaluates the trim once; a CASE with the trim in both branches
    costs several times more per field.
    """
    return F.nullif(F.trim(_col(c)), F.lit(""))


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike("^[0-9]+$")


def to_integer(c: Column | str) -> Column:
    """Digits as a long. Assumes is_digits holds (the parser checks first)."""
    return _col(c).cast("long")


def implied_decimal(c: Column | str, scale: int = 2) -> Column:
    """Digits with `scale` implied decimals, as an exact decimal(13,2).

    Never goes through a double: 13 digits do not all survive one.
    """
    step = Decimal(1).scaleb(-scale)
    return (_col(c).cast("decimal(20,0)") * F.lit(step)).cast(PRICE)


def whole_units(c: Column | str, scale: int = 2) -> Column:
    """Digits with `scale` implied decimals, fraction truncated, as a long.

    Raw 199 becomes 1; eighteen nines become sixteen nines. The division is
    exact decimal arithmetic and the cast to long truncates toward zero.
    """
    return (_col(c).cast("decimal(20,0)") / F.lit(10**scale)).cast("long")


def parse_trade_date(c: Column | str) -> Column:
    """yyyyMMdd text as a DateType; NULL when not a real calendar date."""
    text = _col(c)
    parsed = F.try_to_date(text, "yyyyMMdd")
    # Round-trip so that only the exact 8-digit spelling of a real day passes.
    return F.when(
        is_digits(text) & (F.length(text) == 8) & (F.date_format(parsed, "yyyyMMdd") == text),
        parsed,
    )


def previous_weekday(d: Column | str) -> Column:
    """The weekday before `d`, ignoring holidays.

    Monday goes back three days, Sunday two, any other day one, so
    Saturday, Sunday and Monday all land on Friday.
    """
    d = _col(d)
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    back = F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1)
    return F.date_sub(d, back)


DATE_STYLES = {"iso": "yyyy-MM-dd", "compact": "ddMMyyyy"}


def format_date(c: Column | str, style: str = "iso") -> Column:
    """A date as ISO text or as the ddMMyyyy spelling used in archive names."""
    return F.date_format(_col(c), DATE_STYLES[style])


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, quarter, month and day of a date, as ints."""
    c = _col(c)
    return {
        "year": F.year(c).cast("int"),
        "quarter": F.quarter(c).cast("int"),
        "month": F.month(c).cast("int"),
        "day": F.dayofmonth(c).cast("int"),
    }


def exact_sum(c: Column | str) -> Column:
    """Sum of a long column as decimal(38,0), which cannot overflow in practice."""
    return F.sum(_col(c).cast("decimal(38,0)")).cast("decimal(38,0)")


def file_name(path: Column | str) -> Column:
    """The last component of a slash-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def segment_of(path: Column | str) -> Column:
    """The text after 'segment=' up to the next '/', NULL when absent."""
    seg = F.regexp_extract(_col(path), r"segment=([^/]*)", 1)
    return F.when(_col(path).contains("segment="), seg)


def segment_folder(path: Column | str) -> Column:
    """The path up to and including the segment folder, or '' without one."""
    return F.regexp_extract(_col(path), r"^(.*segment=[^/]*)", 1)


def utc_date(c: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86_400)).cast("int"))
