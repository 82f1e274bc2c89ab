"""Scalar column functions and fixed code tables."""
from quotestar.functions.scalar import (
    blank_to_null,
    date_parts,
    exact_sum,
    file_name,
    format_date,
    implied_decimal,
    is_digits,
    parse_trade_date,
    previous_weekday,
    segment_folder,
    segment_of,
    to_integer,
    whole_units,
)

__all__ = [
    "blank_to_null",
    "date_parts",
    "exact_sum",
    "file_name",
    "format_date",
    "implied_decimal",
    "is_digits",
    "parse_trade_date",
    "previous_weekday",
    "segment_folder",
    "segment_of",
    "to_integer",
    "whole_units",
]
