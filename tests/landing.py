"""Builders for made-up landing archives: fixed-width records zipped like the exchange's files.

Everything here is invented test input; no real quotes.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quotestar.schemas import ARCHIVE_SCHEMA, RECORD_LAYOUT

LANDED = dt.datetime(2024, 1, 2, 22, 0, 0)


def render(values: dict) -> str:
    """One 245-character record: numbers zero-padded, text space-padded."""
    out = []
    for f in RECORD_LAYOUT:
        v = values.get(f.name)
        if f.kind in ("int",):
            out.append(str(v if v is not None else 0).rjust(f.width, "0"))
        elif f.kind == "date":
            out.append(v.strftime("%Y%m%d"))
        elif f.kind in ("price", "units"):
            cents = int(Decimal(v or 0) * 100)
            out.append(str(cents).rjust(f.width, "0"))
        else:
            out.append((v or "").ljust(f.width, " ")[: f.width])
    line = "".join(out)
    assert len(line) == 245
    return line


def header(stem: str) -> str:
    return ("00" + stem).ljust(245)


def trailer(n_lines: int) -> str:
    return ("99COTAHIST.2023XCHGDATA20240102" + str(n_lines).rjust(11, "0")).ljust(245)


def zip_member(name: str, text: str | bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, text.encode("latin-1") if isinstance(text, str) else text)
    return buf.getvalue()


def archives_frame(spark: SparkSession, items: list[tuple[str, bytes]], run_date: dt.date = dt.date(2024, 1, 2)) -> DataFrame:
    rows = [(path, run_date, LANDED + dt.timedelta(minutes=i), len(content), content) for i, (path, content) in enumerate(items)]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)
