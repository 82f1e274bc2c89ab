"""Plain-Python readings of archives and records, to check the Spark plans against."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from quotestar.schemas import RECORD_LAYOUT


def member_lines(path: str, content: bytes):
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    name = path.rsplit("/", 1)[-1][:-4] + ".TXT"
    if name not in zf.namelist():
        return None
    text = zf.read(name).decode("latin-1")
    *ended, last = text.split("\n")
    return [line.removesuffix("\r") for line in ended] + ([last] if last else [])


def rejection_reason(line: str):
    if line[:2] != "01":
        return "record_type"
    if len(line) < 245:
        return "short"
    for f in RECORD_LAYOUT:
        raw = line[f.start - 1 : f.start - 1 + f.width]
        if f.numeric and not raw.isdigit():
            return "numeric"
    try:
        dt.datetime.strptime(line[2:10], "%Y%m%d")
    except ValueError:
        return "date"
    if not line[2:10].isdigit():
        return "date"
    return None
