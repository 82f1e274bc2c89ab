"""Archive reading, record parsing and quarantine against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from golden import golden_stage
from landing import archives_frame, header, render, trailer, zip_member
from plain_reading import member_lines, rejection_reason
from test_plans import plan_text
from quotestar.plans import archive_reports
from quotestar.schemas import STAGE_COLUMNS
from quotestar.sources import archives as zips
from quotestar.sources import fixed_width

GOOD = {
    "tipo_registro": 1,
    "data_pregao": dt.date(2023, 1, 2),
    "cod_bdi": 2,
    "cod_negociacao": "AAAA3",
    "tipo_mercado": 10,
    "nome_empresa": "ALFA ÇÃO",
    "especificacao_papel": "ON",
    "moeda_referencia": "R$",
    "preco_abertura": "23.45",
    "preco_maximo": "24.00",
    "volume_total_negociado": "2373.50",
    "data_vencimento": "99991231",
    "indicador_correcao_precos": "0",
    "cod_isin": "BRAAAAACNOR1",
    "num_distribuicao_papel": 101,
    "fator_cotacao": 1,
}


def _landing(spark):
    good = render(GOOD)
    second = render({**GOOD, "cod_negociacao": "BBBB4", "preco_maximo": "1.99"})
    impossible = good[:2] + "20230231" + good[10:]
    blank_bdi = good[:10] + "  " + good[12:]
    lines = [header("COTAHIST.2023"), good, second, good, good[:150], good + "JUNK", impossible, blank_bdi, "99 in the middle", trailer(10)]
    crlf = "\r\n".join(lines) + "\r\n"
    lf_no_final = "\n".join([header("X"), good, trailer(3)])
    return archives_frame(
        spark,
        [
            ("landing/segment=000/run_date=2024-01-02/COTAHIST_D02012024.ZIP", zip_member("COTAHIST_D02012024.TXT", crlf)),
            ("landing/segment=000/run_date=2024-01-03/COTAHIST_D03012024.ZIP", zip_member("COTAHIST_D03012024.TXT", lf_no_final)),
            ("landing/segment=000/run_date=2024-01-04/COTAHIST_D04012024.ZIP", zip_member("cotahist_d04012024.txt", crlf)),
            ("landing/segment=000/run_date=2024-01-05/COTAHIST_D05012024.ZIP", b"<html>error page</html>"),
            ("landing/segment=000/run_date=2024-01-06/COTAHIST_D06012024.ZIP", zip_member("COTAHIST_D06012024.TXT", "")),
            ("landing/segment=000/run_date=2024-01-07/COTAHIST_D07012024.ZIP", zip_member("COTAHIST_D07012024.TXT", header("H") + "\r\n" + trailer(2) + "\r\n")),
            ("landing/segment=000/run_date=2024-01-08/COTAHIST_D08012024.ZIP", zip_member("COTAHIST_D08012024.TXT", "only\r\r\n")),
            ("landing/segment=000/run_date=2024-01-09/COTAHIST_D09012024.ZIP", zip_member("COTAHIST_D09012024.TXT", "a\r\nlast\r")),
        ],
    )


@pytest.fixture(scope="module")
def landing(spark):
    return _landing(spark)


def test_lines_match_python_reading(landing):
    got = sorted(tuple(r) for r in zips.read_zip_lines(landing).collect())
    expected = []
    for r in landing.collect():
        lines = member_lines(r.path, r.content)
        for i, line in enumerate(lines or [], start=1):
            expected.append((r.path, i, i == len(lines), line))
    assert got == sorted(expected)
    assert any(line == "only\r" for _, _, _, line in got)  # one CR of CR CR LF is kept
    assert any(line == "last\r" for _, _, _, line in got)  # a CR without LF ends no line


def test_a_damaged_archive_gives_no_lines_and_stops_nothing(spark):
    """The member's compressed bytes are overwritten on purpose, after a few megabytes that are still good."""
    text = "\r\n".join(f"{i:040d}" for i in range(400_000))
    good = zip_member("COTAHIST_D02012024.TXT", text)
    middle = len(good) * 2 // 3
    damaged = good[:middle] + b"\0" * 1_000 + good[middle + 1_000 :]
    landing = archives_frame(spark, [("x/1/COTAHIST_D02012024.ZIP", damaged), ("x/2/COTAHIST_D02012024.ZIP", good)])
    read = zips.read_archives(landing)
    assert zips.lines_of(read).groupBy("source_path").count().collect() == [("x/2/COTAHIST_D02012024.ZIP", 400_000)]
    status = {r.source_path: (r.is_zip, r.has_member, r.is_whole) for r in zips.status_of(read).collect()}
    assert status == {"x/1/COTAHIST_D02012024.ZIP": (True, True, False), "x/2/COTAHIST_D02012024.ZIP": (True, True, True)}


def test_archives_reach_python_in_small_pieces(spark):
    """Random digits hardly shrink, so the archive is larger than what may wait in memory."""
    digits = random.Random(1)
    text = "\n".join(f"{digits.getrandbits(800):x}" for _ in range(100_000))
    large, small = zip_member("COTAHIST_A2023.TXT", text), zip_member("COTAHIST_A2023.TXT", "one\ntwo")
    assert len(large) > zips.SPOOL_BYTES
    contents = [large, b"", small, large[: zips.PIECE_BYTES], None]
    rows = [(f"x/{i}/COTAHIST_A2023.ZIP", content) for i, content in enumerate(contents)]
    landing = spark.createDataFrame(rows, "path string, content binary").coalesce(1)
    assert max(len(r.content or b"") for r in zips.in_pieces(landing).collect()) == zips.PIECE_BYTES
    read = zips.read_archives(landing)
    lines = {r.source_path: r["count"] for r in zips.lines_of(read).groupBy("source_path").count().collect()}
    assert lines == {"x/0/COTAHIST_A2023.ZIP": 100_000, "x/2/COTAHIST_A2023.ZIP": 2}
    assert sorted((r.source_path[2], r.is_whole) for r in zips.status_of(read).collect()) == [("0", True), ("1", False), ("2", True), ("3", False), ("4", False)]


def test_records_drop_first_and_last_line(landing):
    lines = zips.read_zip_lines(landing)
    records = {(r.source_path, r.line_no) for r in zips.drop_header_and_trailer(lines).collect()}
    first_last = {(r.source_path, r.line_no) for r in lines.where("line_no = 1 or is_last").collect()}
    everything = {(r.source_path, r.line_no) for r in lines.collect()}
    assert records == everything - first_last


def test_parse_and_quarantine_partition_the_records(landing):
    records = zips.drop_header_and_trailer(zips.read_zip_lines(landing))
    parsed = fixed_width.parse_quotes(records).collect()
    bad = fixed_width.quarantine_bad_records(records).collect()
    expected_bad = {}
    for r in records.collect():
        reason = rejection_reason(r.line)
        if reason:
            expected_bad[(r.source_path, r.line_no)] = reason
    assert {(b.source_path, b.line_no): b.reason for b in bad} == expected_bad
    assert len(parsed) + len(bad) == records.count()
    assert sorted({b.reason for b in bad}) == ["date", "numeric", "record_type", "short"]
    first = [p for p in parsed if p.line_no == 2 and p.source_path.endswith("D02012024.ZIP")][0]
    assert first.nome_empresa == "ALFA ÇÃO"
    assert first.preco_abertura == Decimal("23.45")
    assert first.volume_total_negociado == 2373
    assert first.prazo_dias_merc_termo is None
    assert first.data_pregao == dt.date(2023, 1, 2)


def test_fixed_width_fields_of_short_lines(spark):
    df = spark.createDataFrame([("p", 2, "01202301020" + "2AAAA3 ")], "source_path string, line_no long, line string")
    row = fixed_width.parse_fixed_width(df).collect()[0]
    assert row.cod_bdi == "02"
    assert row.cod_negociacao == "AAAA3"  # cut by the line end, keeps what is there
    assert row.tipo_mercado is None  # wholly past the end


def test_archive_audit(landing):
    report = archive_reports.archive_audit(zips.read_archives(landing))
    assert plan_text(report).count("MapInArrow (") == 1
    audit = {r.source_path.split("/")[-1]: r for r in report.collect()}
    a = audit["COTAHIST_D02012024.ZIP"]
    assert (a.is_zip, a.has_member, a.line_count, a.record_count, a.trailer_ok, a.bad_lines) == (True, True, 10, 8, True, 4)
    assert audit["COTAHIST_D03012024.ZIP"].trailer_ok is True
    lower = audit["COTAHIST_D04012024.ZIP"]
    assert (lower.is_zip, lower.has_member, lower.line_count, lower.trailer_ok, lower.bad_lines) == (True, False, None, None, 0)
    html = audit["COTAHIST_D05012024.ZIP"]
    assert (html.is_zip, html.has_member) == (False, False)
    empty = audit["COTAHIST_D06012024.ZIP"]
    assert (empty.line_count, empty.record_count, empty.trailer_ok) == (0, 0, False)
    assert audit["COTAHIST_D07012024.ZIP"].record_count == 0


def test_round_trip_from_staging_rows(spark):
    """Render staged rows as an archive, read it back: the same rows come out."""
    stage = golden_stage(spark)
    rows = [r.asDict() for r in stage.orderBy("id_pregao").collect()]
    text = "\r\n".join([header("X")] + [render(r) for r in rows] + [trailer(len(rows) + 2)]) + "\r\n"
    landing = archives_frame(spark, [("landing/yearly/COTAHIST_A2023.ZIP", zip_member("COTAHIST_A2023.TXT", text))])
    parsed = fixed_width.parse_quotes(zips.drop_header_and_trailer(zips.read_zip_lines(landing)))
    got = [tuple(r[c] for c in STAGE_COLUMNS if c != "id_pregao") for r in parsed.orderBy("line_no").collect()]
    want = [tuple(r[c] for c in STAGE_COLUMNS if c != "id_pregao") for r in rows]
    assert got == want
