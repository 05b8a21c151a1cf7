"""The .xlsx and .xls decoders on workbooks assembled from the format specifications."""

import pytest

from builders import xls_bytes, xlsx_bytes
from sheetlake.sources import render, xls, xlsx
from sheetlake.sources.workbooks import detect_format

SHEET = {
    0: {0: "Title", 3: "as of"},
    2: {0: "Col 1", 1: "Col 2"},
    3: {0: 1, 1: "000140000001", 2: 140000000001, 3: ("date", 45000), 4: True, 5: -2.5},
    5: {1: "after a gap"},
}


def test_xlsx_rows_gaps_and_rendering():
    wb = xlsx.Workbook(xlsx_bytes([("Лист1", SHEET), ("Empty", {})]))
    assert [name for name, _ in wb.sheets] == ["Лист1", "Empty"]
    rows = list(wb.rows(0))
    assert rows == [
        (0, ["Title", None, None, "as of"]),
        (1, []),
        (2, ["Col 1", "Col 2"]),
        (3, ["1", "000140000001", "140000000001", "2023-03-15 00:00:00", "True", "-2.5"]),
        (4, []),
        (5, [None, "after a gap"]),
    ]
    assert list(wb.rows(1)) == []


def test_xlsx_inline_strings_match_shared():
    shared = list(xlsx.Workbook(xlsx_bytes([("S", SHEET)], shared=True)).rows(0))
    inline = list(xlsx.Workbook(xlsx_bytes([("S", SHEET)], shared=False)).rows(0))
    assert shared == inline


def test_xlsx_trailing_formatted_rows_not_emitted():
    styled = '<row r="40"><c r="A40" s="1"/></row>'
    rows = list(xlsx.Workbook(xlsx_bytes([("S", SHEET)], extra_rows_xml=styled)).rows(0))
    assert rows[-1][0] == 5


def test_xlsx_typed_cells_and_1904():
    cells = {0: {0: ("date", 0.5), 1: ("custom_date", 1), 2: ("error", "#DIV/0!"),
                 3: ("formula", 2), 4: ("rich", ["Қа", "зақ "]), 5: 1e20, 6: 0.1}}
    wb = xlsx.Workbook(xlsx_bytes([("S", cells)], date1904=True))
    (row,) = list(wb.typed_cells(0))
    kinds = {c: (k, t) for c, k, t in row[1]}
    assert kinds[0] == ("d", "1904-01-01 12:00:00")
    assert kinds[1] == ("d", "1904-01-02 00:00:00")
    assert kinds[2] == ("e", None)
    assert kinds[3] == ("n", "2")
    assert kinds[4] == ("s", "Қазақ ")
    assert kinds[5] == ("n", "1e+20")
    assert kinds[6] == ("n", "0.1")


def test_date_format_codes():
    assert xlsx.is_date_format("dd.mm.yyyy")
    assert xlsx.is_date_format('[$-409]d/m/yy;"x"')
    assert not xlsx.is_date_format('0.00"d"')
    assert not xlsx.is_date_format("[Red]0.00")
    assert not xlsx.is_date_format("#,##0")


def test_number_rendering():
    assert render.render_number(5.0) == "5"
    assert render.render_number(-3.0) == "-3"
    assert render.render_number(999999999999999.0) == "999999999999999"
    assert render.render_number(1e15) == "1000000000000000.0"
    assert render.render_number(1e16) == "1e+16"
    assert render.render_number(0.30000000000000004) == "0.30000000000000004"
    assert render.render_date(45000.999995) == "2023-03-16 00:00:00"
    assert render.render_date(45000.999994) == "2023-03-15 23:59:59"


def test_xls_matches_xlsx():
    as_xlsx = list(xlsx.Workbook(xlsx_bytes([("Лист1", SHEET)])).rows(0))
    as_xls = list(xls.Workbook(xls_bytes([("Лист1", SHEET)])).rows(0))
    assert as_xls == as_xlsx


def test_xls_records():
    sheet = {0: {0: "short", 1: "Kazakh Қазақстан", 2: ("rk100", 12.34), 3: ("error", 0x07),
                 4: ("formula_str", "cached"), 5: False, 6: 2.75}}
    wb = xls.Workbook(xls_bytes([("S", sheet), ("T", {1: {0: "x"}})], split_sst_at=(1, 4)))
    assert [n for n, _ in wb.sheets] == ["S", "T"]
    assert list(wb.rows(0)) == [(0, ["short", "Kazakh Қазақстан", "12.34", None, "cached", "False", "2.75"])]
    assert list(wb.rows(1)) == [(0, []), (1, ["x"])]


def test_format_by_bytes():
    assert detect_format(xlsx_bytes([("S", SHEET)])) == "xlsx"
    assert detect_format(xls_bytes([("S", SHEET)])) == "xls"
    assert detect_format(b"%PDF-1.4 made-up") is None
    truncated = xlsx_bytes([("S", SHEET)])[:300]
    assert detect_format(truncated) is None
    with pytest.raises(Exception):
        xls.Workbook(xls_bytes([("S", SHEET)])[:1000])


def test_rows_out_of_order_come_once_and_error_cells_keep_their_place():
    late = '<row r="2"><c r="A2"><v>2</v></c></row>'
    book = xlsx.Workbook(xlsx_bytes([("S", {0: {0: "a"}, 2: {0: "c", 1: ("error", "#N/A")}, 3: {0: ("error", "#N/A")}})],
                                    extra_rows_xml=late))
    assert list(book.rows(0)) == [(0, ["a"]), (1, ["2"]), (2, ["c", None]), (3, [None])]
