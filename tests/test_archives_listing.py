"""Archive expansion, sheet decoding jobs and listing-page link discovery."""

import datetime as dt
import io
import zipfile

import pytest

from builders import xlsx_bytes, zip_bytes
from folder import PAGE_SCHEMA, SPEC_SCHEMA, at, spec
from sheetlake.sources import listing
from sheetlake.sources.archives import expand_archives, member_extension
from sheetlake.sources.workbooks import read_workbooks

BOOK = xlsx_bytes([("S", {0: {0: "a"}, 1: {0: "b", 1: 2}})])


def test_member_extension():
    assert member_extension("d/a.xls") == ".xls"
    assert member_extension(".xlsx") is None
    assert member_extension("C.XLSX") == ".XLSX"


def test_expand_and_decode(spark):
    archive = zip_bytes([("b.xlsx", BOOK), ("notes.txt", b"made-up notes"), ("d/a.xls", BOOK),
                         ("inner.zip", zip_bytes([("x.xlsx", BOOK)])), ("C.XLSX", BOOK)])
    files = spark.createDataFrame(
        [(1, "archive", ".zip", archive), (2, "workbook", ".xlsx", BOOK),
         (3, "archive", ".rar", b"Rar!\x1a\x07\x01\x00 made-up"), (4, "archive", ".zip", b"PK\x03\x04broken"),
         (5, "workbook", ".xls", b"%PDF-1.4 made-up")],
        "fetch_id bigint, class string, extension string, body binary",
    )
    members = expand_archives(files).cache()
    got = sorted((r.fetch_id, r.member_no, r.member_name, r.error) for r in members.drop("content").collect())
    assert got == sorted([
        (1, 0, "b.xlsx", None), (1, 2, "d/a.xls", None), (2, 0, None, None),
        (3, None, None, "unreadable_archive"), (4, None, None, "unreadable_archive"), (5, 0, None, None),
    ])
    grid = read_workbooks(members.where("error is null")).collect()
    by_member = {}
    for r in grid:
        by_member.setdefault((r.fetch_id, r.member_no), []).append(r)
    assert sorted(len(v) for k, v in by_member.items() if k[0] != 5) == [2, 2, 2]
    (bad,) = by_member[(5, 0)]
    assert bad.error == "unreadable_workbook" and bad.row_no is None


PAGE = (
    '<html><body><div id="menu"><a href="/getImg?id=REGMENU">menu</a></div>'
    '<div id="files"><ul><li><a href="/getImg?id=REG1">1</a></li>'
    '<li><a href="/doc?id=7">doc</a></li><li><a href="/getImg?id=REG2&amp;v=1">2</a></li>'
    '<li><a href="/getImg?id=REG1">again</a></li></div>'
    '<div id="files"><a href="/getImg?id=REGOLD">stale</a></div>'
    '<div id="footer"><a href="/getImg?id=REGFOOT">f</a></div></body></html>'
)


def test_container_hrefs_html5_closing():
    found, hrefs = listing.container_hrefs(PAGE, "div", "files")
    assert found
    assert hrefs == ["/getImg?id=REG1", "/doc?id=7", "/getImg?id=REG2&v=1", "/getImg?id=REG1"]
    unclosed = '<div id="files"><a href="/a">a</a><p><a href="/b">b'
    assert listing.container_hrefs(unclosed, "div", "files") == (True, ["/a", "/b"])
    assert listing.container_hrefs("<p>no container</p>", "div", "files") == (False, [])


def _specs(spark):
    from folder import SPEC_SCHEMA, spec
    row = spec("REG", ["BIN"], "BIN", [], container=("div", "files"), pattern="REG", root="https://e.org")
    return spark.createDataFrame([row], SPEC_SCHEMA)


def _pages(spark, snapshots):
    from folder import PAGE_SCHEMA
    t0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "https://e.org/list?s=1", t0 + dt.timedelta(days=7 * i), status, html)
            for i, (status, html) in enumerate(snapshots)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_discover_and_resolve(spark):
    specs = _specs(spark)
    pages = _pages(spark, [(200, "<p>old</p>"), (200, PAGE), (500, "<h1>error</h1>")])
    links = listing.discover_links(specs, pages).orderBy("link_no").collect()
    assert [(r.page_id, r.link_no, r.href) for r in links] == [
        (2, 0, "/getImg?id=REG1"), (2, 1, "/getImg?id=REG2&v=1"), (2, 2, "/getImg?id=REG1")]
    urls = listing.resolve_urls(specs, listing.discover_links(specs, pages)).orderBy("link_no").collect()
    assert urls[1].url == "https://e.org/getImg?id=REG2&v=1"
    assert urls[1].source_id == "REG2&v=1"


def test_pages_are_matched_by_the_beginning_of_their_url(spark):
    roots = {"A": "https://e.org", "B": "https://e.org/b", "C": "https://other.org", "D": None, "E": ""}
    specs = spark.createDataFrame([spec(t, ["K"], "K", [], container=("div", "f"), pattern="x", root=r) for t, r in roots.items()], SPEC_SCHEMA)
    urls = ["https://e.org/a", "https://e.org/b/c", "https://e.org", "https://e.or", "http://e.org/b", ""]
    pages = spark.createDataFrame([(i, u, at(i), 200, "<p>") for i, u in enumerate(urls)], PAGE_SCHEMA)
    matched = listing.spec_pages(specs, pages)
    assert {(r.table_name, r.url) for r in matched.collect()} == {(t, u) for t, r in roots.items() for u in urls if r is not None and u.startswith(r)}
    assert "NestedLoop" not in matched._jdf.queryExecution().executedPlan().toString()


def test_no_container_and_new_links(spark):
    specs = _specs(spark)
    first = '<div id="files"><a href="/getImg?id=REG1">1</a></div>'
    second = '<div id="files"><a href="/getImg?id=REG2">2</a><a href="/getImg?id=REG1">1</a></div>'
    pages = _pages(spark, [(200, first), (200, "<p>broken page</p>"), (200, second)])
    new = sorted((r.page_id, r.href) for r in listing.new_listing_links(specs, pages).collect())
    assert new == [(1, "/getImg?id=REG1"), (3, "/getImg?id=REG2")]
    only_broken = _pages(spark, [(200, "<p>no links</p>")])
    (row,) = listing.discover_links(specs, only_broken).collect()
    assert row.error == "no_container" and row.href is None


def test_fanned_out_decoding_matches_grouped(spark):
    from sheetlake.sources.workbooks import decode_units, plan_units

    book = xlsx_bytes([("A", {0: {0: "a0"}, 2: {1: "a2"}}), ("B", {1: {0: "b1"}}), ("C", {0: {0: "c0"}})])
    members = spark.createDataFrame([(7, 0, None, None, book)],
                                    "fetch_id bigint, member_no int, member_name string, error string, content binary")
    wanted = spark.createDataFrame([(7, False, [0, 2])], "fetch_id bigint, all_sheets boolean, sheets array<int>")
    grouped = plan_units(members, wanted)
    fanned = plan_units(members, wanted, fanout_bytes=0)
    assert [r.sheet_nos for r in grouped.collect()] == [[0, 2]]
    assert sorted(r.sheet_nos[0] for r in fanned.collect()) == [0, 2]

    def rows(units):
        return sorted((r.sheet_no, r.sheet_name, r.row_no, tuple(r.cells)) for r in decode_units(units).collect())

    assert rows(grouped) == rows(fanned) == [
        (0, "A", 0, ("a0",)), (0, "A", 1, ()), (0, "A", 2, (None, "a2")), (2, "C", 0, ("c0",))]


def test_unreadable_sheet_fails_the_workbook_though_not_selected(spark):
    from sheetlake.sources.workbooks import decode_units, plan_units, without_failed

    book = xlsx_bytes([("A", {0: {0: "a0"}}), ("B", {0: {0: "b0"}})])
    parts = zipfile.ZipFile(io.BytesIO(book))
    damaged = zip_bytes([  # made up: the second sheet ends early
        (name, parts.read(name)[:-20] if name.endswith("sheet2.xml") else parts.read(name)) for name in parts.namelist()
    ])
    members = spark.createDataFrame([(1, 0, None, None, damaged), (2, 0, None, None, book)],
                                    "fetch_id bigint, member_no int, member_name string, error string, content binary")
    wanted = spark.createDataFrame([(1, False, [0]), (2, False, [0])],
                                   "fetch_id bigint, all_sheets boolean, sheets array<int>")
    for fanout in (0, 1 << 20):
        rows = without_failed(decode_units(plan_units(members, wanted, fanout))).collect()
        assert sorted((r.fetch_id, r.cells, r.error) for r in rows) == [
            (1, None, "unreadable_workbook"), (2, ["a0"], None)]


def test_members_beyond_the_size_of_a_value_are_read_from_their_archive(spark):
    archive = zip_bytes([("notes.txt", b"made-up notes"), ("b.xlsx", BOOK), ("c.xlsx", BOOK)])
    files = spark.createDataFrame([(1, "archive", ".zip", archive)],
                                  "fetch_id bigint, class string, extension string, body binary")
    plain, packed = expand_archives(files), expand_archives(files, largest=10)
    assert [r.packed for r in packed.collect()] == [True, True]
    facts = ["member_no", "member_name", "bytes", "md5", "error"]
    assert packed.select(*facts).collect() == plain.select(*facts).collect()
    assert sorted(read_workbooks(packed).collect()) == sorted(read_workbooks(plain).collect())


@pytest.mark.parametrize(("html", "tag", "expected"), [
    ('<span><div id="f"><a href="1"></a></span><a href="2"></a></div><a href="3"></a></span>', "div", ["1", "2"]),
    ('<div id="f"><div/><a href="1"></a></div><a href="2"></a></div><a href="3"></a>', "div", ["1", "2"]),
    ('<div id="f"><table><tr><td></div><a href="1"></a></td></tr></table><a href="2"></a></div><a href="3"></a>',
     "div", ["1", "2"]),
    ('<p id="f"><a href="1"></a><div><a href="2"></a></div>', "p", ["1"]),
    ('<ul><li id="f"><a href="1"></a><ul><li><a href="2"></a></ul><li><a href="3"></a></ul>', "li", ["1", "2"]),
    ('<table><tr><td id="f"><div><a href="1"></a><td><a href="2"></a></table>', "td", ["1"]),
    ('<b><div id="f"><a href="1"></a></b><a href="2"></a></div><a href="3"></a>', "div", ["1", "2"]),
    ('<div id="f"><svg><path/></svg><a href="1"><a href="2"></div></body><a href="3">', "div", ["1", "2"]),
    ('<div id="f"><a href="1"></a></body></html><a href="2"></a>', "div", ["1", "2"]),
    ('<div id="f"><textarea></div><a href="0"></a></textarea><a href="1"></a></div><a href="2"></a>', "div", ["1"]),
    ('<title><div id="f"><a href="0"></a></title><div id="f"><title><a href="0"></a></title><a href="1"></a></div>', "div", ["1"]),
    ('<div id="f" id="g"><a href="1" href="0"></a></div><div id="g"><a href="2"></a></div>', "div", ["1"]),
    ('<div id="g" id="f"><a href="0"></a></div><div id="f"><a href="1"></a></div>', "div", ["1"]),
])
def test_containers_end_where_html5_closes_them(html, tag, expected):
    assert listing.container_hrefs(html, tag, "f") == (True, expected)
