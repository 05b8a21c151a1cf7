"""Memory that reading files takes inside a task; the files are made up for the test."""

from __future__ import annotations

import gc
import io
import os
import tracemalloc
import weakref
import zipfile

import pyarrow as pa

from sheetlake.sources import archives, listing, spill, workbooks, xlsx
from sheetlake.session import BATCH_SETTING
from sheetlake.sources.batches import record_batch, single_rows, spread_files

MB = 2**20
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def peak(rows) -> int:
    """Most bytes that Python objects hold while `rows` are read one by one."""
    tracemalloc.start()
    try:
        for _ in rows:
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def files(**columns) -> list[pa.RecordBatch]:
    """One batch of 24 files of 1 MB each."""
    n = 24
    rows = {name: [value] * n for name, value in columns.items()}
    body = "body" if "class" in columns else "content"
    return [pa.RecordBatch.from_pydict({"fetch_id": list(range(n)), **rows, body: [os.urandom(MB) for _ in range(n)]})]


def test_a_task_does_not_hold_all_files_of_a_batch():
    expand = archives._expand_with(archives.MAX_MEMBER_BYTES)
    assert peak(expand(files(**{"class": "workbook", "extension": ".xlsx"}))) < 8 * MB
    member = {"member_no": 0, "member_name": None, "error": None, "packed": False}
    assert peak(workbooks._list_batches(files(**member))) < 8 * MB
    assert peak(workbooks._units_with(MB)(files(**member, all_sheets=True, sheets=None))) < 8 * MB
    unit = member | {"sheet_nos": [0], "sheet_names": ["a"], "checked": [], "format": "xlsx"}
    assert peak(workbooks._decode_unit_batches(files(**unit))) < 8 * MB
    assert peak(workbooks._cell_unit_batches(files(**unit))) < 8 * MB


def test_tasks_get_a_few_files_at_once(spark):
    spark.conf.unset(BATCH_SETTING)
    bodies = spark.range(0, 24, 1, 1).selectExpr("id", f"cast(repeat('x', {MB}) as binary) as body")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    held = spread_files(bodies, bodies.id * 0).mapInArrow(sizes, "files long").collect()
    assert sum(r.files for r in held) == 24 and max(r.files for r in held) <= 5


def test_a_size_that_the_session_names_stays(spark):
    spark.conf.set(BATCH_SETTING, "1m")
    try:
        spread_files(spark.range(1), "id")
        assert spark.conf.get(BATCH_SETTING) == "1m"
    finally:
        spark.conf.unset(BATCH_SETTING)


def long_workbook(n: int, first: int = 1, text: str = "x") -> bytes:
    """A workbook with one sheet of `n` rows, each with a number and a shared string; row `first` is written first."""
    cells = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="B{i}" t="s"><v>{i - 1}</v></c></row>' for i in [first, *(i for i in range(1, n + 1) if i != first)])
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        '<sheets><sheet name="a" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Type="x/worksheet" Target="s.xml"/><Relationship Id="r2" Type="x/sharedStrings" Target="t.xml"/></Relationships>',
        "xl/s.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>',
        "xl/t.xml": f'<sst xmlns="{MAIN}">{"".join(f"<si><t>{text.format(i)}</t></si>" for i in range(n))}</sst>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


class File(bytearray):
    """Bytes of a file that can be watched."""


def test_a_workbook_leaves_memory_as_soon_as_it_is_read():
    file = File(long_workbook(3))
    held = weakref.ref(file)
    gc.disable()
    try:
        assert xlsx.is_xlsx(file)
        book = xlsx.Workbook(file)
        assert len(list(book.rows(0))) == 3
        del book, file
        assert held() is None
    finally:
        gc.enable()


def test_small_members_are_not_gathered_in_one_copy():
    file = {"class": ["workbook"] * 3, "extension": [".xlsx"] * 3, "fetch_id": [1, 2, 3], "body": [b"a", b"b", b"c"]}
    found = list(archives._expand_with(MB)([pa.RecordBatch.from_pydict(file)]))
    assert [b["content"].to_pylist() for b in found] == [[b"a"], [b"b"], [b"c"]]


def test_a_long_sheet_is_read_in_the_memory_of_a_few_rows():
    n = 50_000
    book = xlsx.Workbook(long_workbook(n))
    assert peak(text for _ in range(1) for text in book.strings) < 5 * MB
    assert book.strings == ["x"] * n
    assert peak(book.rows(0)) < 2 * MB
    assert [row for row in book.rows(0)][-1] == (n - 1, [str(n), "x"])


def test_a_long_sheet_with_rows_out_of_order_is_sorted_outside_memory(monkeypatch):
    monkeypatch.setattr(spill, "IN_MEMORY", MB)
    n = 50_000
    book = xlsx.Workbook(long_workbook(n, first=n))
    assert book.strings and not book.rows_ascend(0)
    assert peak(book.rows(0)) < 8 * MB
    assert list(book.rows(0)) == [(i, [str(i + 1), "x"]) for i in range(n)]


def test_a_large_table_of_shared_strings_is_kept_outside_memory(monkeypatch):
    monkeypatch.setattr(spill, "IN_MEMORY", MB)
    n = 50_000
    book = xlsx.Workbook(long_workbook(n, text="{} made up for the test, Кириллица"))
    assert peak(book.rows(0)) < 4 * MB
    assert list(book.rows(0)) == [(i, [str(i + 1), f"{i} made up for the test, Кириллица"]) for i in range(n)]


def test_links_of_many_pages_are_handed_on_in_parts():
    html = '<div id="files">' + '<a href="/f">f</a>' * 500 + "</div>"
    page = {"table_name": "t", "url": "u", "page_id": 1, "fetched_at": None, "html": html, "container_tag": "div", "container_id": "files"}
    made = list(listing._anchor_batches([pa.RecordBatch.from_pylist([page] * 100)]))
    assert sum(batch.num_rows for batch in made) == 50_000 and max(batch.num_rows for batch in made) < 5000


def test_a_large_file_is_not_copied_inside_a_task():
    size = 16 * MB
    out = io.BytesIO(long_workbook(10))
    with zipfile.ZipFile(out, "a") as archive:
        archive.writestr("xl/media/image1.png", os.urandom(size))  # made up for the test
    file = {"fetch_id": 1, "class": "workbook", "extension": ".xlsx", "body": out.getvalue()}
    files, held = [pa.RecordBatch.from_pylist([file])], pa.total_allocated_bytes()
    members, units = [], []
    assert peak(members.append(b) for b in archives._expand_with(archives.MAX_MEMBER_BYTES)(files)) < 2 * MB
    wanted = [b.append_column("all_sheets", pa.array([True])).append_column("sheets", pa.nulls(1)) for b in members]
    assert peak(units.append(b) for b in workbooks._units_with(64 * MB)(wanted)) < 2 * MB
    grid = []
    assert peak(grid.append(b) for b in workbooks._decode_unit_batches(units)) < 2 * MB
    assert sum(b.num_rows for b in grid) == 10 and pa.total_allocated_bytes() - held < 2 * MB


def test_views_of_files_equal_their_bytes():
    signature = bytes.fromhex("d0cf11e0a1b11ae1")
    batch = pa.RecordBatch.from_pydict({"n": [1, 2, 3, 4], "body": [b"first", None, b"", signature]})
    rows = list(single_rows([batch.slice(0, 0), batch.slice(1)]))
    assert [(r["n"], r["body"]) for r in rows] == [(2, None), (3, b""), (4, signature)]
    assert workbooks.detect_format(rows[-1]["body"]) == "xls"
    for values in ([signature], [b""], [None], [b"first", None]):
        column = record_batch({"body": [v and memoryview(v) for v in values]}, pa.schema([("body", pa.binary())]))
        assert column["body"].to_pylist() == values
