"""Restartable staging and landed files (made-up inputs)."""

import tempfile

from builders import xlsx_bytes, zip_bytes
from folder import at, grid_rows, spec, write_folder
from sheetlake import jobs
from sheetlake.sources.fetches import current_fetches
from sheetlake.sources.manifest import source_manifest

U = "https://files.example.org/"
BOOK = xlsx_bytes([("S", {0: {0: "a"}, 1: {0: "b"}})])


def _folder(spark):
    specs = [spec("T", ["A"], "A", [U + "a.xlsx", U + "b.zip", U + "c.xlsx", U + "same"], skip_row=[0, 0, 0, 0])]
    fetches = [
        (1, 1, U + "a.xlsx", at(1), 200, "x", 'attachment; filename="a.xlsx"', None, BOOK),
        (2, 1, U + "b.zip", at(1), 200, "x", 'attachment; filename="b.zip"', None,
         zip_bytes([("x.xlsx", BOOK), ("y.txt", b"made-up")])),
        (3, 1, U + "c.xlsx", at(1), 200, "x", 'attachment; filename="c.xlsx"', None, None),
        (4, 1, U + "same", at(1), 200, "x", 'attachment; filename="a.xlsx"', None, BOOK),
    ]
    rows = grid_rows(3, {0: ("S", [["staged"]])})
    rows.append(rows[0])  # an exact copy
    return write_folder(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), specs=specs, fetches=fetches, rows=rows)


def _row(r):
    return tuple(tuple(v) if isinstance(v, list) else v for v in r)


def test_load_report_counts_each_stage(spark):
    row = jobs.load_report(spark, _folder(spark)).first()
    assert (row.table_name, row.sources, row.rejected, row.workbooks, row.sheets) == ("T", 4, 0, 4, 4)
    assert (row.rows_before_cut, row.prepared, row.stored) == (7, 7, 7)
