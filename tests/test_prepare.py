"""The preparation plan and loads on a small folder built here (all values made up)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from builders import xlsx_bytes, zip_bytes
from folder import at, grid_rows, spec, write_folder
from sheetlake.inputs import Inputs
from sheetlake.plans import checks
from sheetlake.plans.prepare import LoadPlan

U = "https://files.example.org/"
BANNER = [["Made-up title"], [], ["Key", "Name"]]


def _rows(keys, name="n"):
    return [[k, f"{name}{i}"] if k is not None else [] for i, k in enumerate(keys)]


def _fetch(fid, url, name, body=None, status=200, hours=1.0):
    cd = f'attachment; filename="{name}"' if name else None
    return (fid, 1, url, at(hours), status, "application/octet-stream", cd, None, body)


BOOK = xlsx_bytes([("S1", {0: {0: "Made-up title"}, 2: {0: "Key", 1: "Name"},
                            3: {0: "k1", 1: "Nonesuch"}, 4: {0: "k2", 1: "nan"}}),
                   ("S2", {0: {0: "t"}, 2: {0: "Key"}, 3: {0: "k3", 1: "x", 2: "stray"}})])


@pytest.fixture(scope="module")
def plan(spark):
    specs = [
        spec("T_ONE", ["Key", "Name"], "Key", [U + "one.xlsx"], skip_row=[3]),
        spec("T_TWO", ["Key", "Name"], "Key", [U + "two.xlsx"], skip_row=[3]),
        spec("T_LEAD", ["Key", "Name"], "Key", [U + "lead.xlsx"], skip_row=[3]),
        spec("T_SPACE", ["Key", "Name"], "Key", [U + "space.xlsx"], skip_row=[3]),
        spec("T_SHEET0", ["Key", "Name"], "Key", [U + "shared.xlsx"], sheet=[0], skip_row=[3]),
        spec("T_SHEET1", ["Key", "Name"], "Key", [U + "shared.xlsx"], sheet=[1], skip_row=[3]),
        spec("T_MISSING", ["Key", "Name"], "Key", [U + "one.xlsx", U + "two.xlsx"], skip_row=[3]),
        spec("T_MIXED", ["Key", "Name", "Extra"], "Key",
             [U + "report.pdf", U + "body.xlsx", U + "pack.zip", U + "never.xlsx", U + "dupname"],
             skip_row=[3, 3, 3, 3, 3]),
        spec("T_BADKEY", ["A", "B"], "Missing", [U + "one.xlsx"], skip_row=[3]),
        spec("T_EMPTY", ["Key"], "Key", [U + "lead.xlsx"], skip_row=[3], last_row=[4]),
    ]
    fetches = [
        _fetch(10, U + "one.xlsx", "one.xlsx"),
        _fetch(11, U + "two.xlsx", "two.xlsx"),
        _fetch(12, U + "lead.xlsx", "lead.xlsx"),
        _fetch(13, U + "space.xlsx", "space.xlsx"),
        _fetch(14, U + "shared.xlsx", "shared.xlsx"),
        _fetch(15, U + "report.pdf", "report.pdf", body=b"%PDF-1.4 made-up"),
        _fetch(16, U + "body.xlsx", None, body=BOOK, status=500, hours=1),
        _fetch(17, U + "body.xlsx", "body.xlsx", body=BOOK, hours=2),
        _fetch(18, U + "pack.zip", "pack.zip", hours=2,
               body=zip_bytes([("notes.txt", b"made-up"), ("p/a.xlsx", BOOK), ("b.XLSX", BOOK)])),
        _fetch(19, U + "never.xlsx", None, status=503),
        _fetch(20, U + "dupname", "one.xlsx", hours=3),
    ]
    rows = []
    rows += grid_rows(10, {0: ("S", BANNER + _rows(["1", "2", "", "note"]))})
    rows += grid_rows(11, {0: ("S", BANNER + _rows(["1", "", "note"])), 1: ("S2", BANNER + _rows(["2", "3"]))})
    rows += grid_rows(12, {0: ("S", BANNER + _rows(["", "1"])), 1: ("S2", BANNER + _rows(["2"]))})
    rows += grid_rows(13, {0: ("S", BANNER + [["1", "a"], [" ", "b"], ["2", "c", "stray"], ["None", "d"], ["3"]])})
    rows += grid_rows(14, {0: ("A", BANNER + _rows(["a1", "a2"])), 1: ("B", BANNER + _rows(["b1"]))})
    rows += grid_rows(20, {0: ("S", BANNER + _rows(["d1"]))})
    rows.append(rows[3])  # a row staged twice (exact copy)
    folder = write_folder(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), specs=specs,
                          fetches=fetches, rows=rows)
    return LoadPlan(spark, Inputs(spark, folder))


def _keys(df, table):
    return [r.values[0] for r in df.where(F.col("table_name") == table).orderBy(
        "source_no", "member_no", "sheet_no", "row_no").collect()]


def test_table_scope_cut(plan):
    cut = plan.cut
    assert _keys(cut, "T_ONE") == ["1", "2"]
    assert _keys(cut, "T_TWO") == ["1"]
    assert _keys(cut, "T_LEAD") == []
    assert _keys(cut, "T_SPACE") == ["1", " ", "2"]


def test_sheet_scope_cut(plan):
    cut = plan.cut_per_sheet
    assert _keys(cut, "T_ONE") == ["1", "2"]
    assert _keys(cut, "T_TWO") == ["1", "2", "3"]
    assert _keys(cut, "T_LEAD") == ["2"]


def test_repeated_staged_row_counts_once(plan):
    assert _keys(plan.cut, "T_ONE").count("1") == 1


def test_shared_workbook_two_sheets(plan):
    assert _keys(plan.prepared, "T_SHEET0") == ["a1", "a2"]
    assert _keys(plan.prepared, "T_SHEET1") == ["b1"]


def test_bind_clips_and_pads(plan):
    rows = {r.row_no: r.values for r in plan.bound.where(F.col("table_name") == "T_SPACE").collect()}
    assert rows[5] == ["2", "c"]
    assert rows[7] == ["3", ""]


def test_mixed_sources(plan):
    rows = plan.prepared.where(F.col("table_name") == "T_MIXED")
    got = sorted((r.source_no, r.member_no, r.sheet_no, r.values[0], r.values[1], r.values[2])
                 for r in rows.collect())
    # source 1 is a kept body decoded here, source 2 a zip whose member 1 is p/a.xlsx,
    # source 4 shares a server file name with another url but keeps its own rows.
    assert got == [
        (1, 0, 0, "k1", "Nonesuch", ""), (1, 0, 0, "k2", "", ""), (1, 0, 1, "k3", "x", "stray"),
        (2, 1, 0, "k1", "Nonesuch", ""), (2, 1, 0, "k2", "", ""), (2, 1, 1, "k3", "x", "stray"),
        (4, 0, 0, "d1", "n0", ""),
    ]
    rejected = {r.source_no: r.reason for r in checks.rejected_files(plan).where(
        F.col("table_name") == "T_MIXED").collect()}
    assert rejected == {0: "extension", 3: "no_success"}


def test_failures(plan):
    status = {r.table_name: r.reason for r in plan.table_status.collect()}
    assert status["T_MISSING"] == "missing_option"
    assert status["T_BADKEY"] == "index_col_not_in_structure"
    assert status["T_ONE"] is None
    assert plan.prepared.where(F.col("table_name").isin("T_MISSING", "T_BADKEY")).count() == 0


def test_validate_specs(plan):
    problems = {(r.table_name, r.problem, r.detail) for r in checks.validate_specs(plan).collect()}
    assert ("T_MISSING", "missing_option", "skip_row") in problems
    assert ("T_BADKEY", "index_col_not_in_structure", "Missing") in problems


def test_stack_ordinals_are_dense(plan):
    ords = [r.ordinal for r in plan.stacked.where(F.col("table_name") == "T_TWO").orderBy("ordinal").collect()]
    assert ords == list(range(len(ords)))


def test_small_row_blocks_give_the_same_rows(spark, plan):
    # Blocks of two rows split every sheet (banner rows included) into several blocks.
    small = LoadPlan(spark, plan.inputs, block_rows_log2=1)
    for stage_name in ("stacked", "cut", "cut_per_sheet", "prepared"):
        want = sorted(getattr(plan, stage_name).collect(), key=repr)
        got = sorted(getattr(small, stage_name).collect(), key=repr)
        assert got == want, stage_name
