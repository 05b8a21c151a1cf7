"""Loads from folders that others have filled (all files made up)."""

import os
import tempfile

from builders import xlsx_bytes, zip_bytes
from folder import SPEC_SCHEMA, spec
from sheetlake.plans.landed import LandedPlan, loaded_files, read_files, scan_files
from sheetlake.plans.load import load_tables
from sheetlake.sinks.journal import LoadJournal
from sheetlake.sinks.targets import ParquetTargets


def book(*keys):
    return xlsx_bytes([("Sheet", {i: {0: key, 1: f"n{key}"} for i, key in enumerate(("banner", *keys))})])


FILES = {
    "T_GOOD": {"b 10%.xlsx": book("3"), "a#1.zip": zip_bytes([("x.xlsx", book("1")), ("notes.txt", b"x"), ("y.xlsx", book("2"))]),
               "c.xlsx": b"", "d.pdf": b"x", "e.pdf": b"", "_late.xlsx": book("9")},
    "T_BROKEN": {"a.xlsx": book("1"), "b.zip": b"not an archive", "c.xlsx": b"not a workbook", "d.zip": zip_bytes([("x.xlsx", b"?")])},
    "T_OPTIONS": {"a.xlsx": book("1"), "b.xlsx": b"?"},
    "T_OTHER": {"a.xlsx": book("1")},
    "T_GOOD/deeper": {"z.xlsx": book("8")},
}


def test_load_from_folders(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table, files in FILES.items():
        os.makedirs(f"{root}/in/{table}")
        for name, body in files.items():
            with open(f"{root}/in/{table}/{name}", "wb") as file:
                file.write(body)
    specs = [spec(t, ["Key", "Name"], "Key", [], skip_row=[] if t == "T_OPTIONS" else [1, 0])
             for t in ("T_GOOD", "T_BROKEN", "T_OPTIONS", "T_NOTHING")]
    plan = LandedPlan(spark, spark.createDataFrame(specs, SPEC_SCHEMA), f"{root}/in")
    targets, journal = ParquetTargets(spark, f"{root}/targets"), LoadJournal(spark, f"{root}/journal")
    result = load_tables(plan, targets, journal=journal)
    rows = loaded_files(plan, targets, journal).collect()
    assert {(r.file_name, r.member_no, r.sheet_no, r.row_no, *r["values"]) for r in rows if r.error is None} == {
        ("a#1.zip", 0, 0, 1, "1", "n1"), ("a#1.zip", 2, 0, 1, "2", "n2"), ("b 10%.xlsx", 0, 0, 1, "3", "n3")}
    faults = sorted((r.table_name, r.file_name, r.error) for r in rows if r.error is not None)
    assert faults == [
        ("T_BROKEN", "b.zip", "unreadable_archive"), ("T_BROKEN", "c.xlsx", "unreadable_workbook"), ("T_BROKEN", "d.zip", "unreadable_workbook"),
        ("T_GOOD", "c.xlsx", "empty_file"), ("T_GOOD", "d.pdf", "extension"), ("T_GOOD", "e.pdf", "empty_file"),
        ("T_OPTIONS", "b.xlsx", "unreadable_workbook"),
    ]
    assert {o.table_name: o.status for o in result.outcomes} == {
        "T_GOOD": "success", "T_BROKEN": "failed", "T_OPTIONS": "failed", "T_NOTHING": "failed"}
    events = result.events.where("level = 'ERROR' and stage <> 'prepare'").collect()
    assert len(events) == len(faults) and any("e.pdf" in e.message and "empty_file" in e.message for e in events)
    assert {r.file_name for r in scan_files(spark, f"{root}/in", "*.zip").collect()} == {"a#1.zip", "b.zip", "d.zip"}
    assert "content" not in read_files(spark, f"{root}/in").select("file_name", "length")._jdf.queryExecution().executedPlan().toString().lower()


def test_empty_folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert scan_files(spark, root).collect() == []
