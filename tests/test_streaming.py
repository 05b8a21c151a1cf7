"""Streams over made-up inputs split into several files, with repeats and a restart."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from builders import xlsx_bytes
from folder import FETCH_SCHEMA, LOG_SCHEMA, ROW_SCHEMA, at, grid_rows, spec, write_folder
from sheetlake.inputs import Inputs
from sheetlake.operators.audit import severity_counts
from sheetlake.plans.prepare import LoadPlan
from sheetlake.streaming import new_files, run_severity, staged_rows

U = "https://files.example.org/"
BANNER = [["Made-up title"], [], ["Key", "Name"]]


def _split(spark, rows, schema, parts, path):
    """Write rows as `parts` files in shuffled order; returns the files' folder."""
    random.Random(7).shuffle(rows)
    for i in range(parts):
        chunk = rows[i::parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/tmp{i}")
    return path


def _files_in_order(spark, src, dst, names):
    import glob
    import shutil
    for k, name in enumerate(names):
        (part,) = glob.glob(f"{src}/{name}/part-*.parquet")
        shutil.copy(part, f"{dst}/f{k:03d}.parquet")


def test_run_severity_stream_matches_batch(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    levels = ["INFO", "ERROR", "WARNING", "DEBUG", "ERROR"]
    log = [(i, i % 3, t0 + dt.timedelta(minutes=i), levels[i % 5], "loader", None, "made-up")
           for i in range(60)]
    log += log[:10]  # repeated records
    log += [(100, 1, t0 - dt.timedelta(minutes=5), "ERROR", "loader", None, "late"),  # logged late
            (101, 1, t0 - dt.timedelta(days=60), "ERROR", "loader", None, "very late")]
    src = _split(spark, list(log), LOG_SCHEMA, 4, f"{work}/parts")
    import os
    os.makedirs(f"{work}/in")
    _files_in_order(spark, src, f"{work}/in", [f"tmp{i}" for i in range(4)])
    got = run_severity.run_severity(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    want = severity_counts(spark.createDataFrame(log, LOG_SCHEMA))
    assert sorted(got.collect()) == sorted(want.collect())


def test_staged_rows_stream_with_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    specs = [spec("T_A", ["Key", "Name"], "Key", [U + "a.xlsx"], skip_row=[3]),
             spec("T_B", ["Key", "Name"], "Key", [U + "b.xlsx"], skip_row=[3])]
    fetches = [(1, 1, U + "a.xlsx", at(1), 200, "x", 'attachment; filename="a.xlsx"', None, None),
               (2, 1, U + "b.xlsx", at(1), 200, "x", 'attachment; filename="b.xlsx"', None, None)]
    rows = grid_rows(1, {0: ("S", BANNER + [["1", "a"], ["2", "b"], [], ["note"]]),
                         1: ("S2", BANNER + [["3", "c"]])})
    rows += grid_rows(2, {0: ("S", BANNER + [["", "blank key first"], ["9", "z"]])})
    folder = write_folder(spark, f"{work}/folder", specs=specs, fetches=fetches, rows=rows)
    stream_rows = rows + rows[:5]
    src = _split(spark, list(stream_rows), ROW_SCHEMA, 6, f"{work}/parts")
    import os
    os.makedirs(f"{work}/in")
    inputs = Inputs(spark, folder)
    _files_in_order(spark, src, f"{work}/in", [f"tmp{i}" for i in range(3)])
    staged_rows.staged_rows(spark, inputs, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    _files_in_order(spark, src, f"{work}/in", [f"tmp{i}" for i in range(6)])
    got = staged_rows.staged_rows(spark, inputs, f"{work}/in", f"{work}/out", f"{work}/ck",
                                  max_files_per_trigger=1)
    want = LoadPlan(spark, inputs, decode_bodies=False).prepared
    assert sorted(map(_key, got.collect())) == sorted(map(_key, want.collect()))
    assert got.where(F.col("table_name") == "T_B").count() == 0


def _key(r):
    return (r.table_name, r.source_no, r.member_no, r.sheet_no, r.row_no, tuple(r.values))


def test_new_files_stream_quarantines(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    book = xlsx_bytes([("S", {0: {0: "a"}, 2: {0: "b"}})])
    fetches = [(1, 1, U + "a.xlsx", at(1), 200, "x", 'attachment; filename="a.xlsx"', None, book),
               (2, 1, U + "b.xlsx", at(1), 200, "x", 'attachment; filename="b.xlsx"', None, b"PK\x03\x04 made-up"),
               (3, 1, U + "c.pdf", at(1), 200, "x", 'attachment; filename="c.pdf"', None, b"%PDF made-up"),
               (4, 1, U + "d.xlsx", at(1), 503, "x", None, None, None)]
    src = _split(spark, list(fetches), FETCH_SCHEMA, 2, f"{work}/parts")
    import os
    os.makedirs(f"{work}/in")
    _files_in_order(spark, src, f"{work}/in", ["tmp0", "tmp1"])
    grid, quarantine = new_files.new_files(spark, f"{work}/in", f"{work}/out", f"{work}/ck", 1)
    assert sorted((r.fetch_id, r.row_no) for r in grid.collect()) == [(1, 0), (1, 1), (1, 2)]
    assert [(r.fetch_id, r.error) for r in quarantine.collect()] == [(2, "unreadable_workbook")]
    again, _ = new_files.new_files(spark, f"{work}/in", f"{work}/out", f"{work}/ck", 1)
    assert again.count() == 3
