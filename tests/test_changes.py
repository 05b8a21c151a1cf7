"""Key-level row changes between two loads (made-up rows)."""

import tempfile

from folder import SPEC_SCHEMA, at, grid_rows, spec, write_folder
from sheetlake import jobs
from sheetlake.operators.changes import row_changes, stored_differences

ROW = "table_name string, source_no int, member_no int, sheet_no int, row_no bigint, values array<string>"


def test_row_changes(spark):
    specs = spark.createDataFrame([spec("T", ["Key", "Name"], "Key", ["u"])], SPEC_SCHEMA)
    before = spark.createDataFrame([
        ("T", 0, 0, 0, 3, ["1", "a"]), ("T", 0, 0, 0, 4, ["2", "b"]), ("T", 0, 0, 0, 5, ["2", "c"]),
        ("T", 0, 0, 0, 6, ["3", "d"]), ("T", 0, 0, 0, 7, ["5", "e"]),
    ], ROW)
    after = spark.createDataFrame([
        ("T", 0, 0, 0, 3, ["1", "a"]), ("T", 0, 0, 0, 4, ["2", "c"]), ("T", 0, 0, 0, 9, ["2", "b"]),
        ("T", 0, 0, 0, 6, ["3", "D"]), ("T", 0, 0, 0, 8, ["4", "f"]), ("T", 0, 0, 0, 7, ["5", "e"]),
        ("T", 0, 0, 0, 10, ["5", "e"]),
    ], ROW)
    got = sorted(tuple(r) for r in row_changes(before, after, specs, 1).collect())
    # Key 2 holds the same two rows in another order: unchanged. Key 5 gained a copy.
    assert got == [("T", "3", "changed", 1, 1), ("T", "4", "added", 0, 1), ("T", "5", "changed", 1, 2)]
    removed = sorted(tuple(r) for r in row_changes(after, before, specs, 1).collect())
    assert ("T", "4", "removed", 1, 0) in removed


def test_differences_between_two_loads(spark):
    specs = spark.createDataFrame([spec("T", ["Key", "Name"], "Key", ["u"])], SPEC_SCHEMA)
    legacy = spark.createDataFrame([("T", 0, 0, 0, i, v) for i, v in enumerate([["1", "Fice"], ["2", None], ["3", "x"], ["4", None]])], ROW)
    current = spark.createDataFrame([("T", 0, 0, 0, i, v) for i, v in [(0, ["1", "Finance"]), (1, ["2", None]), (3, [None, "y"]), (4, ["5", "z"])]], ROW)
    got = sorted((tuple(r)[4:] for r in stored_differences(legacy, current, specs, 1).collect()), key=str)
    assert got == [
        (0, "value", 1, "Name", "Fice", "Finance"), (2, "only_legacy", None, None, None, None),
        (3, "value", 0, "Key", "4", None), (3, "value", 1, "Name", None, "y"), (4, "only_current", None, None, None, None),
    ]


def test_weekly_changes_of_a_table_whose_earlier_file_is_gone(spark):
    url = "https://files.example.org/t.xlsx"
    fetches = [(n, n, url, at(n), 200, "x", 'attachment; filename="t.xlsx"', None, None) for n in (1, 2)]
    rows = grid_rows(2, {0: ("S", [["1", "a"], ["2", "B"], ["4", "d"], ["5"]])})
    folder = write_folder(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                          specs=[spec("T", ["Key", "Name"], "Key", [url])], fetches=fetches, rows=rows)
    stored = [["1", "a"], ["2", "b"], ["3", "c"], ["5", None]]
    spark.createDataFrame([(i, "T", 1, v) for i, v in enumerate(stored)],
                          "row_id bigint, table_name string, run_id bigint, values array<string>") \
        .write.parquet(f"{folder}/target_rows.parquet")
    got = sorted(tuple(r) for r in jobs.weekly_changes(spark, folder).collect())
    assert got == [("T", "2", "changed", 1, 1), ("T", "3", "removed", 1, 0), ("T", "4", "added", 0, 1)]
