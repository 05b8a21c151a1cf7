"""Loads into targets: what they store, what they leave alone and what they record (all values made up)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from folder import at, grid_rows, spec, write_folder
from sheetlake.inputs import Inputs
from sheetlake.operators.audit import tables_not_stored
from sheetlake.operators.changes import list_moves, moved_columns
from sheetlake.plans.load import load_tables, stored_content, stored_values, structures_of, traced_content
from sheetlake.plans.prepare import LoadPlan
from sheetlake.sinks.journal import LoadJournal
from sheetlake.sinks.targets import CatalogTargets, ParquetTargets, to_stored

U = "https://files.example.org/"
TABLES = {
    "T_GOOD": [["1", "a"], ["2", "nan"], ["2", "nan"]],
    "T_OTHER": [["o", "b"]],
    "T_EMPTY": [["", "a"]],
    "T_FAILED": [["1", "a"]],
}


@pytest.fixture(scope="module")
def plan(spark):
    specs = [spec(t, ["Key", "Name"], "Key", [U + t], skip_row=[] if t == "T_FAILED" else [1]) for t in TABLES]
    fetches = [(i, 1, U + t, at(1), 200, "x", f'attachment; filename="{t}.xlsx"', None, None) for i, t in enumerate(TABLES)]
    fetches.append((9, 1, U + "report", at(1), 200, "x", 'attachment; filename="report.pdf"', None, None))
    specs.append(spec("T_SKIPPED", ["Key"], "Key", [U + "report", U + "never"]))
    rows = [row for i, cells in enumerate(TABLES.values()) for row in grid_rows(i, {0: ("Sheet", [["banner"], *cells])})]
    return LoadPlan(spark, Inputs(spark, write_folder(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), specs, fetches=fetches, rows=rows)))


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def held(targets, plan, before=None):
    rows = stored_values(targets, structures_of(plan.inputs.specs), before).collect()
    return sorted((r.table_name, *r["values"]) for r in rows)


def seed(spark, targets, *tables):
    rows = spark.createDataFrame([(["old"],), (["old"],)], "values array<string>")
    for table in tables:
        targets.refresh(to_stored(rows, ["Key", "Name"]), table, "seed")


NEW = [("T_GOOD", "1", "a"), ("T_GOOD", "2", None), ("T_GOOD", "2", None), ("T_OTHER", "o", "b")]
OLD = {t: [(t, "old", None)] * 2 for t in TABLES}


def test_refresh_replaces_only_what_was_prepared(spark, plan, root):
    targets, journal = ParquetTargets(spark, root), LoadJournal(spark, f"{root}/journal")
    seed(spark, targets, "T_GOOD", "T_EMPTY", "T_FAILED")
    for run in ("first", "second"):
        load_tables(plan, targets, run=run, journal=journal)
        assert held(targets, plan) == sorted(NEW + OLD["T_EMPTY"] + OLD["T_FAILED"])
    assert held(targets, plan, before="second") == held(targets, plan)
    assert targets.read("T_GOOD").columns == ["Key", "Name"]
    outcomes = {(r.run, r.table_name): tuple(r)[2:] for r in journal.outcomes().collect()}
    assert len(outcomes) == 10  # both runs are on record
    assert {t: row for (run, t), row in outcomes.items() if run == "first"} == {
        "T_GOOD": ("success", 2, 3, 3, 0), "T_OTHER": ("success", 0, 1, 1, 0), "T_EMPTY": ("refused_empty", 2, 0, 2, 0),
        "T_FAILED": ("failed", 2, None, 2, 1), "T_SKIPPED": ("refused_empty", 0, 0, 0, 2),
    }
    assert outcomes["second", "T_GOOD"] == ("success", 3, 3, 3, 0)
    errors = {(r.table_name, r.stage) for r in journal.events("first").where("level = 'ERROR'").collect()}
    assert errors == {("T_FAILED", "prepare"), ("T_SKIPPED", "route"), ("T_SKIPPED", "fetch")}
    assert {r.level: r.events for r in journal.severities("first").collect()} == {"ERROR": 3, "WARNING": 3}
    traced = {(r.table_name, r.row_no, r.fetch_id, r.sheet_name, *r["values"]) for r in traced_content(plan.inputs.specs, targets, journal).collect()}
    assert traced == {
        ("T_GOOD", 1, 0, "Sheet", "1", "a"), ("T_GOOD", 2, 0, "Sheet", "2", None), ("T_GOOD", 3, 0, "Sheet", "2", None),
        ("T_OTHER", 1, 1, "Sheet", "o", "b"), ("T_EMPTY", None, None, None, "old", None), ("T_FAILED", None, None, None, "old", None),
    }


def test_stopped_append_is_finished_without_adding_twice(spark, plan, root):
    class Stop(BaseException):
        pass

    class Stopping(ParquetTargets):
        def append(self, stored, table, run):
            if table == "T_OTHER":
                raise Stop
            super().append(stored, table, run)

    journal = LoadJournal(spark, f"{root}/journal")
    seed(spark, ParquetTargets(spark, root), "T_GOOD", "T_OTHER")
    with pytest.raises(Stop):
        load_tables(plan, Stopping(spark, root), "append", run="a", journal=journal)
    targets = ParquetTargets(spark, root)
    for _ in range(2):
        outcomes = {o.table_name: (o.status, o.before, o.prepared, o.stored) for o in load_tables(plan, targets, "append", run="a", journal=journal).outcomes}
        assert held(targets, plan) == sorted(NEW + OLD["T_GOOD"] + OLD["T_OTHER"])
        assert outcomes["T_GOOD"] == ("success", 2, 3, 5) and outcomes["T_OTHER"] == ("success", 2, 1, 3)
    load_tables(plan, targets, "append", run="b", journal=journal)
    assert held(targets, plan) == sorted(NEW * 2 + OLD["T_GOOD"] + OLD["T_OTHER"])
    rows = stored_content(plan.inputs.specs, targets, journal).where("table_name = 'T_GOOD' and row_no is not null")
    assert {r["count"] for r in rows.groupBy("row_no").count().collect()} == {2}


def test_a_table_that_cannot_be_written_fails_alone(spark, plan, root):
    class OneBroken(ParquetTargets):
        def refresh(self, stored, table, run):
            if table == "T_GOOD":
                stored = stored.withColumn("Key", F.raise_error(F.lit("disk full")).cast("string"))
            super().refresh(stored, table, run)

    seed(spark, ParquetTargets(spark, root), "T_GOOD")
    result = load_tables(plan, OneBroken(spark, root))
    outcomes = {o.table_name: o for o in result.outcomes}
    broken = outcomes["T_GOOD"]
    assert (broken.status, broken.before, broken.stored) == ("failed", 2, 2) and "disk full" in broken.error
    assert outcomes["T_OTHER"].status == "success"
    assert held(ParquetTargets(spark, root), plan) == sorted(OLD["T_GOOD"] + NEW[3:])
    assert result.events.where("table_name = 'T_GOOD' and level = 'ERROR' and message like 'write failed%'").count() == 1


def test_catalog_tables_keep_their_definition(spark, plan):
    name = f"loads_{tempfile.mkdtemp(dir='/tmp').rpartition('/')[2]}".lower()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='run-', dir='/tmp')}'")
    targets = CatalogTargets(spark, name)
    spark.sql(f"CREATE TABLE {name}.T_GOOD (Name STRING, Key STRING) USING parquet")
    for mode, rows in (("refresh", 3), ("append", 6), ("refresh", 3)):
        load_tables(plan, targets, mode)
        assert targets.count("T_GOOD") == rows
    assert targets.read("T_GOOD").columns == ["Name", "Key"]
    assert sorted(r.Key for r in targets.read("T_GOOD").collect()) == ["1", "2", "2"]


def test_tables_that_their_latest_run_did_not_store(spark, plan):
    done = "Successfully stored in database!"
    log = [("T_GOOD", 1, f"T_GOOD: {done}"), ("T_GOOD", 2, "T_GOOD: Downloading"), ("T_OTHER", 1, "x"), ("T_OTHER", 2, f"T_OTHER: {done}"),
           ("T_OTHER", 2, "T_OTHER: more"), ("T_EMPTY", 3, done), (None, 9, f"T_EMPTY: {done}"), ("T_GONE", 1, "x")]
    found = tables_not_stored(plan.inputs.specs, spark.createDataFrame(log, "table_name string, run_id bigint, message string"))
    assert sorted(r.table_name for r in found.collect()) == ["T_EMPTY", "T_FAILED", "T_GOOD", "T_SKIPPED"]


def test_list_moves_and_moved_columns(spark):
    specs = spark.createDataFrame([(t, ["BIN", "Name"], "BIN", None) for t in "AB"],
                                  "table_name string, structure array<string>, index_col string, nvar_cols array<string>")
    rows = lambda *r: spark.createDataFrame([(t, [b, n]) for t, b, n in r], "table_name string, values array<string>")
    before = rows(("A", "1", "x"), ("A", "2", "y"), ("B", "1", "x"), ("B", " 3", None), ("A", None, "z"))
    after = rows(("A", "x", "1"), ("A", "y", "2"), ("A", "1", None), ("B", "1", "x"), ("B", "1", "x"), ("B", "3", ""))
    moves = {(r.table_name, r.BIN, r.move, tuple(r.lists_now)) for r in list_moves(before, after, specs, 2).collect()}
    assert moves == {("A", "2", "left", ()), ("A", "x", "joined", ("A",)), ("A", "y", "joined", ("A",)), ("B", " 3", "left", ()), ("B", "3", "joined", ("B",))}
    columns = {tuple(r) for r in moved_columns(before, after, specs, 2).collect()}
    assert columns == {("A", 0, "BIN", 3, 1, 1, 2, True), ("A", 1, "Name", 2, 0, 0, 2, True), ("B", 0, "BIN", 2, 1, 0, 1, False), ("B", 1, "Name", 1, 1, 1, 1, False)}
