"""Typed tables, linked companies and the history of targets (all values made up)."""

import datetime as dt
import tempfile

from sheetlake.operators.owners import affiliated_taxpayers
from sheetlake.operators.typed import column_types, publish
from sheetlake.sinks.history import TargetHistory, without_numbering

SPEC = "table_name string, structure array<string>, index_col string, nvar_cols array<string>"
ROWS = "table_name string, values array<string>"

# Values of one column each, its type, and what it is published as.
COLUMNS = [
    (["1", " -20 ", "", "NA"], "int", [1, -20, None, None]),
    (["0", "-0", "123456789", "0"], "int", [0, 0, 123456789, 0]),
    (["1", "1.50", "1.5", "-0.0"], "double", [1.0, 1.5, 1.5, -0.0]),
    (["1234567890", "1", "1", "1"], "string", ["1234567890", "1", "1", "1"]),
    (["007", "7", "7 ", ""], "string", ["007", "7", "7 ", None]),
    (["29.02.2024", "2024-02-29 00:00:00", "nan", "01.01.0001"], "date", [dt.date(2024, 2, 29)] * 2 + [None, dt.date(1, 1, 1)]),
    (["29.02.2023", "", "", ""], "string", ["29.02.2023", None, None, None]),
    (["01.01.0000", "", "", ""], "string", ["01.01.0000", None, None, None]),
    (["1\n", "2.", "", ""], "string", ["1\n", "2.", None, None]),
    (["", "None", "　", "#N/A"], "string", [None] * 4),
    (["1" * 20 + ".5", "", "", ""], "double", [float("1" * 20 + ".5"), None, None, None]),
]


def test_published_types(spark):
    names = [f"c{i}" for i in range(len(COLUMNS))]
    specs = spark.createDataFrame([("T", names, "c0", None), ("T_EMPTY", ["c"], "c", None)], SPEC)
    rows = spark.createDataFrame([("T", [values[i] for values, _, _ in COLUMNS]) for i in range(4)], ROWS)
    types = column_types(rows, specs, 2)
    found = {r.col_no: (r.type, r.filled, r.distinct_values) for r in types.collect()}
    for i, (_, kind, published) in enumerate(COLUMNS):
        filled = [v for v in published if v is not None]
        assert found[i] == (kind, len(filled), len(set(filled))), COLUMNS[i]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert publish(rows, types, root) == ["T"]
    stored = spark.read.parquet(f"{root}/T")
    assert [t for _, t in stored.dtypes] == [kind for _, kind, _ in COLUMNS]
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(map(key, stored.collect())) == sorted(map(key, zip(*[published for _, _, published in COLUMNS])))


def test_companies_linked_over_a_chain(spark):
    n = lambda i: f"{i:012d}"
    specs = spark.createDataFrame([(t, ["BIN", "owner_IIN"], "BIN", None) for t in ("A", "B")] + [("C", ["BIN"], "BIN", None)], SPEC)
    chain = [("A", [n(i), n(i + 1)]) for i in range(10, 40)]
    rows = chain + chain[:3] + [("B", [n(12) + " ", "NA"]), ("B", [n(5), ""]), ("B", [n(7), n(7)]), ("B", ["NA", n(8)]), ("B", ["12", n(9)]), ("C", [n(6)])]
    got = affiliated_taxpayers(spark.createDataFrame(rows, ROWS), specs, 3).collect()
    want = {(n(i), n(10), 30, 30, ("A", "B") if i == 12 else ("A",)) for i in range(10, 40)}
    assert {(*r[:4], tuple(r.lists)) for r in got} == want | {(n(5), n(5), 1, 0, ("B",)), (n(7), n(7), 1, 1, ("B",))}
    assert affiliated_taxpayers(spark.createDataFrame([], ROWS), specs, 3).collect() == []


def test_history_over_several_runs(spark):
    specs = spark.createDataFrame([("T", ["Num", "Key"], "Key", None)], SPEC)
    rows = lambda *keys: without_numbering(spark.createDataFrame([("T", [str(i), k]) for i, k in enumerate(keys)], ROWS), specs)
    history = TargetHistory(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    held = spark.createDataFrame([("T", ["1", "a"], 1), ("T", ["2", "a"], 2), ("T", ["3", ""], 2)], f"{ROWS}, run bigint")
    history.begin(without_numbering(held, specs))
    for run, keys in ((5, ("a", "b")), (6, ("b", "b", None)), (6, ("other",)), (8, ("a", "b", "b"))):
        history.record(run, rows(*keys))
    assert {(r["values"][0], r.first_run, r.removed_run, r.copies) for r in history.versions().collect()} == {
        ("a", 1, None, 1), (None, 2, 8, 1), ("b", 5, None, 2)}
    content = lambda run: {(r["values"][0], r.copies) for r in history.content(run).collect()}
    assert [content(run) for run in (4, 5, 7, 8)] == [
        {("a", 2), (None, 1)}, {("a", 1), ("b", 1)}, {("b", 2), (None, 1)}, {("a", 1), ("b", 2)}]
    assert history.changes().where("run = 8").count() == 2
