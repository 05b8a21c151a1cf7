"""Plan shapes of the row stages, and properties that must hold for any input."""

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetlake import jobs
from sheetlake.functions import names as N
from sheetlake.functions import text as T
from sheetlake.inputs import Inputs
from sheetlake.plans.prepare import LoadPlan
from sheetlake.sources.archives import member_extension


GRID_EXCHANGE = re.compile(r"hashpartitioning\(fetch_id#\d+L, member_no#\d+, sheet_no#\d+")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_stages_shape(spark, sf001):
    plan = LoadPlan(spark, Inputs(spark, sf001))
    prepared = _plan_text(plan.prepared)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas"):
        assert python_node not in prepared
    # The grid is shuffled once, by file, member and sheet; nothing else moves whole rows.
    assert len(GRID_EXCHANGE.findall(prepared)) == 1
    # The per-sheet cut is an aggregate joined back, not a window over a whole sheet.
    per_sheet = _plan_text(plan.cut_per_sheet)
    assert len(GRID_EXCHANGE.findall(per_sheet)) == 1
    assert "Window" not in per_sheet
    # Rows are numbered within blocks of a sheet, on the grid's own exchange.
    stacked = _plan_text(plan.stacked)
    assert len(GRID_EXCHANGE.findall(stacked)) == 1
    windows = [line for line in stacked.splitlines() if "Window [" in line]
    assert windows and all("block" in line for line in windows)


def test_names_and_classes_are_found_without_reading_bodies(spark, sf001):
    schemas = re.findall(r"ReadSchema: (\S+)", _plan_text(jobs.dry_run_sources(spark, sf001)))
    assert schemas and not any("body" in schema for schema in schemas)


def test_no_window_spans_a_table(spark, sf001):
    plan = LoadPlan(spark, Inputs(spark, sf001))
    for df in (plan.prepared, plan.cut_per_sheet, plan.stacked):
        for line in _plan_text(df).splitlines():
            if "Window [" in line:
                # Windows over data rows are partitioned at least by sheet.
                assert "sheet_no" in line or "page_url" in line or "table_name" in line


TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_escape_round_trip_property(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select(
        "i", "v", T.unescape_unicode(T.escape_unicode(F.col("v"))).alias("back"),
        F.length(T.coerce_charset(F.col("v"))).alias("coerced_len"), F.length("v").alias("len"),
    ).collect()
    for r in out:
        assert r.back == r.v
        assert r.coerced_len == r.len


NAME = st.text(alphabet=string.ascii_letters + "./_-", max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(NAME, min_size=1, max_size=40))
def test_extension_rule_matches_on_both_sides(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "f string")
    for r in df.select("f", N.extension(F.col("f")).alias("e")).collect():
        assert r.e == member_extension(r.f)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    rows = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        plan = LoadPlan(spark, Inputs(spark, sf001))
        rows.append(sorted((r.table_name, r.source_no, r.member_no, r.sheet_no, r.row_no, tuple(r.values))
                           for r in plan.prepared.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows[0] == rows[1]
