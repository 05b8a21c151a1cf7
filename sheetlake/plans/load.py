"""Loading prepared tables into targets, with reconciliation and a lasting record.

A run first stages every table's prepared rows in one write (partitioned by
table), so all files are fetched, decoded and validated before any target is
touched. It then writes each table from its staged partition (partition
pruning keeps each write to its own rows): failed tables and, on refresh,
tables whose cut left no rows are not written. Finally stored counts are
compared with prepared counts, which Spark takes while it writes, and every
outcome and event goes into the journal.

The loop over tables runs on the driver over specs (configuration, one entry
per declared table); all row work stays in Spark jobs.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sheetlake.plans.events import EVENT_SCHEMA, plan_events, severity_summary
from sheetlake.plans.prepare import TABLE_ROW, LoadPlan
from sheetlake.session import small_side
from sheetlake.sinks.journal import OUTCOME_SCHEMA, SHEET_SCHEMA, LoadJournal
from sheetlake.sinks.targets import ParquetTargets, from_stored, to_stored


@dataclass
class TableOutcome:
    table_name: str
    status: str
    before: int
    prepared: int | None
    stored: int
    error: str | None = None


@dataclass
class LoadResult:
    run: str
    journal: LoadJournal
    outcomes: list[TableOutcome]

    @property
    def events(self) -> DataFrame:
        return self.journal.events(self.run).drop("run")

    @property
    def reconcile(self) -> DataFrame:
        return self.journal.outcomes(self.run).select(
            "table_name", "prepared", F.col("rows_after").alias("stored"), F.col("outcome").alias("status")
        )


def structures_of(specs: DataFrame) -> dict[str, list[str]]:
    """Each declared table's column names."""
    return {r.table_name: list(r.structure or []) for r in specs.select("table_name", "structure").collect()}


def load_tables(plan: LoadPlan, targets, mode: str = "refresh", allow_empty: bool = False, run: str | None = None,
                journal: LoadJournal | None = None, parallel: int = 8) -> LoadResult:
    """Load every declared table into `targets` (mode 'refresh' or 'append').

    Refresh replaces a table's content; an empty prepared table is refused
    unless `allow_empty`. Append adds rows and checks the change in stored
    count against the prepared count. A failed table's target is untouched. An
    error while one table is written fails that table alone.
    Tables are independent, so up to `parallel` of them are written at once
    (each write is its own Spark job over its table's staged partition).

    `run` names the run in the `journal`. A run that was stopped is finished by
    repeating it with its name: it goes on with the rows that it had prepared, and Parquet
    targets that it had written stay as they are.
    """
    run = run or uuid.uuid4().hex
    journal = journal or LoadJournal(plan.spark, f"{plan.work_dir}/journal")
    parts = [(journal.keep_rows, plan.prepared), (journal.keep_sheets, plan.sheet_origins), (journal.keep_checks, plan_events(plan))]
    with ThreadPoolExecutor(len(parts)) as pool:
        staged, _, checks = pool.map(lambda part: part[0](run, part[1]), parts)
    found = {r.table_name: r for r in checks.groupBy("table_name").agg(
        F.count("*").alias("errors"), F.max(F.col("stage") == "prepare").alias("failed")).collect()}
    filled = {r.table_name for r in staged.select("table_name").distinct().collect()}
    structures = structures_of(plan.inputs.specs)

    def one(table: str) -> TableOutcome:
        before = targets.count(table, before=run)
        if table in found and found[table].failed:
            return TableOutcome(table, "failed", before, None, before)
        if table not in filled and not (mode == "refresh" and allow_empty):
            return TableOutcome(table, "refused_empty" if mode == "refresh" else "success", before, 0, before)
        rows = staged.where(F.col("table_name") == table)
        if targets.stored_by(table, run):
            prepared = rows.count()
        else:
            written = Observation()
            write = targets.refresh if mode == "refresh" else targets.append
            write(to_stored(rows, structures[table]).observe(written, F.count(F.lit(1)).alias("rows")), table, run)
            prepared = written.get["rows"]
        after = targets.count(table)
        change = after - (before if mode == "append" else 0)
        return TableOutcome(table, "success" if change == prepared else "mismatch", before, prepared, after)

    def attempt(table: str) -> TableOutcome:
        try:
            return one(table)
        except Exception as error:  # whatever a store or its data raises concerns this table only
            return TableOutcome(table, "failed", *_counts_after_error(targets, table, run), str(error)[:500])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        outcomes = list(pool.map(attempt, sorted(structures)))
    spark = plan.spark
    events = checks.unionByName(spark.createDataFrame([_event(o, mode) for o in outcomes], EVENT_SCHEMA))
    rows = [(o.table_name, o.status, o.before, o.prepared, o.stored, found[o.table_name].errors if o.table_name in found else 0)
            for o in outcomes]
    journal.write_record(run, spark.createDataFrame(rows, OUTCOME_SCHEMA), events, severity_summary(events))
    return LoadResult(run, journal, outcomes)


def _counts_after_error(targets, table: str, run: str) -> tuple[int | None, None, int | None]:
    """Rows before and after a failed write, as the target holds them; unknown if it cannot be read."""
    try:
        return targets.count(table, before=run), None, targets.count(table)
    except Exception:
        return None, None, None


def _event(o: TableOutcome, mode: str) -> tuple[str, str, str, str]:
    """What the load did with a table; errors of its preparation have events of their own."""
    if o.error:
        return o.table_name, "load", "ERROR", f"write failed: {o.error}"
    if o.status == "mismatch":
        return o.table_name, "reconcile", "ERROR", f"{mode}: {o.prepared} rows prepared, {o.before} stored before, {o.stored} after"
    if o.status == "failed":
        return o.table_name, "load", "WARNING", "table failed; its target keeps its rows"
    if o.status == "refused_empty":
        return o.table_name, "load", "WARNING", "no rows after the cut; refresh refused"
    return o.table_name, "reconcile", "INFO", f"{mode}: {o.prepared} rows stored"


def stored_values(targets, structures: dict[str, list[str]], before: str | None = None) -> DataFrame:
    """table_name and values of every row that the targets hold, or held before a run; empty values are null."""
    held = {table: targets.read(table, before) for table in sorted(structures)}
    parts = [from_stored(rows, table, structures[table]) for table, rows in held.items() if rows is not None]
    return reduce(DataFrame.unionByName, parts, targets.spark.createDataFrame([], "table_name string, values array<string>"))


def traced_content(specs: DataFrame, targets: ParquetTargets, journal: LoadJournal) -> DataFrame:
    """Every target's rows with the positions, files and sheets that they were prepared from.

    Targets hold no positions, so those of the runs that stored the content are joined by
    table and values; equal rows of a table are interchangeable. Rows of runs that the
    journal does not know have null in all these columns.
    """
    structures = structures_of(specs)
    by_run = defaultdict(list)
    for table in sorted(structures):
        for part in targets.parts(table):
            by_run[part.run].append((table, from_stored(targets.read_part(part), table, structures[table])))
    content = targets.spark.createDataFrame([], f"{SHEET_SCHEMA}, row_no bigint, values array<string>")
    for run, parts in by_run.items():
        stored = reduce(DataFrame.unionByName, [rows for _, rows in parts])
        if journal.has_rows(run):
            filled = F.transform("values", lambda v: F.nullif(v, F.lit("")))
            positions = journal.rows(run).where(F.col("table_name").isin([table for table, _ in parts]))
            stored = positions.withColumn("values", filled).join(stored.distinct(), ["table_name", "values"]).join(
                small_side(journal.sheets(run)), ["table_name", "source_no", "member_no", "sheet_no"]
            )
        content = content.unionByName(stored, allowMissingColumns=True)
    return content


def stored_content(specs: DataFrame, targets: ParquetTargets, journal: LoadJournal) -> DataFrame:
    """Every target's rows with their positions, in the prepared shape; empty values are null."""
    return traced_content(specs, targets, journal).select(*TABLE_ROW)


def with_copies(content: DataFrame) -> DataFrame:
    """One row per distinct stored row with the number of times it is stored."""
    return content.groupBy(*TABLE_ROW).agg(F.count("*").alias("copies"))


def table_counts(specs: DataFrame, targets, table_name: str | None = None) -> DataFrame:
    """Rows each declared target holds (0 when it holds none); one table if named."""
    names = [n for n in sorted(structures_of(specs)) if table_name in (None, n)]
    return targets.spark.createDataFrame([(n, targets.count(n)) for n in names], "table_name string, rows bigint")
