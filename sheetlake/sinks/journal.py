"""The lasting record of loads: what each run prepared, where it came from and what became of it.

Each run has a folder with these parts, each written in one commit:

- rows: the prepared rows with their positions, which are kept beside the targets,
  since these hold declared columns only;
- sheets: the source, file and sheet that positions stand for;
- checks: an event for every source and table that could not be prepared;
- record: every table's outcome, all events and their number by severity.

A run that was stopped and is repeated under its id goes on with what it had prepared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.plans.events import EVENT_SCHEMA
from sheetlake.sinks.commits import committed, read_committed, write_once

ROW_SCHEMA = "source_no int, member_no int, sheet_no int, row_no bigint, values array<string>, table_name string"
SHEET_SCHEMA = (
    "table_name string, source_no int, member_no int, sheet_no int, member_name string, sheet_name string, "
    "url string, fetch_id bigint, file_name string"
)
OUTCOME_SCHEMA = "table_name string, outcome string, rows_before bigint, prepared bigint, rows_after bigint, errors bigint"
RECORD_SCHEMA = f"run string, kind string, {OUTCOME_SCHEMA}, stage string, level string, message string, events bigint"


class LoadJournal:
    """The records of all runs below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _part(self, run: str, part: str) -> str:
        return f"{self.root}/run={run}/{part}"

    def keep_rows(self, run: str, prepared: DataFrame) -> DataFrame:
        """The rows that the run loads: those kept when it was first tried, else `prepared`."""
        write_once(prepared.select("table_name", "source_no", "member_no", "sheet_no", "row_no", "values"), self._part(run, "rows"), ["table_name"])
        return self.rows(run)

    def rows(self, run: str) -> DataFrame:
        return read_committed(self.spark, self._part(run, "rows"), ROW_SCHEMA)

    def keep_sheets(self, run: str, origins: DataFrame) -> None:
        write_once(origins, self._part(run, "sheets"))

    def sheets(self, run: str) -> DataFrame:
        return read_committed(self.spark, self._part(run, "sheets"), SHEET_SCHEMA)

    def has_rows(self, run: str) -> bool:
        return bool(committed(self.spark, self._part(run, "rows")))

    def keep_checks(self, run: str, events: DataFrame) -> DataFrame:
        """The events of the run's preparation: those kept when it was first tried, else `events`."""
        write_once(events, self._part(run, "checks"))
        return read_committed(self.spark, self._part(run, "checks"), EVENT_SCHEMA)

    def write_record(self, run: str, outcomes: DataFrame, events: DataFrame, severities: DataFrame) -> None:
        parts = {"outcome": outcomes, "event": events, "severity": severities}
        rows = self.spark.createDataFrame([], RECORD_SCHEMA)
        for kind, part in parts.items():
            rows = rows.unionByName(part.withColumns({"run": F.lit(run), "kind": F.lit(kind)}), allowMissingColumns=True)
        write_once(rows.coalesce(1), self._part(run, "record"))

    def _record(self, kind: str, run: str | None) -> DataFrame:
        return read_committed(self.spark, self._part(run or "*", "record"), RECORD_SCHEMA).where(F.col("kind") == kind)

    def outcomes(self, run: str | None = None) -> DataFrame:
        """run and one row per table: its outcome, rows before and after, prepared rows and errors."""
        return self._record("outcome", run).select("run", "table_name", "outcome", "rows_before", "prepared", "rows_after", "errors")

    def events(self, run: str | None = None) -> DataFrame:
        return self._record("event", run).select("run", "table_name", "stage", "level", "message")

    def severities(self, run: str | None = None) -> DataFrame:
        """run, level, events: how many errors and warnings each run had."""
        return self._record("severity", run).select("run", "level", "events")
