"""Profiles and audits of prepared tables and of the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.operators.columns import value_of, with_structure
from sheetlake.session import small_side

DEFAULT_LEVELS = ("ERROR", "WARNING")

# Reference SQL (DuckDB, tables as views) for `severity_counts` with the default levels.
SEVERITY_COUNTS_SQL = """
SELECT run_id, level, count(DISTINCT event_id) AS events
FROM run_log
WHERE level IN ('ERROR', 'WARNING')
GROUP BY run_id, level
"""

# Reference SQL (DuckDB, tables as views) for `run_summary`.
RUN_SUMMARY_SQL = """
WITH once AS (
  SELECT event_id, any_value(run_id) AS run_id, any_value(logged_at) AS logged_at,
         any_value(level) AS level
  FROM run_log GROUP BY event_id
), agg AS (
  SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
         count(*) FILTER (WHERE level = 'ERROR') AS error_count,
         count(*) FILTER (WHERE level = 'WARNING') AS warning_count,
         arg_min(event_id, (logged_at, event_id)) FILTER (WHERE level = 'ERROR') AS e_id,
         min(logged_at) FILTER (WHERE level = 'ERROR') AS e_at,
         arg_min(event_id, (logged_at, event_id)) FILTER (WHERE level = 'WARNING') AS w_id,
         min(logged_at) FILTER (WHERE level = 'WARNING') AS w_at
  FROM once GROUP BY run_id
)
SELECT run_id, started_at, ended_at, error_count, warning_count,
  CASE
    WHEN error_count > 0 AND warning_count > 0 AND (e_at < w_at OR (e_at = w_at AND e_id < w_id))
      THEN 'ERROR: ' || error_count || chr(10) || 'WARNING: ' || warning_count
    WHEN error_count > 0 AND warning_count > 0
      THEN 'WARNING: ' || warning_count || chr(10) || 'ERROR: ' || error_count
    WHEN error_count > 0 THEN 'ERROR: ' || error_count
    WHEN warning_count > 0 THEN 'WARNING: ' || warning_count
    ELSE '' END AS message
FROM agg
"""


def severity_counts(run_log: DataFrame, levels=DEFAULT_LEVELS) -> DataFrame:
    """Per run and level in `levels`: distinct event ids (repeated records count once)."""
    chosen = run_log.where(F.col("level").isin(*levels))
    return chosen.groupBy("run_id", "level").agg(F.countDistinct("event_id").alias("events"))


def run_summary(run_log: DataFrame) -> DataFrame:
    """One end-of-run message per run: error and warning counts and the time span.

    message lists 'LEVEL: n' for ERROR and WARNING when n > 0, in the order
    each level first appears by (logged_at, event_id), joined by newlines.
    """
    once = run_log.distinct()  # records sharing an event_id are exact copies

    def first(level):
        return F.min(F.when(F.col("level") == level, F.struct("logged_at", "event_id")))

    agg = once.groupBy("run_id").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
        F.count_if(F.col("level") == "ERROR").alias("error_count"),
        F.count_if(F.col("level") == "WARNING").alias("warning_count"),
        first("ERROR").alias("first_error"), first("WARNING").alias("first_warning"),
    )
    parts = F.array(
        F.struct(F.col("first_error").alias("at"),
                 F.concat(F.lit("ERROR: "), F.col("error_count").cast("string")).alias("text")),
        F.struct(F.col("first_warning").alias("at"),
                 F.concat(F.lit("WARNING: "), F.col("warning_count").cast("string")).alias("text")),
    )
    shown = F.array_sort(F.filter(parts, lambda p: p["at"].isNotNull()))
    return agg.select(
        "run_id", "started_at", "ended_at", "error_count", "warning_count",
        F.array_join(F.transform(shown, lambda p: p["text"]), "\n").alias("message"),
    )


# The loader's per-table log texts (after the 'TABLE: ' prefix) that mark a
# download, a cleared target, a stored table and a count check that failed.
DOWNLOAD_TEXT = "Downloading "
CLEARED_TEXT = "Table cleared!"
STORED_TEXT = "Successfully stored in database!"
MISMATCH_TEXT = "Row count mismatch"

# Reference SQL (DuckDB, tables as views) for `table_run_outcomes`.
TABLE_RUN_OUTCOMES_SQL = """
WITH once AS (
  SELECT DISTINCT event_id, run_id, logged_at, level, table_name,
         CASE WHEN starts_with(message, table_name || ': ')
              THEN substr(message, length(table_name) + 3) ELSE message END AS text
  FROM run_log WHERE table_name IS NOT NULL
), agg AS (
  SELECT run_id, table_name, min(logged_at) AS started_at, max(logged_at) AS ended_at,
         count(*) FILTER (WHERE starts_with(text, 'Downloading ')) AS downloads,
         bool_or(text = 'Table cleared!') AS cleared,
         bool_or(text = 'Successfully stored in database!') AS stored,
         bool_or(starts_with(text, 'Row count mismatch')) AS count_mismatch,
         count(*) FILTER (WHERE level = 'ERROR') AS error_count,
         count(*) FILTER (WHERE level = 'WARNING') AS warning_count
  FROM once GROUP BY run_id, table_name
), classed AS (
  SELECT *, CASE WHEN count_mismatch THEN 'count_mismatch'
                 WHEN NOT stored THEN 'not_stored'
                 WHEN error_count > 0 THEN 'stored_with_errors'
                 ELSE 'stored' END AS outcome
  FROM agg
)
SELECT *, lag(outcome) OVER (PARTITION BY table_name ORDER BY run_id) AS previous_outcome
FROM classed
"""


def table_run_outcomes(run_log: DataFrame) -> DataFrame:
    """Per logged run and table: downloads, clear, store and count check, from the log.

    Records sharing an event_id are copies and count once. outcome is
    'count_mismatch' when the count check after the load failed (the loader
    then logs no stored record), else 'not_stored' without a stored record,
    else 'stored_with_errors' with any other error, else 'stored';
    previous_outcome is the table's outcome in its previous logged
    run, so a table that stops loading stands out. The per-table comparison
    is a window over one row per run of a table, after the aggregation.
    """
    prefix = F.concat(F.col("table_name"), F.lit(": "))
    text = F.when(F.col("message").startswith(prefix),
                  F.expr("substring(message, length(table_name) + 3)")).otherwise(F.col("message"))
    once = run_log.where(F.col("table_name").isNotNull()).distinct().withColumn("text", text)
    agg = once.groupBy("run_id", "table_name").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
        F.count_if(F.col("text").startswith(DOWNLOAD_TEXT)).alias("downloads"),
        F.bool_or(F.col("text") == CLEARED_TEXT).alias("cleared"),
        F.bool_or(F.col("text") == STORED_TEXT).alias("stored"),
        F.bool_or(F.col("text").startswith(MISMATCH_TEXT)).alias("count_mismatch"),
        F.count_if(F.col("level") == "ERROR").alias("error_count"),
        F.count_if(F.col("level") == "WARNING").alias("warning_count"),
    )
    outcome = (
        F.when(F.col("count_mismatch"), F.lit("count_mismatch"))
        .when(~F.col("stored"), F.lit("not_stored"))
        .when(F.col("error_count") > 0, F.lit("stored_with_errors"))
        .otherwise(F.lit("stored"))
    )
    classed = agg.withColumn("outcome", outcome)
    return classed.withColumn(
        "previous_outcome", F.lag("outcome").over(Window.partitionBy("table_name").orderBy("run_id"))
    )


def tables_not_stored(specs: DataFrame, run_log: DataFrame) -> DataFrame:
    """Declared tables (table_name) that their latest logged run did not store, or that were never logged."""
    stored = F.concat("table_name", F.lit(f": {STORED_TEXT}"))
    runs = run_log.where(F.col("table_name").isNotNull()).groupBy("table_name", "run_id").agg(
        F.bool_or(F.col("message") == stored).alias("stored"))
    latest = runs.groupBy("table_name").agg(F.max_by("stored", "run_id").alias("stored"))
    return specs.select("table_name").join(latest.where("stored"), "table_name", "left_anti")


def cell_profile(rows: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """Per table and column: filled cells, distinct values and longest value (code points)."""
    cells = rows.select("table_name", F.posexplode("values").alias("col_no", "v"))
    prof = cells.groupBy("table_name", "col_no").agg(
        F.count_if(F.col("v") != "").alias("filled"),
        F.countDistinct("v").alias("distinct"),
        F.coalesce(F.max(F.length("v")), F.lit(0)).cast("int").alias("max_chars"),
    )
    names = specs.select("table_name", F.posexplode("structure").alias("col_no", "column_name"))
    return prof.join(small_side(names), ["table_name", "col_no"]).select(
        "table_name", F.col("col_no").cast("int"), "column_name", "filled", "distinct", "max_chars"
    )


def duplicate_index_keys(rows: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """Key values held by two or more rows of a table, with their row counts."""
    keyed = with_structure(rows, specs, n_tables).select(
        "table_name", F.get(F.col("values"), F.array_position("structure", F.col("index_col")).cast("int") - 1)
        .alias("key_value")
    )
    counted = keyed.groupBy("table_name", "key_value").agg(F.count("*").alias("rows"))
    return counted.where(F.col("rows") >= 2)


def approx_distinct_bins(rows: DataFrame, specs: DataFrame, n_tables: int,
                         relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty BIN values per table with a BIN column (HyperLogLog++)."""
    joined = with_structure(rows, specs, n_tables).where(F.array_contains("structure", "BIN"))
    bins = joined.select("table_name", value_of("BIN").alias("bin"))
    return bins.groupBy("table_name").agg(
        F.approx_count_distinct(F.when(F.col("bin") != "", F.col("bin")), relative_error)
        .cast("double").alias("distinct_bins")
    )


# Reference SQL (DuckDB, tables as views) for `load_history`.
LOAD_HISTORY_SQL = """
WITH counted AS (
  SELECT run_id, table_name,
         arg_max(row_count, (counted_at, count_id)) FILTER (WHERE stage = 'prepared') AS prepared,
         arg_max(row_count, (counted_at, count_id)) FILTER (WHERE stage = 'stored') AS stored
  FROM row_counts WHERE row_count IS NOT NULL GROUP BY run_id, table_name
), runs AS (
  SELECT l.run_id, l.table_name, prepared, stored,
         last_value(stored IGNORE NULLS) OVER (
           PARTITION BY l.table_name ORDER BY l.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS previous_stored
  FROM (SELECT DISTINCT run_id, table_name FROM run_log WHERE table_name IS NOT NULL) l
  LEFT JOIN counted c ON c.run_id = l.run_id AND c.table_name = l.table_name
)
SELECT *, stored - previous_stored AS change,
       (stored - previous_stored)::DOUBLE / nullif(previous_stored, 0) AS change_ratio
FROM runs
"""


def load_history(run_log: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Prepared and stored rows per logged run and table, with the change since the run before.

    The latest count of a stage that did not fail is taken. Runs without a
    stored count are passed over when looking for the previous one.
    """
    latest = lambda stage: F.max_by(
        F.when(F.col("stage") == stage, F.col("row_count")),
        F.when(F.col("stage") == stage, F.struct("counted_at", "count_id")),
    ).alias(stage)
    counted = row_counts.where(F.col("row_count").isNotNull()).groupBy("run_id", "table_name").agg(
        latest("prepared"), latest("stored")
    )
    runs = run_log.where(F.col("table_name").isNotNull()).select("run_id", "table_name").distinct()
    earlier = Window.partitionBy("table_name").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("stored") - F.col("previous_stored")
    return (
        runs.join(counted, ["run_id", "table_name"], "left")
        .withColumn("previous_stored", F.last("stored", ignorenulls=True).over(earlier))
        .withColumn("change", change)
        .withColumn("change_ratio", change.cast("double") / F.nullif(F.col("previous_stored"), F.lit(0)))
        .select("run_id", "table_name", "prepared", "stored", "previous_stored", "change", "change_ratio")
    )
