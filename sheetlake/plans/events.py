"""Run events: one row per stage outcome, warning and failure.

Events are a DataFrame (table_name, stage, level, message) derived from the
same plan as the load, so they cost a few small aggregates and are written
with the run instead of being collected on the driver one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_SCHEMA = "table_name string, stage string, level string, message string"


# Where a source fell out, by the reason that `rejected_files` gives.
STAGES = {"no_success": "fetch", "empty_file": "route", "extension": "route", "unreadable_archive": "decode", "unreadable_workbook": "decode"}


def plan_events(plan) -> DataFrame:
    """One ERROR event per source that is not loaded, and one per table that fails."""
    from sheetlake.plans.checks import rejected_files

    stages = F.create_map(*[F.lit(word) for pair in STAGES.items() for word in pair])
    file = F.coalesce(F.concat(F.lit(" ("), "file_name", F.lit(")")), F.lit(""))
    sources = rejected_files(plan).select(
        "table_name", stages[F.col("reason")].alias("stage"), F.lit("ERROR").alias("level"),
        F.concat(F.lit("source "), F.col("source_no").cast("string"), F.lit(": "), "reason", file).alias("message"),
    )
    tables = plan.table_status.where(F.col("failed")).select(
        "table_name", F.lit("prepare").alias("stage"), F.lit("ERROR").alias("level"),
        F.concat(F.lit("table failed: "), F.col("reason")).alias("message"),
    )
    return sources.unionByName(tables)


def severity_summary(events: DataFrame, levels=("ERROR", "WARNING")) -> DataFrame:
    """Counts of events by level for the chosen levels (absent levels give no row)."""
    return events.where(F.col("level").isin(*levels)).groupBy("level").agg(F.count("*").alias("events"))
