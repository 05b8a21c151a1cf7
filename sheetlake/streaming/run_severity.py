"""Per-run error and warning counts over a log stream with late and repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators.audit import DEFAULT_LEVELS

LOG_SCHEMA = (
    "event_id bigint, run_id bigint, logged_at timestamp, level string, logger string, "
    "table_name string, message string"
)


RECORD_SCHEMA = "event_id bigint, run_id bigint, level string"


def run_severity(spark: SparkSession, source: str, out: str, checkpoint: str,
                 levels=DEFAULT_LEVELS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the log files new at `source`, then count (run_id, level, events) over all so far.

    Each micro-batch adds its records of the chosen levels to `out`, in a folder
    of its own that a replayed batch overwrites. Counting takes every event_id
    once, so a record counts however late it arrives and however often.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    chosen = reader.parquet(source).where(F.col("level").isin(*levels)).select("event_id", "run_id", "level")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (chosen.writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    records = spark.read.schema(RECORD_SCHEMA).parquet(out)
    return records.dropDuplicates(["event_id"]).groupBy("run_id", "level").agg(F.count("*").alias("events"))
