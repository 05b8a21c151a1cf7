"""Keep prepared tables current while staged sheet rows arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.inputs import Inputs
from sheetlake.plans.prepare import TABLE_ROW, LoadPlan, pos_struct

ROW_SCHEMA = (
    "fetch_id bigint, member_no int, member_name string, sheet_no int, sheet_name string, "
    "row_no bigint, cells array<string>"
)
PREPARED_SCHEMA = (
    "table_name string, source_no int, member_no int, sheet_no int, row_no bigint, values array<string>"
)


def staged_rows(spark: SparkSession, inputs: Inputs, source: str, out: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over the staged rows available at `source`; return the prepared rows.

    Rows only ever arrive, so a table's cut (its first row with a blank key)
    can only move earlier. Each batch therefore does work in proportion to
    itself: it selects, ranges, binds and cleans its own rows, writes them to
    `out/rows/b=<batch id>`, and writes the first blank position it saw per
    table to `out/cuts/b=<batch id>`. The prepared rows are the cleaned rows
    (repeats once) strictly before the least cut of their table, for tables
    that do not fail; `current_prepared` reads them at any time. A replayed
    batch overwrites exactly its own output. Only staged content counts:
    kept bodies are not decoded here.
    """
    reader = spark.readStream.schema(ROW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    empty = spark.createDataFrame([], ROW_SCHEMA)
    plan = LoadPlan(spark, inputs, work_dir=f"{out}/work", decode_bodies=False, staged_rows=empty)
    plan.table_status.write.mode("overwrite").parquet(f"{out}/status")

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = plan.clean_values(plan.bound_of(plan.ranged_of(plan.table_grid_of(batch))), plan.token_mode)
        cleaned.select(*TABLE_ROW).write.mode("overwrite").parquet(f"{out}/rows/b={batch_id}")
        rows = spark.read.schema(PREPARED_SCHEMA).parquet(f"{out}/rows/b={batch_id}")
        keyed = rows.join(plan.specs.select("table_name", "key_idx"), "table_name")
        blank = keyed.where(F.get(F.col("values"), F.col("key_idx")) == "")
        blank.groupBy("table_name").agg(F.min(pos_struct()).alias("cut")).write.mode("overwrite").parquet(
            f"{out}/cuts/b={batch_id}"
        )

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_prepared(spark, out)


def current_prepared(spark: SparkSession, out: str) -> DataFrame:
    """The prepared rows as of the batches written under `out`."""
    rows = spark.read.schema(PREPARED_SCHEMA).parquet(f"{out}/rows").select(*TABLE_ROW).distinct()
    cut_schema = ("table_name string, cut struct<source_no:int, member_no:int, sheet_no:int, "
                  "row_no:bigint>")
    cuts = spark.read.schema(cut_schema).parquet(f"{out}/cuts").groupBy("table_name").agg(
        F.min("cut").alias("cut")
    )
    failed = spark.read.parquet(f"{out}/status").where(F.col("failed")).select("table_name")
    kept = rows.join(F.broadcast(cuts), "table_name", "left").where(
        F.col("cut").isNull() | (pos_struct() < F.col("cut"))
    )
    return kept.join(F.broadcast(failed), "table_name", "left_anti").select(*TABLE_ROW)
