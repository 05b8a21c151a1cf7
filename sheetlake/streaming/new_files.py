"""Decode fetched files into grid rows as their fetch records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.sources.archives import expand_archives
from sheetlake.sources.fetches import attachment_names, route_files
from sheetlake.sources.workbooks import decode_units, plan_units, without_failed

FETCH_SCHEMA = (
    "fetch_id bigint, run_id bigint, url string, fetched_at timestamp, status int, "
    "content_type string, content_disposition string, content_length bigint, body binary"
)
GRID_COLUMNS = ["fetch_id", "member_no", "member_name", "sheet_no", "sheet_name", "row_no", "cells"]


def decode_batch(fetches: DataFrame) -> DataFrame:
    """Grid rows and error rows (GRID_SCHEMA with error) of one batch of fetch records."""
    ok = fetches.where((F.col("status") == 200) & F.col("body").isNotNull())
    routed = route_files(attachment_names(ok)).where(F.col("class") != "rejected")
    files = ok.select("fetch_id", "body").join(routed, "fetch_id")
    members = expand_archives(files)
    archive_errors = members.where(F.col("error").isNotNull()).select(
        "fetch_id", "member_no", "member_name",
        F.lit(None).cast("int").alias("sheet_no"), F.lit(None).cast("string").alias("sheet_name"),
        F.lit(None).cast("bigint").alias("row_no"), F.lit(None).cast("array<string>").alias("cells"),
        "error",
    )
    decoded = decode_units(plan_units(members.where(F.col("error").isNull())))
    return decoded.unionByName(archive_errors)


def new_files(spark: SparkSession, source: str, out: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the decode stream over the fetch records available at `source`.

    Each batch is decoded once and written to `out/grid/b=<batch id>`; its
    undecodable files go to `out/quarantine/b=<batch id>`. Returns (grid rows,
    quarantine records) read back from those folders.
    """
    reader = spark.readStream.schema(FETCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = f"{out}/decoded/b={batch_id}"
        decode_batch(batch).write.mode("overwrite").parquet(staged)
        decoded = spark.read.parquet(staged)
        clean = without_failed(decoded)
        clean.where(F.col("error").isNull()).select(*GRID_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/grid/b={batch_id}"
        )
        clean.where(F.col("error").isNotNull()).select("fetch_id", "member_no", "error").write.mode(
            "overwrite").parquet(f"{out}/quarantine/b={batch_id}")

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    grid = spark.read.schema(
        "fetch_id bigint, member_no int, member_name string, sheet_no int, sheet_name string, "
        "row_no bigint, cells array<string>"
    ).parquet(f"{out}/grid").select(*GRID_COLUMNS)
    quarantine = spark.read.schema("fetch_id bigint, member_no int, error string").parquet(
        f"{out}/quarantine"
    ).select("fetch_id", "member_no", "error")
    return grid, quarantine
