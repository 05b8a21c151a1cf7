"""Readers for the loader's input tables.

A folder holds one Parquet dataset per table:

- ``load_specs``: declared target tables (structure, key, sources and options);
- ``listing_pages``: fetched publication pages whose links are sources;
- ``fetched_files``: every HTTP response for a source URL, with kept bodies;
- ``sheet_rows``: rows of workbooks that were already decoded (staged);
- ``run_log``: the loader's own log records;
- ``target_rows``: rows that targets held before the latest weekly run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLES = ("load_specs", "listing_pages", "fetched_files", "sheet_rows", "run_log")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazily opened input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def specs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "load_specs")

    @cached_property
    def pages(self) -> DataFrame:
        return read_table(self.spark, self.folder, "listing_pages")

    @cached_property
    def fetches(self) -> DataFrame:
        return read_table(self.spark, self.folder, "fetched_files")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return read_table(self.spark, self.folder, "sheet_rows")

    @cached_property
    def run_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "run_log")

    @cached_property
    def target_rows(self) -> DataFrame:
        return read_table(self.spark, self.folder, "target_rows")


class AsOfRun(Inputs):
    """The inputs as they stood after weekly run `run_id` finished.

    Fetches of later runs and listing snapshots taken after `cutoff` (the
    run's last fetch) are left out; specs and staged rows are shared.
    """

    def __init__(self, inputs: Inputs, run_id: int, cutoff):
        super().__init__(inputs.spark, inputs.folder)
        self.base = inputs
        self.run_id = run_id
        self.cutoff = cutoff

    @cached_property
    def specs(self) -> DataFrame:
        return self.base.specs

    @cached_property
    def pages(self) -> DataFrame:
        from pyspark.sql import functions as F

        return self.base.pages.where(F.col("fetched_at") <= F.lit(self.cutoff))

    @cached_property
    def fetches(self) -> DataFrame:
        from pyspark.sql import functions as F

        return self.base.fetches.where(F.col("run_id") <= self.run_id)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.base.sheet_rows

    @cached_property
    def run_log(self) -> DataFrame:
        from pyspark.sql import functions as F

        return self.base.run_log.where(F.col("run_id") <= self.run_id)
