"""A dated history of what targets held, across full refreshes.

Rows with the same values are one version. Each run adds only what it changed: for every
version whose number of rows differs from before, the new number, 0 if it is gone. So the
history grows with the changes and not with the targets, and any earlier content can be
put together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.session import small_side
from sheetlake.sinks.commits import read_committed, write_once

CHANGE_SCHEMA = "table_name string, values array<string>, run bigint, copies bigint"
VERSION = ["table_name", "values"]


def without_numbering(rows: DataFrame, specs: DataFrame, numbering: str = "Num") -> DataFrame:
    """Rows without the values of columns that only number them, with null for empty values."""
    structures = small_side(specs.select("table_name", "structure"))
    kept = F.filter(F.transform("structure", lambda name, i: F.struct(name.alias("name"), F.get("values", i).alias("value"))), lambda c: c["name"] != numbering)
    return rows.join(structures, "table_name").withColumn("values", F.transform(kept, lambda c: F.nullif(c["value"], F.lit("")))).drop("structure")


class TargetHistory:
    """The versions of all targets' rows, below one folder. Runs are numbered in the order of their loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def changes(self) -> DataFrame:
        return read_committed(self.spark, f"{self.root}/run=*", CHANGE_SCHEMA)

    def begin(self, rows: DataFrame) -> None:
        """Start with rows that targets already hold: table_name, values and the `run` that stored them."""
        held = rows.groupBy(*VERSION).agg(F.min("run").alias("run"), F.count("*").alias("copies"))
        write_once(held, f"{self.root}/run=begin")

    def record(self, run: int, content: DataFrame) -> None:
        """Add what `run` changed, given the content (table_name, values) of all targets after it.

        A run that is on record is not added again.
        """
        before = self.content(run - 1).select(*VERSION, F.col("copies").alias("before"), F.lit(0).alias("after"))
        after = content.select(*VERSION, F.lit(0).alias("before"), F.lit(1).alias("after"))
        counts = before.unionByName(after).groupBy(*VERSION).agg(F.sum("before").alias("before"), F.sum("after").alias("copies"))
        changed = counts.where("before <> copies").select(*VERSION, F.lit(run).cast("bigint").alias("run"), "copies")
        write_once(changed, f"{self.root}/run={run}")

    def content(self, run: int) -> DataFrame:
        """The versions that targets held after a run, with their number of rows."""
        latest = self.changes().where(F.col("run") <= run).groupBy(*VERSION).agg(F.max_by("copies", "run").alias("copies"))
        return latest.where("copies > 0")

    def versions(self) -> DataFrame:
        """Every version ever held: table_name, values, first_run, removed_run and copies.

        removed_run is null while the target holds the version; copies are its rows now, or
        the last number before it was removed.
        """
        held = F.col("copies") > 0
        found = self.changes().groupBy(*VERSION).agg(
            F.min("run").alias("first_run"), F.max(F.struct("run", "copies")).alias("latest"), F.max(F.when(held, F.struct("run", "copies"))).alias("held"))
        return found.select(*VERSION, "first_run", F.when(F.col("latest.copies") == 0, F.col("latest.run")).alias("removed_run"), F.col("held.copies").alias("copies"))
