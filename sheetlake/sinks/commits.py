"""Folders that a write finishes as a whole or not at all, and never twice.

Every attempt to write a folder goes to a subfolder of its own and counts once
Spark has marked it as complete. Writing the folder again changes nothing, and
what a stopped attempt left behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def committed(spark: SparkSession, folders: str) -> dict[str, str]:
    """Completely written folders that match a pattern, each with the subfolder that holds its files."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{folders}/try=*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tries = sorted(f.getPath().getParent().toString() for f in fs.globStatus(marks) or [])
    return {path.rpartition("/try=")[0]: path for path in reversed(tries)}


def write_once(rows: DataFrame, folder: str, partition_by: list[str] | None = None) -> bool:
    """Write `rows` to `folder` unless it has been written; whether it was written now."""
    if committed(rows.sparkSession, folder):
        return False
    rows.write.partitionBy(*partition_by or []).parquet(f"{folder}/try={uuid.uuid4().hex}")
    return True


def read_committed(spark: SparkSession, folders: str, schema: str) -> DataFrame:
    """The rows of all completely written folders that match a pattern."""
    paths = list(committed(spark, folders).values())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
