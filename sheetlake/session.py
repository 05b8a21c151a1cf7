"""Session helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by `small_side`.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Staged grids, landed files and run-local targets live below it, so every
    executor sees them and a lost executor's work can be recomputed or read
    back. Raises when the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/sheetlake/{purpose}-{uuid.uuid4().hex}"


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def limit_batches(spark: SparkSession):
    """Let Spark hand Python tasks batches of BATCH_BYTES or one row, unless the session names a size.

    By Spark's own default a batch has up to 64 MB, and every Python process that
    a row passes through holds one.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


_size_checks: list[tuple[DataFrame, int, bool]] = []


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast `df` only after checking that it has at most `max_rows` rows.

    Beyond the bound the frame is returned as is, so the planner falls back to
    a shuffled join (with AQE's skew handling) instead of shipping an
    unbounded side to every executor. The check is a `limit(max_rows + 1)`
    count; its answer is remembered for plans with the same semantics, so a
    side used by several joins is counted once.
    """
    for seen, bound, small in _size_checks:
        if bound == max_rows and seen.sparkSession is df.sparkSession and seen.sameSemantics(df):
            return F.broadcast(df) if small else df
    small = df.limit(max_rows + 1).count() <= max_rows
    _size_checks.append((df, max_rows, small))
    del _size_checks[:-64]
    return F.broadcast(df) if small else df


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet under `path` and read it back.

    Cuts the lineage (a lost executor reruns nothing upstream of the write) and
    lets later branches of a plan share one computation of `df`.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    return staged.select(*df.columns)
