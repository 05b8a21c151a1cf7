"""Loads from files that others have put into folders, one folder per table.

No record of a download is needed: Spark's file source lists the folders, and a
table's files in name order are its sources. All of them take the first entry of the
table's options. Everything after that is the usual load.
"""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions.names import extension, file_class
from sheetlake.inputs import Inputs
from sheetlake.plans.checks import rejected_files
from sheetlake.plans.load import traced_content
from sheetlake.plans.prepare import LoadPlan, bounded_broadcast
from sheetlake.session import stage
from sheetlake.sinks.journal import LoadJournal
from sheetlake.sinks.targets import ParquetTargets
from sheetlake.sources.archives import MAX_MEMBER_BYTES

OPTIONS = ("sheet", "skip_row", "last_row")


def scan_files(spark: SparkSession, root: str, name_filter: str = "*") -> DataFrame:
    """The files in the folders directly below `root`: table_name, file_name, length.

    A folder's name is its table. Names that begin with '_' or '.' are temporary files and
    skipped, as in every Spark read. Spark leaves empty files out of its rows but not out
    of its listing, so they are taken from there.
    """
    filled = read_files(spark, root, name_filter)
    start = len(_path_of(spark, root).toUri().getPath()) + 1
    below = [unquote(urlsplit(file).path)[start:].split("/") for file in filled.inputFiles()]
    listed = spark.createDataFrame([names for names in below if len(names) == 2], "table_name string, file_name string")
    sizes = filled.select("table_name", "file_name", "length")
    return listed.join(sizes, ["table_name", "file_name"], "left").withColumn("length", F.coalesce("length", F.lit(0)))


def read_files(spark: SparkSession, root: str, name_filter: str = "*") -> DataFrame:
    """table_name, file_name, length and content of the files that are not empty; contents are read only where selected."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name_filter).load(root)
    below = F.split(F.substring("path", len(_path_of(spark, root).toString()) + 2, 2**31 - 1), "/")
    return files.where(F.size(below) == 2).select(
        F.get(below, 0).alias("table_name"), F.get(below, 1).alias("file_name"), "length", "content")


def _path_of(spark: SparkSession, root: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)


class LandedPlan(LoadPlan):
    """A load whose sources are the files in the tables' folders below `root`."""

    def __init__(self, spark: SparkSession, specs: DataFrame, root: str, name_filter: str = "*", **kwargs):
        inputs = Inputs(spark, root)
        inputs.specs = specs
        nothing = spark.createDataFrame([], "fetch_id bigint, member_no int, member_name string, sheet_no int, sheet_name string, "
                                            "row_no bigint, cells array<string>")
        super().__init__(spark, inputs, staged_rows=nothing, **kwargs)
        self.root, self.name_filter = root, name_filter

    @cached_property
    def source_files(self) -> DataFrame:
        """Each table's files, numbered in name order, or one row with 'no_sources' (written once)."""
        missing = F.lit(False)
        for name in OPTIONS:
            missing = missing | (F.size(name) < 1)
        options = self.inputs.specs.select("table_name", missing.alias("missing"), *[F.get(F.col(name), 0).alias(name) for name in OPTIONS])
        in_order = Window.partitionBy("table_name").orderBy("file_name")
        files = scan_files(self.spark, self.root, self.name_filter).select(
            "table_name", "file_name", F.concat_ws("/", F.lit(self.root), "table_name", "file_name").alias("url"), "length", (F.row_number().over(in_order) - 1).alias("source_no"),
            extension(F.col("file_name")).alias("extension"))
        error = (
            F.when(F.col("url").isNull(), "no_sources").when(F.col("length") == 0, "empty_file").when(F.col("missing"), "missing_option"))
        rows = bounded_broadcast(options, self.n_tables).join(files, "table_name", "left").select(
            "table_name", "source_no", "url", "length", *OPTIONS, error.alias("error"), "file_name", "extension",
            F.when(F.col("url").isNotNull(), file_class(F.col("extension"))).alias("class"),
            F.when(F.col("url").isNotNull(), F.monotonically_increasing_id()).alias("fetch_id"),
        )
        return stage(rows, f"{self.work_dir}/source_files")

    @cached_property
    def readable(self) -> DataFrame:
        """Files that are worth opening, those of tables without options included, so that all faults are found."""
        return self.source_files.where("length > 0 and class <> 'rejected'")

    @cached_property
    def needed_sheets(self) -> DataFrame:
        return self.readable.select("fetch_id", F.col("sheet").isNull().alias("all_sheets"), F.array("sheet").alias("sheets"))

    @cached_property
    def files_to_decode(self) -> DataFrame:
        wanted = self.readable.select("table_name", "file_name", "fetch_id", "extension", "class")
        bodies = read_files(self.spark, self.root, self.name_filter).where(F.col("length") <= MAX_MEMBER_BYTES)
        return bodies.join(bounded_broadcast(wanted, self.n_sources), ["table_name", "file_name"]).withColumnRenamed("content", "body")

    @cached_property
    def file_errors(self) -> DataFrame:
        """Unreadable files; those over 2 GiB count as such, since no row can hold them."""
        too_large = self.readable.where(F.col("length") > MAX_MEMBER_BYTES).select(
            "fetch_id", F.concat(F.lit("unreadable_"), "class").alias("error"))
        return super().file_errors.unionByName(too_large)


def loaded_files(plan: LandedPlan, targets: ParquetTargets, journal: LoadJournal) -> DataFrame:
    """After a load: every stored row with its file, and one row with an error per file that could not be used.

    Columns: table_name, file_name, member_no, sheet_no, row_no, values, error. error is
    'empty_file', 'extension', 'unreadable_archive' or 'unreadable_workbook'.
    """
    position = ["table_name", "file_name", "member_no", "sheet_no", "row_no", "values"]
    rows = traced_content(plan.inputs.specs, targets, journal).select(*position, F.lit(None).cast("string").alias("error"))
    faults = rejected_files(plan).select("table_name", "file_name", F.col("reason").alias("error"))
    return rows.unionByName(faults, allowMissingColumns=True)
