"""Target tables: where prepared rows are stored.

A target holds one declared table: one nullable string column per structure
name and nothing else ('' is stored as NULL, as the loader's database does). Three
stores are supported: Parquet folders, catalog tables and JDBC tables. Writes match
columns by name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.sinks.commits import committed, write_once


def stored_names(structure: list[str]) -> list[str]:
    """Column names for a structure; a repeated name gets its position appended."""
    seen: dict[str, int] = {}
    names = []
    for i, name in enumerate(structure):
        key = name.lower()
        names.append(name if key not in seen else f"{name}_{i}")
        seen[key] = i
    return names


def to_stored(rows: DataFrame, structure: list[str]) -> DataFrame:
    """`values` of one table's rows as its declared columns."""
    return rows.select(*[
        F.nullif(F.get(F.col("values"), i), F.lit("")).alias(name) for i, name in enumerate(stored_names(structure))
    ])


def from_stored(stored: DataFrame, table_name: str, structure: list[str]) -> DataFrame:
    """Stored rows as table_name and values in structure order."""
    values = F.array(*[F.col(f"`{n}`").cast("string") for n in stored_names(structure)]) \
        if structure else F.array().cast("array<string>")
    return stored.select(F.lit(table_name).alias("table_name"), values.alias("values"))


class Part(NamedTuple):
    """The rows that one run has stored in a version of a target."""

    version: int
    run: str
    path: str


class ParquetTargets:
    """One folder per target table under `root`, with a folder per version and run.

    A refresh begins a new version, an append adds to the latest one. Either takes
    effect once its write is complete, so a failed write leaves the old rows, and a run
    that is repeated under its id stores nothing twice. Earlier versions stay and can be read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def parts(self, table: str, before: str | None = None) -> list[Part]:
        """The parts of a table's content, or of what it was before the run `before`."""
        found = []
        for folder, path in committed(self.spark, f"{self.root}/{table}/version=*/run=*").items():
            version, _, run = folder.rpartition("/version=")[2].partition("/run=")
            if run != before:
                found.append(Part(int(version), run, path))
        latest = max((part.version for part in found), default=0)
        return sorted(part for part in found if part.version == latest)

    def exists(self, table: str) -> bool:
        return bool(self.parts(table))

    def stored_by(self, table: str, run: str) -> bool:
        """Whether the table's content holds what the run stored."""
        return any(part.run == run for part in self.parts(table))

    def read(self, table: str, before: str | None = None) -> DataFrame | None:
        """The table's rows now, or as they were before a run; None if it has no content."""
        parts = self.parts(table, before)
        return self.spark.read.parquet(*[part.path for part in parts]) if parts else None

    def read_part(self, part: Part) -> DataFrame:
        return self.spark.read.parquet(part.path)

    def refresh(self, stored: DataFrame, table: str, run: str) -> None:
        parts = self.parts(table)
        if not self.stored_by(table, run):
            write_once(stored, f"{self.root}/{table}/version={parts[0].version + 1 if parts else 1}/run={run}")

    def append(self, stored: DataFrame, table: str, run: str) -> None:
        current = self.read(table)
        if current is None:
            return self.refresh(stored, table, run)
        stored = stored.select(*[F.col(f"`{c}`") for c in current.columns])
        write_once(stored, f"{self.root}/{table}/version={self.parts(table)[0].version}/run={run}")

    def count(self, table: str, before: str | None = None) -> int:
        current = self.read(table, before)
        return 0 if current is None else current.count()


class _SharedTables:
    """What tables outside the library's own folders have in common: they keep no runs and no versions."""

    def stored_by(self, table: str, run: str) -> bool:
        return False

    def count(self, table: str, before: str | None = None) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def _fitted(self, stored: DataFrame, table: str) -> DataFrame:
        """The rows with the columns of an existing table, in its order."""
        return stored.select(*[F.col(f"`{c}`") for c in self.read(table).columns])


class CatalogTargets(_SharedTables):
    """Catalog tables `database.table` (saved as Parquet on first write).

    A refresh is one job commit and keeps the table's definition. A repeated append adds its rows again.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame | None:
        return self.spark.table(self.name(table)) if self.exists(table) else None

    def _write(self, stored: DataFrame, table: str, overwrite: bool) -> None:
        if self.exists(table):
            self._fitted(stored, table).write.insertInto(self.name(table), overwrite=overwrite)
        else:
            stored.write.format("parquet").saveAsTable(self.name(table))

    def refresh(self, stored: DataFrame, table: str, run: str) -> None:
        self._write(stored, table, overwrite=True)

    def append(self, stored: DataFrame, table: str, run: str) -> None:
        self._write(stored, table, overwrite=False)


class JdbcTargets(_SharedTables):
    """Existing tables of a database reached over JDBC.

    A refresh truncates the table, keeping its definition, and fills it again. Spark
    commits per partition, so a write that fails midway leaves part of its rows; the counts
    after a load show it.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 batchsize: int = 10_000):
        self.spark = spark
        self.options = {**(properties or {}), "url": url, "batchsize": str(batchsize)}

    def exists(self, table: str) -> bool:
        return True

    def read(self, table: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options, dbtable=table).load()

    def _write(self, stored: DataFrame, table: str, mode: str) -> None:
        writer = self._fitted(stored, table).write.format("jdbc").options(**self.options, dbtable=table, truncate="true")
        writer.mode(mode).save()

    def refresh(self, stored: DataFrame, table: str, run: str) -> None:
        self._write(stored, table, "overwrite")

    def append(self, stored: DataFrame, table: str, run: str) -> None:
        self._write(stored, table, "append")
