"""Access to prepared values by structure name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.plans.prepare import bounded_broadcast

ROW_COLUMNS = ["table_name", "source_no", "member_no", "sheet_no", "row_no", "values"]


def with_structure(rows: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """Rows joined with their table's structure (and nvar_cols, index_col)."""
    s = specs.select("table_name", "structure", "index_col", "nvar_cols")
    return rows.join(bounded_broadcast(s, n_tables), "table_name")


def value_of(name: str) -> Column:
    """The value in the structure position named `name` (null if the name is absent)."""
    return F.get(F.col("values"), F.array_position(F.col("structure"), F.lit(name)).cast("int") - 1)


def map_values(rows: DataFrame, fn) -> DataFrame:
    """Apply a Column function to every value of every row."""
    return rows.withColumn("values", F.transform("values", fn))
