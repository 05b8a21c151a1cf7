"""Typed tables: each column of the prepared text gets the narrowest type that all its values fit.

White space around a value is ignored, and a value that is then empty or a token for missing
values is null. A column is, in this order of preference:

- int: up to nine digits without a leading zero, so that codes and long identifiers stay text;
- double: decimal numbers, also without a leading zero;
- date: DD.MM.YYYY, or YYYY-MM-DD at midnight, as spreadsheets give dates;
- string: everything else. One misfit keeps its column text, so no value is lost.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.text import PANDAS_NULL_TOKENS, trim_space
from sheetlake.operators.columns import with_structure
from sheetlake.session import scratch_dir, small_side, stage
from sheetlake.sinks.targets import stored_names

TYPES = ("int", "double", "date", "string")

_INT = "^-?(0|[1-9][0-9]{0,8})\\z"
_DOUBLE = "^-?(0|[1-9][0-9]{0,8}|(0|[1-9][0-9]*+)\\.[0-9]++)\\z"
_DAY_FIRST = "^([0-9]{2})\\.([0-9]{2})\\.([0-9]{4})\\z"
_MIDNIGHT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00\\z"


def filled_or_null(value: Column) -> Column:
    """The value without white space around it, or null where it is missing."""
    trimmed = trim_space(value)
    return F.when((trimmed != "") & ~trimmed.isin(*PANDAS_NULL_TOKENS), trimmed)


def date_or_null(value: Column) -> Column:
    """The real date in years 1 to 9999 that a filled value gives, else null."""
    year_first = F.when(value.rlike(_DAY_FIRST), F.regexp_replace(value, _DAY_FIRST, "$3-$2-$1")).when(
        value.rlike(_MIDNIGHT), F.substring(value, 1, 10))
    return F.when(~year_first.startswith("0000"), year_first.try_cast("date"))


def as_type(value: Column, type_name: str) -> Column:
    """A prepared value in its column's type, null if it is missing. Text stays as it is."""
    filled = filled_or_null(value)
    if type_name == "date":
        return date_or_null(filled)
    if type_name == "string":
        return F.when(filled.isNotNull(), value)
    return filled.try_cast(type_name)


def column_types(rows: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """table_name, col_no, column_name, type, filled, distinct_values of every column of tables with rows.

    distinct_values counts values after conversion. Reads `rows` twice, so stage them first.
    Both passes are combined before they are shuffled.
    """
    cells = with_structure(rows, specs, n_tables).select(
        "table_name", F.posexplode(F.transform("structure", lambda name, i: F.struct(name.alias("name"), F.get("values", i).alias("value"))))
        .alias("col_no", "cell"),
    ).select("table_name", "col_no", F.col("cell.name").alias("column_name"), F.col("cell.value").alias("value"))
    filled = filled_or_null(F.col("value"))
    fits = F.bool_and(filled.rlike(_INT)), F.bool_and(filled.rlike(_DOUBLE)), F.bool_and(F.when(filled.isNotNull(), date_or_null(filled).isNotNull()))
    chosen = F.lit("string")
    for name, fit in reversed(list(zip(TYPES, fits))):
        chosen = F.when(fit, name).otherwise(chosen)
    types = cells.groupBy("table_name", "col_no", "column_name").agg(chosen.alias("type"), F.count(filled).alias("filled"))
    types = stage(types, scratch_dir(rows.sparkSession, "types"))
    # Adding zero makes -0 and 0 one number.
    number = (as_type(F.col("value"), "double") + F.lit(0.0)).cast("string")
    converted = (
        F.when(F.col("type").isin("int", "double"), number).when(F.col("type") == "date", as_type(F.col("value"), "date").cast("string"))
        .otherwise(as_type(F.col("value"), "string")))
    values = cells.join(small_side(types.select("table_name", "col_no", "type")), ["table_name", "col_no"]).select("table_name", "col_no", converted.alias("value")).where("value is not null")
    counts = values.distinct().groupBy("table_name", "col_no").agg(F.count("*").alias("distinct_values"))
    return types.join(counts, ["table_name", "col_no"], "left").select(
        "table_name", "col_no", "column_name", "type", "filled", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def publish(rows: DataFrame, types: DataFrame, root: str, parallel: int = 8) -> list[str]:
    """Write each table of `rows` with the `types` of its columns to a new folder `root`/table.

    `rows` should be staged by table, so that each write reads its own table only.
    Returns the tables' names.
    """
    columns: dict[str, list] = {}
    for column in types.orderBy("table_name", "col_no").collect():
        columns.setdefault(column.table_name, []).append(column)

    def write(table: str) -> str:
        names = stored_names([column.column_name for column in columns[table]])
        values = [as_type(F.get("values", c.col_no), c.type).alias(name) for c, name in zip(columns[table], names)]
        rows.where(F.col("table_name") == table).select(*values).write.parquet(f"{root}/{table}")
        return table

    with ThreadPoolExecutor(parallel) as pool:
        return list(pool.map(write, columns))
