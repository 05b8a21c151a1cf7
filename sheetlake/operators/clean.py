"""Text operators on whole tables: escaping, unescaping, coercion, inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions import text as T
from sheetlake.operators.columns import ROW_COLUMNS, map_values, with_structure


def escape_unicode(rows: DataFrame) -> DataFrame:
    """Every value escaped for a Cyrillic single-byte target (backslash and four hex digits)."""
    return map_values(rows, T.escape_unicode)


def escape_unicode_compat(rows: DataFrame) -> DataFrame:
    """Every value escaped exactly as the legacy loader did."""
    return map_values(rows, T.escape_unicode_compat)


def coerce_charset(rows: DataFrame) -> DataFrame:
    """Every character a Cyrillic single-byte target cannot hold replaced by '?'."""
    return map_values(rows, T.coerce_charset)


def unescape_national(rows: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """Undo escapes only in the table's national-text columns."""
    joined = with_structure(rows, specs, n_tables).withColumn(
        "flags", T.national_flags(F.col("structure"), F.col("nvar_cols"))
    )
    values = F.transform(
        "values", lambda v, i: F.when(F.get(F.col("flags"), i), T.unescape_unicode(v)).otherwise(v)
    )
    return joined.withColumn("values", values).select(*ROW_COLUMNS)


def stored_as_null(rows: DataFrame) -> DataFrame:
    """'' stored as null, as a database that treats empty strings as NULL does."""
    return map_values(rows, lambda v: F.nullif(v, F.lit("")))


def legacy_stored_text(rows: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """The text the legacy loader leaves in its targets.

    `rows` are prepared with substring token removal. Every value is escaped
    the compatible way, national-text columns have their four-digit escapes
    decoded (runs together, so pairs join), and '' is stored as null.
    """
    escaped = escape_unicode_compat(rows)
    return stored_as_null(unescape_national(escaped, specs, n_tables))


def escape_round_trip(rows: DataFrame) -> DataFrame:
    """Per table: rows, and rows changed by escaping then unescaping every value."""
    back = F.transform("values", lambda v: T.unescape_unicode(T.escape_unicode(v)))
    return rows.groupBy("table_name").agg(
        F.count("*").alias("rows"),
        F.count_if(~F.equal_null(F.col("values"), back)).alias("changed"),
    )


def unencodable_chars(rows: DataFrame) -> DataFrame:
    """Per table and character outside ISO-8859-5: code point, escape, occurrences.

    The characters are exploded and counted with a partial (map-side)
    aggregation, so the shuffle carries one row per task and character.
    """
    chars = rows.select("table_name", F.explode("values").alias("v")).select(
        "table_name", F.explode(T.unencodable(F.col("v"))).alias("char")
    )
    counted = chars.groupBy("table_name", "char").agg(F.count("*").alias("occurrences"))
    return counted.select(
        "table_name", "char", T.code_point(F.col("char")).cast("int").alias("code_point"),
        T.escape_unicode(F.col("char")).alias("escape"), "occurrences",
    )
