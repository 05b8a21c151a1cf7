"""Row changes between two loads of the same tables.

Rows are matched by the table's key column. A key may hold several rows (the
loader never checks uniqueness), so each side of a key is compared as a
multiset: its row count and two order-free sums of row hashes. The sums are
partial aggregates, so no key's rows are ever gathered in one place, however
many rows share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.operators.columns import ROW_COLUMNS, value_of, with_structure
from sheetlake.session import small_side

CHANGE_COLUMNS = ["table_name", "key_value", "change", "rows_before", "rows_after"]


def key_digests(rows: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """Per table and key value: rows, and two sums of row hashes (as decimals)."""
    keyed = with_structure(rows, specs, n_tables).select(
        "table_name", "values",
        F.get(F.col("values"), F.array_position("structure", F.col("index_col")).cast("int") - 1)
        .alias("key_value"),
    )
    return keyed.groupBy("table_name", "key_value").agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("values").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("values").cast("decimal(38,0)")).alias("h2"),
    )


def row_changes(before: DataFrame, after: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """Keys added, removed or changed per table between two sets of prepared rows.

    Columns: table_name, key_value, change ('added', 'removed', 'changed'),
    rows_before, rows_after. Keys whose rows are the same multiset give no row.
    """
    b = key_digests(before, specs, n_tables).select(
        "table_name", "key_value", F.col("n").alias("nb"), F.col("h1").alias("b1"), F.col("h2").alias("b2"))
    a = key_digests(after, specs, n_tables).select(
        "table_name", "key_value", F.col("n").alias("na"), F.col("h1").alias("a1"), F.col("h2").alias("a2"))
    joined = b.join(a, ["table_name", "key_value"], "full_outer")
    change = (
        F.when(F.col("nb").isNull(), F.lit("added"))
        .when(F.col("na").isNull(), F.lit("removed"))
        .when((F.col("nb") != F.col("na")) | (F.col("b1") != F.col("a1")) | (F.col("b2") != F.col("a2")),
              F.lit("changed"))
    )
    return joined.select(
        "table_name", "key_value", change.alias("change"),
        F.coalesce("nb", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("na", F.lit(0)).cast("bigint").alias("rows_after"),
    ).where(F.col("change").isNotNull())


def list_moves(before: DataFrame, after: DataFrame, specs: DataFrame, n_tables: int, key: str = "BIN") -> DataFrame:
    """Key values that joined or left a table between two contents (table_name, values).

    One row per table and key value held by one content only, with move
    ('joined' or 'left') and lists_now, the tables that hold the value afterwards. Null
    keys are ignored; how many rows hold a key does not matter.
    """
    held = lambda rows, name: with_structure(rows, specs, n_tables).select(
        "table_name", value_of(key).alias(key), F.lit(name).alias("held"))
    both = held(before, "before").unionByName(held(after, "after")).where(F.col(key).isNotNull())
    tables = both.groupBy(key, "table_name").agg(
        F.bool_or(F.col("held") == "before").alias("was"), F.bool_or(F.col("held") == "after").alias("now"))
    # A key is in as many tables as there are at most, so its group stays small.
    keys = tables.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("now"), F.col("table_name")))).alias("lists_now"),
        F.collect_list(F.when(F.col("was") != F.col("now"), F.struct("table_name", F.when(F.col("now"), "joined").otherwise("left").alias("move"))))
        .alias("moves"),
    )
    return keys.select(key, "lists_now", F.explode("moves").alias("m")).select("m.table_name", key, "m.move", "lists_now")


def moved_columns(before: DataFrame, after: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """Per column of each table, which earlier column held most of its values.

    `before` and `after` have table_name and values; null and '' count as no
    value. Only tables with rows in both are compared. new_values counts the column's
    distinct values, kept those that it held before, best_kept those that the earlier
    column best_col_no held; ties go to the same column, then to the first.
    """
    def cells(rows):
        width = F.size("structure")
        cell = F.posexplode(F.slice("values", 1, width)).alias("col_no", "value")
        return with_structure(rows, specs, n_tables).select("table_name", cell).where("value <> ''").distinct()

    tables = before.select("table_name").distinct().join(after.select("table_name").distinct(), "table_name")
    columns = specs.join(F.broadcast(tables), "table_name").select("table_name", F.posexplode("structure").alias("col_no", "column_name"))
    new = cells(after)
    old = cells(before).groupBy("table_name", "value").agg(F.collect_set("col_no").alias("held"))  # a table's columns at most
    met = new.join(old, ["table_name", "value"], "left").select("table_name", "col_no", F.explode_outer("held").alias("old_no"), "value")
    pairs = met.groupBy("table_name", "col_no", "old_no").agg(F.count("*").alias("n"))
    same = F.col("old_no") == F.col("col_no")
    best = F.max(F.when(F.col("old_no").isNotNull(), F.struct("n", same.alias("same"), (-F.col("old_no")).alias("place"))))
    found = pairs.groupBy("table_name", "col_no").agg(best.alias("best"), F.max(F.when(same, F.col("n"))).alias("kept"))
    totals = new.groupBy("table_name", "col_no").agg(F.count("*").alias("new_values"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    place = -F.col("best.place")
    return (
        small_side(columns).join(totals, ["table_name", "col_no"], "left").join(found, ["table_name", "col_no"], "left").select(
            "table_name", "col_no", "column_name", zero("new_values").alias("new_values"), zero("kept").alias("kept"),
            place.cast("int").alias("best_col_no"), zero(F.col("best.n")).alias("best_kept"),
            F.coalesce(place != F.col("col_no"), F.lit(False)).alias("moved"),
        )
    )


def stored_differences(legacy: DataFrame, current: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """Where two loads of the same files store different values or rows, matched by position.

    Both have the prepared shape with empty values as null. One row per value
    that differs (kind 'value', with its column and both values), and one per row that
    only one load stores (kind 'only_legacy' or 'only_current', other columns null).
    """
    position = [c for c in ROW_COLUMNS if c != "values"]
    both = legacy.withColumnRenamed("values", "old").join(current.withColumnRenamed("values", "new"), position, "full_outer")
    both = with_structure(both, specs, n_tables)

    def difference(kind, col_no=None, column_name=None, old=None, new=None):
        parts = {"kind": (kind, "string"), "col_no": (col_no, "int"), "column_name": (column_name, "string"),
                 "legacy": (old, "string"), "current": (new, "string")}
        return F.struct(*[(F.lit(v) if v is None or isinstance(v, str) else v).cast(t).alias(name) for name, (v, t) in parts.items()])

    values = F.transform("structure", lambda name, i: difference("value", i, name, F.get("old", i), F.get("new", i)))
    found = (
        F.when(F.col("new").isNull(), F.array(difference("only_legacy")))
        .when(F.col("old").isNull(), F.array(difference("only_current")))
        .otherwise(F.filter(values, lambda v: ~v["legacy"].eqNullSafe(v["current"])))
    )
    return both.select(*position, F.explode(found).alias("found")).select(*position, "found.*")
