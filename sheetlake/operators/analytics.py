"""Domain reports over prepared tables: arrears, the register, taxpayer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.operators.columns import value_of, with_structure
from sheetlake.plans.prepare import pos_struct

ARREARS_TABLES = ("TX_TAX_ARREARS_150", "TX_TAX_ARREARS_10")
ARREARS_AMOUNTS = ("total_due", "sub_total_main", "sub_total_late_fee", "sub_total_fine")
UNRELIABLE_TAXPAYER_TABLES = (
    "TX_PSEUDO_COMPANY", "TX_WRONG_ADDRESS", "TX_BANKRUPT", "TX_INACTIVE",
    "TX_INVALID_REGISTRATION", "TX_VIOLATION_TAX_CODE",
)
REGISTER_TABLE = "RG_COMPANIES"
ACTIVITY_CLASSIFIER = "CL_OKED"

# An optional '-', digits, and optionally '.' and digits.
_DECIMAL = "^-?[0-9]+(\\.[0-9]+)?\\z"


def decimal_or_null(value) -> F.Column:
    """The value read as a number when, trimmed of spaces, it is a plain decimal."""
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.cast("double"))


def typed_arrears(rows: DataFrame, specs: DataFrame, n_tables: int,
                  tables=ARREARS_TABLES) -> DataFrame:
    """Tax-arrears rows with BIN, region and the four amounts as numbers (or null)."""
    picked = with_structure(rows.where(F.col("table_name").isin(*tables)), specs, n_tables)
    return picked.select(
        "table_name", "source_no", "member_no", "sheet_no", "row_no",
        value_of("BIN").alias("BIN"), value_of("region").alias("region"),
        *[decimal_or_null(value_of(name)).alias(name) for name in ARREARS_AMOUNTS],
    )


def arrears_by_region(typed: DataFrame) -> DataFrame:
    """Debtors and total tax due per table and region."""
    return typed.groupBy("table_name", "region").agg(
        F.count("*").alias("debtors"), F.sum("total_due").alias("total_due")
    )


def register_by_activity(rows: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """Register companies per main activity code, named from the activity classifier.

    Both sides are aggregated before the join (per code), so the join moves
    one row per code, never the register's rows.
    """
    joined = with_structure(
        rows.where(F.col("table_name").isin(REGISTER_TABLE, ACTIVITY_CLASSIFIER)), specs, n_tables
    )
    companies = joined.where(F.col("table_name") == REGISTER_TABLE).groupBy(
        value_of("OKED_1").alias("oked_1")
    ).agg(F.count("*").alias("companies"))
    names = joined.where(F.col("table_name") == ACTIVITY_CLASSIFIER).groupBy(
        value_of("Code").alias("oked_1")
    ).agg(F.min_by(value_of("Name_Rus"), pos_struct()).alias("name_ru"))
    return companies.join(names, "oked_1", "left")


def taxpayer_list_overlap(rows: DataFrame, specs: DataFrame, n_tables: int,
                          tables=UNRELIABLE_TAXPAYER_TABLES) -> DataFrame:
    """BIN values (other than '') found on two or more unreliable-taxpayer lists."""
    picked = with_structure(rows.where(F.col("table_name").isin(*tables)), specs, n_tables)
    pairs = picked.select(value_of("BIN").alias("BIN"), "table_name").where(
        F.col("BIN") != ""
    ).distinct()
    grouped = pairs.groupBy("BIN").agg(F.sort_array(F.collect_list("table_name")).alias("lists"))
    return grouped.select("BIN", "lists", F.size("lists").cast("int").alias("list_count")).where(
        F.col("list_count") >= 2
    )


def taxpayer_profile(rows: DataFrame, specs: DataFrame, n_tables: int) -> DataFrame:
    """One row per BIN (other than '') in the register, the unreliable-taxpayer lists or the tax arrears.

    register_rows counts its register entries, of which the first in position
    order gives name_ru, oked_1 and kato; lists names the lists it is on; due_150 and
    due_10 sum its tax due in the two arrears tables, null without a number. All of it
    is one aggregate over the rows, combined before they are shuffled.
    """
    tables = (REGISTER_TABLE, *UNRELIABLE_TAXPAYER_TABLES, *ARREARS_TABLES)
    picked = with_structure(rows.where(F.col("table_name").isin(*tables)), specs, n_tables)
    table = F.col("table_name")
    entry = F.struct(
        pos_struct().alias("pos"), value_of("Full_Name_Ru").alias("name_ru"), value_of("OKED_1").alias("oked_1"), value_of("KATO").alias("kato"))
    due = [F.sum(F.when(table == name, decimal_or_null(value_of("total_due")))) for name in ARREARS_TABLES]
    return picked.groupBy(value_of("BIN").alias("BIN")).agg(
        F.count_if(table == REGISTER_TABLE).alias("register_rows"),
        F.min(F.when(table == REGISTER_TABLE, entry)).alias("entry"),
        F.array_sort(F.collect_set(F.when(table.isin(*UNRELIABLE_TAXPAYER_TABLES), table))).alias("lists"),
        due[0].alias("due_150"), due[1].alias("due_10"),
    ).where("BIN <> ''").select("BIN", "register_rows", "entry.name_ru", "entry.oked_1", "entry.kato", "lists", "due_150", "due_10")
