"""Companies that are linked through common owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.text import trim_space
from sheetlake.operators.columns import value_of, with_structure
from sheetlake.operators.components import connected
from sheetlake.session import scratch_dir, stage


def affiliated_taxpayers(rows: DataFrame, specs: DataFrame, n_tables: int, company: str = "BIN", owner: str = "owner_IIN") -> DataFrame:
    """Every company number with the group of companies and owners that it is linked to, over any chain of links.

    Reads the tables that have both columns; a row with both numbers is a link. Anything but
    12 digits, white space around them aside, is no number. A number means the same in
    both columns, so a company can own others. Columns: the company, group_id (the group's
    least number), taxpayers and owners (the group's distinct numbers in either column)
    and lists (the tables that name the company). Companies without links are groups of their own.
    """
    number = lambda name: F.when(trim_space(value_of(name)).rlike("^[0-9]{12}\\z"), trim_space(value_of(name)))
    both = F.array_contains("structure", company) & F.array_contains("structure", owner)
    pairs = stage(
        with_structure(rows, specs.where(both), n_tables).select("table_name", number(company).alias("company"), number(owner).alias("owner")).distinct(),
        scratch_dir(rows.sparkSession, "owners"))
    roots = connected(pairs.where("company is not null and owner is not null").select(F.col("company").alias("a"), F.col("owner").alias("b")))

    def grouped(role: str) -> DataFrame:
        numbers = pairs.where(F.col(role).isNotNull()).groupBy(F.col(role).alias("node")).agg(F.array_sort(F.collect_set("table_name")).alias("lists"))
        return numbers.join(roots, "node", "left").withColumn("group_id", F.coalesce("root", "node"))

    companies = grouped("company")
    sizes = companies.select("group_id", F.lit(1).alias("company"), F.lit(0).alias("owner")).unionByName(
        grouped("owner").select("group_id", F.lit(0).alias("company"), F.lit(1).alias("owner"))
    ).groupBy("group_id").agg(F.sum("company").alias("taxpayers"), F.sum("owner").alias("owners"))
    return companies.join(sizes, "group_id").select(F.col("node").alias(company), "group_id", "taxpayers", "owners", "lists")
