"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.session import scratch_dir, stage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with the smallest of a and all its partners."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(smallest, "a").withColumn("low", F.least("low", "a"))


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Nodes of `links(a, b)` as (node, root), root being the smallest node reachable.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours, then its smaller ones, over to the smallest node it
    knows. Each is an aggregate and a join over the links, so neither a
    component nor the neighbours of one node have to fit into a task. Every
    step is written to the shared scratch folder, which keeps the lineage short.
    """
    spark = links.sparkSession
    folder = scratch_dir(spark, "components")
    links = stage(_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), f"{folder}/0")
    before, step = None, 0
    while True:
        step += 1
        large = _to_smallest(_both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _to_smallest(_links(large))
        links = stage(
            _links(
                small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
                    small.select("a", F.col("low").alias("b"))
                )
            ),
            f"{folder}/{step}",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
