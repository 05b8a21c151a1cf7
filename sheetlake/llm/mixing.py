"""Mixing sources of documents to target weights.

Every source gets a share of the wanted total by its weight, but none is
repeated more than `max_epochs` times: sources whose share would be larger are
held at that limit and the excess goes to the others by weight, until no source
is above its limit. A source's documents are then taken as often as its target
says: all of them as many whole times as fit, and a seeded choice of them once
more for the rest.

Only built-in DataFrame functions are used. The choice is by the order of a
seeded hash of the row: sums per source and hash range find where the target
is met, so documents are never sorted or gathered per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.session import scratch_dir, small_side, stage

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12  # hash ranges per source: 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def cyclic_weights(docs: DataFrame, source: str, weights: list[float]) -> DataFrame:
    """(source, weight): the weights in turn over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        docs.select(source).distinct()
        .select(F.col(source).alias("source"), F.get(turn, F.pmod(place, F.lit(len(weights)))).alias("weight"))
    )


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add each source's target to `sources(source, weight, source_size)`.

    Targets are by weight, at most `max_epochs` times the source's size, and
    add up to `total` unless all sources are at that limit. Each round sends one
    row of sums to the driver, however many sources there are; a source once held
    at its limit stays there, so the rounds end.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.coalesce("weight", F.lit(0.0))
    level, held = 0.0, -1
    while True:
        above = (limit < weight * F.lit(level)) if held >= 0 else F.lit(False)
        n, fixed, free = sources.agg(
            F.coalesce(F.sum(F.when(above, 1).otherwise(0)), F.lit(0)),
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, weight)), F.lit(0.0)),
        ).first()
        if n == held:
            break
        held = n
        if free <= 0:
            break
        level = max(0.0, total - fixed) / free
    return sources.withColumn("target", F.least(limit, weight * F.lit(level)))


def _place(keys: list[Column], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *keys)


def _range(place: Column) -> Column:
    return F.shiftrightunsigned(place, 64 - RANGE_BITS)


def _once_more(place: Column, last_range: Column, last_place: Column) -> Column:
    """Whether a row lies before the cut of its source; null cuts take nothing."""
    return F.coalesce(
        (_range(place) < last_range) | ((_range(place) == last_range) & (place <= last_place)), F.lit(False)
    )


def mixture_plan(sized: DataFrame, weights: DataFrame, max_epochs: float) -> DataFrame:
    """One row per source: its size, target and which documents are taken how often.

    `sized(source, size, place)` has a row per document. All documents are
    taken `whole` times, and once more those in hash ranges before `last_range`,
    those in it up to `last_place`, and that at `one_place`.
    """
    folder = scratch_dir(sized.sparkSession, "mixture")
    ranges = stage(
        sized.groupBy("source", _range(F.col("place")).alias("range")).agg(F.sum("size").alias("size")), f"{folder}/ranges"
    )
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sizes.join(small_side(weights.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    total = ranges.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = stage(
        fill_targets(sources, float(total), max_epochs)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")),
        f"{folder}/targets",
    )
    few = small_side(targets.select(F.col("source").alias("of"), "rest"))
    by_source = F.col("source").eqNullSafe(F.col("of"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("range")) - F.col("size")
    crossing = (
        ranges.withColumn("before", before).join(few, by_source)
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
        .select("of", F.col("range").alias("last_range"), (F.col("rest") - F.col("before")).alias("wanted"))
    )
    few_crossing = small_side(stage(crossing, f"{folder}/crossing"))
    # rows of equal place share their fate, so the choice does not depend on their order
    places = (
        sized.join(few_crossing, by_source & (_range(F.col("place")) == F.col("last_range")))
        .groupBy("source", "place").agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"))
    )
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    last = (
        places.withColumn("taken", taken).where(F.col("taken") <= F.col("wanted"))
        .groupBy(F.col("source").alias("of")).agg(F.max("place").alias("last_place"), F.max("taken").alias("taken"))
    )
    cuts = stage(
        few_crossing.alias("c").join(
            small_side(last).alias("l"), F.col("c.of").eqNullSafe(F.col("l.of")), "left"
        ).select("c.of", "last_range", "last_place", (F.col("wanted") - F.coalesce("taken", F.lit(0))).alias("missing")),
        f"{folder}/cuts",
    )
    # the document that fills what is still missing best
    gap = F.abs(F.col("size") - F.col("missing"))
    filler = (
        sized.join(small_side(cuts), by_source).where(~_once_more(F.col("place"), F.col("last_range"), F.col("last_place")) & (gap < F.col("missing")))
        .groupBy(F.col("source").alias("of")).agg(F.min(F.struct(gap.alias("gap"), "place"))["place"].alias("one_place"))
    )
    return stage(
        targets.join(small_side(cuts), by_source, "left").drop("of")
        .join(small_side(filler), by_source, "left").drop("of"),
        f"{folder}/plan",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    source: str = "source",
    text: str = "text",
    keys: tuple[str, ...] = ("doc_id", "text"),
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """`docs` with the columns size, source_size, target and repetitions.

    Sizes are words, and the mix is as large as all documents together.
    `weights(source, weight)` lists the sources; one that is missing there gets
    nothing. A null source is a source of its own, null and empty texts have
    size 0, and rows equal in all `keys` are taken equally often. Columns of
    `docs` with the names of the new ones are replaced.
    """
    place = _place([F.col(k) for k in keys], seed)
    sized = stage(
        docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), place.alias("place")),
        scratch_dir(docs.sparkSession, "mixture-sizes"),
    )
    plan = mixture_plan(sized, weights, max_epochs).select(
        F.struct("source", "source_size", "target", "whole", "last_range", "last_place", "one_place").alias("__plan")
    )
    of = F.col("__plan")
    once_more = _once_more(F.col("__place"), of["last_range"], of["last_place"]) | F.coalesce(
        F.col("__place") == of["one_place"], F.lit(False)
    )
    repetitions = of["whole"] + F.when(once_more, 1).otherwise(0)
    return (
        docs.withColumn("__place", place)
        .join(small_side(plan), F.col(source).eqNullSafe(of["source"]))
        .withColumns({
            "size": word_count(F.col(text)), "source_size": of["source_size"], "target": of["target"],
            "repetitions": repetitions.cast("bigint"),
        })
        .drop("__plan", "__place")
    )


def repeat_rows(docs: DataFrame, weights: DataFrame, **how) -> DataFrame:
    """The mixture itself: each row of `docs` as often as it is taken, columns unchanged."""
    held = docs.select(F.struct("*").alias("__row"), *[F.col(c) for c in docs.columns])
    return (
        mix(held, weights, **how)
        .withColumn("__times", F.explode(F.array_repeat(F.lit(0), F.col("repetitions").cast("int"))))
        .select("__row.*")
    )
