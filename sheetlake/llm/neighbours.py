"""Nearest neighbours by inner product with cross-polytope hashing.

A table rotates all vectors at random, cheaply, by sign flips and Hadamard
transforms, and puts each into the bucket of the signed axis it is nearest to. A
query looks into the buckets of its nearest axes in every table, and whatever it
meets there is ranked by the exact inner product. Queries that meet fewer
vectors than asked for look into all buckets of one table.

If vectors differ in length, the largest inner product is not the smallest angle;
one more component then gives all candidates the same length.

Buckets are compared in blocks of bounded size, so a bucket that holds a large
share of all vectors is spread over as many tasks as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.session import scratch_dir, stage

TABLES = 4
PROBED = 0.25  # share of a table's buckets that a query looks into
BLOCK = 4096  # vectors, and queries, compared at once


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def axis_scores(vectors: np.ndarray, table: int, seed: int = 0) -> np.ndarray:
    """Components of rotated vectors along every signed axis: plus, then minus."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    rotated = np.zeros((len(vectors), width))
    rotated[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width)):
        rotated = hadamard(rotated * signs)
    return np.concatenate([rotated, -rotated], axis=1)


def _is_usable(vector: Column, size: int) -> Column:
    return (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0
    )


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _buckets(vectors: DataFrame, size: int, longest: float | None, tables: int, probed: int | None) -> DataFrame:
    """`vectors(id, vector)` with a row per table and axis: the nearest one, or the `probed` nearest."""
    types = dict(vectors.dtypes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                x = _matrix(part.column(1), size)
                if longest is not None:
                    rest = np.zeros(len(x)) if probed else np.sqrt(np.maximum(0, longest**2 - (x**2).sum(axis=1)))
                    x = np.column_stack([x, rest])
                for table in range(tables):
                    scores = axis_scores(x, table)
                    axes = np.argsort(-scores, axis=1)[:, :probed] if probed else scores.argmax(axis=1)[:, None]
                    rows = pa.array(np.repeat(np.arange(len(x)), axes.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(rows), part.column(1).take(rows),
                         pa.array(np.full(len(rows), table, np.int32)), pa.array(axes.reshape(-1).astype(np.int32))],
                        names=["id", "vector", "table", "axis"],
                    )

    return vectors.mapInArrow(assign, f"id {types['id']}, vector {types['vector']}, table int, axis int")


def _search(rows: DataFrame, queries: DataFrame, size: int, longest: float | None, tables: int, probed: int, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the k best in every bucket a query looks into."""
    placed = _buckets(rows, size, longest, tables, None)
    asked = _buckets(queries, size, longest, tables, probed)

    def blocks(frame: DataFrame) -> Column:
        """Blocks of each bucket; a table has a few hundred buckets."""
        counts = frame.drop("vector").groupBy("table", "axis").count().where(F.col("count") > BLOCK).collect()
        if not counts:
            return F.lit(1)
        large = F.create_map(*[F.lit(x) for r in counts for x in (f"{r['table']}/{r['axis']}", -(-r["count"] // BLOCK))])
        return F.coalesce(F.try_element_at(large, F.concat_ws("/", "table", "axis")), F.lit(1)).cast("int")

    row_blocks, query_blocks = blocks(placed), blocks(asked)
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    placed = placed.withColumn("row_block", own(row_blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", own(query_blocks)).withColumn("row_block", every(row_blocks))
    keys = ["table", "axis", "row_block", "query_block"]

    def best(found: pa.Table, asking: pa.Table) -> pa.Table:
        ids, query_ids = found["id"].to_numpy(), asking["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], _matrix(found["vector"].combine_chunks(), size)[order]
        q = _matrix(asking["vector"].combine_chunks(), size)
        out: list[tuple[np.ndarray, ...]] = [(query_ids[:0], ids[:0], np.zeros(0))]
        for low in range(0, len(q) if len(x) else 0, 256):
            asked_now = query_ids[low : low + 256]
            scores = np.einsum("id,jd->ij", q[low : low + 256], x)  # equal vectors get equal scores
            top = np.argsort(np.where(asked_now[:, None] == ids, np.inf, -scores), axis=1, kind="stable")[:, :k]
            chosen = ids[top] != asked_now[:, None]
            out.append((np.repeat(asked_now, chosen.sum(axis=1)), ids[top][chosen], np.take_along_axis(scores, top, 1)[chosen]))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    compared = placed.groupBy(*keys).cogroup(asked.groupBy(*keys))
    return compared.applyInArrow(best, "query_id bigint, vec_id bigint, score double")


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_: str = "vec_id", vector: str = "embedding",
    tables: int = TABLES, probed: float = PROBED,
) -> DataFrame:
    """The `k` nearest rows found for each row where `is_query` holds: query_id, rank, vec_id, score.

    A row is not its own neighbour, and equal scores go by the smaller id. Rows
    without an id, null and zero vectors, and vectors with null or non-finite
    components or of another length than most take no part.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_).cast("bigint").alias("id"), F.col(vector).alias("vector"), is_query.alias("query"))
    sizes = given.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    size = sizes.agg(F.max(F.struct("count", -F.col("size")))).first()[0]
    size = -size[1] if size else 1
    rows = stage(given.where(F.col("id").isNotNull() & _is_usable(F.col("vector"), size)), scratch_dir(spark, "vectors"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    shortest, longest, n = rows.agg(F.min(length), F.max(length), F.count("*")).first()
    longest = longest if n and shortest < 0.999 * longest else None
    axes = 2 << max(0, size - (longest is None)).bit_length()
    queries = rows.where("query").select("id", "vector")
    rows = rows.select("id", "vector")

    found = stage(
        _search(rows, queries, size, longest, tables, max(1, round(probed * axes)), k)
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")),
        scratch_dir(spark, "neighbours"),
    )
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, max(0, n - 1)))
    short = queries.join(enough.select(F.col("query_id").alias("id")), "id", "left_anti")
    if not short.isEmpty():
        every = _search(rows, short, size, longest, 1, axes, k)
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(every)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
