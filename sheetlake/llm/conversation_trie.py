"""The prefix trie of conversations: which turns many conversations have in common.

Every distinct sequence of first turns is a node. Spark SQL's ROLLUP over columns
that hold the ids of a conversation's turns by position aggregates the prefixes of
all lengths together, and grouping_id tells their lengths apart. A row has
BLOCK_TURNS such columns; longer conversations go on in further rows, grouped under the
node that their earlier turns lead to. So the work grows with the number of turns,
whatever the longest conversation is, and no conversation is held as a whole.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.session import scratch_dir, stage

BLOCK_TURNS = 8
_TURNS = [f"t{i}" for i in range(1, BLOCK_TURNS + 1)]


def _nothing() -> Column:
    return F.lit(b"")


def _digest(data: Column) -> Column:
    """128 bits of the SHA-256 of binary data."""
    return F.unhex(F.left(F.sha2(data, 256), F.lit(32)))


def _path(start: Column, turns: list[Column]) -> Column:
    """`start` followed by the ids of turns, as far as there are any."""
    return F.concat(start, *[F.coalesce(t["id"], _nothing()) for t in turns])


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations as rows of BLOCK_TURNS turns: conv_id, block, length, bytes, prior, prior_bytes, t1, t2, ...

    length and bytes are those of the whole conversation; prior is the node
    that earlier blocks lead to, and prior_bytes the bytes of their texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.struct(_digest(content.cast("binary")).alias("id"), F.octet_length(text).cast("bigint").alias("bytes")).alias("said")
    )
    # A row without a turn keeps conversations that have none.
    every = said.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct(), allowMissingColumns=True)
    own = Window.partitionBy("conv_id")
    order = own.orderBy(F.col("said").isNull(), F.col("turn").asc_nulls_first(), "said.id")
    numbered = every.withColumn("at", F.row_number().over(order) - 1).withColumns(
        {"length": F.count("said").over(own), "bytes": F.coalesce(F.sum("said.bytes").over(own), F.lit(0))}
    ).where(F.col("said").isNotNull() | (F.col("at") == 0))
    columns = [F.max(F.when(F.col("at") % BLOCK_TURNS == i, F.col("said"))).alias(name) for i, name in enumerate(_TURNS)]
    rows = numbered.groupBy("conv_id", F.floor(F.col("at") / BLOCK_TURNS).alias("block")).agg(
        F.first("length").alias("length"), F.first("bytes").alias("bytes"), *columns
    )
    turns_here = [F.col(name) for name in _TURNS]
    size = sum((F.coalesce(t["bytes"], F.lit(0)) for t in turns_here[1:]), F.coalesce(turns_here[0]["bytes"], F.lit(0)))
    earlier = own.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    paths = F.collect_list(_path(_nothing(), turns_here)).over(earlier)
    return rows.select(
        "*", F.aggregate(paths, _nothing(), lambda node, path: _digest(F.concat(node, path))).alias("prior"),
        F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("prior_bytes"),
    )


def _nodes(blocks: DataFrame, measures: str) -> DataFrame:
    """One row per node: node, parent, depth, before (bytes of its texts but the last) and the measures."""
    columns = ", ".join(_TURNS)
    grouped = blocks.sparkSession.sql(
        f"""SELECT prior, block, {columns}, {BLOCK_TURNS} - bit_count(grouping_id()) AS turns,
                   min(prior_bytes) AS prior_bytes, {measures}
            FROM {{blocks}} GROUP BY prior, block, ROLLUP ({columns})""",
        blocks=blocks,
    )
    turns = [F.col(name) for name in _TURNS]
    # A prefix without its last turn stems from conversations that ended before; one without turns is the root or the last node of the block before.
    last = F.get(F.array(*turns), F.col("turns") - 1)
    kept = grouped.where(last.isNotNull() | ((F.col("turns") == 0) & (F.col("block") == 0)))
    but_last = [F.when(F.col("turns") > i, t) for i, t in enumerate(turns, 1)]
    before = sum((F.coalesce(t["bytes"], F.lit(0)) for t in but_last), F.col("prior_bytes"))
    node = F.when(F.col("turns") == 0, F.col("prior")).otherwise(_digest(_path(F.col("prior"), turns)))
    parent = F.when(F.col("turns") == 1, F.col("prior")).when(F.col("turns") > 1, _digest(_path(F.col("prior"), but_last)))
    return kept.withColumns(
        {"node": node, "parent": parent, "depth": F.col("block") * BLOCK_TURNS + F.col("turns"), "before": before}
    ).drop("prior", "block", "turns", "prior_bytes", *_TURNS)


def _hash_lists(batches):
    """Task: SHA-256 of each node's comma-joined ids, from rows sorted by node and id; a list is never held whole."""
    node, digest = None, None
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        done, start = [], 0
        for end in range(1, len(nodes) + 1):
            if end < len(nodes) and nodes[end] == nodes[start]:
                continue
            listed = ",".join(map(str, ids[start:end])).encode()
            if digest is not None and nodes[start] == node:
                digest.update(b"," + listed)
            else:
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = nodes[start], hashlib.sha256(listed)
            start = end
        yield _digests(done)
    if digest is not None:
        yield _digests([(node, digest.hexdigest())])


def _digests(rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"]
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of `turns` (conv_id, turn, role, text), from the root without turns.

    A conversation's turns are ordered by turn, null first; turns with the same
    number follow in an order that depends on their content alone. Null roles and
    texts are empty, rows without a conv_id are left out, and repeated rows are
    repeated turns. `conversations` may name further ones that have no turns.
    Without any conversation there is no node, not even the root.

    Returns per node: conv_id, the smallest of its conversations (its members);
    depth, its number of turns; parent_conv_id; n_convs, its members; n_children;
    n_leaves, the nodes without children from it on; saved_tokens, the bytes of text that
    its subtree saves by holding common turns once; ends_sha256, over the
    comma-joined ids of members without further turns.
    """
    spark = turns.sparkSession
    folder = scratch_dir(spark, "conversations")
    blocks = stage(_blocks(turns, turns if conversations is None else conversations), f"{folder}/blocks")
    # Every node belongs to its smallest member: the last nodes of a conversation, from some depth on.
    first = _nodes(blocks, "min(conv_id) AS conv_id, max(length) AS longest")
    owned = first.groupBy("conv_id").agg(
        F.min("before").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf")
    )
    weighed = blocks.join(owned, "conv_id", "left").withColumns(
        {"shared": F.coalesce("shared", "bytes"), "leaf": F.coalesce("leaf", F.lit(0))}
    )
    nodes = stage(
        _nodes(
            weighed,
            "min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared) - min_by(shared, conv_id) AS shared",
        ),
        f"{folder}/nodes",
    )
    children = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    last = F.col("block") == F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / BLOCK_TURNS)
    path = _path(F.col("prior"), [F.col(name) for name in _TURNS])
    ends = blocks.where(last).select(F.when(F.col("length") == 0, F.col("prior")).otherwise(_digest(path)).alias("node"), "conv_id")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_lists, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), F.col("n_leaves").cast("bigint").alias("n_leaves"),
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
