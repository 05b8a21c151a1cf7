"""Token ids of a corpus in a compact binary format.

Documents are written in ascending id order. A file is a series of blocks, each
holding a bounded number of tokens:

    partition, block      unsigned 32-bit; blocks are ordered by the two
    id width              2 or 4 bytes, by the largest token id in the block
    nulls                 unsigned 64-bit: leading documents without an id
    first id              signed 64-bit
    document ids          Elias-Fano, less the first id
    document ends         Elias-Fano: tokens of the block up to each end
    padding, token ids    one array, aligned to its width
    b"TOKENIDS"           end of the block

so document i of a block is found from two ends, without a table of 64-bit
offsets. Files are written by Spark's own writer and so commit as a whole on any
file system Spark writes to.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm.elias_fano import EliasFano
from sheetlake.llm.tokens import binary_slices, encode_documents
from sheetlake.session import small_side

END = "TOKENIDS"
PARTITION_BYTES = 24 << 20  # text per file
BLOCK_TOKENS = 2 << 20
_HEADER = struct.Struct("<QIIBQq")  # bytes up to the end mark, partition, block, width, nulls, first id


def write_block(partition: int, block: int, doc_ids: pa.Array, sizes: np.ndarray, tokens: np.ndarray) -> bytes:
    """One block without its end mark; `doc_ids` ascend, nulls first."""
    nulls = doc_ids.null_count
    ids = doc_ids.slice(nulls).to_numpy(zero_copy_only=False).astype(np.int64)
    first = int(ids[0]) if len(ids) else 0
    width = 2 if int(tokens.max(initial=0)) < 1 << 16 else 4
    relative = ids.view(np.uint64) - np.array(first, np.int64).view(np.uint64)
    index = EliasFano.encode(relative).to_bytes() + EliasFano.encode(np.cumsum(sizes).astype(np.uint64)).to_bytes()
    index += bytes(-(_HEADER.size + len(index)) % width)
    data = index + tokens.astype(f"<u{width}").tobytes()
    return _HEADER.pack(_HEADER.size + len(data), partition, block, width, nulls, first) + data


class Block:
    """A block in the bytes of a file, from position `at`."""

    def __init__(self, data: memoryview, at: int):
        self.size, self.partition, self.number, self.width, self.nulls, self.first = _HEADER.unpack_from(data, at)
        relative, place = EliasFano.from_buffer(data, at + _HEADER.size)
        self.relative_ids = relative
        self.ends, place = EliasFano.from_buffer(data, place)
        place += -(place - at) % self.width
        self.tokens = np.frombuffer(data[place : at + self.size], f"<u{self.width}")

    @classmethod
    def all_in(cls, content: bytes) -> Iterator[Block]:
        data, at = memoryview(content), 0
        while at < len(data):
            block = cls(data, at)
            yield block
            at += block.size + len(END)

    def doc_ids(self) -> pa.Array:
        ids = (self.relative_ids.values() + np.array(self.first, np.int64).view(np.uint64)).view(np.int64)
        return pa.concat_arrays([pa.nulls(self.nulls, pa.int64()), pa.array(ids)])

    def document(self, i: int) -> np.ndarray:
        """Token ids of document `i` of the block."""
        return self.tokens[self.ends[i - 1] if i else 0 : self.ends[i]]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, id_: str = "doc_id", text: str = "text", end_id: int = 2
) -> None:
    """Encode all documents and write their ids to the new folder `folder`.

    Ids of documents are integers; documents without one come first, and rows
    that share an id follow each other. Every document ends with `end_id`, so
    null and empty texts are one token. An empty table writes no blocks.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]  # spreads a repeated or missing id
    ordered = (
        docs.select(F.col(id_).cast("bigint").alias("id"), F.col(text).alias("text"))
        .repartitionByRange(max(1, ceil(size / PARTITION_BYTES)), *order)
        .sortWithinPartitions(*order)
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, number, waiting, held = TaskContext.get().partitionId(), 0, 0, []

        def block() -> pa.RecordBatch:
            data = write_block(
                partition, number, pa.concat_arrays([h[0] for h in held]),
                np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]),
            )
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["block"])

        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                offsets, ids = encode_documents(tokenizer, part.column(1), end_id)
                held.append((part.column(0), np.diff(offsets), ids))
                waiting += len(ids)
                if waiting >= BLOCK_TOKENS:
                    yield block()
                    held.clear()
                    number, waiting = number + 1, 0
        if held:
            yield block()

    # a text line is written as the bytes it has, and the line end closes the block
    lines = ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string"))
    lines.write.option("lineSep", END).option("compression", "none").text(folder)


def _each_block(spark: SparkSession, folder: str, rows, schema: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(folder).select("content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for block in Block.all_in(content.as_buffer()):
                    yield pa.RecordBatch.from_pydict(rows(block))

    return files.mapInArrow(read, schema)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, `start` (tokens of all documents before it),
    `n_tokens` and `token_ids` (little-endian unsigned 32-bit)."""

    def total(block: Block) -> dict:
        return {"partition": [block.partition], "block": [block.number], "size": [len(block.tokens)]}

    def documents(block: Block) -> dict:
        ends = np.concatenate([[0], block.ends.values().astype(np.int64)])
        n = len(ends) - 1
        return {
            "partition": pa.array(np.full(n, block.partition, np.int64)), "block": pa.array(np.full(n, block.number, np.int64)),
            "doc_id": block.doc_ids(), "before": pa.array(ends[:-1]), "n_tokens": pa.array(np.diff(ends)),
            "token_ids": binary_slices(block.tokens, ends),
        }

    # one row per block of two million tokens
    sizes = _each_block(spark, folder, total, "partition bigint, block bigint, size bigint")
    before = F.sum("size").over(Window.orderBy("partition", "block")) - F.col("size")
    starts = small_side(sizes.select("partition", "block", before.alias("block_start")))
    return (
        _each_block(spark, folder, documents, "partition bigint, block bigint, doc_id bigint, before bigint, n_tokens bigint, token_ids binary")
        .join(starts, ["partition", "block"])
        .select("doc_id", (F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "token_ids")
    )
