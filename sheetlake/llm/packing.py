"""Packing tokenized documents into training sequences of one length.

Documents are dealt at random into groups of a bounded number of tokens, and
each group is packed on its own, so groups run in parallel and none depends on
how many documents there are. In a group, every full sequence a document fills
is cut off first; what remains of each document is placed by first-fit
decreasing: longest first, into the first sequence with room. A tournament tree
over the room left in each sequence finds that one in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.llm.tokens import binary_slices, encode_documents

PARTITION_BYTES = 24 << 20  # text per task
GROUP_TOKENS = 4 << 20  # tokens packed together, and held in memory at once


class BinTree:
    """Room left in each bin; the leftmost bin with enough room wins."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin it fits; returns the bin and its room before."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        before = room[node]
        room[node] = before - size
        bin_ = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return bin_, before


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset in it for each item; items have at least one and at most `capacity`."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    # at most one bin stays half empty, so there are under twice as many as full ones
    tree = BinTree(2 * (int(sizes.sum()) // capacity) + 2, capacity)
    for item in np.argsort(-sizes, kind="stable").tolist():
        bins[item], before = tree.place(int(sizes[item]))
        offsets[item] = capacity - before
    return bins, offsets


def cut_and_pack(doc_tokens: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Pieces of documents in order: document, start, length, sequence and offset."""
    n_pieces = -(-doc_tokens // capacity)
    doc = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
    start = number * capacity
    length = np.minimum(capacity, doc_tokens[doc] - start)
    full = length == capacity
    sequence, offset = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    sequence[full] = np.arange(full.sum())
    bins, offset[~full] = first_fit_decreasing(length[~full], capacity)
    sequence[~full] = full.sum() + bins
    return {"doc": doc, "start": start, "length": length, "sequence": sequence, "offset": offset}


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_: str = "doc_id",
    text: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    seed: int = 0,
) -> DataFrame:
    """One row per piece of a document and its place in a sequence.

    Columns: the id, `start` (the document's tokens before the piece), `length`,
    `doc_tokens`, `sequence_id`, `offset` in the sequence and `token_ids`
    (little-endian unsigned 32-bit). Every document ends with `end_id`, so a null
    or empty text is one token. Repeated rows are packed as often as they occur;
    an empty table gives no rows. `tokenizer` is the tokenizer file, which every
    executor can read.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chosen = docs.select(F.col(id_).alias("id"), F.col(text).alias("text"))
    dealt = chosen.repartition(max(1, ceil(size / PARTITION_BYTES)), F.xxhash64(F.lit(seed), "id", "text"))
    id_type = chosen.schema["id"].dataType.simpleString()

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            doc_ids = pa.concat_arrays([h[0] for h in held])
            sizes = np.concatenate([np.diff(h[1]) for h in held])
            ids = np.concatenate([h[2] for h in held])
            p = cut_and_pack(sizes, capacity)
            sequence = p["sequence"] + next_sequence
            next_sequence = int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(
                [
                    doc_ids.take(pa.array(p["doc"])), pa.array(p["start"]), pa.array(p["length"]),
                    pa.array(sizes[p["doc"]]), pa.array(sequence), pa.array(p["offset"]),
                    binary_slices(ids, np.concatenate([[0], np.cumsum(p["length"])])),
                ],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
            )

        waiting = 0
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                offsets, ids = encode_documents(tokenizer, part.column(1), end_id)
                held.append((part.column(0), offsets, ids))
                waiting += len(ids)
                if waiting >= GROUP_TOKENS:
                    yield packed()
                    held.clear()
                    waiting = 0
        if held:
            yield packed()

    return dealt.mapInArrow(
        pack_groups,
        f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary",
    ).withColumnRenamed("id", id_)
