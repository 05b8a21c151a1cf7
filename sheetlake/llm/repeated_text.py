"""Removal of text that repeats across documents.

Every byte covered by a string of `length` bytes that also starts in a document
with a smaller id is removed. All suffixes would have to be sorted to find such
strings, so the work is cut down twice, without missing any:

1. A cover sample. Of the short substrings in each string of `length` bytes, the
   one with the smallest hash is its sample. Equal strings have equal samples, so
   only strings with a common sample can be equal. Neighbouring strings mostly
   share their sample and form a run; runs are ranked by content, and a run that
   also occurs in an earlier document is settled at once, however long the
   repeated passage is.
2. Suffix buckets. What is left are strings whose sample occurs elsewhere in other
   surroundings. They are dealt into buckets by hash and each bucket is sorted on
   its own, which bounds memory.

Documents are kept in compressed blocks of a few megabytes. Before anything is
sent, a block settles what its own documents repeat, so a passage that occurs in
a third of all documents is sent once per block and not once per document.

Strings are compared by 64-bit hashes, runs by those of their sample and of their
content. Keys are rows of hashes, dealt by the first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.session import scratch_dir, stage

BLOCK_BYTES = 3 << 19  # a task needs about a hundred times this much memory
BUCKET_BYTES = 16 << 20  # text per suffix bucket
SAMPLE_BYTES = 24
_LAST = np.iinfo(np.int64).max  # stands for a missing id
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(50).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
REPEATED, OPEN = 1, 2


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Hashes:
    """Hashes of all substrings of a given length, put together from powers of two."""

    def __init__(self, text: np.ndarray):
        self.doubled = {1: _BYTES[text]}

    def _power(self, size: int) -> np.ndarray:
        if size not in self.doubled:
            half = self._power(size // 2)
            self.doubled[size] = half[: -(size // 2)] * _BASE ** np.uint64(size // 2) + half[size // 2 :]
        return self.doubled[size]

    def of(self, length: int) -> np.ndarray:
        n, at, total = len(self.doubled[1]) - length + 1, 0, None
        for size in (1 << b for b in reversed(range(length.bit_length())) if length >> b & 1):
            part = self._power(size)[at : at + n]
            total = part if total is None else total * _BASE ** np.uint64(size) + part
            at += size
        return _mix(total)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Block:
    """Documents of a block and the runs of strings that share a sample."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, text: np.ndarray, length: int):
        self.ids, self.ends, self.text, self.length = ids, ends, text, length
        doc = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
        n = max(0, len(text) - length + 1)
        self.start = np.flatnonzero(doc[:n] == doc[length - 1 :]) if n else np.zeros(0, np.int64)
        if not len(self.start):
            self.strings, self.run_keys = np.zeros((0, 1), np.uint64), np.zeros((0, 2), np.uint64)
            self.run_of = self.run_doc = np.zeros(0, np.int64)
            return
        hashes = _Hashes(text)
        strings = hashes.of(length)[self.start]
        self.strings = strings[:, None]
        sample = _sliding_min(hashes.of(SAMPLE_BYTES), length - SAMPLE_BYTES + 1)[self.start]
        self.doc = doc[self.start]
        new = np.ones(len(self.start), bool)
        new[1:] = (sample[1:] != sample[:-1]) | (self.doc[1:] != self.doc[:-1])
        first = np.flatnonzero(new)
        self.run_of = np.cumsum(new) - 1
        content = _mix(np.add.reduceat(_mix(strings + _BASE), first))
        self.run_keys = np.column_stack([_mix(sample[first] + _BASE), content])
        self.run_doc = self.doc[first]

    def distinct(self, keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys, the smallest document id of each, and each key's number."""
        order, start, sorted_number, first = _first_ids(keys, self.ids[docs])
        number = np.empty(len(keys), np.int64)
        number[order] = sorted_number
        return keys[order[start]], first, number

    def settled(self, keys: np.ndarray, docs: np.ndarray, answers: np.ndarray) -> np.ndarray:
        """The answer for each key, or REPEATED where a smaller id of this block has it."""
        _, first, number = self.distinct(keys, docs)
        return np.where(self.ids[docs] > first[number], REPEATED, answers[number])

    def open_strings(self, run_answers: np.ndarray) -> np.ndarray:
        """Which strings the runs do not settle."""
        state = self.settled(self.run_keys, self.run_doc, run_answers)
        return np.flatnonzero(state[self.run_of] == OPEN)


def _first_ids(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted order of keys, where each distinct one starts, its number and smallest id."""
    order = np.lexsort((ids, *keys.T[::-1]))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
    return order, np.flatnonzero(new), np.cumsum(new) - 1, ids[order][new]


def settle_runs(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """REPEATED for a run that an earlier document has; OPEN if its sample occurs otherwise."""
    order, start, number, first = _first_ids(keys, ids)
    repeated = ids[order] > first[number]
    samples = keys[order[start], 0]
    new = np.ones(len(samples), bool)
    new[1:] = samples[1:] != samples[:-1]
    group = np.cumsum(new) - 1
    at = np.flatnonzero(new)
    mixed = np.minimum.reduceat(first, at) != np.maximum.reduceat(first, at)
    answers = np.zeros(len(keys), np.uint8)
    answers[order] = np.where(repeated, REPEATED, np.where(mixed[group][number], OPEN, 0))
    return answers


def settle_strings(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """REPEATED for a string that an earlier document has."""
    order, _, number, first = _first_ids(keys, ids)
    answers = np.zeros(len(keys), np.uint8)
    answers[order] = ids[order] > first[number]
    return answers


def _dealt(block: int, keys: np.ndarray, first: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted keys of a block, cut into buckets of the range of hashes."""
    bucket = ((keys[:, 0] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    at = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    cuts = [*at.tolist(), len(keys)]
    pieces = list(zip(cuts, cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(pieces), pa.int64()), pa.array(bucket[at].astype(np.int64)),
         pa.array([keys[a:b].tobytes() for a, b in pieces], pa.binary()), pa.array([first[a:b].tobytes() for a, b in pieces], pa.binary())],
        names=["block", "bucket", "keys", "ids"],
    )


_DEALT = "block bigint, bucket bigint, keys binary, ids binary"


def _answer(dealt: DataFrame, settle: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int, name: str) -> DataFrame:
    """One row per block with the answers to its keys of `width` hashes, in their order."""

    def sort_bucket(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_buffer(), np.uint64).reshape(-1, width) for k in rows["keys"]]
        ids = [np.frombuffer(i.as_buffer(), np.int64) for i in rows["ids"]]
        answers = np.split(settle(np.concatenate(keys), np.concatenate(ids)), np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "answers": pa.array([a.tobytes() for a in answers], pa.binary())})

    return (
        dealt.groupBy("bucket").applyInArrow(sort_bucket, "block bigint, bucket bigint, answers binary")
        .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "answers"))).alias("a"))
        .select("block", F.col("a.answers").alias(name))
    )


def _pack_blocks(docs: DataFrame) -> DataFrame:
    """`docs(id, text)` as rows of about BLOCK_BYTES: block, ids, ends and compressed text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            data = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
            ends = np.cumsum([len(t) for t in texts]).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([ends.tobytes()], pa.binary()), pa.array([data], pa.binary())],
                names=["ids", "ends", "data"],
            )

        for batch in batches:
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(id_)
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids.clear()
                    texts.clear()
                    size = 0
        if ids:
            yield block()

    packed = docs.mapInArrow(pack, "ids array<bigint>, ends binary, data binary")
    return packed.select(F.monotonically_increasing_id().alias("block"), "*")


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, Block, dict]]:
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i] for name in batch.schema.names}
        ids = row["ids"].values.fill_null(_LAST).to_numpy()
        text = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"].as_buffer()), np.uint8)
        yield row["block"].as_py(), Block(ids, np.frombuffer(row["ends"].as_buffer(), np.int64), text, length), row


def _joined(answers: pa.Scalar) -> np.ndarray:
    return np.frombuffer(b"".join(answers.as_py() or []), np.uint8)


def remove_repeated(docs: DataFrame, id_: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """What is left of each document: the id, n_bytes, `removed` spans and `kept` bytes.

    Texts are UTF-8 bytes; spans are maximal, as (start, end), and `kept` may cut
    characters. Null texts are empty. Rows that share an id count as one
    document; rows without an id come after all others. `length` is more than 24.
    """
    folder = scratch_dir(docs.sparkSession, "repeated-text")
    chosen = docs.select(F.col(id_).cast("bigint").alias("id"), F.col(text).alias("text"))
    blocks = stage(_pack_blocks(chosen), f"{folder}/blocks")
    size = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = max(1, ceil(2 * size / BUCKET_BYTES))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block, _ in _blocks(batch, length):
                keys, first, _ = block.distinct(block.run_keys, block.run_doc)
                yield _dealt(number, keys, first, buckets)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block, row in _blocks(batch, length):
                left = block.open_strings(_joined(row["runs"]))
                if len(left):
                    keys, first, _ = block.distinct(block.strings[left], block.doc[left])
                    yield _dealt(number, keys, first, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block, row in _blocks(batch, length):
                covered = np.zeros(len(block.text) + 1, np.int64)
                if len(block.start):
                    state = block.settled(block.run_keys, block.run_doc, _joined(row["runs"]))[block.run_of]
                    left = np.flatnonzero(state == OPEN)
                    if len(left):
                        state[left] = block.settled(block.strings[left], block.doc[left], _joined(row["strings"]))
                    repeated = block.start[state == REPEATED]
                    covered[repeated] += 1
                    np.subtract.at(covered, repeated + length, 1)
                gone = np.cumsum(covered)[:-1] > 0
                yield _cut_documents(row["ids"].values, block, gone)

    run_answers = stage(_answer(blocks.mapInArrow(runs, _DEALT), settle_runs, 2, "runs"), f"{folder}/runs")
    with_runs = blocks.join(run_answers, "block", "left")
    string_answers = stage(_answer(with_runs.mapInArrow(strings, _DEALT), settle_strings, 1, "strings"), f"{folder}/strings")
    return (
        with_runs.join(string_answers, "block", "left")
        .mapInArrow(cut, "id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
        .withColumnRenamed("id", id_)
    )


def _cut_documents(ids: pa.Array, block: Block, gone: np.ndarray) -> pa.RecordBatch:
    removed, kept, start = [], [], 0
    for end in block.ends.tolist():
        mask = gone[start:end]
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
        kept.append(block.text[start:end][~mask].tobytes())
        start = end
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(block.ends, prepend=0)), pa.array(removed, span), pa.array(kept, pa.binary())],
        names=["id", "n_bytes", "removed", "kept"],
    )
