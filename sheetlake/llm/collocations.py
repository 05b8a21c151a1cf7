"""Phrases whose words stand together far more often than chance would have it.

The corpus is dealt into SHARDS shards. A phrase that occurs S times in all occurs at
least S / SHARDS times in one of them. So one pass mines every shard completely at that
lowered support, and the union of what it finds holds every frequent phrase. The next
pass counts the phrases of the union in all shards exactly. This happens twice: for words
and pairs, and then for longer phrases, which only frequent pairs can make up.

A shard may be larger than a task's memory. Its tasks therefore count phrases by hash, in
tables of fixed size that are added up, and the union is a table with one bit for each
hash. A phrase that shares its hash with others may get into the union without being
frequent; it is counted exactly as well and falls to the support afterwards. So the tables' size affects
cost, never results: in a corpus so large that every hash is frequent, the second
pass is a plain distributed count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.session import scratch_dir, stage

MAX_WORDS = 5
ROUNDS = [(1, 2), (3, MAX_WORDS)]  # shortest and longest phrases found at once
SHARDS = 8
SLICE_BYTES = 16 << 20  # text that one task mines at once
TABLE_BITS_LOG2 = 25
CHUNK_LOG2 = 16  # hashes that are added up together
NO_LANGUAGE = "und"

_BETWEEN_WORDS = b" \t"
_BETWEEN_PIECES = b".,;:!?\n\x0b\x0c\r"


def _texts_by_language(batches, slice_bytes: int):
    """Slices of a shard as {language: texts}, of slice_bytes or one text more; null texts are left out."""
    held, size = {}, 0
    for batch in batches:
        texts, languages = batch.column("text"), batch.column("lang").dictionary_encode()
        for number, language in enumerate(languages.dictionary.to_pylist()):
            own = pc.filter(texts, pc.equal(languages.indices, number)).drop_null().cast(pa.binary())
            for text in own.to_pylist():
                for part in _parts(text, slice_bytes):
                    held.setdefault(language, []).append(part)
                    size += len(part)
                    if size >= slice_bytes:
                        yield held
                        held, size = {}, 0
    if held:
        yield held


def _parts(text: bytes, slice_bytes: int):
    """A text whole or, if it is longer than a slice, cut where lines end."""
    start = 0
    while len(text) - start > slice_bytes:
        end = text.find(b"\n", start + slice_bytes)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:] if start else text


class Words:
    """The words of some texts in order: their ids, and which follow one another in a piece."""

    def __init__(self, texts: list[bytes], language: str):
        data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)  # bytes.lower() changes A-Z alone
        kind = np.zeros(256, np.uint8)
        kind[list(_BETWEEN_WORDS)], kind[list(_BETWEEN_PIECES)] = 1, 2
        kind = kind[data]
        in_word = kind == 0
        edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])]
        ).dictionary_encode()
        self.ids = words.indices.to_numpy()
        self.distinct = words.dictionary.cast(pa.large_string())
        begins_piece = np.zeros(len(starts) + 1, bool)
        begins_piece[np.searchsorted(starts, np.flatnonzero(kind == 2))] = True
        self.follows = ~begins_piece[1:-1]
        seed = xxhash.xxh3_64_intdigest(language)
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words.dictionary.to_pylist()], np.uint64)

    def table_bits(self, at: np.ndarray, n: int) -> np.ndarray:
        """The bit that the phrase of `n` words at each position has in the table."""
        total = self.hashes[self.ids[at]]
        for i in range(1, n):
            total = total * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.ids[at + i]]
        total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return total >> np.uint64(64 - TABLE_BITS_LOG2)

    def texts(self, at: np.ndarray, n: int) -> pa.Array:
        """The phrase of `n` words at each position, joined by spaces."""
        return pc.binary_join_element_wise(*[self.distinct.take(pa.array(self.ids[at + i])) for i in range(n)], pa.scalar(" ", pa.large_string()))

    def phrases(self, longest: int, keep):
        """Distinct phrases of 1 to `longest` words as (words, a position of each, counts).

        `keep(n, at, counts)` says which stay. A phrase is counted only where
        the two phrases one word shorter within it stay.
        """
        at, key = np.arange(len(self.ids)), self.ids.astype(np.int64)
        for n in range(1, longest + 1):
            _, first, of, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            kept = keep(n, at[first], counts)
            yield n, at[first][kept], counts[kept]
            phrase = np.full(len(self.ids), -1, np.int64)
            phrase[at] = np.where(kept, np.cumsum(kept) - 1, -1)[of]
            both = (phrase[:-1] >= 0) & (phrase[1:] >= 0)
            at = np.flatnonzero(both & self.follows if n == 1 else both)
            key = phrase[at] * (int(kept.sum()) + 1) + phrase[at + 1]
            if not len(at):
                return


class BitTable:
    """A set of phrases by their bits, which may hold others too."""

    def __init__(self, spark: SparkSession, table: np.ndarray):
        self.table = spark.sparkContext.broadcast(table)  # TABLE_BITS_LOG2 gives its size

    def holds(self, bits: np.ndarray) -> np.ndarray:
        return (self.table.value[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _known_phrases(phrases: DataFrame) -> BitTable:
    """The table of exactly these phrases, by their column bit."""
    mask = F.expr("shiftleft(1, cast(bit & 7 as int))")
    bytes_ = phrases.groupBy(F.shiftright("bit", 3).alias("at")).agg(F.bit_or(mask).alias("mask")).toArrow()
    table = np.zeros(1 << (TABLE_BITS_LOG2 - 3), np.uint8)
    table[bytes_["at"].to_numpy()] = bytes_["mask"].to_numpy()
    return BitTable(phrases.sparkSession, table)


def _mine(shortest: int, longest: int, known: BitTable | None, slice_bytes: int):
    """Task: how often phrases of each hash occur in a part of a shard, up to 255 times."""

    def run(batches):
        table = np.zeros(1 << TABLE_BITS_LOG2, np.uint8)
        for part in _texts_by_language(batches, slice_bytes):
            for language, texts in part.items():
                words = Words(texts, language)

                def keep(n, at, counts):
                    return np.ones(len(at), bool) if n >= shortest else known.holds(words.table_bits(at, n))

                for n, at, counts in words.phrases(longest, keep):
                    if n >= shortest and len(at):
                        bits = words.table_bits(at, n).astype(np.int64)
                        order = np.argsort(bits)
                        bits, counts = bits[order], counts[order]
                        first = np.flatnonzero(np.diff(bits, prepend=-1))
                        table[bits[first]] = np.minimum(np.add.reduceat(counts, first) + table[bits[first]], 255)
        chunks = table.reshape(-1, 1 << CHUNK_LOG2)
        shard, used = TaskContext.get().partitionId() % SHARDS, np.flatnonzero(chunks.any(axis=1))
        for some in np.array_split(used, len(used) // 64 + 1):
            packed = [zstandard.compress(chunks[c].tobytes(), 1) for c in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.array([shard] * len(some), pa.int32()), pa.array(packed, pa.binary())], ["chunk", "shard", "counts"]
            )

    return run


def _add_up(support: int):
    """Task: which hashes are frequent in a shard, from counts sorted by chunk and shard."""

    def run(batches):
        now, total, frequent = (None, None), None, None
        for batch in batches:
            for chunk, shard, counts in zip(*(batch.column(name).to_pylist() for name in ("chunk", "shard", "counts"))):
                if (chunk, shard) != now:
                    if total is not None:
                        frequent |= total >= support
                        if chunk != now[0]:
                            yield _chunk_bits(now[0], frequent)
                    if chunk != now[0]:
                        frequent = np.zeros(1 << CHUNK_LOG2, bool)
                    now, total = (chunk, shard), np.zeros(1 << CHUNK_LOG2, np.int64)
                part = np.frombuffer(zstandard.decompress(counts), np.uint8)
                total += np.where(part == 255, support, part)  # 255 stands for any number from there on
        if total is not None:
            yield _chunk_bits(now[0], frequent | (total >= support))

    return run


def _chunk_bits(chunk: int, frequent: np.ndarray) -> pa.RecordBatch:
    bits = np.packbits(frequent, bitorder="little").tobytes()
    return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([bits], pa.binary())], ["chunk", "bits"])


def _mined(docs: DataFrame, shortest: int, longest: int, known: BitTable | None, min_count: int, slice_bytes: int) -> BitTable:
    """The union of the phrases that are frequent in some shard."""
    counts = docs.mapInArrow(_mine(shortest, longest, known, slice_bytes), "chunk int, shard int, counts binary")
    dealt = counts.repartition("chunk").sortWithinPartitions("chunk", "shard")
    frequent = dealt.mapInArrow(_add_up(-(-min_count // SHARDS)), "chunk int, bits binary").toArrow()  # a row per chunk
    table = np.zeros((1 << (TABLE_BITS_LOG2 - CHUNK_LOG2), 1 << (CHUNK_LOG2 - 3)), np.uint8)
    for chunk, bits in zip(frequent["chunk"].to_pylist(), frequent["bits"].to_pylist()):
        table[chunk] = np.frombuffer(bits, np.uint8)
    return BitTable(docs.sparkSession, table.ravel())


def _count(shortest: int, longest: int, known: BitTable | None, union: BitTable, slice_bytes: int):
    """Task: exact counts in each shard of the phrases in the union, and of all words (as no phrase)."""

    def run(batches):
        for part in _texts_by_language(batches, slice_bytes):
            for language, texts in part.items():
                words = Words(texts, language)

                def keep(n, at, counts):
                    return (union if n >= shortest else known).holds(words.table_bits(at, n))

                if shortest == 1:
                    yield _rows(language, 0, pa.nulls(1, pa.string()), np.zeros(1, np.uint64), np.array([len(words.ids)]))
                for n, at, counts in words.phrases(longest, keep):
                    for low in range(0, len(at) if n >= shortest else 0, 100_000):
                        some, times = at[low : low + 100_000], counts[low : low + 100_000]
                        yield _rows(language, n, words.texts(some, n).cast(pa.string()), words.table_bits(some, n), times)

    return run


def _rows(language: str, n: int, phrases: pa.Array, bits: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    size = len(phrases)
    columns = [pa.array([language] * size, pa.string()), pa.array([n] * size, pa.int32()), phrases, pa.array(bits.view(np.int64)), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "bit", "f"])


def frequent_phrases(docs: DataFrame, min_count: int, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """How often each frequent phrase occurs: lang, words (their number), phrase, f.

    Phrases have 1 to MAX_WORDS words and occur `min_count` times or more among
    the texts of one language. A row without a phrase gives the number of all words of a
    language. `docs` needs text and lang; null texts have no words, and documents
    without a language form one of their own, NO_LANGUAGE.
    """
    folder = scratch_dir(docs.sparkSession, "phrases")
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    frequent, known = None, None
    for shortest, longest in ROUNDS:
        union = _mined(docs, shortest, longest, known, min_count, slice_bytes)
        counted = docs.mapInArrow(
            _count(shortest, longest, known, union, slice_bytes), "lang string, words int, phrase string, bit bigint, f bigint"
        )
        totals = counted.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f"), F.max("bit").alias("bit"))
        found = stage(totals.where((F.col("f") >= min_count) | F.col("phrase").isNull()), f"{folder}/{longest}")
        frequent = found if frequent is None else frequent.unionByName(found)
        if longest < MAX_WORDS:
            known = _known_phrases(found.where(F.col("phrase").isNotNull()))
    return frequent.drop("bit")


def _joined(words: Column, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _longer_counts(phrases: DataFrame) -> DataFrame:
    """lang, phrase, longest: the count of the most frequent phrase that has one word more.

    A phrase that is longer still cannot be more frequent than one between them.
    """
    words = F.split("phrase", " ")
    inner = F.array(_joined(words, 1, F.size(words) - 1), _joined(words, 2, F.size(words) - 1))
    within = phrases.where("words > 2").select("lang", "f", F.explode(F.array_distinct(inner)).alias("phrase"))
    return within.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their parts would by chance.

    Texts fall into pieces at punctuation and line ends, and pieces into words at
    spaces and tabs; A-Z count as a-z. Phrases of 2 to MAX_WORDS words within a
    piece that occur `min_count` times are cut into two parts in every way. With a
    occurrences of the phrase, l and r of its parts and n words in all, a cut's score is
    1000 a n / (l r), rounded down; a phrase has that of its weakest cut, the first
    of equal ones. Phrases that always stand within a longer one are left out. Ties
    go to the more frequent phrase, then to the smaller in byte order. A table
    without phrases gives no rows. One task mines `slice_bytes` of text at once.

    Returns lang, rank, phrase, a, l, r, n, score.
    """
    counted = frequent_phrases(docs, min_count, slice_bytes)
    known = counted.where(F.col("phrase").isNotNull())
    phrases = known.where("words > 1")
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", _joined(words, 1, F.col("k"))).withColumn(
        "right", _joined(words, F.col("k") + 1, F.col("words") - F.col("k"))
    )
    lefts = known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    rights = known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    totals = F.broadcast(counted.where(F.col("phrase").isNull()).select("lang", F.col("f").alias("n")))  # a row per language
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
    wide = {c: F.col(c).cast("decimal(17,0)") for c in ("a", "n", "l", "r")}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"], wide["l"] * wide["r"])
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    kept = weakest.join(_longer_counts(phrases), ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
