"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has 64 bits; each is the majority over the hashes of the text's
word shingles. Documents are linked when their fingerprints differ in at most
`radius` bits, and linked documents form groups.

Equal fingerprints are collapsed first, so thousands of copies cost one
comparison. Distinct fingerprints meet in buckets: the 64 bits are cut into
blocks, and two fingerprints within the radius agree on at least (blocks -
radius) of them, so one table per such choice of blocks finds every pair. The
number of blocks follows the number of fingerprints and keeps buckets at a few
hundred members at any size; it changes the work, never the result. A bucket
that is larger all the same is cut into tiles, compared two by two.

Within a bucket fingerprints are stored as bit planes: one machine word holds
the same bit of 64 fingerprints. Carry-save adders count differing bits for all
of them at once, and comparisons stop when every distance exceeds the radius.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.operators.components import connected
from sheetlake.session import scratch_dir, stage

BITS = 64
BUCKET = 512  # fingerprints a bucket should hold
TILE = 4096  # fingerprints compared in one task at most, times two
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_fingerprint(text: str | None, words_each: int = 4) -> int:
    """SimHash of the text's word shingles as an unsigned integer, 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - words_each + 1)
    digest = xxhash.xxh64_intdigest
    last = ends[words_each - 1 :] if len(words) >= words_each else ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for low in range(0, n, 65536):
        spans = zip(starts[low : min(n, low + 65536)].tolist(), last[low : low + 65536].tolist())
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_each: int = 4) -> Column:
    """Fingerprints of a text column, as bigint with the same 64 bits."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.array([text_fingerprint(t.as_py(), words_each) for t in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return of(text)


def bucket_tables(n: int, radius: int) -> list[list[tuple[int, int]]]:
    """Tables of (first bit, bits) parts whose equality brings two fingerprints together.

    Any two of `n` fingerprints within the radius agree on all parts of at
    least one table.
    """
    wanted = max(1, ceil(log2(max(2, n) / BUCKET))) if n > BUCKET else 1
    for blocks in range(radius + 1, 2 * radius + 1):
        size = BITS // blocks
        if (blocks - radius) * size >= wanted:
            break
    tables = []
    for chosen in combinations(range(blocks), blocks - radius):
        left, parts = wanted, []
        for block in chosen:
            if left > 0:
                parts.append((block * size, min(size, left)))
                left -= size
        tables.append(parts)
    return tables


def _bucket_keys(print_: Column, tables: list[list[tuple[int, int]]]) -> Column:
    keys = []
    for number, parts in enumerate(tables):
        key = F.lit(0).cast("bigint")
        for first, bits in parts:
            part = F.shiftrightunsigned(print_, first).bitwiseAND(F.lit((1 << bits) - 1))
            key = F.shiftleft(key, bits).bitwiseOR(part)
        keys.append(F.struct(F.lit(number).alias("table"), key.alias("key")))
    return F.array(*keys)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """(64, words): word w of plane b holds bit b of fingerprints 64 w to 64 w + 63."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """(queries, words): bit set where a fingerprint is within the radius of a query.

    Distances are counted in bit-sliced counters, one bit of all counters per
    array; queries whose distances have all passed the radius are dropped.
    """
    n_counters = int(radius).bit_length()
    result = np.zeros((len(queries), planes.shape[1]), np.uint64)
    rows = np.arange(len(queries))
    counters = np.zeros((n_counters, *result.shape), np.uint64)
    over = np.zeros_like(result)
    for bit in range(BITS):
        query_bit = np.uint64(0) - ((queries[rows] >> np.uint64(bit)) & np.uint64(1))
        carry = planes[bit][None, :] ^ query_bit[:, None]
        for counter in counters:
            carry, counter[...] = counter & carry, counter ^ carry
        over |= carry  # past the largest number the counters hold
        if bit % 8 == 7:
            # larger than the radius: compare counter and radius from the top bit
            larger, equal = np.zeros_like(over), ~np.zeros_like(over)
            for place in reversed(range(n_counters)):
                if radius >> place & 1:
                    equal &= counters[place]
                else:
                    larger |= equal & counters[place]
                    equal &= ~counters[place]
            over |= larger
            alive = (over != np.uint64(0xFFFFFFFFFFFFFFFF)).any(axis=1)
            if not alive.all():
                rows, over, counters = rows[alive], over[alive], counters[:, alive]
                if not len(rows):
                    return result
    result[rows] = ~over
    return result


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is within the radius, at most one per fingerprint.

    Each fingerprint that has a partner is linked to the first one found of its
    group, so a dense group of n costs n - 1 links and not n * n.
    """
    planes = bit_planes(prints)
    n, words = len(prints), planes.shape[1]
    near = np.zeros((n, words), np.uint64)
    step = max(64, 2**18 // words)
    for low in range(0, n, step):
        near[low : low + step] = within_radius(prints[low : low + step], planes, radius)
    single = np.bitwise_count(near).sum(axis=1) <= 1  # near only to itself
    left = np.packbits(~single, bitorder="little")
    left = np.frombuffer(left.tobytes().ljust(words * 8, b"\0"), "<u8").copy()
    members, roots = [], []

    def take(bits: np.ndarray) -> list[int]:
        left[...] &= ~bits
        return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")).tolist()

    for start in np.flatnonzero(~single).tolist():
        if not left[start >> 6] >> np.uint64(start & 63) & np.uint64(1):
            continue
        group = queue = take(near[start] & left)
        while queue:
            found = []
            for member in queue:
                bits = near[member] & left
                if bits.any():
                    found += take(bits)
            group = group + found
            queue = found
        members += [m for m in group if m != start]
        roots += [start] * (len(group) - 1)
    return prints[members], prints[roots]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct `fingerprint`s within the radius."""
    tables = bucket_tables(prints.count(), radius)
    members = prints.select(
        "fingerprint", F.explode(_bucket_keys(F.col("fingerprint"), tables)).alias("bucket")
    ).select("fingerprint", "bucket.*")
    large = (
        members.groupBy("table", "key").count().where(F.col("count") > TILE)
        .select("table", "key", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    tiled = (
        members.join(large, ["table", "key"], "left")
        .withColumn("tiles", F.greatest(F.coalesce("tiles", F.lit(1)), F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .where("tiles = 1 or own <> other")
        .select("fingerprint", "table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def compare(bucket: pa.Table) -> pa.Table:
        found = bucket["fingerprint"].to_numpy().view(np.uint64)
        a, b = spanning_links(np.sort(found), radius) if len(found) > 1 else (found[:0], found[:0])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tiled.groupBy("table", "key", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(
    docs: DataFrame, id_: str = "doc_id", text: str = "text", words_each: int = 4, radius: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) of every row of `docs`.

    `component_id` is the smallest id reachable over links, the row's own
    included; rows without an id count as members but never name a group, and
    a group without any id has a null `component_id`. Null and empty texts have
    fingerprint 0 and are linked like any other.
    """
    folder = scratch_dir(docs.sparkSession, "simhash")
    rows = stage(
        docs.select(F.col(id_).alias("id"), fingerprint(F.col(text), words_each).alias("fingerprint")), f"{folder}/rows"
    )
    prints = stage(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), f"{folder}/prints")
    roots = connected(near_links(prints, radius))
    linked = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    root = F.coalesce("root", "fingerprint")
    groups = linked.groupBy(root.alias("root")).agg(F.min("first_id").alias("component_id"))
    named = linked.select("fingerprint", root.alias("root")).join(groups, "root").drop("root")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_), "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, id_: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """The rows of `docs` with one document of each near-duplicate group.

    The document with the smallest id stays. Of rows that share this id one
    stays; rows without an id cannot be told apart and all stay.
    """
    folder = scratch_dir(docs.sparkSession, "simhash-kept")
    rows = stage(group_near_duplicates(docs, id_, text, **how), folder)
    ids = rows.groupBy(id_).agg(F.count("*").alias("n"), F.min("component_id").alias("first"))
    kept = docs.join(ids.where(F.col(id_) != F.col("first")).select(id_), id_, "left_anti")
    repeated = ids.where((F.col("n") > 1) & (F.col(id_) == F.col("first"))).select(id_)
    if not repeated.isEmpty():
        once = kept.join(repeated, id_, "left_semi").dropDuplicates([id_])
        kept = kept.join(repeated, id_, "left_anti").unionByName(once)
    return kept.select(*docs.columns)
