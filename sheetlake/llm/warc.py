"""Web captures in WARC archives: writing them, reading them and joining records.

A capture is one fetch of a page. The archive holds it as several records: the
request, the response (or a revisit record, if an equal payload is already
archived) and metadata, tied together by their concurrent-to identifiers.
`assemble_captures` joins them again into one nested row per capture.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.session import small_side, stage

RECORD_END = "\r\n\r\n"
# An archive holds at most this many captures of pages up to SMALL_PAGE bytes, which makes 250 MB.
# Of pages up to 16 times as large it holds a sixteenth as many, and so on, at least one.
CAPTURES_PER_FILE = 5000
SMALL_PAGE = 50_000
SIZE_CLASSES = 4
# Rows handed on together when archives are read: this many, or of this many payload bytes.
BATCH_ROWS = 1000
BATCH_BYTES = 32 * 2**20
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = (
    "record_id string, warc_type string, warc_date string, target_uri string, concurrent_to array<string>, "
    "refers_to string, content_type string, payload_digest string, payload_bytes bigint, payload binary"
)


def _base32(hexes: Column) -> Column:
    """Upper-case base32 of the 40 hexadecimal digits of a SHA-1."""
    # five hexadecimal digits are four of base 32
    parts = [F.lpad(F.conv(F.substring(hexes, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _record_id(kind: str, page_id: Column, digest: Column) -> Column:
    """A stable identifier, so that rewriting an archive gives the same records."""
    name = F.md5(F.concat_ws("|", F.lit(kind), F.coalesce(page_id.cast("string"), F.lit("")), digest))
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record without its end; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v) for name, v in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit(RECORD_END), block)


def write_archives(
    pages: DataFrame, folder: str, captured_at: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    revisit_from: int = 0,
) -> None:
    """Write a request, a response or revisit, and a metadata record per row of `pages`.

    Of pages with equal payloads of at least `revisit_from` bytes, that with the
    largest id is the response and the others revisit it. A null payload is
    empty and a null id is smaller than others. Rows equal in id and payload are
    written as often as they occur, under one identifier. Archives are gzip
    files below the new folder `folder`, in a subfolder per size of pages, so that
    no archive grows beyond what a task can read, however large pages are. The
    digests of repeated payloads are kept beside it, in `folder`-repeated.
    """
    payload, key = F.coalesce(F.col(html), F.lit("")), F.col(page_id)
    address = F.regexp_replace(F.col(url), r"[\x00-\x20]", "")
    captures = pages.select(key.alias("id"), address.alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    size_class = sum((F.octet_length("payload") > SMALL_PAGE * 16**k).cast("int") for k in range(SIZE_CLASSES))
    found = {row[0] for row in captures.select(size_class).distinct().collect()}  # SIZE_CLASSES + 1 rows at most
    repeated = (
        captures.where(F.octet_length("payload") >= revisit_from)
        .groupBy(F.col("sha1").alias("of")).agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    )
    # Written once, since every subfolder's captures are joined to it.
    repeated = stage(repeated, f"{folder}-repeated")
    captures = captures.join(small_side(repeated), F.col("sha1") == F.col("of"), "left").withColumn("digest", _base32(F.col("sha1")))
    is_revisit = F.col("of").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    own = _record_id("capture", F.col("id"), F.col("digest"))
    bracketed = lambda identifier: F.concat(F.lit("<"), identifier, F.lit(">"))
    common = {"WARC-Date": captured_at, "WARC-Target-URI": F.col("url")}
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit(RECORD_END),
    )
    response = _record(
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": bracketed(own), **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.when(is_revisit, bracketed(_record_id("capture", F.col("original"), F.col("digest")))),
            "Content-Type": "application/http; msgtype=response",
        },
        F.when(is_revisit, http).otherwise(F.concat(http, "payload")),
    )
    request = _record(
        {
            "WARC-Type": "request", "WARC-Record-ID": bracketed(_record_id("request", F.col("id"), F.col("digest"))), **common,
            "WARC-Concurrent-To": bracketed(own), "Content-Type": "application/http; msgtype=request",
        },
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + RECORD_END)),
    )
    metadata = _record(
        {
            "WARC-Type": "metadata", "WARC-Record-ID": bracketed(_record_id("metadata", F.col("id"), F.col("digest"))), **common,
            "WARC-Concurrent-To": bracketed(own), "Content-Type": "application/warc-fields",
        },
        F.coalesce(F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit("")),
    )
    for one in sorted(found | {0}):
        (
            captures.where(size_class == one).select(F.concat_ws(RECORD_END, request, response, metadata))
            .write.option("lineSep", RECORD_END).option("compression", "gzip")
            .option("maxRecordsPerFile", max(1, CAPTURES_PER_FILE // 16**one)).text(f"{folder}/{one}")
        )


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped or not, as rows of RECORD_SCHEMA.

    The archive is read as a stream, so only one record is held inflated. Digest and
    length are those of the payload, or for a record without one those its headers state.
    """
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while start := stream.readline():
        if not start.startswith(b"WARC/"):
            continue
        fields: dict[str, list[str]] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        one = {name: values[-1] for name, values in fields.items()}
        payload, size = stream.read(int(one["content-length"])), None
        if one.get("content-type", "").startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            if one["warc-type"] == "revisit":
                stated = [h.partition(b":")[2] for h in head.split(b"\r\n") if h.lower().startswith(b"content-length:")]
                payload, size = None, int(stated[0]) if stated else None
        digest = one.get("warc-payload-digest", "").removeprefix("sha1:") or None
        yield {
            "record_id": one["warc-record-id"].strip("<>"), "warc_type": one["warc-type"], "warc_date": one.get("warc-date"),
            "target_uri": one.get("warc-target-uri"), "concurrent_to": [v.strip("<>") for v in fields.get("warc-concurrent-to", [])],
            "refers_to": one.get("warc-refers-to", "").strip("<>") or None, "content_type": one.get("content-type"),
            "payload_digest": digest if payload is None else b32encode(sha1(payload).digest()).decode(),
            "payload_bytes": size if payload is None else len(payload), "payload": payload,
        }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives below a folder; see RECORD_SCHEMA."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = {"concurrent_to": pa.list_(pa.string()), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, types.get(name, pa.string())) for name in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for row in parse_records(archive.as_py()):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if len(rows) == BATCH_ROWS or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record with its requests and metadata nested.

    Other records belong to a capture if either names the other in its
    concurrent-to headers, or if they are so tied to a record that does. A
    capture without such records has empty lists; records tied to no capture
    are left out. Records that repeat an identifier stay as they are.
    """
    is_capture = F.col("warc_type").isin("response", "revisit")
    named = records.select("record_id", is_capture.alias("capture"), F.explode("concurrent_to").alias("other"))
    captures = records.where(is_capture)
    others = records.where(~is_capture)
    forward = named.where("not capture").select(F.col("record_id").alias("member"), "other").distinct()
    backward = named.where("capture").select(F.col("other").alias("member"), F.col("record_id").alias("capture_id"))
    capture_ids = captures.select(F.col("record_id").alias("other")).distinct()
    direct = forward.join(capture_ids, "other").select("member", F.col("other").alias("capture_id")).unionByName(backward).distinct()
    # tied to a capture through another record, such as metadata about the request
    through = (
        forward.join(capture_ids, "other", "left_anti")
        .join(direct.withColumnRenamed("member", "other"), "other").select("member", "capture_id")
    )
    members = (
        others.join(direct.unionByName(through).distinct().withColumnRenamed("member", "record_id"), "record_id")
        .groupBy("capture_id", "warc_type")
        .agg(F.collect_set(F.struct("record_id", "content_type", "payload")).alias("records"))
    )
    of_type = lambda kind: F.flatten(F.collect_list(F.when(F.col("warc_type") == kind, F.col("records"))))
    nested = members.groupBy("capture_id").agg(of_type("request").alias("requests"), of_type("metadata").alias("metadata"))
    none = F.expr("cast(array() as array<struct<record_id: string, content_type: string, payload: binary>>)")
    return (
        captures.drop("concurrent_to", "content_type").withColumnRenamed("record_id", "capture_id")
        .join(nested, "capture_id", "left")
        .withColumns({"requests": F.coalesce("requests", none), "metadata": F.coalesce("metadata", none)})
    )
