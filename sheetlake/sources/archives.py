"""expand_archives: replace each archive by its workbook members, on executors.

Input rows carry a file's bytes; a `mapInArrow` task opens each zip in memory
and emits one row per workbook member in listing order, with the member's
bytes, size and MD5. Plain workbooks pass through as member 0. Each output batch
holds one member, so a large archive never builds one huge batch.
"""

from __future__ import annotations

import hashlib
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.names import WORKBOOK_EXTENSIONS
from sheetlake.sources.batches import record_batch, single_rows, spread_files

MEMBER_SCHEMA = (
    "fetch_id bigint, member_no int, member_name string, bytes bigint, md5 string, "
    "error string, content binary, packed boolean"
)

# A Spark binary value holds at most 2 GiB. The content of a larger member is its whole
# archive instead, marked as packed; `member_bytes` gives the member.
MAX_MEMBER_BYTES = 2**31 - 1

try:
    import rarfile
except ImportError:
    rarfile = None


def member_extension(name: str) -> str | None:
    """Last extension of the last path segment, when a non-dot character precedes it."""
    segment = name.rsplit("/", 1)[-1]
    dot = segment.rfind(".")
    if dot <= 0 or segment[:dot].strip(".") == "":
        return None
    return segment[dot:]


def _open_archive(ext: str | None, body: bytes):
    if ext == ".zip":
        return zipfile.ZipFile(pa.BufferReader(body))
    if ext == ".rar" and rarfile is not None:
        return rarfile.RarFile(pa.BufferReader(body))
    raise ValueError("no decoder for this archive")


def _size_and_md5(stream) -> tuple[int, str]:
    size, md5 = 0, hashlib.md5()
    while chunk := stream.read(1 << 20):
        size += len(chunk)
        md5.update(chunk)
    return size, md5.hexdigest()


def _checked_members(ext: str | None, body: bytes):
    """(archive, [(member_no, member, bytes, md5)]) of an archive whose workbook members all read well."""
    archive = _open_archive(ext, body)
    found = []
    for no, member in enumerate(archive.infolist()):
        if member_extension(member.filename) in WORKBOOK_EXTENSIONS:
            with archive.open(member) as stream:
                found.append((no, member, *_size_and_md5(stream)))
    return archive, found


def expand_one(file_class: str, ext: str | None, body: bytes, largest: int = MAX_MEMBER_BYTES):
    """Rows (columns of MEMBER_SCHEMA after fetch_id) of one file, one member in memory at a time."""
    if file_class == "workbook":
        yield 0, None, len(body), hashlib.md5(body).hexdigest(), None, body, False
        return
    try:
        archive, found = _checked_members(ext, body)
    except Exception:
        yield None, None, None, None, "unreadable_archive", None, False
        return
    with archive:
        for no, member, size, md5 in found:
            packed = size > largest
            yield no, member.filename, size, md5, None, body if packed else archive.read(member), packed


def member_bytes(content: bytes, packed: bool, member_no: int) -> bytes:
    """A member's own bytes, read from its archive where that carries it."""
    if not packed:
        return content
    with zipfile.ZipFile(pa.BufferReader(content)) as archive:
        return archive.read(archive.infolist()[member_no])


def _expand_with(largest: int):
    def run(batches):
        schema = _member_arrow_schema()
        for file in single_rows(batches):
            for row in expand_one(file["class"], file["extension"], file["body"], largest):
                # alone in its batch, a member is not copied
                yield record_batch({name: [value] for name, value in zip(schema.names, (file["fetch_id"], *row))}, schema)
    return run


def _member_arrow_schema() -> pa.Schema:
    return pa.schema([
        ("fetch_id", pa.int64()), ("member_no", pa.int32()), ("member_name", pa.string()),
        ("bytes", pa.int64()), ("md5", pa.string()), ("error", pa.string()),
        ("content", pa.binary()), ("packed", pa.bool_()),
    ])


def expand_archives(files: DataFrame, largest: int = MAX_MEMBER_BYTES) -> DataFrame:
    """Members of each routed file: columns of MEMBER_SCHEMA.

    `files` needs fetch_id, class ('workbook' or 'archive'), extension and a
    non-null body. Files are spread over tasks by fetch_id first, so one
    task opens one archive at a time and big archives do not pile up. Members of
    more than `largest` bytes are carried as their archive.
    """
    inputs = files.select("fetch_id", "class", "extension", "body").where(
        F.col("body").isNotNull() & F.col("class").isin("workbook", "archive")
    )
    return spread_files(inputs, "fetch_id").mapInArrow(_expand_with(largest), MEMBER_SCHEMA)
