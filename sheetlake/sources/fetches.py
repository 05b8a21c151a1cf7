"""Fetched files: which response counts, what it is called and what it is.

`fetched_files` holds every HTTP GET of a source URL. For each source the
latest successful response is the current file; its name comes from the
Content-Disposition header and its class from the name's extension. All of
this is metadata work (aggregates over small columns and joins); the bodies
are only read where a job needs the bytes. `fetch` itself performs GETs on
executors for deployments that download as part of a run.
"""

from __future__ import annotations

import hashlib
import ssl
import urllib.request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.names import extension, file_class, strict_attachment_name, with_attachment_name
from sheetlake.session import small_side

# Seconds a download may take before it is abandoned.
DEFAULT_TIMEOUT = 60.0

# Reference SQL (DuckDB, tables as views) for `failed_fetches`.
FAILED_FETCHES_SQL = """
SELECT f.fetch_id, f.url, f.status, f.fetched_at,
       coalesce(ok.last_ok > f.fetched_at, false) AS recovered
FROM fetched_files f
LEFT JOIN (SELECT url, max(fetched_at) AS last_ok FROM fetched_files WHERE status = 200 GROUP BY url) ok
  ON ok.url = f.url
WHERE f.status NOT BETWEEN 200 AND 299
"""

# Reference SQL (DuckDB) for `attachment_names`: header parameters split at ';'
# outside quotes, the first filename* (else filename) wins, else the URL.
ATTACHMENT_NAMES_SQL = r"""
WITH ok AS (
  SELECT fetch_id, url, content_disposition FROM fetched_files WHERE status = 200
), parts AS (
  SELECT fetch_id,
         regexp_extract_all(coalesce(content_disposition, ''),
                            '((?:[^;"]|"(?:[^"\\]|\\.)*"?)+)', 1) AS parts
  FROM ok
), segments AS (
  SELECT fetch_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS part FROM parts
), params AS (
  SELECT fetch_id, pos, lower(trim(split_part(part, '=', 1))) AS name,
         trim(substr(part, strpos(part, '=') + 1)) AS value
  FROM segments WHERE strpos(part, '=') > 0
), chosen AS (
  SELECT fetch_id,
         arg_min(value, pos) FILTER (WHERE name = 'filename*') AS extended,
         arg_min(value, pos) FILTER (WHERE name = 'filename') AS plain
  FROM params GROUP BY fetch_id
)
SELECT o.fetch_id,
       CASE WHEN c.extended IS NOT NULL
              THEN url_decode(regexp_replace(c.extended, '^[^'']*''[^'']*''', ''))
            WHEN c.plain IS NOT NULL AND length(c.plain) >= 2
                 AND starts_with(c.plain, '"') AND ends_with(c.plain, '"')
              THEN regexp_replace(substr(c.plain, 2, length(c.plain) - 2), '\\(.)', '\1', 'g')
            WHEN c.plain IS NOT NULL THEN c.plain
            ELSE url_decode(regexp_replace(regexp_extract(o.url, '^[^?#]*', 0), '^.*/', ''))
       END AS file_name,
       CASE WHEN c.extended IS NOT NULL THEN 'filename*'
            WHEN c.plain IS NOT NULL THEN 'filename' ELSE 'url' END AS source
FROM ok o LEFT JOIN chosen c ON c.fetch_id = o.fetch_id
"""

# Reference SQL (DuckDB) for `attachment_names_strict`: two greedy patterns over
# the percent-decoded header.
ATTACHMENT_NAMES_STRICT_SQL = r"""
SELECT fetch_id,
       CASE WHEN regexp_matches(decoded, '(?s)UTF-8''''.*;')
              THEN regexp_extract(decoded, '(?s)UTF-8''''(.*);', 1)
            WHEN regexp_matches(decoded, '(?s)filename=".*"')
              THEN regexp_extract(decoded, '(?s)filename="(.*)"', 1)
       END AS file_name
FROM (SELECT fetch_id, url_decode(content_disposition) AS decoded
      FROM fetched_files WHERE status = 200)
"""

# Reference SQL (DuckDB) for `route_files`: the last extension of the name's
# last path segment, compared case-sensitively.
ROUTE_FILES_SQL = r"""
SELECT fetch_id, file_name, extension,
       CASE WHEN extension IN ('.xls', '.xlsx') THEN 'workbook'
            WHEN extension IN ('.zip', '.rar') THEN 'archive' ELSE 'rejected' END AS class
FROM (
  SELECT fetch_id, file_name,
         CASE WHEN regexp_matches(segment, '(?s)^.*[^.].*\.[^.]*$')
              THEN regexp_extract(segment, '(\.[^.]*)$', 1) END AS extension
  FROM (SELECT fetch_id, file_name, regexp_replace(file_name, '(?s)^.*/', '') AS segment
        FROM (""" + ATTACHMENT_NAMES_SQL + """))
)
"""


def latest_fetches(manifest: DataFrame, fetches: DataFrame) -> DataFrame:
    """For each manifest source with a url, the latest successful fetch of that url.

    Columns: table_name, source_no, url, fetch_id, fetched_at, attempts, error.
    Ties on fetched_at go to the greatest fetch_id; attempts counts all
    fetches of the url; error is 'no_success' without a fetch. The per-url
    aggregate is a max over a struct, so it is computed map-side, and reads no bodies.
    """
    by_url = fetches.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.max(F.when(F.col("status") == 200, F.struct("fetched_at", "fetch_id"))).alias("best"),
    )
    sources = manifest.where(F.col("url").isNotNull()).select("table_name", "source_no", "url")
    joined = sources.join(by_url, "url", "left")
    return joined.select(
        "table_name", "source_no", "url",
        F.col("best.fetch_id").alias("fetch_id"), F.col("best.fetched_at").alias("fetched_at"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.when(F.col("best").isNull(), F.lit("no_success")).alias("error"),
    )


def current_fetches(manifest: DataFrame, fetches: DataFrame) -> DataFrame:
    """`latest_fetches` with has_body: whether the fetch's body is kept (null without a fetch)."""
    kept = fetches.select("fetch_id", F.col("body").isNotNull().alias("has_body"))
    latest = latest_fetches(manifest, fetches)
    return latest.join(kept, "fetch_id", "left").select(
        "table_name", "source_no", "url", "fetch_id", "fetched_at", "attempts", "has_body", "error")


def attachment_names(fetches: DataFrame) -> DataFrame:
    """fetch_id, file_name, source for every successful fetch (RFC 6266 naming)."""
    ok = fetches.where(F.col("status") == 200).select("fetch_id", "content_disposition", "url")
    return with_attachment_name(ok).select("fetch_id", "file_name", "source")


def attachment_names_strict(fetches: DataFrame) -> DataFrame:
    """fetch_id, file_name as the legacy loader derives it (null where it would fail)."""
    ok = fetches.where(F.col("status") == 200)
    return ok.select("fetch_id", strict_attachment_name(F.col("content_disposition")).alias("file_name"))


def route_files(names: DataFrame) -> DataFrame:
    """fetch_id, file_name, extension, class ('workbook', 'archive' or 'rejected')."""
    with_ext = names.select("fetch_id", "file_name", extension(F.col("file_name")).alias("extension"))
    return with_ext.withColumn("class", file_class(F.col("extension")))


def failed_fetches(fetches: DataFrame) -> DataFrame:
    """Attempts with a non-2xx status and whether the url later succeeded.

    Columns: fetch_id, url, status, fetched_at, recovered.
    """
    last_ok = fetches.where(F.col("status") == 200).groupBy("url").agg(
        F.max("fetched_at").alias("last_ok")
    )
    failed = fetches.where(~F.col("status").between(200, 299)).select(
        "fetch_id", "url", "status", "fetched_at"
    )
    return failed.join(last_ok, "url", "left").select(
        "fetch_id", "url", "status", "fetched_at",
        F.coalesce(F.col("last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


# Reference SQL (DuckDB, tables as views) for `source_changes`.
SOURCE_CHANGES_SQL = """
WITH ok AS (
  SELECT url, fetch_id, fetched_at, content_length,
         CASE WHEN body IS NOT NULL THEN sha256(body) END AS digest,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rank,
         count(*) OVER (PARTITION BY url) AS successes
  FROM fetched_files WHERE status = 200
), latest AS (SELECT * FROM ok WHERE rank = 1), previous AS (SELECT * FROM ok WHERE rank = 2)
SELECT l.url, l.successes, l.fetch_id AS latest_fetch_id, l.fetched_at AS latest_fetched_at,
       p.fetch_id AS previous_fetch_id, p.fetched_at AS previous_fetched_at,
       l.content_length AS latest_length, p.content_length AS previous_length,
       l.content_length IS NOT DISTINCT FROM p.content_length AND p.fetch_id IS NOT NULL AS same_length,
       CASE WHEN l.digest IS NOT NULL AND p.digest IS NOT NULL THEN l.digest = p.digest END AS same_body
FROM latest l LEFT JOIN previous p ON p.url = l.url
"""


def source_changes(fetches: DataFrame) -> DataFrame:
    """Per URL with a successful fetch: its latest and previous successful fetch compared.

    Order is (fetched_at, fetch_id). same_length compares content_length
    (null equal to null; false without a previous fetch); same_body compares
    SHA-256 digests of the bodies and is null unless both bodies are kept.
    Digests are taken in the scan, so no body is shuffled. Both picks are
    maxima over structs (combined map-side, so a URL fetched very often
    costs no single task more than its share), and the per-URL latest
    picks are joined back by broadcast only after a size check.
    """
    ok = fetches.where(F.col("status") == 200).select(
        "url", "fetch_id", "fetched_at", "content_length",
        F.when(F.col("body").isNotNull(), F.sha2(F.col("body"), 256)).alias("digest"),
    )
    newest = F.max(F.struct("fetched_at", "fetch_id", "content_length", "digest"))
    latest = ok.groupBy("url").agg(F.count("*").alias("successes"), newest.alias("latest"))
    marks = latest.select("url", F.col("latest.fetched_at").alias("l_at"), F.col("latest.fetch_id").alias("l_id"))
    earlier = ok.join(small_side(marks), "url").where(
        F.struct("fetched_at", "fetch_id") < F.struct("l_at", "l_id")
    )
    previous = earlier.groupBy("url").agg(newest.alias("previous"))
    both = latest.join(previous, "url", "left")
    return both.select(
        "url", "successes",
        F.col("latest.fetch_id").alias("latest_fetch_id"), F.col("latest.fetched_at").alias("latest_fetched_at"),
        F.col("previous.fetch_id").alias("previous_fetch_id"),
        F.col("previous.fetched_at").alias("previous_fetched_at"),
        F.col("latest.content_length").alias("latest_length"),
        F.col("previous.content_length").alias("previous_length"),
        (F.col("latest.content_length").eqNullSafe(F.col("previous.content_length"))
         & F.col("previous").isNotNull()).alias("same_length"),
        F.when(F.col("latest.digest").isNotNull() & F.col("previous.digest").isNotNull(),
               F.col("latest.digest") == F.col("previous.digest")).alias("same_body"),
    )


def dry_run_sources(manifest: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each source's current fetch, file name and class, touching nothing.

    Columns: table_name, source_no, url, fetch_id, file_name, class.
    """
    current = latest_fetches(manifest, fetches)
    routed = route_files(attachment_names(fetches))
    return current.join(routed, "fetch_id", "left").select(
        "table_name", "source_no", "url", "fetch_id", "file_name", "class"
    )


def duplicate_file_names(manifest: DataFrame, fetches: DataFrame) -> DataFrame:
    """Server file names shared by current files of two or more distinct urls.

    Columns: file_name, urls, fetch_ids (distinct, ascending).
    """
    current = latest_fetches(manifest, fetches).where(F.col("fetch_id").isNotNull())
    named = current.join(attachment_names(fetches), "fetch_id")
    grouped = named.groupBy("file_name").agg(
        F.countDistinct("url").alias("urls"),
        F.sort_array(F.collect_set("fetch_id")).alias("fetch_ids"),
    )
    return grouped.where(F.col("urls") >= 2)


# -- downloading -------------------------------------------------------------

RESPONSE_SCHEMA = (
    "url string, status int, content_type string, content_disposition string, "
    "content_length bigint, body binary, md5 string, error string"
)

_RESPONSE_ARROW = pa.schema([
    ("url", pa.string()), ("status", pa.int32()), ("content_type", pa.string()),
    ("content_disposition", pa.string()), ("content_length", pa.int64()),
    ("body", pa.binary()), ("md5", pa.string()), ("error", pa.string()),
])


def urllib_transport(url: str, timeout: float = DEFAULT_TIMEOUT, headers_only: bool = False):
    """GET (or HEAD) `url` with TLS verification and a timeout.

    Returns (status, headers dict, body bytes or None). Non-2xx statuses are
    returned, not raised, so the caller records them as failed attempts.
    """
    context = ssl.create_default_context()
    request = urllib.request.Request(url, method="HEAD" if headers_only else "GET")
    handlers = [urllib.request.HTTPSHandler(context=context)]
    opener = urllib.request.build_opener(*handlers)
    try:
        with opener.open(request, timeout=timeout) as response:
            body = None if headers_only else response.read()
            # Non-HTTP schemes (file:, data:) have no status line: reaching here is success.
            status = response.status if response.status is not None else 200
            return status, dict(response.headers.items()), body
    except urllib.error.HTTPError as exc:
        return exc.code, dict(exc.headers.items()) if exc.headers else {}, None


def _fetch_batches_with(transport, timeout: float, headers_only: bool):
    def run(batches):
        for batch in batches:
            out = {name: [] for name in _RESPONSE_ARROW.names}
            for url in batch.column("url").to_pylist():
                try:
                    status, headers, body = transport(url, timeout=timeout, headers_only=headers_only)
                    lower = {k.lower(): v for k, v in headers.items()}
                    length = lower.get("content-length")
                    ok = 200 <= status <= 299
                    row = (
                        url, status, lower.get("content-type"), lower.get("content-disposition"),
                        int(length) if length and length.isdigit() else None,
                        body if ok else None,
                        hashlib.md5(body).hexdigest() if ok and body is not None else None,
                        None if ok else f"http_{status}",
                    )
                except Exception as exc:
                    row = (url, None, None, None, None, None, None, type(exc).__name__)
                for name, value in zip(out, row):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_RESPONSE_ARROW)
    return run


def fetch(manifest: DataFrame, transport=urllib_transport, timeout: float = DEFAULT_TIMEOUT,
          headers_only: bool = False) -> DataFrame:
    """GET every distinct manifest url once, on executors (RESPONSE_SCHEMA).

    URLs are deduplicated before any request, so a file read by two tables is
    downloaded once, and spread over tasks by hash. Responses are a side
    effect: stage the result (write it) before using it twice, or a retried
    task downloads again. `headers_only` resolves names without bodies.
    """
    urls = manifest.where(F.col("url").isNotNull()).select("url").distinct()
    n = max(manifest.sparkSession.sparkContext.defaultParallelism, 1)
    return urls.repartition(n, "url").mapInArrow(
        _fetch_batches_with(transport, timeout, headers_only), RESPONSE_SCHEMA
    )
