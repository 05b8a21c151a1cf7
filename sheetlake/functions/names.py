"""Column expressions that name and class downloaded files.

A file's name comes from its Content-Disposition header (RFC 6266), else from
the URL. Its class (workbook, archive or rejected) comes from the last
extension of that name. All of it is plain Spark string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORKBOOK_EXTENSIONS = (".xls", ".xlsx")
ARCHIVE_EXTENSIONS = (".zip", ".rar")

# One header parameter: text up to a ';' that is not inside a quoted string. Possessive,
# so that a header of any length is matched in a loop and not by recursion.
_PARAMETER = '((?:[^;"]++|"(?:[^"\\\\]|\\\\.)*+"?)++)'
# The last extension of a path segment that has a non-dot character before it.
_EXTENSION = "(?s)^.*[^.].*(\\.[^.]*)$"


def percent_decode(value: Column) -> Column:
    """Percent-decode as UTF-8, keeping '+' and any '%' not followed by two hex digits."""
    safe = F.regexp_replace(F.replace(value, F.lit("+"), F.lit("%2B")),
                            F.lit("%(?![0-9A-Fa-f]{2})"), F.lit("%25"))
    return F.url_decode(safe)


def _param(params: Column, name: str) -> Column:
    found = F.filter(params, lambda p: (p["name"] == name) & p["has_value"])
    return F.get(found, 0)["value"]


def _unquote(value: Column) -> Column:
    quoted = value.startswith('"') & value.endswith('"') & (F.length(value) >= 2)
    inner = F.substring(value, F.lit(2), F.length(value) - 2)
    return F.when(quoted, F.regexp_replace(inner, F.lit("\\\\(.)"), F.lit("$1"))).otherwise(value)


def url_file_name(url: Column) -> Column:
    """Last path segment of the URL, query and fragment removed, percent-decoded."""
    path = F.regexp_extract(url, "^[^?#]*", 0)
    return percent_decode(F.substring_index(path, "/", -1))


def with_attachment_name(df: DataFrame, header: str = "content_disposition", url: str = "url") -> DataFrame:
    """`df` with file_name and source from an RFC 6266 header, falling back to the URL.

    Parameters are split at ';' outside quotes; names are case-insensitive.
    `filename*` wins: its value after charset'language' is percent-decoded as
    UTF-8. Otherwise `filename` is unquoted (backslash escapes undone) or taken
    as a token. Without either, the URL's last path segment is used. The
    parameters are parsed once per row into a column, then read from it (a
    single expression would repeat the parse for every reference).
    """
    segments = F.regexp_extract_all(F.col(header), F.lit(_PARAMETER), 1)
    params = F.transform(
        segments,
        lambda s: F.struct(
            F.lower(F.trim(F.substring_index(s, "=", 1))).alias("name"),
            F.trim(F.substring(s, F.instr(s, "=") + 1, F.length(s))).alias("value"),
            (F.instr(s, "=") > 0).alias("has_value"),
        ),
    )
    step = df.withColumn("_params", params).withColumn(
        "_ext", _param(F.col("_params"), "filename*")
    ).withColumn("_plain", _param(F.col("_params"), "filename"))
    extended, plain = F.col("_ext"), F.col("_plain")
    ext_value = F.when(
        extended.rlike("^[^']*'[^']*'"), F.regexp_extract(extended, "^[^']*'[^']*'(.*)$", 1)
    ).otherwise(extended)
    name = (
        F.when(extended.isNotNull(), percent_decode(ext_value))
        .when(plain.isNotNull(), _unquote(plain))
        .otherwise(url_file_name(F.col(url)))
    )
    source = (
        F.when(extended.isNotNull(), F.lit("filename*"))
        .when(plain.isNotNull(), F.lit("filename"))
        .otherwise(F.lit("url"))
    )
    return step.withColumn("file_name", name).withColumn("source", source).drop("_params", "_ext", "_plain")


def strict_attachment_name(header: Column) -> Column:
    """The legacy loader's naming: two greedy patterns over the decoded header.

    Text between the first `UTF-8''` and the last ';' after it, else between the
    first `filename="` and the last '"' after it, else null.
    """
    decoded = percent_decode(header)
    return (
        F.when(decoded.rlike("(?s)UTF-8''.*;"),
               F.regexp_extract(decoded, "(?s)UTF-8''(.*);", 1))
        .when(decoded.rlike('(?s)filename=".*"'),
              F.regexp_extract(decoded, '(?s)filename="(.*)"', 1))
    )


def extension(file_name: Column) -> Column:
    """The last '.' and what follows in the last path segment, when a non-dot precedes it."""
    segment = F.substring_index(file_name, "/", -1)
    return F.when(segment.rlike(_EXTENSION), F.regexp_extract(segment, _EXTENSION, 1))


def file_class(ext: Column) -> Column:
    """'workbook', 'archive' or 'rejected'; extensions compare case-sensitively."""
    return (
        F.when(ext.isin(*WORKBOOK_EXTENSIONS), F.lit("workbook"))
        .when(ext.isin(*ARCHIVE_EXTENSIONS), F.lit("archive"))
        .otherwise(F.lit("rejected"))
    )
