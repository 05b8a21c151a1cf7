"""Column expressions for cleaning and escaping cell text.

Everything here is a built-in Spark expression (regex, `encode`, `hex`,
`transform`), so it runs inside whole-stage codegen with no Python worker.
Characters are Unicode code points: Java regex classes match a supplementary
character as one unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The repertoire of ISO-8859-5 (a Cyrillic single-byte charset), as code point
# ranges: U+0000-00A0, 00A7, 00AD, 0401-040C, 040E-044F, 0451-045C, 045E-045F
# and 2116. Characters outside it are escaped, replaced or counted.
ISO_8859_5_CLASS = (
    "\\x{0000}-\\x{00A0}\\x{00A7}\\x{00AD}\\x{0401}-\\x{040C}\\x{040E}-\\x{044F}"
    "\\x{0451}-\\x{045C}\\x{045E}-\\x{045F}\\x{2116}"
)

# The missing-value tokens the loader blanks by default.
DEFAULT_NULL_TOKENS = ("nan", "None")

# The wider preset of tokens the spreadsheet reader of the legacy loader
# treated as missing (pandas' default NA values), compared exactly.
PANDAS_NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null", "None",
)

# The Unicode characters with the property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Default keywords of national-text columns: a column whose lowercased name
# contains one of them is stored as Unicode text.
DEFAULT_NATIONAL_KEYWORDS = ("kaz", "kz", "name", "address", "activity", "fio")

_SAFE = ISO_8859_5_CLASS
_UNSAFE_CHAR = f"[^{_SAFE}]"
# Runs of characters that stay (the backslash excluded) or must be escaped.
_ESCAPE_RUNS = f"([{_SAFE}&&[^\\\\]]+|[^{_SAFE}]+|\\\\+)"
_KEEP_RUN = f"^[{_SAFE}&&[^\\\\]]+$"
# Runs of escape groups (backslash and four hex digits), or of other text. Possessive,
# so that a run of any length is matched in a loop and not by recursion.
_UNESCAPE_RUNS = "((?:\\\\[0-9A-Fa-f]{4})++|(?:[^\\\\]++|\\\\(?![0-9A-Fa-f]{4}))++)"
_ESCAPE_RUN = "^(?:\\\\[0-9A-Fa-f]{4})++$"


def blank_tokens(value: Column, tokens=DEFAULT_NULL_TOKENS) -> Column:
    """'' where the whole value equals one of `tokens`, else the value."""
    return F.when(value.isin(*tokens), F.lit("")).otherwise(value)


def trim_space(value: Column) -> Column:
    """The value without Unicode white space around it."""
    return F.trim(value, F.lit(WHITE_SPACE))


def remove_substrings(value: Column, tokens=DEFAULT_NULL_TOKENS) -> Column:
    """Delete every occurrence of each token in turn (one left-to-right pass)."""
    for token in tokens:
        value = F.replace(value, F.lit(token), F.lit(""))
    return value


def _utf16_escape(run: Column) -> Column:
    hexed = F.lower(F.hex(F.encode(run, "UTF-16BE")))
    return F.regexp_replace(hexed, F.lit("([0-9a-f]{4})"), F.lit("\\\\$1"))


def escape_unicode(value: Column) -> Column:
    """Escape characters outside ISO-8859-5, and the backslash itself.

    Each becomes a backslash and four lowercase hex digits per UTF-16 code
    unit, so a supplementary character gives its surrogate pair.
    """
    runs = F.regexp_extract_all(value, F.lit(_ESCAPE_RUNS), 1)
    escaped = F.transform(
        runs, lambda r: F.when(r.rlike(_KEEP_RUN), r).otherwise(_utf16_escape(r))
    )
    return F.when(value.isNull(), value).otherwise(F.array_join(escaped, ""))


def unescape_unicode(value: Column) -> Column:
    """Decode every maximal run of backslash-and-four-hex groups as UTF-16."""
    runs = F.regexp_extract_all(value, F.lit(_UNESCAPE_RUNS), 1)
    decoded = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_ESCAPE_RUN),
            F.decode(F.unhex(F.regexp_replace(r, F.lit("\\\\"), F.lit(""))), "UTF-16BE"),
        ).otherwise(r),
    )
    return F.when(value.isNull(), value).otherwise(F.array_join(decoded, ""))


def _code_point_escape(ch: Column) -> Column:
    utf32 = F.lower(F.hex(F.encode(ch, "UTF-32")))
    return F.when(F.ascii(ch) <= 0xFFFF, F.concat(F.lit("\\"), F.substring(utf32, 5, 4))).otherwise(
        F.concat(F.lit("\\U"), utf32)
    )


def escape_unicode_compat(value: Column) -> Column:
    """The legacy loader's escaping, side effects included.

    '\\' becomes '//', 'nan' is deleted, then each character outside the
    repertoire becomes '\\' and four hex digits of its code point, or '\\U'
    and eight above U+FFFF.
    """
    value = F.replace(F.replace(value, F.lit("\\"), F.lit("//")), F.lit("nan"), F.lit(""))
    runs = F.regexp_extract_all(value, F.lit(f"([{_SAFE}]+|[^{_SAFE}]+)"), 1)
    escaped = F.transform(
        runs,
        lambda r: F.when(r.rlike(f"^[{_SAFE}]+$"), r).otherwise(
            F.array_join(
                F.transform(F.regexp_extract_all(r, F.lit("(?s)(.)"), 1), _code_point_escape), ""
            )
        ),
    )
    return F.when(value.isNull(), value).otherwise(F.array_join(escaped, ""))


def coerce_charset(value: Column) -> Column:
    """Replace each character outside ISO-8859-5 by one '?'."""
    return F.regexp_replace(value, F.lit(_UNSAFE_CHAR), F.lit("?"))


def unencodable(value: Column) -> Column:
    """The characters of `value` outside ISO-8859-5, one element each."""
    return F.regexp_extract_all(value, F.lit(f"({_UNSAFE_CHAR})"), 1)


def code_point(ch: Column) -> Column:
    """Code point of the first character."""
    return F.ascii(ch)


def national_flags(structure: Column, nvar_cols: Column) -> Column:
    """Per position of `structure`: does its name mark national text?

    The keywords are `nvar_cols` when it is not null and not empty, else the
    defaults; a name matches when, lowercased, it contains a keyword.
    """
    defaults = F.array(*[F.lit(k) for k in DEFAULT_NATIONAL_KEYWORDS])
    keywords = F.when(
        nvar_cols.isNotNull() & (F.size(nvar_cols) > 0), nvar_cols
    ).otherwise(defaults)
    return F.transform(
        structure,
        lambda name: F.exists(keywords, lambda k: F.instr(F.lower(name), k) > 0),
    )
