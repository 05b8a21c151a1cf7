"""Personal data in texts: known forms, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
These seeds then teach the words that announce such data ("phone:", "mail to"):
a word before many different seeds becomes a pattern, patterns and the values
after them form a graph, and both are scored in turn. A pattern is trusted if
nearly everything that follows it anywhere in the corpus is personal data;
values after trusted patterns are then personal data too, whatever their form.

Only built-in DataFrame functions are used. Positions are code points.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.session import BROADCAST_MAX_ROWS, scratch_dir, stage

# Possessive forms: they match what their plain forms do, in linear time.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_SPACE = r"[\x20\x09-\x0D]"
_SOLID = r"[^\x20\x09-\x0D]"
# A word with an at sign or four digits, without punctuation at its end.
_WORD_VALUE = (
    r"(?=(?:[^0-9\x20\x09-\x0D]*+[0-9]){4}|[^@\x20\x09-\x0D]++@)"
    rf"{_SOLID}{{3,}}[^\x20\x09-\x0D.,;:!?)]"
)
# Groups of digits, four digits or more in all, with single spaces between: "(555) 123-4567", "DE89 3704 0044".
# A group may hold letters, brackets, dots and hyphens but ends with a digit, so "3rd" is none.
_REST = r"(?:[A-Za-z0-9()./-]*[0-9])?(?![\p{L}\p{N}])"
MOST_GROUPS = 1000  # more groups of digits than this are a table; a value that long would overflow the matcher's stack
_LEAD = r"[+(]{0,2}[A-Za-z]{0,4}"
_GROUPS_VALUE = (
    rf"(?={_LEAD}(?:[0-9](?:\)?\x20\(?|[A-Za-z()./-]*+)){{3}}[0-9]{_REST})"
    rf"{_LEAD}[0-9]{_REST}(?:\)?\x20\(?[0-9]{_REST}){{1,{MOST_GROUPS}}}"
)
_VALUE = rf"(?:{_GROUPS_VALUE}|{_WORD_VALUE})"
_LAST_WORD = rf"(?<!{_SOLID})({_SOLID}++){_SPACE}++$"
SPAN = "array<struct<start: bigint, end: bigint, value: string, before: string>>"

MIN_SEEDS = 5  # different seeds a pattern must precede
TRUSTED = 0.8
ROUNDS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running_sum(numbers: Column, block: int = 256) -> Column:
    """Sums of all numbers before each; in blocks, as extending an array copies it."""

    def sums(values: Column, first: Column) -> Column:
        start = F.struct(F.expr("cast(array() as array<bigint>)").alias("sums"), first.cast("bigint").alias("next"))
        return F.aggregate(
            values, start,
            lambda acc, n: F.struct(F.concat(acc["sums"], F.array(acc["next"])).alias("sums"), (acc["next"] + n).alias("next")),
            lambda acc: acc["sums"],
        )

    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / block).cast("int")), lambda b: F.slice(numbers, b * block + 1, F.lit(block)))
    return _let(
        blocks,
        lambda cut: F.flatten(F.zip_with(cut, sums(F.transform(cut, total), F.lit(0)), sums)),
    )


def is_valid(kind: str, value: Column) -> Column:
    """The checks of a kind beyond its form."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _parts(kind: str, text: Column) -> Column:
    """Matches of a form and the text between them."""
    return F.struct(
        F.regexp_extract_all(text, F.lit(FORMS[kind]), F.lit(0)).alias("found"), F.split(text, FORMS[kind], -1).alias("between")
    )


def _may_hold(kind: str, text: Column) -> Column:
    return text.rlike("[0-9]") & F.contains(text, F.lit(_NEEDS[kind])) if kind != "email" else F.contains(text, F.lit("@"))


def _located(parts: Column, value: Callable[[Column], Column] = lambda found: found) -> Column:
    """Spans of matches, whose value ends where the match ends, with the word before."""
    found, between = parts["found"], parts["between"]
    widths = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, f: (F.length(b) + F.length(f)).cast("bigint"))
    ends = F.zip_with(_running_sum(widths), widths, lambda before, width: before + width)
    return F.transform(
        F.arrays_zip(ends.alias("end"), found.alias("found"), F.slice(between, 1, F.size(found)).alias("between")),
        lambda s: F.struct(
            (s["end"] - F.length(value(s["found"]))).alias("start"), s["end"].alias("end"), value(s["found"]).alias("value"),
            F.regexp_extract(s["between"], _LAST_WORD, 1).alias("before"),
        ),
    )


def _none() -> Column:
    return F.expr(f"cast(array() as {SPAN})")


def spans_of(kind: str, text: Column) -> Column:
    """Valid spans of a kind: start, end (exclusive), value and the word before, if white space parts them."""
    spans = _let(
        _parts(kind, text),
        lambda parts: F.when(F.size(parts["found"]) == 0, _none()).otherwise(
            F.filter(_located(parts), lambda s: is_valid(kind, s["value"]))
        ),
    )
    return F.when(_may_hold(kind, text), spans).otherwise(_none())


# Any word, white space, and the value after them.
_ANNOUNCED = rf"(?<!{_SOLID}){_SOLID}++{_SPACE}++{_VALUE}"


def _word(pair: Column) -> Column:
    return F.lower(F.regexp_extract(pair, rf"^({_SOLID}+)", 1))


def _value(pair: Column) -> Column:
    return F.regexp_extract(pair, rf"(?s)^{_SOLID}+{_SPACE}+(.*)$", 1)


def learn_patterns(docs: DataFrame, text: str = "text") -> dict[str, list[str]]:
    """Words that announce personal data, by kind, learned from all of `docs`.

    Every word before MIN_SEEDS different seeds is scored; the driver gets the trusted ones.
    """
    whole = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    folder = scratch_dir(docs.sparkSession, "personal-data")
    seeds_of = lambda kind: F.transform(
        spans_of(kind, F.col("text")),
        lambda s: F.struct(
            F.lit(kind).alias("kind"), F.xxhash64(s["value"]).alias("seed"),
            F.lower(s["before"]).alias("word"),
        ),
    )
    seeds = whole.select(F.explode(F.concat(*map(seeds_of, FORMS))).alias("s")).select("s.*").where("word <> ''")
    support = stage(seeds.distinct().groupBy("kind", "word").count(), f"{folder}/support")
    pairs = support.where(F.col("count") >= MIN_SEEDS).select("kind", "word")
    n_pairs = pairs.count()
    if not n_pairs:
        return {}
    near = F.broadcast if n_pairs <= BROADCAST_MAX_ROWS else lambda df: df

    # what follows each word anywhere: a seed (by kind), another value, or a plain word
    masked = _replace_formed(whole, "text", "\x01{}")
    followed = rf"(?<!{_SOLID}){_SOLID}++{_SPACE}++(?:{_VALUE}|\x01[a-z]+)"
    words = near(pairs.select("word").distinct())
    valued = (
        masked.select(F.explode(F.regexp_extract_all("text", F.lit(followed), F.lit(0))).alias("pair"))
        .select(_word(F.col("pair")).alias("word"), _value(F.col("pair")).alias("value"))
        .groupBy("word", "value").count().join(words, "word")
    )
    valued = stage(valued, f"{folder}/valued")
    all_words = F.split(F.rtrim(F.lower("text"), F.lit(" \t\n\x0b\f\r")), f"{_SPACE}+")
    total = (
        masked.select(F.explode(F.slice(all_words, 1, F.size(all_words) - 1)).alias("word"))
        .where("word <> ''").groupBy("word").count().join(words, "word")
    )
    plain = total.unionByName(valued.select("word", (-F.col("count")).alias("count"))).groupBy("word").agg(F.sum("count").alias("count"))
    graph = stage(valued.unionByName(plain.where("count > 0").withColumn("value", F.lit(""))), f"{folder}/graph")
    edges = graph.join(near(pairs), "word").withColumn("seed", F.col("value") == F.concat(F.lit("\x01"), "kind"))
    trust = edges.groupBy("kind", "word").agg(
        (F.sum(F.when(F.col("seed"), F.col("count")).otherwise(0)) / F.sum("count")).alias("trust")
    )
    for _ in range(ROUNDS):
        weighed = edges.join(near(trust), ["kind", "word"])
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        values = weighed.where("value <> '' and not startswith(value, '\x01')").groupBy("kind", "value").agg((1 - doubt).alias("belief"))
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0)))
        trust = (
            edges.join(values, ["kind", "value"], "left")
            .groupBy("kind", "word").agg((F.sum(F.col("count") * score) / F.sum("count")).alias("trust"))
        )
    learned: dict[str, list[str]] = {}
    for row in trust.where(F.col("trust") >= TRUSTED).collect():
        learned.setdefault(row["kind"], []).append(row["word"])
    return learned


def find_personal_data(text: Column, patterns: dict[str, list[str]]) -> dict[str, tuple[Column, Column]]:
    """By kind, the spans found by form and those found by `patterns` outside all of these."""
    text = F.coalesce(text, F.lit(""))
    formed = {kind: spans_of(kind, text) for kind in FORMS}
    return {kind: (spans, _announced(text, patterns.get(kind))) for kind, spans in formed.items()}


def _announced(text: Column, words: list[str] | None) -> Column:
    if not words:
        return _none()
    trusted = lambda p: F.filter(_located(p, _value), lambda s, i: _word(F.get(p["found"], i)).isin(words))
    return _let(_pairs(text), lambda p: F.when(F.size(p["found"]) == 0, _none()).otherwise(trusted(p)))


def _pairs(text: Column) -> Column:
    """Words with the values after them, and the text between."""
    return F.struct(
        F.regexp_extract_all(text, F.lit(_ANNOUNCED), F.lit(0)).alias("found"), F.split(text, _ANNOUNCED, -1).alias("between")
    )


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with personal data in the text replaced by its kind in angle brackets.

    Rows, their order of columns and null texts stay as they are.
    """
    patterns = learn_patterns(docs, text)
    docs = _replace_formed(docs, text, "<{}>")
    if not patterns:
        return docs

    def marked(pair: Column) -> Column:
        before = F.left(pair, F.length(pair) - F.length(_value(pair)))
        mark = F.coalesce(*[F.when(_word(pair).isin(words), f"<{kind}>") for kind, words in patterns.items()])
        return F.when(pair.isNull(), "").otherwise(F.coalesce(F.concat(before, mark), pair))

    put_together = lambda p: F.array_join(F.flatten(F.zip_with(p["between"], p["found"], lambda b, f: F.array(b, marked(f)))), "")
    return docs.withColumn(text, _let(_pairs(F.col(text)), put_together))


def _replace_formed(docs: DataFrame, text: str, mark: str) -> DataFrame:
    """The text with everything found by form replaced; `mark` is formatted with the kind."""
    for kind in ("email", "ip", "phone", "card"):
        marked = _let(_parts(kind, F.col(text)), partial(_put_together, kind, mark.format(kind)))
        docs = docs.withColumn(text, F.when(_may_hold(kind, F.col(text)), marked).otherwise(F.col(text)))
    return docs


def _put_together(kind: str, mark: str, parts: Column) -> Column:
    """A text from its parts, with the valid matches of a kind replaced."""
    marked = lambda found: F.when(found.isNull(), "").when(is_valid(kind, found), mark).otherwise(found)
    pieces = F.zip_with(parts["between"], parts["found"], lambda between, found: F.array(between, marked(found)))
    return F.array_join(F.flatten(pieces), "")
