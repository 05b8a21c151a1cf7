"""Which URLs to keep: by hand-written host and path rules, and by rules learned from them.

URLs that a hand-written rule fits are the labels. FP-growth mines them for
combinations of URL tokens that go with a verdict. Combinations that are
frequent and reliable enough become rules for all other URLs, found through an
index from each rule's rarest token.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.session import scratch_dir, small_side, stage

MIN_SUPPORT = 0.005  # share of the labelled URLs that a combination and its verdict must have
MIN_CONFIDENCE = 0.8
DEFAULT_VERDICT = "allow"

_VERDICT = "verdict="  # tokens hold no equals sign


class UrlRule(NamedTuple):
    """`verdict` for URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without `://` or for null."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, "^[^/?#]*+([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest of a short list of rules that fits, as struct<rule, verdict>; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(on_host & path.startswith(rule.path), own).otherwise(found)
    return found


def _named(part: str, found: Column) -> Column:
    """Tokens of one part of a URL, marked as such."""
    return F.transform(F.filter(found, lambda t: t != ""), lambda t: F.concat(F.lit(f"{part}:"), F.regexp_replace(t, r"\p{N}+", "0")))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: labels of its host, words of its path, names in its query; digits count alike."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1))
    tokens = [
        _named("host", F.split(host, r"\.")), _named("path", F.split(path, r"[^\p{L}\p{N}]+")), _named("query", names),
    ]
    return F.coalesce(F.array_distinct(F.concat(*tokens)), F.array().cast("array<string>"))


def telling_tokens(labelled: DataFrame, min_support: float) -> list[str]:
    """Frequent tokens of `labelled(url_id, tokens)`, one of each set that always occurs together.

    Their number is at most that of tokens in a URL on average, divided by
    min_support, whatever the size of the table. Tokens in exactly the same URLs
    would only double the combinations, not add any that tells more.
    """
    enough = min_support * labelled.count()
    tokens = labelled.select("url_id", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("urls"), F.sum(F.col("url_id").cast("decimal(20,0)")).alias("same")
    )
    together = tokens.where((F.col("urls") >= enough) & (F.col("urls") > 0)).groupBy("urls", "same")
    return sorted(r.token for r in together.agg(F.min("token").alias("token")).collect())


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (tokens, verdict, confidence, support) that hold in `labelled(tokens, verdict)`."""
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    verdict = F.col("consequent")[0]
    mined = model.associationRules.where(verdict.startswith(_VERDICT)).select(
        F.col("antecedent").alias("tokens"), F.substring_index(verdict, "=", -1).alias("verdict"), "confidence", "support"
    )
    return stage(mined, scratch_dir(labelled.sparkSession, "url-rules"))


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each of the distinct `token_sets(tokens)` that some rule fits, with the most reliable one.

    A rule is indexed by the rarest of its tokens among the rules, so that a
    set of tokens meets few rules that do not fit.
    """
    uses = rules.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    posted = rules.select(F.col("tokens").alias("needed"), "verdict", "confidence", "support", F.explode("tokens").alias("token")).join(uses, "token")
    index = posted.groupBy("needed", "verdict", "confidence", "support").agg(F.min(F.struct("uses", "token"))["token"].alias("token"))
    met = token_sets.select("tokens", F.explode("tokens").alias("token")).join(small_side(index), "token")
    fits = met.where(F.size(F.array_except("needed", "tokens")) == 0)
    best = F.max(F.struct("confidence", "support", F.array_sort("needed").alias("needed"), "verdict"))
    return fits.groupBy("tokens").agg(best.alias("best")).select(
        "tokens", F.col("best.verdict").alias("mined_verdict"), F.array_join("best.needed", " ").alias("mined_rule")
    )


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """`pages` with host, path, rule, verdict and mined_rule of their url.

    rule is the longest hand-written rule that fits, else null; the verdict is
    that rule's, else that of the most reliable mined rule that fits (mined_rule: its
    tokens), else DEFAULT_VERDICT. Repeated URLs get the same verdict. Columns
    of `pages` with the new names are replaced.
    """
    spark = pages.sparkSession
    new = ["host", "path", "rule", "verdict", "mined_rule"]
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]
    host, path = host_and_path(F.col("url"))
    urls = pages.select("url", url_tokens(F.col("url")).alias("tokens"), fitting_rule(host, path, rules).alias("fit"))
    urls = stage(urls.select(F.xxhash64("url").alias("url_id"), "tokens", "fit.verdict"), scratch_dir(spark, "url-tokens"))
    labelled = urls.where(F.col("verdict").isNotNull())
    telling = F.array(*map(F.lit, telling_tokens(labelled, MIN_SUPPORT))).cast("array<string>")
    told = F.array_sort(F.array_intersect("tokens", telling))
    mined = mine_rules(labelled.select(told.alias("tokens"), "verdict"))
    open_sets = urls.where(F.col("verdict").isNull()).select(told.alias("tokens")).distinct()
    matched = small_side(stage(match_rules(open_sets, mined), scratch_dir(spark, "url-matches")))
    judged = pages.select(
        F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"), fitting_rule(host, path, rules).alias("fit"),
        F.array_sort(F.array_intersect(url_tokens(F.col("url")), telling)).alias("tokens"),
    ).join(matched, "tokens", "left")
    by_hand = F.col("fit").isNotNull()
    return judged.select(
        "page.*", "host", "path", "fit.rule", F.coalesce("fit.verdict", "mined_verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
        F.when(~by_hand, F.col("mined_rule")).alias("mined_rule"),
    )
