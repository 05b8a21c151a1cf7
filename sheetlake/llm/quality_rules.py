"""Document quality by weak supervision.

Several cheap rules look at a text and each votes good, bad or abstains. No
rule is trusted on its own: expectation-maximisation over the whole corpus
estimates how accurate each rule is, and a document's quality is the posterior
probability that it is good given all its votes. Documents are then kept by
that probability, not by passing every rule.

The corpus is read twice: once to count how often each combination of votes
occurs (at most 3 ** number of rules combinations, whatever the corpus size)
and once to score.
"""

from __future__ import annotations

import math
import re
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_MARKED_WORD = re.compile(rb"[#*$%&|<>](?=[ \t-\r]|$)")
# Very frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    word.encode()
    for word in (
        "the of and to in is that for it with as was on by "
        "der die das und in den von zu mit ist des ein für auf "
        "le la les de des et en un une du dans est que pour "
        "el los las del y por con para una se su"
    ).split()
)

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_function_words", "n_upper", "n_lower", "n_stops", "n_marked_words",
)
_MEASURE_TYPE = pa.struct([(name, pa.int64()) for name in MEASURES])


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words inside runs of `width` words that occur twice or more, first included."""
    n = len(words)
    if n <= width:
        return 0
    first_seen: dict[bytes, int] = {}
    ids = np.fromiter(map(first_seen.setdefault, words, count()), np.int64, n)
    window = ids[: n - width + 1]
    for shift in range(1, width):
        if shift > 1:  # renumber, so that the product below stays within 64 bits
            window = np.unique(window, return_inverse=True)[1]
        window = window * n + ids[shift : n - width + 1 + shift]
    _, inverse, counts = np.unique(window, return_inverse=True, return_counts=True)
    repeated = counts[inverse] > 1
    covered = np.zeros(n, bool)
    for shift in range(width):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def text_measures(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()  # for bytes exactly the characters of ASCII_SPACE
    lines = [line for line in raw.split(b"\n") if line.strip()]
    solid = raw.translate(None, ASCII_SPACE)
    return (
        len(words),
        len(text or "") - (len(raw) - len(solid)),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        sum(map(FUNCTION_WORDS.__contains__, words)),
        len(solid) - len(solid.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        len(solid) - len(solid.translate(None, b"abcdefghijklmnopqrstuvwxyz")),
        sum(solid.count(stop) for stop in (b".", b"?", b"!")),
        len(_MARKED_WORD.findall(raw)),
    )


def measures(text: Column) -> Column:
    """The measures of a text column as one struct column."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in MEASURES) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        rows = [text_measures(t.as_py()) for t in texts]
        columns = zip(*rows) if rows else ([] for _ in MEASURES)
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], fields=list(_MEASURE_TYPE)
        )

    return measure(text)


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on a measures struct: 1 good, -1 bad, 0 abstains."""
    words = F.greatest(m["n_words"], F.lit(1))
    letters = F.greatest(m["n_upper"] + m["n_lower"], F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    return {
        "symbols": vote(m["n_symbols"] <= 0.02 * words, m["n_symbols"] > 0.1 * words),
        "marked_words": vote(m["n_marked_words"] <= 0.02 * words, m["n_marked_words"] > 0.2 * words),
        "word_length": vote(
            m["word_chars"].between(3 * words, 10 * words),
            (m["word_chars"] < 2 * words) | (m["word_chars"] > 15 * words),
        ),
        "repeated_lines": vote(
            m["n_dup_lines"] <= 0.1 * m["n_lines"], m["n_dup_lines"] > 0.3 * m["n_lines"]
        ),
        "repeated_words": vote(
            m["n_repeat_words"] <= 0.15 * words, m["n_repeat_words"] > 0.3 * words
        ),
        "capitals": vote(m["n_upper"] <= 0.15 * letters, m["n_upper"] > 0.4 * letters),
        "function_words": vote(m["n_function_words"] >= 0.05 * words, F.lit(False)),
        "sentences": vote(
            m["n_stops"].between(0.01 * words, 0.34 * words), m["n_stops"] > 0.6 * words
        ),
    }


class VoteModel:
    """Estimated accuracies of each rule, on good and on bad documents, and the share of good ones."""

    def __init__(self, accuracy: dict[str, tuple[float, float]], good_share: float):
        self.accuracy = accuracy
        self.good_share = good_share

    def probability(self, votes: dict[str, Column]) -> Column:
        """Posterior probability that a document with these votes is good."""
        logit = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, vote in votes.items():
            on_good, on_bad = self.accuracy[rule]
            says_good, says_bad = math.log(on_good / (1 - on_bad)), math.log((1 - on_good) / on_bad)
            logit = logit + F.when(vote > 0, says_good).when(vote < 0, says_bad).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def fit_votes(
    rules: list[str], votes: np.ndarray, counts: np.ndarray, rounds: int = 200
) -> VoteModel:
    """Expectation-maximisation over vote combinations and how often each occurs.

    A rule that votes is right with one unknown probability on good documents
    and another on bad ones, independent of the other rules. Estimation starts
    from, and is held near by a hundredth of the corpus, rules that call nearly
    all good documents good but only some of the bad ones bad, as each looks for
    one fault. This keeps the classes from changing places and gives rules that
    never vote a defined accuracy.
    """
    votes, counts = votes.reshape(-1, len(rules)).astype(float), counts.astype(float)
    total = counts.sum()
    prior = max(1.0, 0.01 * total)
    start = np.repeat([[0.95], [0.4]], len(rules), axis=1)
    accuracy, share = start, 0.8
    for _ in range(rounds):
        on_good, on_bad = accuracy
        logit = math.log(share / (1 - share))
        logit = logit + (votes > 0) @ np.log(on_good / (1 - on_bad)) + (votes < 0) @ np.log((1 - on_good) / on_bad)
        good = 1 / (1 + np.exp(-logit))
        n_good, n_bad = counts * good, counts * (1 - good)
        new = np.stack([
            (prior * start[0] + n_good @ (votes > 0)) / (prior + n_good @ np.abs(votes)),
            (prior * start[1] + n_bad @ (votes < 0)) / (prior + n_bad @ np.abs(votes)),
        ])
        new = np.clip(new, 0.01, 0.99)
        share = min(0.99, max(0.01, (0.8 * prior + n_good.sum()) / (prior + total)))
        done = np.abs(new - accuracy).max() < 1e-6
        accuracy = new
        if done:
            break
    return VoteModel(dict(zip(rules, map(tuple, accuracy.T.tolist()))), float(share))


def fit_quality(measured: DataFrame, column: str = "measures") -> VoteModel:
    """Estimate rule accuracies from all rows of a frame with a measures column."""
    votes = rule_votes(F.col(column))
    rules = list(votes)
    combinations = (
        measured.select(*[v.alias(r) for r, v in votes.items()]).groupBy(*rules).count().collect()
    )
    return fit_votes(
        rules,
        np.array([row[:-1] for row in combinations]),
        np.array([row[-1] for row in combinations]),
    )


def base_failed(m: Column) -> Column:
    """Too short to judge, or mostly repeated word sequences."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text is probably good, with their columns unchanged.

    Null and empty texts are too short and go. Repeated rows are judged alike,
    each on its own; an empty table gives an empty table.
    """
    model = fit_quality(docs.select(measures(F.col(text)).alias("measures")))
    held = "__measures"
    m = F.col(held)
    return (
        docs.withColumn(held, measures(F.col(text)))
        .where(~base_failed(m) & (model.probability(rule_votes(m)) >= threshold))
        .drop(held)
    )
