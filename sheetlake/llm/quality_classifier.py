"""A text quality classifier that learns from labelled documents.

Texts are cut into words and signs; each and each pair of neighbours is hashed
to one of a fixed number of features. A logistic regression over these is
trained with follow-the-regularised-leader updates, one document at a time, and
a text's score is a sparse dot product with the learned weights.

Training reads at most `SAMPLE` labelled documents, chosen by hash; scoring
covers every document and needs only the weights, whose size is fixed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 16_000
FEATURES = 1 << 18
_PART = re.compile(r"\w+|[^\w\s]")


def text_features(text: str | None) -> np.ndarray:
    """Feature numbers of a text's words and pairs, with repeats; feature 0 is in every text."""
    parts = _PART.findall(text or "")
    single = np.fromiter(map(crc32, map(str.encode, parts)), np.uint64, len(parts))
    pairs = single[:-1] * np.uint64(0x9E3779B1) + single[1:]
    pairs ^= pairs >> np.uint64(29)
    return np.concatenate([np.zeros(1, np.uint64), single, pairs]).astype(np.int64) % FEATURES


class FollowTheLeader:
    """Logistic regression with per-feature learning rates and an L1 penalty."""

    def __init__(self, rate: float = 0.3, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * self.l1 - z
        step = (self.smooth + np.sqrt(self.n[at])) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / step)

    def learn(self, features: np.ndarray, label: int) -> None:
        at, counts = np.unique(features, return_counts=True)
        values = counts / np.sqrt(len(features))
        weights = self.weights(at)
        gradient = (_logistic(weights @ values) - label) * values
        grown = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * weights
        self.n[at] = grown


def _logistic(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id_: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from the documents that `labels(id, label)` names.

    Of more than `sample` labels about that many are used, chosen by a hash of
    the id. Labels that are null are ignored; where an id has several, the
    lowest counts. Without any labels all weights are 0.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("id").isNotNull()).groupBy("id").agg(F.min("label").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    order = F.xxhash64("id")
    chosen = known.where(F.pmod(order, F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))).limit(2 * sample)
    rows = (
        docs.select(F.col(id_).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
        .repartition(1).sortWithinPartitions(order, "text").select("text", F.col("label").cast("int"))
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FollowTheLeader()
        for batch in batches:
            for document, label in zip(batch.column(0), batch.column(1).to_pylist()):
                model.learn(text_features(document.as_py()), label)
        weights = model.weights().astype("<f4").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary())], names=["weights"])

    learned = rows.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learned[0], "<f4") if learned else np.zeros(FEATURES, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for a text column; null and empty texts get the general one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for document in texts:
            features = text_features(document.as_py())
            scores.append(_logistic(float(weights[features].sum(dtype=np.float64)) / np.sqrt(len(features))))
        return pa.array(scores, pa.float64())

    return score(text)
