"""Learned models, targets and archives against plain formulas (all rows made up)."""

from __future__ import annotations

import glob
import gzip
import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetlake.llm import mixing, quality_classifier, quality_rules, warc
from sheetlake.session import scratch_dir


def test_rule_accuracies_are_found_from_votes_alone(spark):
    random = Random(3)
    truth = {"a": (0.95, 0.7), "b": (0.9, 0.6), "c": (0.97, 0.5), "d": (0.85, 0.8), "e": (0.9, 0.75)}
    seen, right = Counter(), Counter()
    for _ in range(60_000):
        good = random.random() < 0.7
        votes = tuple(
            0 if random.random() < 0.2 else (1 if good else -1) * (1 if random.random() < accuracy[not good] else -1) for accuracy in truth.values())
        seen[votes] += 1
        right[votes] += good
    model = quality_rules.fit_votes(list(truth), np.array(list(seen)), np.array(list(seen.values())))
    assert model.good_share == pytest.approx(0.7, abs=0.05)
    for rule, accuracy in truth.items():
        assert model.accuracy[rule] == pytest.approx(accuracy, abs=0.06)
    rows = spark.createDataFrame([(*votes, n, right[votes]) for votes, n in seen.items()], [*truth, "n", "good"])
    for row in rows.withColumn("p", model.probability({rule: F.col(rule) for rule in truth})).collect():
        likely = [model.good_share, 1 - model.good_share]
        for rule, (on_good, on_bad) in model.accuracy.items():
            if row[rule]:
                likely = [likely[0] * (on_good if row[rule] > 0 else 1 - on_good), likely[1] * (on_bad if row[rule] < 0 else 1 - on_bad)]
        assert row.p == pytest.approx(likely[0] / sum(likely))
        if row.n > 500:
            assert row.p == pytest.approx(row.good / row.n, abs=0.1)


def test_targets_equal_plain_refilling(spark):
    random = Random(4)
    for case in range(6):
        sizes = [random.choice([0, 1, 10, 500, 10_000]) + random.randrange(5) for _ in range(random.randrange(1, 9))]
        weights = [random.choice([0.5, 1.0, 2.0, 50.0]) for _ in sizes]
        total, epochs = float(sum(sizes)), random.choice([1, 2, 3])
        target = {}  # sources that are held at their limit
        while True:
            free = [i for i in range(len(sizes)) if i not in target]
            left, weight = total - sum(target.values()), sum(weights[i] for i in free)
            above = [i for i in free if left * weights[i] / weight > sizes[i] * epochs]
            if not above:
                break
            target |= {i: float(sizes[i] * epochs) for i in above}
        target |= {i: left * weights[i] / weight for i in free}
        sources = spark.createDataFrame([(str(i), w, s) for i, (w, s) in enumerate(zip(weights, sizes))], "source string, weight double, source_size bigint")
        got = {int(r.source): r.target for r in mixing.fill_targets(sources, total, epochs).collect()}
        assert got == pytest.approx(target), (case, sizes, weights)


def test_weights_equal_plain_updates():
    random, model = Random(5), quality_classifier.FollowTheLeader()
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        if abs(z[i]) <= model.l1:
            return 0.0
        return -(z[i] - math.copysign(model.l1, z[i])) / ((model.smooth + math.sqrt(n[i])) / model.rate + model.l2)

    for _ in range(300):
        text, label = " ".join(random.choices("good bad so-so . ! é 漢".split(), k=random.randrange(12))), random.randrange(2)
        features = quality_classifier.text_features(text)
        model.learn(features, label)
        values = {i: count / math.sqrt(len(features)) for i, count in Counter(features.tolist()).items()}
        wrong = 1 / (1 + math.exp(-sum(weight(i) * x for i, x in values.items()))) - label
        for i, x in values.items():
            step = (math.sqrt(n[i] + (wrong * x) ** 2) - math.sqrt(n[i])) / model.rate
            z[i] += wrong * x - step * weight(i)
            n[i] += (wrong * x) ** 2
    learned = model.weights()
    assert {i: learned[i] for i in z} == pytest.approx({i: weight(i) for i in z}) and np.count_nonzero(learned) > 10
    assert set(np.flatnonzero(learned)) <= set(z)


def test_archives_stay_small_whatever_the_size_of_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_PER_FILE", 32)
    monkeypatch.setattr(warc, "SMALL_PAGE", 1000)
    sizes = [10] * 70 + [5000] * 9 + [100_000] * 3 + [None, 0]
    pages = [(i, f"https://e.org/{i}", None if size is None else f"{i:04d} WARC/1.1\r\n\r\n".ljust(size, "x")[:size]) for i, size in enumerate(sizes)]
    folder = scratch_dir(spark, "test-sizes")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), folder, "2026-01-01T00:00:00Z")
    per_file = [len(list(warc.parse_records(open(name, "rb").read()))) // 3 for name in glob.glob(f"{folder}/*/*.gz")]
    assert sorted(per_file) == [1] * 4 + [2] * 4 + [8, 32, 32]
    assert max(len(gzip.open(name).read()) for name in glob.glob(f"{folder}/*/*.gz")) < 110_000
    monkeypatch.setattr(warc, "BATCH_BYTES", 2000)
    captures = warc.assemble_captures(warc.read_records(spark, folder)).where("warc_type = 'response'").collect()
    assert Counter(bytes(c.payload).decode() for c in captures) == Counter({html or "" for _, _, html in pages})
    empty = scratch_dir(spark, "test-empty")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), empty, "2026-01-01T00:00:00Z")
    assert warc.assemble_captures(warc.read_records(spark, empty)).collect() == []
