"""Collocations, URL filters and the conversation trie, each against a plain computation on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from sheetlake.llm.collocations import collocations
from sheetlake.llm.conversation_trie import prefix_trie
from sheetlake.llm.url_filters import UrlRule, judge_urls, mine_rules

# collocations


def plain_collocations(docs, min_count, top):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        within = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p in frequent.keys() - within:
            score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("slice_bytes", [1 << 20, 400])
def test_collocations_equal_a_full_count(spark, slice_bytes):
    """Also where tasks take small slices at a time, and texts are longer than a slice."""
    random = Random(11)
    parts = ["New York", "new york City", "of the", "in", "a", "A", "É", "é", "\t", ".", ",\n", "x", "rare%d", "ha ha", "。"]
    texts = [" ".join(p.replace("%d", str(random.random())) for p in random.choices(parts, k=random.randrange(60))) for _ in range(150)]
    rows = [(t, [None, "en", "und", "fr"][i % 4]) for i, t in enumerate(texts + [None, "", " ", "word " * 900, "line one\n" * 300, texts[0]])]
    docs = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in rows], "text string, lang string, phrase string, f int").repartition(3)
    got = sorted(map(tuple, collocations(docs, min_count=6, top=15, slice_bytes=slice_bytes).collect()))
    assert got == plain_collocations(rows, 6, 15) and len(got) > 30


def test_no_texts_have_no_collocations(spark):
    docs = spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")
    assert collocations(docs).count() == 0 and collocations(docs.limit(0)).count() == 0


# conversations


def plain_trie(turns, more):
    by_id = defaultdict(list)
    for conv_id, turn, role, text in turns:
        by_id[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(own)] for c, own in by_id.items()} | {c: [] for c in more if c not in by_id}
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    return {
        (
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node)).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


def test_trie_of_conversations(spark):
    """Made-up chat turns: short and long conversations, lengths around a block, copies and missing values."""
    random = Random(12)
    long = [("user" if i % 2 else None, random.choice(["é" * 3, "ok", None, ""])) for i in range(45)]
    turns = []
    for conv_id in range(-3, 160):
        path = long[: random.choice([0, 1, 2, 7, 8, 9, 15, 16, 17, 24, 45])] + [("user", random.choice("ab"))] * random.randrange(3)
        turns += [(conv_id, None if i == 0 else i, *turn) for i, turn in enumerate(path)]
    random.shuffle(turns)
    table = spark.createDataFrame([(*t, 0) for t in turns] + [(None, 1, "user", "lost", 0)], "conv_id bigint, turn bigint, role string, text string, depth int")
    more = spark.createDataFrame([(c,) for c in [5, 5, 900, 901]], "conv_id bigint")
    got = prefix_trie(table.repartition(4), more).collect()
    want = plain_trie(turns, [5, 900, 901])
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert prefix_trie(table.limit(0)).count() == 0


# URLs

RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/ads/"), UrlRule("allow", "example.org", "/ads/ok")]


def test_longest_fitting_rule_decides(spark):
    cases = {
        "https://Example.ORG/ads/1?x=/": ("example.org", "/ads/1", "example.org/ads/", "block"),
        "http://a.example.org/ads/ok#top": ("a.example.org", "/ads/ok", "example.org/ads/ok", "allow"),
        "http://notexample.org/ads/1": ("notexample.org", "/ads/1", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?q=http://b.org/": ("example.org", "", None, "allow"),
        "x://y://z.org/": ("y:", "//z.org/", None, "allow"),
        "example.org/ads/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old", 7) for u in cases] * 2, "url string, host string, tokens int")
    got = judge_urls(pages, RULES)
    assert got.columns == ["url", "tokens", "host", "path", "rule", "verdict", "mined_rule"]
    rows = got.collect()
    assert len(rows) == 2 * len(cases) and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in rows)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_rules_are_mined_from_urls_that_others_decide(spark):
    """Made-up sites: /ads/ is blocked on one host, so it is blocked where no rule speaks."""
    urls = [f"http://s{i}.example.org/{'ads' if i % 3 else 'news'}/{i}" for i in range(300)]
    urls += [f"http://shop.example.net/{part}/{i}?a=1&b=2" for part in ("ads", "news", "other") for i in range(5)]
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), RULES[:2]).where("rule is null").collect()
    assert {(r.path.split("/")[1], r.verdict) for r in got} == {("ads", "block"), ("news", "allow"), ("other", "allow")}
    assert all(("path:ads" in r.mined_rule) == (r.verdict == "block") for r in got if r.mined_rule)


def test_mined_rules_have_the_support_and_confidence_asked_for(spark):
    rows = [(["a", "b"], "block")] * 9 + [(["a"], "allow")] * 6 + [(["c"], "block")] + [([], "allow")] * 4
    rules = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.2, 0.8).collect()
    assert {(tuple(sorted(r.tokens)), r.verdict, r.confidence, r.support) for r in rules} == {(("b",), "block", 1.0, 0.45), (("a", "b"), "block", 1.0, 0.45)}
