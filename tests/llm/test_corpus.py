"""Operators on text corpora, each against a plain computation on small made-up rows."""

from __future__ import annotations

import math
import os
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetlake.llm import (
    mixing, neighbours, packing, personal_data, quality_classifier, quality_rules, queries, repeated_text, simhash,
    token_files, warc,
)
from sheetlake.llm.elias_fano import EliasFano
from sheetlake.llm.tokens import TokenCoder
from sheetlake.session import scratch_dir

DOCS = "doc_id bigint, text string, source string, size string"  # `size` clashes with a column some operators add


def documents(spark, texts, source=lambda i: "a"):
    return spark.createDataFrame([(i, t, source(i), "x") for i, t in enumerate(texts)], DOCS).repartition(3)


def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.tokenizer_file()


def odd_texts():
    """Null, empty, blank, repeated, very long and many-script texts."""
    return [None, "", " \n ", "a", "same words here", "same words here", "naïve 漢字 🙂 \t x", "word " * 30_000, None]


def written(df, spark, name):
    folder = scratch_dir(spark, f"test-{name}")
    df.write.parquet(folder)
    return spark.read.parquet(folder)


# quality rules


def test_repeated_window_words_counts_each_word_once():
    words = b"a b c d a b c e a b".split()
    assert quality_rules.repeated_window_words(words) == 6
    assert quality_rules.repeated_window_words([b"x"] * 5) == 5
    assert quality_rules.repeated_window_words([b"x"] * 3) == 0


def test_measures_of_text():
    m = dict(zip(quality_rules.MEASURES, quality_rules.text_measures("é #a\nline\n \nline\n")))
    assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"]) == (4, 11, 1, 1)


def test_bad_documents_go_and_good_ones_stay(spark):
    random = Random(1)
    words = ["the", "house", "stands", "near", "of", "water", "and", "trees", "is", "old", "they", "walk"]
    good = [" ".join(random.choices(words, k=80)) + "." for _ in range(40)]
    bad = [" ".join(w + "$$$" for w in random.choices(words, k=80)) for _ in range(8)]
    docs = documents(spark, good + bad + odd_texts())
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


# mixing


def test_targets_are_held_at_the_limit(spark):
    sources = spark.createDataFrame([("a", 5.0, 10), ("b", 2.0, 100), (None, 1.0, 90)], "source string, weight double, source_size bigint")
    got = {r.source: r.target for r in mixing.fill_targets(sources, 200, 3).collect()}
    assert got["a"] == 30 and math.isclose(got["b"], 170 * 2 / 3) and math.isclose(got[None], 170 / 3)


def test_mixture_comes_near_its_targets(spark):
    random = Random(2)
    docs = documents(spark, ["w " * random.randrange(1, 60) for _ in range(600)] + odd_texts()[:7], lambda i: [None, "a", "b", "c"][i % 4])
    weights = mixing.cyclic_weights(docs, "source", [5, 2, 1])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, None: 5}
    rows = mixing.mix(docs, weights).collect()
    assert len(rows) == 607
    for source in (None, "a", "b", "c"):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.repetitions for r in own) - own[0].target) <= 5
    again = {r.doc_id: r.repetitions for r in mixing.mix(docs, weights).collect()}
    assert again == {r.doc_id: r.repetitions for r in rows} and max(again.values()) <= 3
    repeated = mixing.repeat_rows(docs, weights)
    assert repeated.columns == docs.columns and repeated.count() == sum(again.values())
    assert mixing.repeat_rows(docs.limit(0), weights).count() == 0


# tokens, packing and token files


def test_token_ids_equal_those_of_whole_texts():
    coder = TokenCoder(tokenizer())
    random = Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "The", "é", "ß", "23", ".", ",", "'s", "don", "\xa0", "　", "\x1c", "漢字", "🙂", "|", "<|endoftext|>", "²"]
    texts = ["".join(random.choices(parts, k=random.randrange(12))) for _ in range(5000)] + odd_texts()
    offsets, ids = coder.encode(pa.array(texts))
    assert coder.encode(pa.array(["a <|endoftext|>"]))[1].tolist()[-1] == Tokenizer.from_file(tokenizer()).token_to_id("<|endoftext|>")
    want = Tokenizer.from_file(tokenizer()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert all(ids[a:b].tolist() == w.ids for a, b, w in zip(offsets, offsets[1:], want))


def test_letters_are_encoded_once_whatever_marks_or_line_ends_follow():
    coder = TokenCoder(tokenizer())
    marks = [".", ",", "!!", "***", ".\nThen", "\nThen,"]
    texts = [f"So word{m} and more{m} words" for m in marks]
    offsets, ids = coder.encode(pa.array(texts))
    want = Tokenizer.from_file(tokenizer()).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [w.ids for w in want]
    held = {"So", " word", " and", " more", " words", "Then", *marks[:4], "\n", ""}
    assert set(coder.words) - {" So"} == held


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.array([5, 7, 3, 2, 5, 1, 9, 6])
    bins, offsets = packing.first_fit_decreasing(sizes, 10)
    left, want = [], {}
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((b for b, room in enumerate(left) if room >= sizes[item]), len(left))
        left += [10] if at == len(left) else []
        want[item] = (at, 10 - left[at])
        left[at] -= sizes[item]
    assert {i: (b, o) for i, (b, o) in enumerate(zip(bins.tolist(), offsets.tolist()))} == want


def test_packed_sequences_hold_every_token_once(spark):
    docs = documents(spark, odd_texts() + [f"text {i} " * (i % 300) for i in range(200)])
    rows = packing.pack(docs, tokenizer(), capacity=256).collect()
    sequences, texts = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.token_ids, "<u4")
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)]).tolist()
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    coder = TokenCoder(tokenizer()).tokenizer
    for r in docs.collect():
        ids = np.concatenate([ids for _, ids in sorted(texts[r.doc_id].items())]).tolist()
        assert ids == [*coder.encode(r.text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(docs.limit(0), tokenizer()).count() == 0


@pytest.mark.parametrize("n, largest", [(0, 1), (5, 3), (1000, 10**6), (3000, 2**63), (700, 600)])
def test_elias_fano_round_trip(n, largest):
    values = np.sort(np.random.default_rng(n).integers(0, largest, n, dtype=np.uint64))
    data = EliasFano.encode(values).to_bytes()
    coded, end = EliasFano.from_buffer(memoryview(data), 0)
    assert end == len(data) and (coded.values() == values).all() and [coded[i] for i in range(n)] == values.tolist()


def test_token_files_round_trip(spark, monkeypatch):
    docs = documents(spark, odd_texts() + [f"text {i}" for i in range(50)])
    docs = docs.unionByName(docs.where("doc_id = 5")).unionByName(docs.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("bigint")))
    folder = scratch_dir(spark, "test-tokens")
    token_files.write_token_files(docs, folder, tokenizer())
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    coder = TokenCoder(tokenizer()).tokenizer
    want = sorted((-1 if r.doc_id is None else r.doc_id, coder.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect())
    assert [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows] == want
    assert [r.start for r in rows] == [0, *np.cumsum([len(ids) for _, ids in want]).tolist()[:-1]]


# nearest neighbours


@pytest.mark.parametrize("stretch", [0, 1])
def test_nearest_neighbours_find_nine_in_ten(spark, stretch):
    random = np.random.default_rng(4)
    centres = random.normal(size=(20, 24))
    x = centres[random.integers(0, 20, 1500)] + 0.7 * random.normal(size=(1500, 24))
    x *= (1 + stretch * random.random((1500, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    x = x.astype(np.float32)
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, [1.0]), (None, [1.0] * 24)]
    rows = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id bigint, embedding array<float>")
    found = {}
    for r in neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    scores = x[::20].astype(float) @ x.astype(float).T
    scores[np.arange(75), np.arange(75) * 20] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    assert sorted(found) == list(range(0, 1500, 20)) and all(sorted(f) == list(range(1, 11)) for f in found.values())
    hits = [len({v for v, _ in found[20 * q].values()} & set(best[q].tolist())) for q in range(75)]
    assert np.mean(hits) >= 9
    assert all(math.isclose(s, scores[q // 20, v]) for q, f in found.items() for v, s in f.values())


def test_few_and_equal_vectors(spark):
    rows = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") == 2, k=20).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 3, 4]
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0


# archives


def test_archive_round_trip(spark):
    html = ["<p>one</p>", "same", None, "same", "", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n", "same", "ü" * 50_000]
    pages = spark.createDataFrame([(i, f"http://a/{i}" if i else None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    folder = scratch_dir(spark, "test-archives")
    warc.write_archives(pages, folder, "2026-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_records(spark, folder)).collect()
    by_page = {int(re.search(rb"page-id: (\d+)", c.metadata[0].payload)[1]): c for c in captures}
    assert len(captures) == len(html) and sorted(by_page) == list(range(len(html)))
    for i, h in enumerate(html):
        original = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        c = by_page[i]
        assert (c.warc_type, c.payload_bytes, len(c.requests)) == ("response" if original == i else "revisit", len((h or "").encode()), 1)
        assert c.payload_digest == by_page[original].payload_digest
        if original == i:
            assert bytes(c.payload) == (h or "").encode()
        else:
            assert c.refers_to == by_page[original].capture_id


def test_archives_are_parsed_once(spark, tmp_path, monkeypatch, capsys):
    pages = spark.createDataFrame([(1, "http://a/1", "same"), (2, None, "same"), (3, "http://a/3", None)], "page_id bigint, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assemble = warc.assemble_captures

    def explained(records):
        records.explain()
        return assemble(records)

    monkeypatch.setattr(warc, "assemble_captures", explained)
    got = {(r.page_id, r.record_type, r.refers_to) for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {(1, "revisit", 2), (2, "response", None), (3, "response", None)}
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "MapInArrow" not in plan


def test_records_tied_through_another_record(spark):
    row = lambda id_, kind, to: (id_, kind, None, None, to, None, None, None, 0, None)
    records = spark.createDataFrame(
        [row("r1", "response", ["q1"]), row("q1", "request", []), row("m1", "metadata", ["q1"]), row("m2", "metadata", ["r1"]),
         row("r2", "response", []), row("m3", "metadata", ["gone"])],
        warc.RECORD_SCHEMA,
    )
    got = {c.capture_id: (sorted(r.record_id for r in c.requests), sorted(m.record_id for m in c.metadata)) for c in warc.assemble_captures(records).collect()}
    assert got["r1"][0] == ["q1"] and "m2" in got["r1"][1] and got["r2"] == ([], [])


# personal data; all of it is made up

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_personal(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) < 256 for part in value.split(".")),
        "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_spans_equal_a_plain_search(spark):
    random = Random(5)
    parts = ["a", "b.", "@", "1", "23", "4111 1111 1111 1111", " ", "+1 (377) 555-0271", "x@y.z", ".", "-", "_", "é", "🙂", "255", "0", "1.2.3.4", "("]
    texts = ["".join(random.choices(parts, k=random.randrange(25))) for _ in range(800)] + ["mail a@b.cd " * 900] + odd_texts()
    found = personal_data.find_personal_data(F.col("text"), {})
    rows = documents(spark, texts).select("doc_id", *[spans.alias(kind) for kind, (spans, _) in found.items()]).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        for kind, form in FORMS.items():
            want = [(m.start(), m.end(), m[0]) for m in re.finditer(form, text) if is_personal(kind, m[0])]
            assert [(s.start, s.end, s.value) for s in r[kind]] == want


def test_context_finds_unseen_identifiers(spark):
    texts = [f"hello reach: {i}x@mail.org and the {i} more reach: user{i + 1000}(at)host" for i in range(40)]
    docs = documents(spark, texts)
    assert personal_data.learn_patterns(docs) == {"email": ["reach:"]}
    redacted = personal_data.redact(docs)
    assert redacted.columns == docs.columns
    assert {r.text for r in redacted.collect()} == {f"hello reach: <email> and the {i} more reach: <email>" for i in range(40)}
    plain = documents(spark, odd_texts())
    assert sorted(map(str, personal_data.redact(plain).collect())) == sorted(map(str, plain.collect()))
    assert personal_data.redact(plain.limit(0)).count() == 0


def test_context_finds_values_of_several_groups(spark):
    spaced = ["555 123 4567", "(555) 123-4567", "DE89 3704 0044", "1234 5678 9012 3456"]
    texts = [f"call phone: +1 377 555 {i + 1000} or phone: {spaced[i % 4]} by the 3rd day" for i in range(40)]
    docs = documents(spark, texts)
    patterns = personal_data.learn_patterns(docs)
    assert patterns == {"phone": ["phone:"]}
    assert {r.text for r in personal_data.redact(docs).collect()} == {"call phone: <phone> or phone: <phone> by the 3rd day"}
    more = personal_data.find_personal_data(F.col("text"), patterns)["phone"][1]
    found = {s.value for r in docs.select(more.alias("more")).collect() for s in r.more}
    assert found >= set(spaced)


def test_long_values_and_words_are_redacted_whole(spark):
    word = "identification-number-of-the-person-in-charge:"
    texts = [f"{word} {i}x@mail.org" for i in range(40)]
    long = ["user1234" + "y" * 492, "y" * 492 + "12345678", "y" * 300 + "(at)1234", " ".join(["1234"] * 200)]
    docs = documents(spark, texts + [f"see {word} {value} there" for value in long])
    assert personal_data.learn_patterns(docs) == {"email": [word]}
    redacted = [r.text for r in personal_data.redact(docs).where("text like 'see%'").collect()]
    assert redacted == [f"see {word} <email> there"] * len(long)


def test_rare_words_announce_too(spark):
    texts = [f"mail: a{i}@mail.org" for i in range(1000)] + [f"posta: b{i}@mail.org" for i in range(6)] + ["posta: x1234(at)host"]
    docs = documents(spark, texts)
    assert sorted(personal_data.learn_patterns(docs)["email"]) == ["mail:", "posta:"]
    assert personal_data.redact(docs).where("text = 'posta: <email>'").count() == 7


# quality classifier


def test_classifier_on_held_out_documents(spark):
    random = Random(6)
    kinds = [["sun", "tree", "river", "stone"], ["buy", "now", "cheap", "click"]]
    texts = [" ".join(random.choices(kinds[i % 2] + ["the", "of", "and"], k=30)) for i in range(400)] + odd_texts()
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(1, None), (None, 1)], "id bigint, label int")
    weights = quality_classifier.train(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_classifier.quality_score(F.col("text"), weights)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 0) for i in range(300, 400)]) > 0.95
    assert not quality_classifier.train(docs, labels.limit(0)).any()


# repeated text


def without_repeats(docs, length):
    first = {}
    for i, text in docs:
        for p in range(len(text) - length + 1):
            first[text[p : p + length]] = min(first.get(text[p : p + length], i), i)
    left = {}
    for i, text in docs:
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if first[text[p : p + length]] < i:
                gone[p : p + length] = b"\1" * length
        left[i] = (bytes(c for c, g in zip(text, gone) if not g), len(re.findall(b"\1+", gone)))
    return left


def test_repeated_text_equals_a_plain_search(spark, monkeypatch):
    random = Random(7)
    base = ["".join(random.choice(["the ", "of ", "ü ", "that ", "thing "]) for _ in range(50)) for _ in range(10)]
    cut = lambda b: random.choice([b, b[random.randrange(50) :][: random.randrange(90)], "ab" * random.randrange(60), str(random.random())])
    texts = ["".join(cut(b) for b in random.sample(base, 3)) for _ in range(200)] + odd_texts()[:7]
    docs = documents(spark, texts).repartition(9)
    want = without_repeats([(i, (t or "").encode()) for i, t in enumerate(texts)], 50)
    got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in repeated_text.remove_repeated(docs).collect()}
    assert got == want
    assert repeated_text.remove_repeated(docs.limit(0)).count() == 0


def test_a_frequent_phrase_in_different_surroundings_is_no_repeat(spark):
    random = np.random.default_rng(10)
    letters = random.integers(97, 123, 100_000, dtype=np.uint8)
    at = int(np.argmin(repeated_text._Hashes(letters).of(24)))  # so that every string has this phrase as its sample
    around = random.integers(97, 123, (20_000, 50), dtype=np.uint8)
    phrase = letters[at : at + 24].tobytes().decode()
    texts = [a[:25].tobytes().decode() + phrase + a[25:].tobytes().decode() for a in around]
    left = repeated_text.remove_repeated(documents(spark, texts))
    assert left.where(F.size("removed") > 0).count() == 0


# near duplicates


def test_bit_sliced_distances():
    random = np.random.default_rng(8)
    prints = random.integers(0, 2**63, 300, dtype=np.uint64)
    prints[100:200] = prints[:100] ^ (np.uint64(1) << random.integers(0, 64, 100, dtype=np.uint64))
    near = simhash.within_radius(prints[:50], simhash.bit_planes(prints), 4)
    bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :300]
    assert (bits == (np.bitwise_count(prints[:50, None] ^ prints) <= 4)).all()


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 8)
    monkeypatch.setattr(simhash, "TILE", 16)
    random = Random(9)
    prints = [random.getrandbits(64) for _ in range(60)]
    for _ in range(500):
        flips = sum(1 << random.randrange(64) for _ in range(random.randrange(5)))
        prints.append(random.choice(prints) ^ flips & (1 << 64) - 1)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    links = simhash.near_links(rows, 4)
    got = {r.node: r.root for r in simhash.connected(links).collect()}
    own = np.array(prints, np.int64).view(np.uint64)
    root = np.arange(len(own))
    near = np.bitwise_count(own[:, None] ^ own) <= 4
    while True:
        new = np.where(near, root[None, :], len(own)).min(axis=1)
        if (new == root).all():
            break
        root = new
    assert [got.get(p, p) for p in prints] == [prints[r] for r in root]


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    texts = [long, long + " end", "another text of five words", long.upper(), None, ""]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 2"))
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    groups = {r.doc_id: r.component_id for r in simhash.group_near_duplicates(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 4}
    assert simhash.keep_one_each(docs.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash

    words = "a b c d e f".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.text_fingerprint("A b  c\nD e f") == want and simhash.text_fingerprint(" \n") == 0
    assert simhash.text_fingerprint("One") == xxhash.xxh64_intdigest(b"one", 42)
