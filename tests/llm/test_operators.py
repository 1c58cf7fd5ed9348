"""Training-data operators against brute-force versions, on small rows made up for the tests."""

import base64
import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import Window, functions as F

import corpus_pipeline
from murmur.llm import flat, langid, licenses, mixing, neardup, packing, quality, repeats, urls, winnowing
from murmur.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, lang string, hash bigint"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and red blue stone river night green cold walk sing".split()) + rng.choice(["", "er", "ly", "s"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Prose with exact and near copies, ties, odd characters, empty, null and very long texts."""
    base = prose(1, 200)
    texts = [base, base, base.replace("stone", "glass", 1), prose(2, 150) + " " + base[:400], None, "", " \n\t ", "one two",
             "one two", "Ünï ção 漢字 x y", prose(3, 30000), "a" * 3000, "ab " * 400, prose(4, 9), prose(5, 60), "1234 !!"]
    return [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    checkpoint_root(spark)
    return spark.createDataFrame(rows, DOCS).repartition(3)


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words)} - {()} if len(words) < 5 else {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def nearest(texts):
    """(n_shingles, component) of each text, from all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    part = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return {i: (len(s), part[i]) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs, rows):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.find_near_duplicates(docs).collect()}
    assert found == nearest({r[0]: r[1] for r in rows})


def test_edited_copies_are_linked_only_when_similar(spark, docs):
    """Copies with up to eight changed words resemble each other at every degree around the threshold."""
    rng, base, texts = random.Random(8), prose(8, 150).split(), {}
    for i in range(120):
        words = list(base)
        for k in rng.sample(range(150), i % 9):
            words[k] = f"w{rng.randrange(40)}"
        texts[i] = " ".join(words)
    made = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.find_near_duplicates(made).collect()}
    want = nearest(texts)
    assert found == want and 1 < len({c for _, c in want.values()}) < 120


def test_repeats_match_all_windows(docs, rows):
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs, repeats.find_repeats(docs)).collect()}
    seen = set()
    for i, text, *_ in rows:
        body = (text or "").encode()
        windows = [body[k:k + 50] for k in range(len(body) - 49)]
        gone = {p for k, w in enumerate(windows) if w in seen for p in range(k, k + 50)}
        seen.update(windows)
        left = bytes(b for k, b in enumerate(body) if k not in gone)
        runs = sum(p - 1 not in gone for p in gone)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (len(body), len(gone), runs)
        assert found[i]["kept_sha256"] == hashlib.sha256(left).hexdigest()


def test_intervals_of_suffixes_match_all_windows():
    for seed in range(300):
        rng = random.Random(seed)
        depth, letters = rng.choice([3, 5, 9]), b"ab" if seed % 2 else b"abcd"
        passages = [bytes(rng.choice(letters) for _ in range(rng.randint(depth, 40))) for _ in range(rng.randint(1, 9))]
        passages += [p[:-1] + b"zz" for p in passages[:seed % 4]]
        ids = np.array([rng.randint(0, 6) for _ in passages])
        windows = [[p[k:k + depth] for k in range(len(p) - depth + 1)] for p in passages]
        least = {}
        for own, i in zip(windows, ids):
            for w in own:
                least[w] = min(i, least.get(w, i))
        found = [set() for _ in passages]
        for k, start, end in zip(*repeats.repeated(pa.array(passages, pa.binary()), ids, depth)):
            found[k].update(range(start, end))
        assert found == [{k + j for k, w in enumerate(own) if least[w] < i for j in range(depth)} for own, i in zip(windows, ids)]


def test_a_passage_in_many_documents_reaches_its_anchor_once_per_slice(spark):
    quoted = prose(70, 40)
    docs = spark.createDataFrame([(k, f"{prose(1000 + k, 30)} {quoted} {prose(5000 + k, 30)}") for k in range(2000)], "doc_id bigint, text string")
    anchors = docs.coalesce(1).mapInArrow(repeats._anchors(50, 16, repeats.commonness(docs, 16)),
                                          "anchor bigint, digest bigint, doc_id bigint, place bigint")
    assert anchors.groupBy("anchor").count().agg(F.max("count")).first()[0] < 100
    gone = repeats.remove_repeats(docs, repeats.find_repeats(docs)).where("doc_id > 0")
    assert gone.agg(F.min("n_removed")).first()[0] >= len(quoted)


def test_windows_are_hashed_in_short_pieces():
    texts = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["é" + prose(3, 240_000)]})
    whole = flat.Texts(texts.column("text")).data
    data = whole[:5000]
    at = np.arange(len(data) - 15)
    assert (flat.window_hashes(data, 16) == flat.span_hashes(data, at, at + 16)).all()
    assert len(flat.window_hashes(data[:15], 16)) == 0
    tracemalloc.start()
    (counts,) = repeats._count_slots(16)([texts])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(counts.column("n").to_pylist()) == len(whole) - 15
    # One array with eight bytes for every byte of text would take more.
    assert peak < 8 * len(whole)


def test_anchor_rows_are_small_in_the_shuffle_and_whole_after_it(spark):
    # Made-up rows: anchors leave their last 16 bits free, digests their first; the last place is beyond 32 bits.
    rows = [(-5 << 16, 7, 1, 70_000), (9 << 40, (1 << 48) - 1, 2, 34), (3 << 16, None, 3, 65_536), (3 << 16, 0, 4, (1 << 36) + 5)]
    met = repeats._met(spark.createDataFrame(rows, "anchor bigint, digest bigint, doc_id bigint, place bigint"))
    assert sorted(map(tuple, met.collect()), key=lambda r: r[2]) == rows
    grouped = met.withColumn("least", F.min("doc_id").over(Window.partitionBy("anchor")))
    assert grouped._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_shared_spans_match_all_windows(spark, docs, rows):
    items = [("a", prose(1, 200)[100:300]), ("b", "One, two!"), ("c", None), ("d", ""), ("e", prose(99, 40))]
    word = re.compile(r"[a-z0-9\u0080-\U0010ffff]+")
    split = lambda t: word.findall((t or "").lower())
    shared = winnowing.find_shared_spans(docs, spark.createDataFrame(items, "item_id string, text string"))
    found = {r["doc_id"]: (r["n_words"], r["hit"], sorted(r["items"])) for r in shared.withColumn("hit", winnowing.covered(F.col("spans"))).collect()}
    for i, text, *_ in rows:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            own = split(item)
            n = min(10, len(own))
            grams = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in grams:
                    hit |= set(range(k, k + n))
                    names.add(name)
        assert found[i] == (len(words), len(hit), sorted(names))


def test_packing_round_trip(docs, rows):
    ranks = packing.read_ranks(packing.default_vocabulary())
    code, parts = packing.encoder(ranks), {}
    for row in packing.pack(docs, ranks, length=128, group=5000).collect():
        ids = np.frombuffer(row["ids"], np.uint16)
        assert len(ids) == 128 and row["cu_seqlens"][-1] == row["n_tokens"]
        for segment, a, b in zip(row["segments"], row["cu_seqlens"], row["cu_seqlens"][1:]):
            parts.setdefault(segment["doc_id"], []).append((segment["start"], ids[a:b].tolist()))
    for i, text, *_ in rows:
        assert [t for _, p in sorted(parts[i]) for t in p] == code.encode_ordinary(text or "")


def test_outer_white_space_keeps_its_tokens():
    """With a vocabulary that merges spaces, no text takes tokens from its neighbours."""
    table = [bytes([k]) for k in range(256)] + [b"  ", b"   ", b" a", b"  a", b"a ", b" b"]
    code = packing.encoder(b"\n".join(b"%s %d" % (base64.b64encode(t), k) for k, t in enumerate(table)))
    texts = [a + body + b for a in ("", " ", "  ") for b in ("", " ", "  ", "\n") for body in ("a", "a b a", "b  a", "")]
    found = packing.encode_all(code, np.array([len(t) for t in table]), flat.Texts(pa.array(texts)))
    assert [ids.tolist() for ids in found] == [code.encode_ordinary(t) for t in texts]


def test_quality_counts(docs):
    found = {r["doc_id"]: r["quality"] for r in quality.apply_rules(docs).collect()}
    for i, text in ((r["doc_id"], r["text"]) for r in docs.collect()):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        many = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 1000 else None
        assert (found[i]["n_words"], found[i]["word_chars"]) == (len(words), sum(map(len, words)))
        if many is not None:
            assert found[i]["n_repeat_words"] == len({k + j for k, w in enumerate(windows) if w in many for j in range(3)})


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "y", "z", None]), rng.choice([0, 5, 90, 90, 400])) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    first, again = (sorted(map(tuple, mixing.mix(d, block=200).select("doc_id", "source", "size", "target", "copies").collect()), key=str)
                    for d in (df, df.repartition(7)))
    assert first == again and len(first) == 3000
    for source in ("x", "y", "z", None):
        own = [r for r in first if r[1] == source]
        assert abs(sum(r[2] * r[4] for r in own) - own[0][3]) <= 400 and max(r[4] for r in own) <= 2


def test_stages_keep_rows_without_an_id_and_one_of_repeated_rows(spark):
    texts = {k: prose(500 + k, 40) for k in range(30)}
    rows = [(None if k < 10 else k, t, "s") for k, t in texts.items()] + [(20, texts[20], "s")] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts.values())
    # The target is 1.5 times the source, so every row is taken once or twice.
    for given, most in ((kept, 2), (docs, 8)):
        taken = Counter(r["text"] for r in corpus_pipeline.mix_sources(spark, given, "").collect())
        assert set(taken) == set(texts.values()) and max(taken.values()) <= most
        assert abs(sum(taken.values()) - 1.5 * given.count()) <= 1


def test_language_of_held_out_text(spark):
    words = {"en": "the of and with that stone river", "de": "der und mit sich große straße nicht", "fr": "le que été une pour où leçon"}
    rng = random.Random(5)
    make = lambda lang: " ".join(rng.choice(words[lang].split()) for _ in range(60))
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(words) * 60)] + [(900, None, "en"), (901, "12 ?", None), (902, "", "de")]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = langid.identify(df, langid.train(df.where("doc_id < 120"))).where("doc_id >= 120").collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 900 else "und") and 0 <= r["lang_score"] <= 1 for r in found)
    assert langid.identify(df, None).where("lang_pred != 'und'").count() == 0


def test_urls(spark):
    rows = [(i, f"https://{'casino' if i % 2 else 'museum'}{i}.net/p/{i}", bool(i % 2)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "page_id int, url string, blocked boolean")
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "bad.org", "/x")]
    pages = spark.createDataFrame([(1, "http://A.Bad.org/xy?q"), (2, "http://notbad.org/x"), (3, "http://casino999.net/p/7"),
                                   (4, "http://museum998.net/p/7"), (5, None), (6, "no scheme")], "page_id int, url string")
    found = {r["page_id"]: r for r in urls.judge(pages, urls.train(labelled), rules).collect()}
    assert [(found[i]["rule"], found[i]["verdict"]) for i in (1, 2, 3, 4)] == [
        ("bad.org/x", "block"), ("org/", "allow"), (None, "block"), (None, "allow")]
    assert (found[1]["host"], found[1]["path"], found[5]["host"], found[6]["path"]) == ("a.bad.org", "/xy", "", "")


def test_licenses(spark):
    texts = ["prose\nReleased under the MIT License.\nmore", "licensed under cc by-nc 4.0", None, "", "the licence of the river"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: sorted({x["license"] for x in r["licenses"]}) for r in licenses.scan(df).collect()}
    assert found == {0: ["MIT"], 1: ["CC-BY-NC-4.0"], 2: [], 3: [], 4: []}


def test_notices_of_neighbouring_licenses(spark):
    free = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
            "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    common = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    texts = {free.format("General Public License", 2): "GPL-2.0", free.format("General Public License", 3): "GPL-3.0",
             free.format("Affero General Public License", 3): "AGPL-3.0", free.format("Lesser General Public License", "2.1"): "LGPL-2.1",
             common.format("ShareAlike"): "CC-BY-SA-4.0", common.format("NoDerivatives"): "CC-BY-ND-4.0",
             common.format("NonCommercial-ShareAlike"): "CC-BY-NC-SA-4.0", common.format("NonCommercial-NoDerivatives"): "CC-BY-NC-ND-4.0",
             "All rights reserved.": "All-Rights-Reserved"}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: [tuple(x) for x in r["licenses"]] for r in licenses.scan(df).collect()} == {t: [(n, 1.0, t)] for t, n in texts.items()}


def test_notices_that_share_a_line(spark):
    """The company is made up."""
    mit, rights = ("MIT", "Released under the MIT License."), ("All-Rights-Reserved", "All rights reserved.")
    texts = {f"Copyright 2020 Example Corp. {mit[1]}": {mit}, f"{prose(1, 3000)}. {mit[1]} {rights[1]} {prose(2, 50)}": {mit, rights},
             "\u0130stanbul, 3 \u212a: released under\nthe MIT License": {("MIT", "released under\nthe MIT License")}}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: {(x["license"], x["passage"]) for x in r["licenses"]} for r in licenses.scan(df).collect()} == texts
