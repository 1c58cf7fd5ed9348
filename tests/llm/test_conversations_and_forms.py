"""Fill-in-the-middle, conversation repair and the n-gram join against brute force, on rows made up for the tests."""

import hashlib
import itertools
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from murmur.llm import across, dialogues, infill, neardup, ngramjoin
from murmur.llm.dialogues import Conversation, Steps
from murmur.session import checkpoint_root

TURNS = "conv_id bigint, turn bigint, role string, text string, key string"
UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("percent,spm", [(100, 0), (100, 100), (50, 80)])
def test_documents_are_cut_by_units_and_restored(spark, percent, spm):
    texts = [None, "", " ", "one", " two words ", "a\n\nb\tc  ", "Ünï 漢字 😀 x", "has <S> inside", "$1 \\ {2}", "<", "ends with <S", "w " * 30_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts * 4)] + [(None, "no id", "kept")],
                                 "doc_id bigint, text string, n string")
    found = infill.fill_in_middle(docs, percent=percent, spm_percent=spm)
    rows = found.withColumn("back", infill.restore(F.col("infill.output"), F.col("infill.form"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        text, cut = r.text or "", r.infill
        units = UNIT.findall(text)
        assert (r.n, r.back, cut.n) == ("kept", text, len(units))
        draws = [int(hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(d % (len(units) + 1) for d in draws[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if r.doc_id is None or not text or "<S>" in text or draws[2] % 100 >= percent:
            assert (cut.form, cut.output, cut.prefix_chars, cut.middle_chars) == ("plain", text, None, None)
        else:
            assert cut.form == ("spm" if draws[3] % 100 < spm else "psm")
            assert cut.output == (f"<S>{s}<P>{p}<M>{m}" if cut.form == "spm" else f"<P>{p}<S>{s}<M>{m}")
            assert (cut.prefix_chars, cut.middle_chars) == (len(p), len(m))
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def cheapest(turns):
    """(cost, edits) over all edits of a few turns, each a role's initial and a fault."""
    best = None
    for edits in itertools.product("KuaD", repeat=len(turns)):
        roles, cost, letters = [], 0, []
        for edit, (initial, fault) in zip(edits, turns):
            if edit != "D" and fault in ("blank", "duplicate"):
                break
            cost += {"K": 0, "D": 4}.get(edit, 3) + (3 if fault == "truncated" and edit != "D" else 0)
            letters.append({"K": "K", "D": "D"}.get(edit, "R"))
            roles.append({"K": initial or "?", "D": ""}.get(edit, edit))
        else:
            # Up to two insertions at each place.
            for gaps in itertools.product(("", "u", "a", "ua", "au"), repeat=len(turns) + 1):
                said = "".join(g + r for g, r in itertools.zip_longest(gaps, roles, fillvalue=""))
                if re.fullmatch("(s?(ua)+)?", said):
                    marks = "".join("I" * len(g) + e for g, e in itertools.zip_longest(gaps, letters, fillvalue=""))
                    found = cost + 3 * marks.count("I"), marks
                    best = min(best or found, found)
    return best


def test_edits_are_the_cheapest_of_all():
    kinds = [(r, f) for r in ("s", "u", "a", "x") for f in ("", "truncated")] + [("u", "blank")]
    rng = random.Random(4)
    cases = [[]] + [[k] for k in kinds] + [[rng.choice(kinds) for _ in range(rng.choice((2, 3, 4)))] for _ in range(120)]
    steps = Steps()
    for case in cases:
        talk = Conversation("c", steps)
        for n, (initial, fault) in enumerate(case):
            talk.add(n, initial, "text", fault)
        edits = talk.audit()
        assert (talk.cost, edits) == cheapest(case), case
        talk.close()


def test_conversations_longer_than_a_batch_or_the_memory_of_a_spool(spark, monkeypatch):
    monkeypatch.setattr(dialogues, "SPOOL_BYTES", 1000)
    n = 25_000
    turns = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                      "concat('turn ', id, '.') AS text").where("id != 10001")
    (r,) = dialogues.audit(turns).collect()
    assert (r.gaps, r.illegal, r.cost) == (1, 1, 3) and r.audit.count("K") == n - 1 and len(r.audit) == n
    repaired = dialogues.repair(turns).orderBy("position").collect()
    assert len(repaired) == n and [t.role for t in repaired[:2]] == ["user", "assistant"]
    lines = "\n".join(f"{t.role}:{t.text}" for t in repaired)
    assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_odd_conversations(spark):
    rows = [(1, 0, "user", "hi.", "x"), (1, 0, "user", "hi.", "x"), (1, 1, "assistant", "yes.", "x"),  # a repeated row
            (2, None, None, None, "x"), (None, 0, "user", "who?", "x"), (3, 5, "system", "be kind.", "x"), (3, None, "user", "a b", "x")]
    found = {r.conv_id: r for r in dialogues.audit(spark.createDataFrame(rows, TURNS)).collect()}
    assert (found[1].duplicate, found[1].audit, found[1].cost) == (1, "KDK", 4)
    assert (found[2].blank, found[2].audit, found[2].gaps) == (1, "D", 0)
    assert (found[None].audit, found[None].cost) == ("KI", 3)
    # Nulls come first, so the system turn follows the user's.
    assert (found[3].truncated, found[3].audit, found[3].cost) == (1, "KR", 6)
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert dialogues.audit(spark.createDataFrame([], TURNS)).count() == dialogues.repair(spark.createDataFrame([], TURNS)).count() == 0


def shingles(text):
    table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(table))
    return {tuple(words)} - {()} if len(words) < 5 else {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def linked(texts, percent):
    sets, part = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if part[a] != part[b]:
                part[a] = part[b] = min(part[a], part[b])
                changed = True
    return {i: (len(s), part[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def edited():
    """Copies of one text with few to many changed words, pages around one template, and odd texts."""
    rng, texts = random.Random(5), {}
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(150)]
    for i in range(90):
        words = list(base)
        for k in rng.sample(range(150), i % 8):
            words[k] = f"x{rng.randrange(20)}"
        texts[i] = " ".join(words)
    for i in range(90, 200):
        own = [f"y{rng.randrange(10 ** 6)}" for _ in range(rng.choice((10, 25, 40, 60)))]
        texts[i] = " ".join(base[::-1] + own)
    texts |= {200: None, 201: "", 202: " \n", 203: "one two", 204: "One  TWO", 205: "ab " * 400, 206: base[0], 207: texts[3]}
    return texts


@pytest.mark.parametrize("long_list", [3, 100])
def test_ngram_join_matches_all_pairs(spark, edited, monkeypatch, long_list):
    checkpoint_root(spark)
    monkeypatch.setattr(ngramjoin, "LONG_LIST", long_list)
    docs = spark.createDataFrame([(i, t, "x") for i, t in edited.items()], "doc_id bigint, text string, value string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngramjoin.join_similar(docs).collect()}
    want = linked(edited, 80)
    assert found == want and 5 < len({c for _, c in want.values()}) < len(edited)


@pytest.mark.parametrize("find,percent", [(ngramjoin.join_similar, 80), (neardup.find_near_duplicates, 75)])
def test_null_and_huge_ids_lose_no_link(spark, edited, find, percent):
    checkpoint_root(spark)
    big = 2 ** 60 + 1
    rows = [(big + i, edited[i]) for i in range(12)] + [(None, edited[0])]
    found = {r.doc_id: r.component_id for r in find(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()}
    want = linked({big + i: edited[i] for i in range(12)}, percent)
    assert found == {i: c for i, (_, c) in want.items()} | {None: None}
    assert find(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_pairs_across_parts_lose_none(spark, edited):
    checkpoint_root(spark)
    docs = spark.createDataFrame(list(edited.items()), "doc_id bigint, text string")
    sets = {i: shingles(t) for i, t in edited.items()}
    rest = spark.createDataFrame([(i, i % 2, len(s)) for i, s in sets.items() if s], "id bigint, part bigint, n_shingles bigint")
    met = {tuple(r) for r in across.pairs_across(rest, docs, 5, 75).collect()}
    need = {(a, b) for a, b in itertools.combinations(sets, 2)
            if (a + b) % 2 and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert need and need <= met
