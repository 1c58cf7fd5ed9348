from hypothesis import HealthCheck, given, settings, strategies as st

from murmur.operators.phrases import key_phrases, rank_phrases
from murmur.operators.sentiment import score_sentiment
from murmur.operators.wordlists import WordLists
from tests import models

LEX = {"good": 1.9, "bad": -2.5, "great": 3.1, "slow": -1.1, ":)": 2.0, "very": 0.5}
WORDS = WordLists(stop=["the", "is", "and", "a", "of", "but"], negator=["not", "never", "without"],
                  booster_up=["very", "so", "really"], booster_down=["slightly", "barely"],
                  extract_filler=["looks like", "pretty much"], report_filler=["really cool"])


def _lexicon(spark):
    return spark.createDataFrame(list(LEX.items()), "token string, valence double")


def _texts(spark, texts):
    return spark.createDataFrame([(f"c{i:04d}", t) for i, t in enumerate(texts)],
                                 "comment_id string, cleaned_text string")


def test_sentiment_hand_cases(spark):
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "token string, valence double")
    cases = {None: 0.0, "": 0.0, "robot!!!": 0.0, "good": 0.4404, "not good": -0.3412,
             "very good": 0.4927, "not very good": -0.3865, "GOOD robot": 0.5622,
             "GOOD ROBOT": 0.4404, "good!": 0.4926, "bad??": -0.594, "good but bad": -0.5859,
             "yeah right": -0.4588, "a bad ass robot": 0.3612, "not the bomb": -0.4973, "right": 0.0}
    texts = list(cases)
    got = {r.comment_id: r for r in score_sentiment(_texts(spark, texts), lex, WORDS).collect()}
    for i, t in enumerate(texts):
        row = got[f"c{i:04d}"]
        assert row.sentiment_score == cases[t], t
        want = "positive" if cases[t] >= 0.05 else ("negative" if cases[t] <= -0.05 else "neutral")
        assert row.sentiment_label == want


VOCAB = ["good", "GOOD", "bad", "BAD", "great", "slow", "very", "VERY", "so", "slightly", "not",
         "never", "isn't", "but", "least", "at", "kind", "of", "robot", "ROBOT", "this", ":)",
         "good!", "bad?", "a", "the", "very,", "x", "ass", "yeah", "RIGHT", "kiss", "death"]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(VOCAB), min_size=0, max_size=9), min_size=1, max_size=12))
def test_sentiment_matches_model(spark, docs):
    texts = [" ".join(d) for d in docs]
    got = {r.comment_id: r.sentiment_score
           for r in score_sentiment(_texts(spark, texts), _lexicon(spark), WORDS).collect()}
    for i, t in enumerate(texts):
        want = models.sentiment(t, LEX, set(WORDS.booster_up), set(WORDS.booster_down),
                                set(WORDS.negator))
        assert abs(got[f"c{i:04d}"] - want) <= 1.5e-4, (t, got[f"c{i:04d}"], want)


def test_phrase_hand_cases(spark):
    words = WordLists(stop=["the", "is", "and"], extract_filler=["looks like"])
    texts = ["the robot arm is fast and the robot arm control unit is slow",
             "blue robot and green drone", "Blue robot, blue robot", "big shiny new blue robot",
             "looks like, 100 200, go x", "10 years", "a b c d e f g h",
             "one two. three four! five six? seven eight, nine ten; eleven twelve, thirteen fourteen"]
    got = {r.comment_id: r.phrases for r in key_phrases(_texts(spark, texts), words).collect()}
    assert got["c0000"] == ["robot arm control unit", "robot arm"]
    assert got["c0001"] == ["green drone", "blue robot"]
    assert got["c0002"] == ["blue robot"]
    assert got["c0003"] == []
    assert got["c0004"] == []
    assert got["c0005"] == ["10 years"]
    assert got["c0006"] == []
    assert len(got["c0007"]) == 5 and len(set(got["c0007"])) == 5


PWORDS = ["robot", "arm", "fast", "the", "is", "and", "blue", "green", "drone", "10", "years",
          ",", ".", "!", "...", "looks", "like", "😀", "café", "x"]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PWORDS), min_size=0, max_size=14), min_size=1, max_size=10))
def test_phrases_match_model(spark, docs):
    texts = [" ".join(d) for d in docs]
    stops = ["the", "is", "and"]
    ranked = {r.comment_id: r.ranked for r in rank_phrases(_texts(spark, texts), stops).collect()}
    for i, t in enumerate(texts):
        want = models.ranked_phrases(t, set(stops))
        assert ranked[f"c{i:04d}"] == want, t
        picked = models.select(want, {"looks like"})
        assert picked == models.select(ranked[f"c{i:04d}"], {"looks like"})


def test_enrichment_laws(spark, sf001):
    from murmur.operators.enrich import enrich_pending
    from murmur.sources.tables import Tables

    t = Tables(spark, sf001)
    rows = enrich_pending(t.comments, t.lexicon, WordLists.from_table(t.word_lists)).collect()
    assert len(rows) == t.comments.count()
    for r in rows:
        assert -1.0 <= r.sentiment_score <= 1.0
        assert round(r.sentiment_score, 4) == r.sentiment_score
        want = ("positive" if r.sentiment_score >= 0.05 else
                "negative" if r.sentiment_score <= -0.05 else "neutral")
        assert r.sentiment_label == want
        assert len(r.phrases) <= 5 and len(set(r.phrases)) == len(r.phrases)
        for p in r.phrases:
            assert p == p.lower() and len(p) >= 5 and 2 <= len(p.split()) <= 4


def test_enrichment_does_not_depend_on_partitioning(spark, sf001):
    from murmur.operators.enrich import enrich_pending
    from murmur.sources.tables import Tables

    t = Tables(spark, sf001)
    words = WordLists.from_table(t.word_lists)
    a = enrich_pending(t.comments, t.lexicon, words, partitions=1)
    b = enrich_pending(t.comments, t.lexicon, words, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
