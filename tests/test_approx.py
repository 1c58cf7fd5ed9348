from pyspark.sql import functions as F

from murmur.operators import reports as R
from murmur.operators.cloud import cloud_terms
from murmur.operators.wordlists import WordLists
from murmur.plans import reports, text
from murmur.sources.tables import Tables


def test_approx_distinct_authors_within_five_percent(spark, sf001):
    got = {r.video_id: r for r in reports.approx_distinct_authors(spark, sf001).collect()}
    exact = (Tables(spark, sf001).comments.groupBy("video_id")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("author").alias("a")).collect())
    for r in exact:
        assert got[r.video_id].comments == r.n
        assert abs(got[r.video_id].authors - r.a) <= 0.05 * r.a


def test_approx_top_phrases_bounds(spark, sf001):
    t = Tables(spark, sf001)
    rows = R.explode_phrases(R.analyzed_comments(t.comments),
                             WordLists.from_table(t.word_lists).report_filler)
    exact = {r.phrase: r.n for r in rows.groupBy("phrase").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    got = text.approx_top_phrases(rows).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    kth = sorted(exact.values(), reverse=True)[19]
    names = {r.phrase for r in got}
    for r in got:
        assert abs(r.occurrences - exact[r.phrase]) <= 0.001 * n
        assert exact[r.phrase] >= kth - 0.002 * n
    for p, c in exact.items():
        if c > kth + 0.002 * n:
            assert p in names


def test_format_kpis_matches_python_formatting(spark, sf001):
    for cat in ("All", "reviews", "no such category"):
        k = reports.sentiment_kpis(spark, sf001, category=cat).first()
        f = reports.format_kpis(spark, sf001, category=cat).first()
        assert f.total == f"{k.total:,}"
        if k.total == 0:
            assert f.positive is None and f.avg_score is None
            continue
        assert f.positive == f"{k.positive_pct:.1f}%" and f.negative == f"{k.negative_pct:.1f}%"
        assert f.avg_score == f"{k.avg_score:.3f}"


def test_cloud_terms_laws(spark):
    # Made-up phrases for the test.
    rows = spark.createDataFrame(
        [("c%d" % i, "positive", p) for i, p in enumerate(
            ["robot arms move", "robot arm moves", "battery life", "battery life rocks",
             "great battery life", "robot's arm", "10 robots"] * 3)],
        "comment_id string, sentiment_label string, phrase string")
    got = cloud_terms(rows, ["the"]).collect()
    terms = {r.term: r for r in got}
    assert "robots" not in terms and "robot" in terms
    assert max(r.weight for r in got) == 1.0
    assert all(0 < r.weight <= 1 for r in got)
    assert [r.rank for r in sorted(got, key=lambda r: r.rank)] == list(range(1, len(got) + 1))


def test_cloud_terms_match_model(spark):
    import random

    from tests import models

    rnd = random.Random(3)
    vocab = ["robot", "robots", "arm", "arms", "battery", "life", "walking", "speed", "demo",
             "price", "class", "classes", "the", "10", "hand's"]
    rows = []
    for i in range(400):
        label = rnd.choice(["positive", "negative"])
        if rnd.random() < 0.3:
            # Made-up phrases for the test; a strong collocation recurs.
            phrase = "battery life " + rnd.choice(vocab)
        else:
            phrase = " ".join(rnd.choice(vocab) for _ in range(rnd.randint(2, 4)))
        rows.append((f"c{i}", label, phrase))
    df = spark.createDataFrame(rows, "comment_id string, sentiment_label string, phrase string")
    got = {}
    for r in sorted(cloud_terms(df, ["the"]).collect(), key=lambda r: r.rank):
        got.setdefault(r.sentiment_label, []).append((r.term, r["count"]))
    want = models.cloud_terms([(lab, p) for _, lab, p in rows], {"the"})
    assert got == want
    assert any(" " in term for term, _ in got["positive"])
