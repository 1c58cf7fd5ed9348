"""Findings, selections of the report page and learned labels, on small comments made up for the tests."""

import datetime as dt

import pytest

from murmur.operators import insights as N, learned, selections as S
from murmur.sources import messages as M

ROW = ("comment_id string, video_id string, category string, author string, published_at timestamp, sentiment_label string, "
       "sentiment_score double, cleaned_text string, phrases array<string>")


def table(spark, rows):
    """Rows of (video, category, day of 2025, score), labelled by the sign of the score."""
    made = []
    for i, (video, category, day, score) in enumerate(rows):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(days=day - 1, hours=i % 20)
        label = None if score is None else "positive" if score > 0 else "negative" if score < 0 else "neutral"
        made.append((f"c{i:04}", video, category, f"a{i % 7}", at, label, score, "", [f"{category} thing", "same thing"]))
    return spark.createDataFrame(made, ROW)


def test_alert_needs_thirty_varied_scores_of_the_last_28_days(spark):
    calm = [("v", "x", d, s) for d in range(1, 16) for s in (0.1, -0.1)]
    few = [("few", "x", d, s) for d in range(1, 15) for s in (0.1, -0.1)]
    flat = [("flat", "x", d, 0.2) for d in range(1, 29) for _ in (1, 2)]
    turns = [(v, "x", 29, 0.9) for v in ("v", "few", "flat")] + [("v", "x", 30, 0.9)]
    found = N.sentiment_alerts(table(spark, calm + few + flat + turns)).collect()
    # On day 30 the first day has left the baseline, which leaves 28 calm scores and the one of day 29.
    assert [(r.video_id, r.day.day, r.comments) for r in found] == [("v", 29, 1)]
    assert found[0].deviation == pytest.approx(0.9 / (0.01 * 30 / 29) ** 0.5)


def test_contrasts_leave_out_single_scores(spark):
    rows = [("v", "a", 1, s) for s in (0.5, 0.7)] + [("v", "b", 1, s) for s in (-0.5, -0.3)] + [("v", "c", 1, 0.1), ("v", None, 1, 0.3)]
    (r,) = N.category_contrasts(table(spark, rows)).collect()
    assert (r.category_a, r.category_b, r.differs) == ("a", "b", True)
    assert r.difference == pytest.approx(1.0) and r.std_error == pytest.approx(0.02 ** 0.5)


def test_attention_span_counts_empty_days(spark):
    rows = [("v", "x", d, None) for d in (1, 1, 4, 4, 9)] + [("one", "x", 3, 0.1)]
    found = {r.video_id: (r.comments, r.first_day.day, r.peak_day.day, r.peak_comments, r.days_to_half, r.days_to_90_pct)
             for r in N.attention_span(table(spark, rows)).collect()}
    assert found == {"v": (5, 1, 1, 2, 3, 8), "one": (1, 3, 3, 1, 0, 0)}


def test_shift_tells_opinion_from_mix(spark):
    opinion = [("v", "o", d, s) for d, s in ((1, 0.2), (32, 0.6))]
    mix = [("p", "m", 1, 0.8), ("n", "m", 1, -0.8), ("p", "m", 32, 0.8), ("p", "m", 33, 0.8), ("p", "m", 34, 0.8), ("n", "m", 35, -0.8)]
    gap = [("v", "g", 1, 0.1), ("v", "g", 70, 0.2)]
    found = {r.category: (r.month.month, r.change, r.opinion_part, r.mix_part) for r in N.sentiment_shift(table(spark, opinion + mix + gap)).collect()}
    assert found == {"o": (2, 0.4, 0.4, 0.0), "m": (2, 0.4, 0.0, 0.4)}


def test_retention_has_every_week(spark):
    rows = [("v", "x", 6 + 7 * w, 0.1) for w in (0, 1, 3)]
    comments = table(spark, rows).replace({"a1": "a0"}, subset="author")
    found = sorted((r.first_week.day, r.weeks_later, r.commenters, r.active) for r in N.commenter_retention(comments).collect())
    assert found == [(6, 0, 1, 1), (6, 1, 1, 1), (6, 2, 1, 0), (6, 3, 1, 0), (27, 0, 1, 1)]


def test_selections_include_empty_ones(spark):
    comments = table(spark, [("v", "x", 1, 0.5), ("v", "x", 2, -0.5), ("w", "y", 1, 0.5), ("w", None, 1, 0.7)])
    rows = comments.selectExpr("category", "sentiment_label", "explode(phrases) AS phrase")
    figures = S.video_figures(comments)
    found = {(r.category, r.label): (r.total, r.positive_pct, r.videos, r.top_phrase, r.top_video)
             for r in S.headline_figures(S.every_selection(comments), figures, S.top_phrases(rows)).collect()}
    assert len(found) == 9
    assert found["All", "All"] == (4, 75.0, 2, "same thing", "v")
    assert found["x", "negative"] == (1, 0.0, 1, "same thing", "v")
    assert found["y", "negative"] == (0, None, 0, None, None)
    days = {tuple(r)[:4]: r.comments for r in S.daily_counts(comments).collect()}
    assert days["All", "positive", dt.date(2025, 1, 1), "positive"] == 3


def test_labelled_comment_is_judged_without_itself(spark):
    texts = {"a": "good robot", "b": "good arm", "c": "bad robot", "d": "bad arm", "e": "good", "f": "good", "g": "", "h": "unheard"}
    comments = spark.createDataFrame(list(texts.items()), "comment_id string, cleaned_text string")

    def judged(labels):
        gold = spark.createDataFrame(list(labels.items()), "comment_id string, gold_label string")
        return {r.comment_id: (r.predicted_label, r.confidence, r.hand_labelled) for r in learned.learned_sentiment(comments, gold).collect()}

    labels = {"a": "positive", "b": "positive", "c": "negative", "d": "negative"}
    found = judged(labels)
    assert len(found) == len(texts) and found["e"] == found["f"] and found["e"][0] == "positive"
    assert {k: found[k][0] for k in labels} == labels
    # A wrong label on one comment changes others, never its own prediction.
    assert judged(labels | {"a": "negative"})["a"] == found["a"]
    assert all(0 < c <= 1 for _, c, _ in found.values())
    assert judged({"a": "positive"}) == {}


def test_lost_records_are_found_until_they_are_sent(spark):
    records = spark.createDataFrame(
        [("v", 1, 1, k, cid, None, "ann", "t", 1, "2025-07-01T00:00:00Z", 0) for k, cid in enumerate(["sent", "lost", "torn", "lost"])],
        "video_id string, crawl_id int, page_no int, item_pos int, comment_id string, category string, author string, text string, "
        "like_count int, published_at string, reply_count int")
    sent = M.encode_comment_messages(records)

    def topic(messages):
        return messages.selectExpr("key", "value", "topic", "0 AS partition", "monotonically_increasing_id() AS offset",
                                   "current_timestamp() AS timestamp", "0 AS timestampType")

    torn = sent.where("comment_id = 'torn'").selectExpr("key", "substring(value, 1, 9) AS value", "topic")
    first = topic(sent.where("comment_id = 'sent'")).unionByName(topic(torn)).unionByName(topic(torn))
    lost = M.lost_records(records, first)
    assert {(r.comment_id, r.reason, r.messages, r.item_pos) for r in lost.collect()} == {("lost", "missing", 0, 3), ("torn", "unusable", 2, 2)}
    again = topic(M.encode_comment_messages(lost.drop("reason", "messages")))
    assert M.lost_records(records, first.unionByName(again)).count() == 0


def test_review_advises_only_on_clear_words(spark):
    rows = [(f"p{i}", "Shiny, robot", "positive") for i in range(20)] + [(f"n{i}", "robot bad not", "negative") for i in range(20)]
    comments = spark.createDataFrame(rows, "comment_id string, cleaned_text string, gold_label string")
    lexicon = spark.createDataFrame([("bad", 1.0), ("robot", 0.5)], "token string, valence double")
    found = {r.word: (r.positive, r.negative, r.valence, r.advice)
             for r in learned.lexicon_review(comments.drop("gold_label"), comments.drop("cleaned_text"), lexicon, ["not"]).collect()}
    assert found == {"shiny": (20, 0, None, "add"), "bad": (0, 20, 1.0, "correct"), "robot": (20, 20, 0.5, None)}


def test_audiences_count_an_author_once(spark):
    rows = [("v", "x", 1, 0.1)] * 7 + [("w", "x", 1, 0.1)] * 2 + [("w", "x", 2, 0.1)] * 7  # authors repeat after seven rows
    (r,) = N.shared_audiences(table(spark, rows)).collect()
    assert (r.video_a, r.video_b, r.authors_a, r.authors_b, r.shared, r.overlap) == ("v", "w", 7, 7, 7, 1.0)
