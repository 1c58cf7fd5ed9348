import datetime as dt



from murmur.operators import ingest as I
from murmur.schemas import COMMENTS

RUN = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
BATCH = ("video_id string, crawl_id int, page_no int, item_pos int, comment_id string, "
         "category string, author string, text string, cleaned_text string, like_count int, "
         "reply_count int, published_at timestamp")


def _table(spark, rows):
    return spark.createDataFrame(rows, COMMENTS)


def _stored(cid, text, likes, label=None, score=None, phrases=None, updated=None):
    return (cid, "v1", "demos", "ann", text, text, likes, 0, T0, updated, T0, label, score,
            phrases, T0)


def _merge_both_ways(table, batch):
    a = {r.comment_id: r.asDict() for r in I.upsert_comments(table, batch, RUN).collect()}
    b = {r.comment_id: r.asDict()
         for r in I.upsert_comments(table, batch, RUN, broadcast_batch=True).collect()}
    assert a == b
    return a


def test_repeated_key_first_keeps_last_replaces(spark):
    table = _table(spark, [])
    batch = spark.createDataFrame([
        ("v1", 1, 1, 1, "a", "demos", "ann", "one", "one", 1, 0, T0),
        ("v1", 1, 2, 1, "a", "demos", "ann", "two", "two", 5, 0, T0),
    ], BATCH)
    out = _merge_both_ways(table, batch)
    a = out["a"]
    assert (a["text"], a["cleaned_text"], a["like_count"]) == ("one", "two", 5)
    assert a["processed_at"] == a["ingested_at"]
    assert a["sentiment_label"] is None and a["phrases"] is None


def test_stored_row_keeps_score_and_null_overwrites(spark):
    table = _table(spark, [_stored("a", "old", 3, "positive", 0.5, ["x y"], T0),
                           _stored("b", "keep", 7)])
    batch = spark.createDataFrame([
        ("v9", 2, 1, 1, "a", "news", "bob", "new text", "new text", None, 2, T0)], BATCH)
    out = _merge_both_ways(table, batch)
    a = out["a"]
    assert a["text"] == "old" and a["category"] == "demos" and a["video_id"] == "v1"
    assert a["cleaned_text"] == "new text" and a["like_count"] is None and a["reply_count"] == 2
    assert a["sentiment_score"] == 0.5 and a["phrases"] == ["x y"] and a["updated_at"] is None
    assert a["processed_at"].replace(tzinfo=None) == T0.replace(tzinfo=None)
    assert out["b"]["like_count"] == 7 and out["b"]["ingested_at"].replace(tzinfo=None) == \
        T0.replace(tzinfo=None)


def test_new_comments_keeps_null_ids_and_repeats(spark):
    flat = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "comment_id string")
    table = _table(spark, [_stored("a", "t", 1)])
    got = sorted((r.comment_id or "") for r in I.new_comments(flat, table).collect())
    assert got == ["", "b", "b"]


def _pages(spark, new_per_page, stored_video=True):
    rows, stored, n = [], [], 0
    for p, k in enumerate(new_per_page, start=1):
        items = []
        for j in range(5):
            n += 1
            cid = f"c{n:03d}"
            items.append((cid, None))
            if j >= k:
                stored.append(cid)
        rows.append(("v1", 1, p, 200, T0, None, [(cid, None) for cid, _ in items]))
    pages = spark.createDataFrame(
        rows, "video_id string, crawl_id int, page_no int, http_status int, fetched_at timestamp,"
              " nextPageToken string, items array<struct<id:string, snippet:struct<"
              "totalReplyCount:int>>>")
    if not stored_video:
        stored = []
    table = _table(spark, [_stored(c, "t", 1) for c in stored])
    return pages, table


def test_cutoff_stops_after_three_pages_without_new_ids(spark):
    pages, table = _pages(spark, [2, 0, 0, 1, 0, 0, 0, 4])
    got = [(r.page_no, r.new_ids) for r in
           I.incremental_cutoff(pages, table).orderBy("page_no").collect()]
    assert [p for p, _ in got] == [1, 2, 3, 4, 5, 6, 7]
    assert sum(n for _, n in got) == 3


def test_cutoff_first_load_reads_everything(spark):
    pages, table = _pages(spark, [0, 0, 0, 4], stored_video=False)
    got = I.incremental_cutoff(pages, table).orderBy("page_no").collect()
    assert [r.page_no for r in got] == [1, 2, 3, 4]


def test_reject_reason_order(spark):
    df = spark.createDataFrame([
        (None, None, None, None), ("a", None, None, None), ("a", "x", None, None),
        ("a", "x", 1, "yesterday"), ("a", "x", 1, "2025-07-01T00:00:00Z")],
        "comment_id string, author string, like_count int, published_at_text string")
    got = [r.reason for r in df.select(I.reject_reason().alias("reason")).collect()]
    assert got == ["missing_id", "missing_author", "missing_like_count", "bad_published_at", None]


def test_apply_enrichment_ignores_unknown_ids(spark):
    table = _table(spark, [_stored("a", "t", 1), _stored("b", "u", 2, "neutral", 0.0, [])])
    enriched = spark.createDataFrame(
        [("a", "positive", 0.6, ["p q"]), ("zz", "negative", -0.5, [])],
        "comment_id string, sentiment_label string, sentiment_score double, phrases array<string>")
    out = {r.comment_id: r for r in I.apply_enrichment(table, enriched).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"].sentiment_label == "positive" and out["a"].phrases == ["p q"]
    assert out["b"].sentiment_label == "neutral" and out["b"].phrases == []

