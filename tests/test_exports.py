import datetime as dt
import json
import os

from pyspark.sql import functions as F

from murmur.session import shared_dir
from murmur.sources import snapshots as S
from murmur.sources.landed import catalog_videos
from murmur.sources.messages import decode_comment_messages, encode_comment_messages
from murmur.sources.tables import Tables

RUN = dt.datetime(2025, 11, 28, tzinfo=dt.timezone.utc)


def test_snapshot_round_trip_with_broken_files(spark, sf001):
    t = Tables(spark, sf001)
    folder = shared_dir(spark, "test-snapshots")
    docs = S.build_snapshots(t.comments, t.video_responses, catalog_videos(t.video_catalog), RUN,
                             chunk_rows=500)
    export = S.write_snapshots(docs, folder)
    # A made-up unreadable document and an empty one.
    for name, text in (("video_id=broken", "{bad"), ("video_id=empty", "")):
        os.makedirs(os.path.join(export.removeprefix("file:"), name))
        with open(os.path.join(export.removeprefix("file:"), name, "part.json"), "w") as fh:
            fh.write(text)
    rows, bad = S.read_snapshots(spark, folder)
    assert bad.count() == 1
    cats = catalog_videos(t.video_catalog).select("video_id", F.col("category").alias("hc"))
    want = t.comments.join(cats, "video_id", "left").select(
        "video_id", F.col("hc").alias("category"), "comment_id", "author", "text", "like_count",
        "published_at", "reply_count", "updated_at")
    assert rows.count() == want.count()
    assert rows.exceptAll(want).count() == 0 and want.exceptAll(rows).count() == 0
    # A new export replaces each video's documents for readers instead of adding to them.
    S.write_snapshots(docs, folder)
    again, bad_again = S.read_snapshots(spark, folder)
    assert again.count() == want.count() and bad_again.count() == 1


def test_json_export_parses_back_exactly(spark, sf001):
    t = Tables(spark, sf001)
    out = S.comments_as_json(t.comments).limit(2000).collect()
    stored = {r.comment_id: r for r in t.comments.collect()}
    for r in out:
        doc = json.loads(r.json)
        assert len(doc) == 15
        s = stored[r.comment_id]
        assert doc["text"] == s.text and doc["phrases"] == s.phrases
        assert doc["sentiment_score"] == s.sentiment_score
        ts = dt.datetime.strptime(doc["published_at"], "%Y-%m-%dT%H:%M:%S.%fZ")
        assert ts == s.published_at.replace(tzinfo=None)


def test_message_round_trip(spark):
    records = spark.createDataFrame(
        [("c1", "v1", None, "ann", "hi \"there\"", 3, "2025-07-01T00:00:00Z", None),
         ("c2", "v1", "demos", "bob", None, 0, "2025-07-02 10:00:00", 4)],
        "comment_id string, video_id string, category string, author string, text string, "
        "like_count int, published_at string, reply_count int")
    msgs = encode_comment_messages(records)
    value = json.loads(bytes(msgs.orderBy("comment_id").first().value).decode("utf-8"))
    assert set(value) == {"comment_id", "video_id", "category", "author", "text", "like_count",
                          "published_at", "reply_count"} and value["category"] is None
    delivered = msgs.select("key", "value", "topic", F.lit(0).alias("partition"),
                            F.monotonically_increasing_id().alias("offset"),
                            F.current_timestamp().alias("timestamp"),
                            F.lit(0).alias("timestampType"))
    # The same records delivered twice, plus a made-up truncated message.
    broken = spark.createDataFrame([(b"x", b'{"comment_id": "c3", "au', "raw_comments", 1, 0)],
                                   "key binary, value binary, topic string, partition int, "
                                   "offset bigint").select(
        "*", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    twice = delivered.unionByName(delivered.withColumn("offset", F.col("offset") + 100))
    out = {r.comment_id: r for r in decode_comment_messages(twice.unionByName(broken)).collect()}
    assert set(out) == {"c1", "c2"}
    assert out["c1"].deliveries == 2 and out["c2"].text == "" and out["c1"].reply_count == 0


def test_append_comments_keeps_duplicates(spark):
    existing = spark.createDataFrame([("a", "v1", "one")],
                                     "comment_id string, video_id string, text string")
    new = spark.createDataFrame([("a", "two"), ("b", "three")], "comment_id string, text string")
    out = sorted(((r.comment_id, r.video_id or "", r.text)
                  for r in S.append_comments(existing, new).collect()))
    assert out == [("a", "", "two"), ("a", "v1", "one"), ("b", "", "three")]
