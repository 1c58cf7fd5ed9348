import datetime as dt

from pyspark.sql import functions as F

from murmur.operators.ingest import upsert_comments
from murmur.operators.wordlists import WordLists
from murmur.functions.text import clean_text
from murmur.session import shared_dir
from murmur.sources.messages import parse_messages, read_message_stream, valid_records
from murmur.sources.table_store import TableStore
from murmur.sources.tables import Tables
from murmur.streaming import ingest as SI
from murmur.streaming import live as SL

DRAIN = {"availableNow": True}
KEEP = ["comment_id", "video_id", "category", "author", "text", "cleaned_text", "like_count",
        "reply_count", "published_at", "updated_at"]


def test_stream_equals_one_merge_and_survives_restart(spark, sf001):
    t = Tables(spark, sf001)
    words = WordLists.from_table(t.word_lists)
    msgs = t.comment_messages
    folder = shared_dir(spark, "test-topic")
    cut = msgs.select(F.col("offset").cast("double")).approxQuantile("offset", [0.5], 0.0)[0]
    msgs.where(F.col("offset") < cut).write.parquet(folder)
    store = TableStore(spark, shared_dir(spark, "test-stream-table"))
    store.import_table(t.comments)
    ckpt = shared_dir(spark, "test-stream-ckpt")
    q = SI.start_stream_ingest(spark, read_message_stream(spark, folder), store, t.lexicon,
                               words, ckpt, trigger=DRAIN)
    q.awaitTermination()
    first_version = store.version()
    # More messages land; the restarted query resumes from its checkpoint.
    msgs.where(F.col("offset") >= cut).repartition(2).write.mode("append").parquet(folder)
    q = SI.start_stream_ingest(spark, read_message_stream(spark, folder, max_files_per_trigger=1),
                               store, t.lexicon, words, ckpt, trigger=DRAIN)
    q.awaitTermination()
    assert store.version() > first_version
    streamed = store.read()

    records = valid_records(parse_messages(msgs)).select(
        "comment_id", "video_id", "category", "author", "text",
        clean_text("text").alias("cleaned_text"), "like_count", "reply_count", "published_at",
        "partition", "offset")
    batch = upsert_comments(t.comments, records, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                            order=["partition", "offset"])
    assert streamed.count() == batch.count()
    a, b = streamed.select(*KEEP), batch.select(*KEEP)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert streamed.where("sentiment_label IS NULL OR phrases IS NULL").count() == 0


def test_live_counts_match_batch(spark, sf001):
    t = Tables(spark, sf001)
    folder = shared_dir(spark, "test-comments-landing")
    t.comments.repartitionByRange(3, "ingested_at", "comment_id").write.parquet(folder)
    store = TableStore(spark, shared_dir(spark, "test-live"), schema=None)
    counts = SL.live_sentiment_counts(SL.read_comment_stream(spark, folder, 1))
    SI.start_result_sink(counts, store, shared_dir(spark, "test-live-ckpt"), DRAIN,
                         "test-live").awaitTermination()
    live = spark.read.parquet(store.current_path())
    want = (t.comments.where("sentiment_label IS NOT NULL")
            .groupBy(F.to_date("published_at").alias("day"), "sentiment_label")
            .agg(F.count(F.lit(1)).alias("comments")))
    assert live.exceptAll(want).count() == 0 and want.exceptAll(live).count() == 0


def test_daily_volume_counts_an_id_under_each_of_its_days(spark):
    # Made-up messages: comment 1 is delivered twice, and sent again with another day.
    value = '\'{{"comment_id":"{}","video_id":"v","author":"a","like_count":1,"published_at":"2025-10-{}T00:00:00Z"}}\''
    msgs = spark.sql(" UNION ALL ".join(
        f"SELECT binary('1') AS key, binary({value.format(*m)}) AS value, 't' AS topic, 0 AS partition, {n}L AS offset, "
        "current_timestamp() AS timestamp" for n, m in enumerate([(1, "01"), (1, "01"), (2, "01"), (1, "02")])))
    assert {(r.day.day, r.comments) for r in SI.daily_volume_counts(msgs).collect()} == {(1, 2), (2, 1)}
