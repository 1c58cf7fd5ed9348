import datetime as dt
import os

from pyspark.sql import functions as F

from murmur.plans import ingest
from murmur.session import shared_dir
from murmur.sources.table_store import TableStore
from murmur.sources.tables import Tables

RUN1 = dt.datetime(2025, 11, 21, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2025, 11, 28, tzinfo=dt.timezone.utc)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _store(spark, t):
    store = TableStore(spark, shared_dir(spark, "test-runs"))
    store.import_table(t.comments)
    return store


def test_incremental_run_is_idempotent_and_keeps_stored_rows(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    store = _store(spark, t)
    first = ingest.run_crawl(spark, t, store, 1, RUN1)
    after1 = first.table.cache()
    again = ingest.run_crawl(spark, t, store, 1, RUN1).table
    assert _same(after1, again)
    assert after1.select("comment_id").distinct().count() == after1.count()
    assert after1.where("sentiment_label IS NULL OR phrases IS NULL").count() == 0
    stored = t.comments.where("sentiment_label IS NOT NULL AND phrases IS NOT NULL")
    kept = after1.join(stored.select("comment_id"), "comment_id", "left_semi")
    assert _same(kept, stored)
    new = after1.where(F.col("processed_at") == F.lit(RUN1))
    assert new.count() == after1.count() - t.comments.count()
    assert new.where(F.col("ingested_at") != F.col("processed_at")).count() == 0
    summary = first.summary.collect()
    total = [r for r in summary if r.video_id is None][0]
    assert total.analysed == sum(r.analysed for r in summary if r.video_id is not None)


def test_replay_applies_crawls_in_order(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    final = ingest.replay_crawls(spark, t.data_dir, {1: RUN1, 2: RUN2}).cache()
    store = _store(spark, t)
    one = ingest.run_crawl(spark, t, store, 1, RUN1).table.cache()
    # Rows that crawl 1 stored keep crawl 1's times after crawl 2.
    by1 = one.where(F.col("processed_at") == F.lit(RUN1)).select("comment_id", "processed_at",
                                                                   "ingested_at")
    assert _same(final.join(by1.select("comment_id"), "comment_id", "left_semi")
                 .select("comment_id", "processed_at", "ingested_at"), by1)
    assert final.where(F.col("processed_at") == F.lit(RUN2)).count() == \
        final.count() - one.count()


def test_refresh_run_updates_counts_but_not_scores(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    store = _store(spark, t)
    out = ingest.run_crawl(spark, t, store, 1, RUN1, refresh=True).table
    joined = out.alias("o").join(t.comments.alias("s"), "comment_id")
    touched = joined.where(F.col("o.ingested_at") == F.lit(RUN1))
    assert touched.count() > 0
    labelled = touched.where(F.col("s.sentiment_label").isNotNull()
                             & F.col("s.phrases").isNotNull())
    assert labelled.where(~F.col("o.sentiment_score").eqNullSafe(F.col("s.sentiment_score"))
                          | (F.col("o.text") != F.col("s.text"))
                          | F.col("o.updated_at").isNotNull()).count() == 0


def test_day_partitions_give_the_same_table(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    by_month = _store(spark, t)
    by_day = TableStore(spark, shared_dir(spark, "test-runs-day"), granularity="day")
    by_day.import_table(t.comments)
    a = ingest.run_crawl(spark, t, by_month, 1, RUN1).table
    b = ingest.run_crawl(spark, t, by_day, 1, RUN1).table
    assert _same(a, b)
    assert len(by_day.months()) > len(by_month.months())


def test_run_writes_quarantine_and_summary(spark, data_root):
    from murmur.operators.ingest import REJECT_RULES

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    store = _store(spark, t)
    reports = shared_dir(spark, "test-run-reports")
    result = ingest.run_crawl(spark, t, store, 1, RUN1, report_dir=reports)
    run = f"crawl_id=1/version={result.version}"
    quarantine = spark.read.parquet(f"{reports}/quarantine/{run}")
    summary = spark.read.parquet(f"{reports}/summary/{run}")
    assert quarantine.count() > 0
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= set(REJECT_RULES)
    assert summary.where("video_id IS NULL").count() == 1
