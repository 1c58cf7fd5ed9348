"""Versions of the comments table, decoding of odd messages, and sketches of long tails."""

import datetime as dt
import os

import pytest

from murmur.__main__ import main
from murmur.plans import text
from murmur.operators import ingest
from murmur.plans.ingest import merge_only
from murmur.session import shared_dir
from murmur.sources.messages import parse_messages
from murmur.sources.table_store import StaleVersion, TableStore
from murmur.sources.tables import Tables, table_path


def test_a_merge_from_an_older_version_is_refused(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    comments = Tables(spark, folder).comments
    store = TableStore(spark, shared_dir(spark, "two-writers"))
    store.start_from(table_path(folder, "comments"))
    month = "2025-10"
    rows = store.read().where(store.period() == month)
    seen = store.version()
    store.write_months(rows.limit(1), [month], after=seen)
    with pytest.raises(StaleVersion):
        store.write_months(rows, [month], after=seen)
    assert store.read().count() == comments.count() - rows.count() + 1


def test_new_comments_rewrite_no_old_file(spark):
    def batch(*ids):
        return spark.createDataFrame([("v", 1, 1, i, f"c{i}", "demos", "ann", "t", "t", 1, 0, day) for i in ids], (
            "video_id string, crawl_id int, page_no int, item_pos int, comment_id string, category string, author string, "
            "text string, cleaned_text string, like_count int, reply_count int, published_at timestamp"))

    def files():
        return {f.rsplit("/", 1)[1] for f in store.read().inputFiles()}

    day = dt.datetime(2025, 7, 1)
    store = TableStore(spark, shared_dir(spark, "added-files"))
    merge_only(store, batch(1, 2), day)
    first = files()
    merge_only(store, batch(3), day)
    assert first < files() and store.read().count() == 3
    second = files()
    merge_only(store, batch(3, 4), day)  # a stored comment: its month is rewritten
    assert not second & files() and store.read().count() == 4
    merge_only(store, batch(5), day)
    assert store.compact(most=2) is None and store.compact(most=1) == store.version()
    assert {r.comment_id for r in store.read().collect()} == {f"c{i}" for i in range(1, 6)}


def test_a_merge_joins_only_rows_that_the_batch_may_change(spark, monkeypatch):
    columns = ("video_id string, crawl_id int, page_no int, item_pos int, comment_id string, category string, author string, "
               "text string, cleaned_text string, like_count int, reply_count int, published_at timestamp")
    batch = lambda ids, likes: spark.range(ids).selectExpr(
        "'v'", "1", "1", "cast(id AS int)", "concat('c', id)", "'demos'", "'ann'", "'t'", "'t'", f"{likes}", "0", "TIMESTAMP '2025-07-01'").toDF(
        *[c.split()[0] for c in columns.split(", ")])
    store = TableStore(spark, shared_dir(spark, "few-changes"))
    merge_only(store, batch(2000, 1), dt.datetime(2025, 7, 1))
    joined, upsert = [], ingest.upsert_collapsed
    monkeypatch.setattr(ingest, "BROADCAST_BYTES", 0)  # as for a large batch
    monkeypatch.setattr(ingest, "upsert_collapsed", lambda table, *a, **k: joined.append(table.count()) or upsert(table, *a, **k))
    merge_only(store, batch(3, 7), dt.datetime(2025, 7, 2))
    assert 3 <= joined[0] < 10
    assert {(r.like_count, r["count"]) for r in store.read().groupBy("like_count").count().collect()} == {(1, 1997), (7, 3)}


def test_only_single_json_objects_are_messages(spark):
    # Made-up messages for the test.
    good = '{"comment_id":"c","author":"a","like_count":1,"published_at":"2025-10-01T00:00:00Z"}'
    values = [good, " " + good + "\n", good + " tail", good + "," + good, good + "}", good + "] x", good[:-1], "[]", "1", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset bigint, v string").selectExpr(
        "CAST(NULL AS binary) AS key", "CAST(v AS binary) AS value", "'t' AS topic", "0 AS partition", "offset",
        "TIMESTAMP '2025-10-01' AS timestamp")
    valid = {r["offset"] for r in parse_messages(df).where("reason IS NULL").collect()}
    assert valid == {0, 1}


def test_top_phrases_of_a_long_tail(spark):
    tail = spark.range(1_000_000).selectExpr("concat('phrase ', id) AS phrase")
    often = spark.range(30_000).selectExpr("concat('common ', id % 3) AS phrase")
    got = text.approx_top_phrases(tail.union(often)).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert {r["phrase"] for r in got[:3]} == {"common 0", "common 1", "common 2"}
    assert len(text.approx_top_phrases(tail).collect()) == 20


def test_command_line_passes_report_filters(spark, data_root, tmp_path):
    out = str(tmp_path / "kpis")
    folder = os.path.join(data_root, "sf0.001")
    main(["report", "filter_comments", "--data", folder, "--out", out, "--label", "positive"])
    assert [r[0] for r in spark.read.parquet(out).select("sentiment_label").distinct().collect()] == ["positive"]
