"""Export and message jobs: per-video documents, JSON export, topic encode/decode."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from murmur.operators.ingest import new_comments, reject_reason
from murmur.plans.landing import FLAT_RECORDS, iso_timestamp_sql
from murmur.session import checkpoint_root, shared_dir
from murmur.sources import messages as M
from murmur.sources import snapshots as S
from murmur.sources.landed import catalog_videos, flatten_comment_pages
from murmur.sources.tables import Tables

DEFAULT_RUN_TS = dt.datetime(2025, 11, 28, tzinfo=dt.timezone.utc)
log = logging.getLogger(__name__)
SNAPSHOT_COLUMNS = ["video_id", "video_title", "channel_title", "category", "total_comments",
                    "last_updated", "comments"]


def snapshot_documents(spark: SparkSession, data_dir: str,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The per-video documents of the folder's stored comments (not written)."""
    t = Tables(spark, data_dir)
    return S.build_snapshots(t.comments, t.video_responses, catalog_videos(t.video_catalog),
                             run_ts)


def export_snapshots(spark: SparkSession, data_dir: str, folder: str,
                     run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Write a new export of the per-video documents under `folder`; returns its path."""
    return S.write_snapshots(snapshot_documents(spark, data_dir, run_ts), folder)


def build_snapshots(spark: SparkSession, data_dir: str,
                    run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Export the documents to a shared folder and return them as written."""
    folder = shared_dir(spark, "snapshots")
    export_snapshots(spark, data_dir, folder, run_ts)
    docs = S.read_snapshot_documents(spark, folder)
    return docs.where(F.col("_corrupt_record").isNull()).select(*SNAPSHOT_COLUMNS)


def snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flat comment rows of a snapshot folder. Unreadable files are skipped and
    reported: their list is written next to the run's other reports and their
    number logged."""
    rows, bad = S.read_snapshots(spark, folder)
    report = shared_dir(spark, "unreadable-snapshots")
    bad.write.mode("errorifexists").parquet(report)
    n = spark.read.parquet(report).count()
    if n:
        log.warning("%d unreadable snapshot file(s) skipped; listed in %s", n, report)
    return rows


def export_comments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as JSON lines to a shared folder and return (comment_id, json)."""
    folder = shared_dir(spark, "comments-json")
    S.write_comments_json(Tables(spark, data_dir).comments, folder)
    lines = spark.read.text(folder).withColumnRenamed("value", "json")
    return lines.select(F.get_json_object("json", "$.comment_id").alias("comment_id"), "json")


def new_comment_records(tables: Tables) -> DataFrame:
    """New landed records as topic records, with landing columns in front."""
    flat = flatten_comment_pages(tables.comment_pages)
    fresh = new_comments(flat, tables.comments)
    cats = catalog_videos(tables.video_catalog).select("video_id", "category")
    return fresh.join(cats, "video_id", "left").select(
        "video_id", "crawl_id", "page_no", "item_pos", "comment_id", "category", "author",
        "text", "like_count", F.col("published_at_text").alias("published_at"),
        "reply_count")


def encode_comment_messages(spark: SparkSession, data_dir: str,
                            kafka_servers: str | None = None) -> DataFrame:
    """Encode every new landed record as a topic message and publish it."""
    records = new_comment_records(Tables(spark, data_dir))
    ordered = records.select("crawl_id", "page_no", "item_pos", *M.RECORD_FIELDS)
    msgs = M.encode_comment_messages(ordered)
    target = shared_dir(spark, "messages")
    M.publish_messages(msgs, target, kafka_servers)
    return msgs.select("video_id", "crawl_id", "page_no", "item_pos", "topic", "key", "value")


def decode_comment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean record per comment id of the raw topic; invalid messages are
    written to a quarantine folder with their reason."""
    msgs = Tables(spark, data_dir).comment_messages
    M.quarantined(M.parse_messages(msgs)).write.parquet(shared_dir(spark, "quarantine"))
    return M.decode_comment_messages(msgs)


def republish_lost(spark: SparkSession, data_dir: str, kafka_servers: str | None = None) -> DataFrame:
    """Publish new comments again that the topic lacks or holds only in unusable form, and list them."""
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    valid = new_comment_records(t).where(reject_reason(published_col="published_at").isNull())
    lost = M.lost_records(valid, t.comment_messages).checkpoint()
    M.publish_messages(M.encode_comment_messages(lost.select("crawl_id", "page_no", "item_pos", *M.RECORD_FIELDS)),
                       shared_dir(spark, "messages-again"), kafka_servers)
    return lost.select("comment_id", "reason", "messages", "video_id", "crawl_id", "page_no", "item_pos")


# The last valid message of every comment, and new comments without one (DuckDB).

DECODE_COMMENT_MESSAGES_SQL = r"""
WITH m AS (
  SELECT partition, "offset", "timestamp", decode(value) AS v FROM comment_messages
), p AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS j FROM m
), f AS (
  SELECT partition, "offset", "timestamp",
         j->>'comment_id' AS comment_id, j->>'video_id' AS video_id, j->>'category' AS category,
         j->>'author' AS author, coalesce(j->>'text', '') AS text,
         TRY_CAST(j->>'like_count' AS INTEGER) AS like_count,
         coalesce(TRY_CAST(j->>'reply_count' AS INTEGER), 0) AS reply_count,
         j->>'published_at' AS pub
  FROM p WHERE j IS NOT NULL
), v AS (
  SELECT *, CASE WHEN regexp_full_match(pub,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN TRY_CAST(CASE WHEN regexp_matches(pub, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN pub
                       ELSE pub || 'Z' END AS TIMESTAMPTZ) END AS published_at
  FROM f
  WHERE comment_id IS NOT NULL AND author IS NOT NULL AND like_count IS NOT NULL
)
SELECT comment_id,
       arg_max_null(video_id, ("timestamp", partition, "offset")) AS video_id,
       arg_max_null(category, ("timestamp", partition, "offset")) AS category,
       arg_max_null(author, ("timestamp", partition, "offset")) AS author,
       arg_max_null(text, ("timestamp", partition, "offset")) AS text,
       arg_max_null(like_count, ("timestamp", partition, "offset")) AS like_count,
       arg_max_null(reply_count, ("timestamp", partition, "offset")) AS reply_count,
       arg_max_null(published_at, ("timestamp", partition, "offset")) AS published_at,
       arg_max_null(partition, ("timestamp", partition, "offset")) AS partition,
       arg_max_null("offset", ("timestamp", partition, "offset")) AS "offset",
       count(*) AS deliveries
FROM v WHERE published_at IS NOT NULL GROUP BY comment_id
"""

REPUBLISH_LOST_SQL = f"""
WITH good AS (SELECT comment_id FROM ({DECODE_COMMENT_MESSAGES_SQL}) d),
     candidates AS (SELECT * FROM {FLAT_RECORDS} f
                    WHERE comment_id NOT IN (SELECT comment_id FROM comments) AND author IS NOT NULL
                      AND like_count IS NOT NULL AND {iso_timestamp_sql('published_at_text')} IS NOT NULL
                    QUALIFY row_number() OVER (PARTITION BY comment_id
                      ORDER BY crawl_id DESC, page_no DESC, item_pos DESC, video_id DESC) = 1),
     sent AS (SELECT decode(key) AS comment_id, count(*) AS messages FROM comment_messages GROUP BY ALL)
SELECT c.comment_id, CASE WHEN s.messages IS NULL THEN 'missing' ELSE 'unusable' END AS reason,
       coalesce(s.messages, 0) AS messages, c.video_id, c.crawl_id, c.page_no, c.item_pos
FROM candidates c LEFT JOIN sent s USING (comment_id) WHERE c.comment_id NOT IN (SELECT comment_id FROM good)
"""
