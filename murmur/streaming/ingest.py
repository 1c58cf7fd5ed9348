"""Continuous ingest of the raw comment topic into the comments table.

Each micro-batch is decoded and validated (bad messages go to quarantine
with their raw bytes), collapsed per comment id in (partition, offset)
order, merged into the versioned comments table with the same keep-or-
replace rules as the batch merge, and new or pending rows are enriched.
The micro-batch id is recorded with the table version it produced, so a
batch replayed after a restart is recognised and skipped; together with the
stream checkpoint this gives each message exactly one effect on the table,
while redeliveries of a message only touch ingested_at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from murmur.functions.text import clean_text, utc_date
from murmur.operators.wordlists import WordLists
from murmur.plans.ingest import merge_batch
from murmur.sources.messages import parse_messages, quarantined, valid_records
from murmur.sources.table_store import TableStore

STREAM_ORDER = ["partition", "offset"]


def merge_micro_batch(batch: DataFrame, batch_id: int, store: TableStore, lexicon: DataFrame,
                      words: WordLists, quarantine_dir: str | None, query_tag: str,
                      now: dt.datetime | None = None) -> None:
    """Merge one micro-batch of messages into `store` (used by foreachBatch)."""
    tag = f"{query_tag}:{batch_id}"
    if store.last_tag() == tag:
        return
    parsed = parse_messages(batch).persist()
    try:
        if quarantine_dir:
            quarantined(parsed).write.mode("append").parquet(quarantine_dir)
        records = valid_records(parsed).select(
            "comment_id", "video_id", "category", "author", "text",
            clean_text("text").alias("cleaned_text"), "like_count", "reply_count",
            "published_at", "partition", "offset")
        run_ts = now or dt.datetime.now(dt.timezone.utc)
        merge_batch(store, records, run_ts, lexicon, words, order=STREAM_ORDER, tag=tag)
    finally:
        parsed.unpersist()


def start_stream_ingest(spark: SparkSession, messages: DataFrame, store: TableStore,
                        lexicon: DataFrame, words: WordLists, checkpoint: str,
                        quarantine_dir: str | None = None, trigger: dict | None = None,
                        query_tag: str = "stream-ingest"):
    """Start the ingest query; returns the StreamingQuery.

    `messages` is a streaming frame with the topic's columns (Kafka or a
    landed message folder). `trigger` defaults to processing every 30 s.
    """
    lexicon = lexicon.cache()
    # Batch numbers start again with a new checkpoint, so its path is part of the tag.
    tag = f"{query_tag}@{checkpoint}"

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_micro_batch(batch, batch_id, store, lexicon, words, quarantine_dir, tag)

    return (messages.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"}))
            .queryName(query_tag).start())


def daily_volume_counts(messages: DataFrame) -> DataFrame:
    """Distinct new comment ids per (video, publish day) from a message stream.

    Without a watermark any record age is counted on its publish day; the
    de-duplication state keeps every comment id seen, so run it with the
    RocksDB state store provider on a cluster. An id sent for two videos or
    days counts under each.
    """
    valid = valid_records(parse_messages(messages)).withColumn("day", utc_date("published_at"))
    return (valid.dropDuplicates(["video_id", "day", "comment_id"])
            .groupBy("video_id", "day").agg(F.count(F.lit(1)).alias("comments")))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (such as every comment id seen) in RocksDB on
    local disk instead of executor memory, unless a provider was configured."""
    configured = spark.sparkContext.getConf().get(STATE_PROVIDER_KEY, None)
    if configured is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def start_result_sink(result: DataFrame, store: TableStore, checkpoint: str,
                      trigger: dict | None = None, name: str = "live-result"):
    """Keep the full result of a streaming aggregation in `store`, one table
    version per trigger (complete output mode: the result is one row per
    group, such as per day and label). Its state lives in RocksDB unless
    another provider was chosen."""
    prefer_rocksdb_state(result.sparkSession)

    def each(batch: DataFrame, batch_id: int) -> None:
        tag = f"{name}@{checkpoint}:{batch_id}"
        if store.last_tag() != tag:
            store.write(batch, tag=tag)

    return (result.writeStream.outputMode("complete").foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"}))
            .queryName(name).start())
