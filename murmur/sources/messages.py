"""The raw comment topic: encoding records as keyed JSON messages and decoding them.

Messages carry key = UTF-8 comment id and value = UTF-8 JSON of the comment
record with nulls written out. Delivery is at-least-once: the same record
may arrive again at a later offset, so decoding collapses deliveries per
comment id and every merge downstream is idempotent.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from murmur.functions.text import iso_timestamp
from murmur.schemas import COMMENT_MESSAGES, COMMENT_RECORD

TOPIC = "raw_comments"
RECORD_FIELDS = [f.name for f in COMMENT_RECORD.fields]

_PARSE_SCHEMA = T.StructType(COMMENT_RECORD.fields
                             + [T.StructField("_corrupt", T.StringType())])

# A value is one JSON object if it and an empty one make an array of two; the parser itself
# ignores what follows an object.
_OBJECTS = T.ArrayType(T.StructType([T.StructField("comment_id", T.StringType())]))

log = logging.getLogger(__name__)


def encode_comment_messages(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One message per record: key = id bytes, value = JSON with all eight
    fields (nulls kept). All columns of `records` are carried along in front."""
    value = F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS]),
                      {"ignoreNullFields": "false"})
    return records.select("*", F.lit(topic).alias("topic"),
                          F.encode(F.col("comment_id"), "UTF-8").alias("key"),
                          F.encode(value, "UTF-8").alias("value"))


def publish_messages(messages: DataFrame, target: str, kafka_servers: str | None = None) -> bool:
    """Publish messages to Kafka (when servers are given) or append them to a
    message folder. A failed publish is logged and reported, not raised: the
    records are published again by the next run of the same crawl."""
    try:
        if kafka_servers:
            (messages.select("topic", "key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", kafka_servers).option("kafka.acks", "all")
             .option("kafka.retries", "3").save())
        else:
            messages.write.mode("append").partitionBy("topic").parquet(target)
        return True
    except AnalysisException:  # a wrong schema is a fault in the code, not an outage
        raise
    except Exception as exc:
        log.warning("publishing comment messages to %s failed: %s", target, exc)
        return False


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message with its parsed record fields and `reason` (NULL = valid).

    Works on batch and streaming frames alike (no aggregation).
    """
    text = F.col("value").cast("string")
    parsed = messages.select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        F.from_json(text, _PARSE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt",
                                          "mode": "PERMISSIVE"}).alias("r"),
        F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), _OBJECTS)).alias("objects"))
    r = F.col("r")
    ts = iso_timestamp(r.getField("published_at"))
    reason = (F.when(r.isNull() | r.getField("_corrupt").isNotNull()
                     | ~F.col("objects").eqNullSafe(2), F.lit("unparsable_json"))
              .when(r.getField("comment_id").isNull(), F.lit("missing_id"))
              .when(r.getField("author").isNull(), F.lit("missing_author"))
              .when(r.getField("like_count").isNull(), F.lit("missing_like_count"))
              .when(r.getField("published_at").isNull(), F.lit("missing_published_at"))
              .when(ts.isNull(), F.lit("bad_published_at")))
    return parsed.select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        reason.alias("reason"),
        r.getField("comment_id").alias("comment_id"),
        r.getField("video_id").alias("video_id"),
        r.getField("category").alias("category"),
        r.getField("author").alias("author"),
        F.coalesce(r.getField("text"), F.lit("")).alias("text"),
        r.getField("like_count").alias("like_count"),
        F.coalesce(r.getField("reply_count"), F.lit(0)).alias("reply_count"),
        ts.alias("published_at"),
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid messages with the raw bytes and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason")


def decode_comment_messages(messages: DataFrame) -> DataFrame:
    """One clean record per comment id, from its latest delivery
    (largest timestamp, partition, offset), with the number of valid deliveries."""
    valid = valid_records(parse_messages(messages))
    latest: Column = F.max_by(
        F.struct("video_id", "category", "author", "text", "like_count", "reply_count",
                 "published_at", "partition", "offset"),
        F.struct("timestamp", "partition", "offset"))
    return (valid.groupBy("comment_id")
            .agg(latest.alias("m"), F.count(F.lit(1)).alias("deliveries"))
            .select("comment_id", "m.video_id", "m.category", "m.author", "m.text",
                    "m.like_count", "m.reply_count", "m.published_at", "m.partition",
                    "m.offset", "deliveries"))


def lost_records(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Records whose comment has no valid message, each comment's last one by landing order.

    `records` hold the landing columns and the fields of a message. Added are `reason` (missing: no message
    has the comment's key; unusable: all that do are invalid) and `messages`, their number.
    """
    order = F.struct("crawl_id", "page_no", "item_pos", "video_id")
    last = records.groupBy("comment_id").agg(F.max_by(F.struct(*[c for c in records.columns if c != "comment_id"]), order).alias("r"))
    sent = parse_messages(messages).groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("valid"))
    both = last.withColumn("key", F.encode("comment_id", "UTF-8")).join(sent, "key", "left").where("valid IS NULL OR valid = 0")
    return both.select("comment_id", "r.*", F.when(F.col("valid").isNull(), "missing").otherwise("unusable").alias("reason"),
                       F.coalesce("messages", F.lit(0)).alias("messages"))


def read_message_stream(spark: SparkSession, folder: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of landed message files (declared schema)."""
    reader = spark.readStream.schema(COMMENT_MESSAGES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str = TOPIC) -> DataFrame:
    """Stream the topic from Kafka (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())
