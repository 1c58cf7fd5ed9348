"""What became of comments over the crawls: their versions, and those deleted at the source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from murmur.functions.text import iso_timestamp
from murmur.sources.landed import PAGE_KEY, PAIR_KEY

TRACKED = ["cleaned_text", "like_count", "reply_count"]
HISTORY_COLUMNS = ["comment_id", "version", "video_id", "crawl_id", "valid_from", "valid_to", *TRACKED]


def stored_states(comments: DataFrame) -> DataFrame:
    """The stored row of every comment as its first state."""
    return comments.select("comment_id", F.lit(None).cast("int").alias("version"), "video_id",
                           F.lit(None).cast("int").alias("crawl_id"), F.col("ingested_at").alias("valid_from"), *TRACKED)


def crawled_states(valid: DataFrame, pages: DataFrame) -> DataFrame:
    """One state per comment and crawl: its last valid record (see `normalize_comments`), dated by its page.

    A comment listed under several videos counts once; the order is by page, position and video.
    """
    last = valid.groupBy("comment_id", "crawl_id").agg(F.max_by(
        F.struct("video_id", "page_no", *TRACKED), F.struct("page_no", "item_pos", "video_id")).alias("s"))
    landed = pages.groupBy(*PAGE_KEY).agg(F.min("fetched_at").alias("valid_from"))
    return last.select("comment_id", "crawl_id", "s.*").join(landed, PAGE_KEY).select(
        "comment_id", F.lit(None).cast("int").alias("version"), "video_id", "crawl_id", "valid_from", *TRACKED)


def comment_versions(states: DataFrame) -> DataFrame:
    """States of comments, in crawl order, reduced to those that differ from the one before.

    Each version is valid until the next one begins; the last one has no end. Null equals null. A first
    state that carries a `version` goes on counting from it. Groups are as small as the number of crawls.
    """
    order = Window.partitionBy("comment_id").orderBy(F.asc_nulls_first("crawl_id"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lag(c).over(order)) for c in TRACKED))
    opened = (states.withColumn("_opens", (F.row_number().over(order) == 1) | ~same)
              .withColumn("_first", F.coalesce(F.first("version").over(order), F.lit(1))).where("_opens"))
    return (opened.withColumn("version", F.col("_first") + F.row_number().over(order) - 1)
            .withColumn("valid_to", F.lead("valid_from").over(order)).select(*HISTORY_COLUMNS))


def extend_history(history: DataFrame, states: DataFrame) -> DataFrame:
    """`history` after later crawls: closed versions stay, open ones are continued by the new `states`."""
    closed = history.where(F.col("valid_to").isNotNull())
    return closed.unionByName(comment_versions(history.where(F.col("valid_to").isNull()).drop("valid_to").unionByName(states)))


def removed_comments(comments: DataFrame, records: DataFrame, success: DataFrame) -> DataFrame:
    """Stored comments that a later crawl should have listed but did not, with the first such crawl.

    `records` are flat landed records. A page lists consecutive threads, so it covers the times strictly
    between its earliest and latest one. Only crawls in `success` count. Each page's time span falls into one or two
    buckets at least as wide as the span, and comments look for pages of every width. A bucket therefore
    holds a few pages and the comments between them, however many a video has.
    """
    seen = records.join(success, PAIR_KEY, "left_semi").withColumn("at", F.unix_micros(iso_timestamp("published_at_text")))
    last = seen.groupBy("video_id", "comment_id").agg(F.max("crawl_id").alias("last_seen"))
    spans = (seen.groupBy(*PAGE_KEY).agg(F.min("at").alias("first"), F.max("at").alias("last"))
             .where(F.col("first") < F.col("last"))
             .withColumn("width", F.length(F.bin(F.col("last") - F.col("first"))))
             .withColumn("bucket", F.explode(F.expr("array_distinct(array(shiftright(first, width), shiftright(last, width)))"))))
    crawled = seen.groupBy("video_id").agg(F.max("crawl_id").alias("newest"))
    # At most 64 widths, as they are numbers of bits.
    widths = spans.agg(F.collect_set("width").alias("widths")).first()["widths"]
    missing = (comments.select("comment_id", "video_id", "published_at", F.unix_micros("published_at").alias("at"))
               .join(crawled, "video_id").join(last, ["video_id", "comment_id"], "left")
               .where(F.col("last_seen").isNull() | (F.col("last_seen") < F.col("newest")))
               .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
               .withColumn("bucket", F.expr("shiftright(at, width)")))
    covering = missing.join(spans, ["video_id", "width", "bucket"]).where(
        (F.col("first") < F.col("at")) & (F.col("at") < F.col("last"))
        & (F.col("last_seen").isNull() | (F.col("crawl_id") > F.col("last_seen"))))
    return covering.groupBy("comment_id", "video_id", "published_at").agg(F.min("crawl_id").alias("missing_since"))
