"""Landed crawl data: the video catalog, metadata responses and comment pages.

A crawl lands one metadata response per video and one row per fetched page
of comment threads. These functions turn the landings into flat rows, one
video-crawl outcome each, and the title lookup used by the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from murmur.schemas import COMMENT_PAGES, VIDEO_RESPONSES

PAGE_KEY = ["video_id", "crawl_id", "page_no"]
PAIR_KEY = ["video_id", "crawl_id"]

SUCCESS = "success"
NOT_FOUND = "Video not found"
QUOTA = "Quota/Disabled"
ERROR = "error"


def read_comment_pages(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed comment pages (parquet or JSON lines) with the declared schema."""
    return spark.read.schema(COMMENT_PAGES).format(fmt).load(path)


def read_video_responses(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed metadata responses (parquet or JSON lines) with the declared schema."""
    return spark.read.schema(VIDEO_RESPONSES).format(fmt).load(path)


def catalog_videos(catalog: DataFrame) -> DataFrame:
    """One row per listed video: the alphabetically first of its categories and
    how many catalog rows list it."""
    return catalog.groupBy("video_id").agg(
        F.min("category").alias("category"),
        F.count(F.lit(1)).alias("listings"),
    )


def _first_item(field: str):
    return F.get(F.col("items"), 0).getField("snippet").getField(field)


def video_metadata(responses: DataFrame) -> DataFrame:
    """Latest landing per (video, crawl): status, found flag, title and channel."""
    latest = responses.groupBy(*PAIR_KEY).agg(
        F.max_by(F.struct("http_status", "items"), "fetched_at").alias("r"))
    flat = latest.select(*PAIR_KEY, "r.http_status", "r.items")
    found = F.when(F.col("http_status") == 200,
                   F.coalesce(F.size("items") > 0, F.lit(False)))
    return flat.select(*PAIR_KEY, "http_status", found.alias("found"),
                       _first_item("title").alias("title"),
                       _first_item("channelTitle").alias("channel_title"))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages with a page landed twice kept once (repeat landings are copies)."""
    return pages.dropDuplicates(PAGE_KEY)


def flatten_comment_pages(pages: DataFrame) -> DataFrame:
    """One flat record per thread of every status-200 page, exactly as landed."""
    ok = distinct_pages(pages.where(F.col("http_status") == 200))
    items = ok.select(*PAGE_KEY, F.posexplode("items").alias("pos", "it"))
    top = F.col("it.snippet.topLevelComment.snippet")
    return items.select(
        *PAGE_KEY,
        (F.col("pos") + 1).cast("int").alias("item_pos"),
        F.col("it.id").alias("comment_id"),
        top.getField("authorDisplayName").alias("author"),
        top.getField("textDisplay").alias("text"),
        top.getField("likeCount").alias("like_count"),
        F.col("it.snippet.totalReplyCount").alias("reply_count"),
        top.getField("publishedAt").alias("published_at_text"),
    )


def fetch_outcomes(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each (video, crawl) as success, not found, quota or error.

    The latest response decides first; then any failed page fails the whole
    crawl of that video, so its good pages are not stored either.
    """
    resp = responses.groupBy(*PAIR_KEY).agg(
        F.max_by(F.struct(F.col("http_status"), F.size("items").alias("n_items")),
                 "fetched_at").alias("r"))
    per_page = pages.groupBy(*PAGE_KEY).agg(
        F.max("http_status").alias("http_status"),
        F.max(F.when(F.col("http_status") == 200, F.size("items"))).alias("n_items"))
    page_sum = per_page.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.greatest(F.col("n_items"), F.lit(0))), F.lit(0))
        .cast("long").alias("comments"),
        F.max((F.col("http_status") == 403).cast("int")).alias("any_403"),
        F.max((F.col("http_status") != 200).cast("int")).alias("any_bad"),
    )
    both = resp.join(page_sum, PAIR_KEY, "full")
    status = F.col("r.http_status")
    outcome = (F.when(F.col("r").isNull(), ERROR)
               .when(status == 403, QUOTA)
               .when(status != 200, ERROR)
               .when(F.coalesce(F.col("r.n_items"), F.lit(0)) <= 0, NOT_FOUND)
               .when(F.col("any_403") == 1, QUOTA)
               .when(F.col("any_bad") == 1, ERROR)
               .otherwise(SUCCESS))
    return both.select(*PAIR_KEY, outcome.alias("outcome"),
                       F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
                       F.coalesce("comments", F.lit(0)).cast("long").alias("comments"))


def successful_crawls(outcomes: DataFrame) -> DataFrame:
    """(video_id, crawl_id) pairs whose crawl succeeded."""
    return outcomes.where(F.col("outcome") == SUCCESS).select(*PAIR_KEY)


def latest_good_metadata(responses: DataFrame) -> DataFrame:
    """Per video, title and channel of its latest (crawl_id, fetched_at) status-200
    response with items (title may be NULL)."""
    good = responses.where((F.col("http_status") == 200) & (F.size("items") > 0))
    return good.groupBy("video_id").agg(F.max_by(
        F.struct(_first_item("title").alias("title"),
                 _first_item("channelTitle").alias("channel_title")),
        F.struct("crawl_id", "fetched_at")).alias("m")).select(
        "video_id", F.col("m.title").alias("video_title"),
        F.col("m.channel_title").alias("channel_title"))


def latest_titles(responses: DataFrame) -> DataFrame:
    """Per video with one, the title of its latest good response with a non-null title."""
    return (responses.where((F.col("http_status") == 200) & (F.size("items") > 0)
                            & _first_item("title").isNotNull())
            .groupBy("video_id").agg(F.max_by(_first_item("title"),
                                              F.struct("crawl_id", "fetched_at"))
                                     .alias("title")))


def video_titles(catalog: DataFrame, responses: DataFrame, comments: DataFrame) -> DataFrame:
    """Title of every known video: the latest good non-null title, else the id."""
    titled = latest_titles(responses)
    ids = (catalog.select("video_id")
           .union(responses.select("video_id"))
           .union(comments.select("video_id"))
           .where(F.col("video_id").isNotNull())
           .distinct())
    return (ids.join(titled, "video_id", "left")
            .select("video_id", F.coalesce("title", "video_id").alias("title")))
