"""Declared schemas of every input and of the comments table.

Nothing is inferred: landed JSON and parquet are read with these schemas so
that a malformed landing cannot change a column's type.
"""

from pyspark.sql import types as T

COMMENT_SNIPPET = T.StructType([
    T.StructField("authorDisplayName", T.StringType()),
    T.StructField("textDisplay", T.StringType()),
    T.StructField("likeCount", T.IntegerType()),
    T.StructField("publishedAt", T.StringType()),
])

THREAD_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("totalReplyCount", T.IntegerType()),
        T.StructField("topLevelComment", T.StructType([
            T.StructField("snippet", COMMENT_SNIPPET),
        ])),
    ])),
])

# One landed page of comment threads.
COMMENT_PAGES = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("crawl_id", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("nextPageToken", T.StringType()),
    T.StructField("items", T.ArrayType(THREAD_ITEM)),
])

# One landed video-metadata response.
VIDEO_RESPONSES = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("crawl_id", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("snippet", T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("channelTitle", T.StringType()),
        ])),
    ]))),
])

VIDEO_CATALOG = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_pos", T.IntegerType()),
])

# The keyed comments table; comment_id is unique.
COMMENTS = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("cleaned_text", T.StringType()),
    T.StructField("like_count", T.IntegerType()),
    T.StructField("reply_count", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("phrases", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])
COMMENT_COLUMNS = [f.name for f in COMMENTS.fields]

# A comment record as published on the raw comment topic.
COMMENT_RECORD = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("like_count", T.IntegerType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("reply_count", T.IntegerType()),
])

# Messages as a topic source delivers them.
COMMENT_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

GOLD_LABELS = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

WORD_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("word", T.StringType()),
])

# The per-video export document.
SNAPSHOT_COMMENT = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("like_count", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("reply_count", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

SNAPSHOT = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("video_title", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("total_comments", T.LongType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("comments", T.ArrayType(SNAPSHOT_COMMENT)),
])

TABLE_SCHEMAS = {
    "comment_pages": COMMENT_PAGES,
    "video_responses": VIDEO_RESPONSES,
    "video_catalog": VIDEO_CATALOG,
    "comments": COMMENTS,
    "comment_messages": COMMENT_MESSAGES,
    "gold_labels": GOLD_LABELS,
    "lexicon": LEXICON,
    "word_lists": WORD_LISTS,
}
