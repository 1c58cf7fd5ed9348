"""Per-video JSON documents: export of the stored comments and reading them back.

A document holds a video's header (title and channel from its latest good
metadata response, catalog category, comment total, export time) and its
comments in publish order. Documents are cut into chunks of at most
`chunk_rows` comments so that no video, however hot, becomes one unbounded
row; a video that fits in a chunk gets exactly one document.

Each export is written to its own `export=<stamp>` folder, partitioned by
video_id, and nothing is deleted: readers take, for every video, the
documents of its newest export, so a new export replaces the documents of
the videos it contains while older exports stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from murmur.operators.ordering import positions_within
from murmur.schemas import COMMENT_COLUMNS, SNAPSHOT, SNAPSHOT_COMMENT
from murmur.sources.landed import latest_good_metadata

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_COMMENT_FIELDS = [f.name for f in SNAPSHOT_COMMENT.fields]


def build_snapshots(comments: DataFrame, responses: DataFrame, catalog_videos: DataFrame,
                    run_ts: dt.datetime, chunk_rows: int | None = None) -> DataFrame:
    """One document row per video, whatever its size; with `chunk_rows`, every video comes in
    numbered chunks of at most so many comments."""
    ranked = positions_within(comments.select(*_COMMENT_FIELDS), "video_id",
                              ["published_at", "comment_id"])
    chunk = F.floor((F.col("position") - 1) / chunk_rows) if chunk_rows else F.lit(0)
    chunked = ranked.withColumn("chunk", chunk)
    docs = chunked.groupBy("video_id", "chunk").agg(F.sort_array(F.collect_list(
        F.struct("position", F.struct(*_COMMENT_FIELDS).alias("c")))).alias("_c"))
    totals = comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("total_comments"))
    meta = latest_good_metadata(responses)
    cats = catalog_videos.select("video_id", "category")
    out = (docs.join(totals, "video_id").join(meta, "video_id", "left")
           .join(cats, "video_id", "left"))
    return out.select("video_id", "video_title", "channel_title", "category",
                      F.col("total_comments").cast("long").alias("total_comments"),
                      F.lit(run_ts).cast("timestamp").alias("last_updated"),
                      F.col("_c.c").alias("comments"), "chunk")


def export_stamp() -> str:
    """A sortable, unique name for one export."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_snapshots(docs: DataFrame, folder: str) -> str:
    """Write documents as JSON under a new export folder, one sub-folder per
    video; returns the export's path. Readers then see these documents in
    place of older ones for the same videos."""
    path = f"{folder.rstrip('/')}/export={export_stamp()}"
    (docs.repartition("video_id", "chunk").drop("chunk").write.mode("errorifexists")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .partitionBy("video_id").json(path))
    return path


_READ_SCHEMA = T.StructType([f for f in SNAPSHOT.fields if f.name != "video_id"]
                            + [T.StructField("_corrupt_record", T.StringType()),
                               T.StructField("export", T.StringType()),
                               T.StructField("video_id", T.StringType())])


def read_snapshot_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents of a snapshot folder (each video's newest export),
    with the file each came from.

    Unparsable files give a row with `_corrupt_record` set; empty files give none.
    """
    docs = (spark.read.schema(_READ_SCHEMA)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("basePath", folder)
            .json(folder)
            .withColumn("file", F.col("_metadata.file_path")))
    # One row per (video, export): small next to the documents themselves.
    newest = docs.groupBy("video_id").agg(F.max("export").alias("export"))
    return docs.join(newest, ["video_id", "export"], "left_semi").drop("export")


def read_snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(comment rows, unreadable files) of a snapshot folder; unreadable and
    empty files never fail the read.

    Header video_id and category override each comment's own.
    """
    docs = read_snapshot_documents(spark, folder)
    # Spark reads the column of unparsable text only beside a column of data.
    any_total = F.coalesce("total_comments", F.lit(0)) >= F.lit(-1)
    bad = docs.where(F.col("_corrupt_record").isNotNull() & any_total).select("file").distinct()
    rows = (docs.where(F.col("_corrupt_record").isNull())
            .select("video_id", F.col("category").alias("_hcat"),
                    F.explode("comments").alias("c"))
            .select("video_id", F.col("_hcat").alias("category"),
                    *[F.col(f"c.{f}").alias(f) for f in _COMMENT_FIELDS
                      if f not in ("video_id", "category")]))
    return rows, bad


def append_comments(existing: DataFrame, new: DataFrame) -> DataFrame:
    """A video's known comment rows followed by newly fetched ones, duplicates
    kept (UNION ALL by column name); the keyed merge collapses repeats later."""
    return existing.unionByName(new, allowMissingColumns=True)


# ISO-8601 in UTC with six fraction digits and 'Z' (rendered in UTC whatever
# the session time zone).
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def comments_as_json(comments: DataFrame) -> DataFrame:
    """(comment_id, json): each stored row as one JSON object with all 15 columns."""
    doc = F.to_json(F.struct(*[F.col(c) for c in COMMENT_COLUMNS]),
                    {"ignoreNullFields": "false", "timestampFormat": EXPORT_TIMESTAMP_FORMAT,
                     "timeZone": "UTC"})
    return comments.select("comment_id", doc.alias("json"))


def write_comments_json(comments: DataFrame, folder: str) -> None:
    """Write the export as text files, one JSON object per line."""
    comments_as_json(comments).select("json").write.mode("errorifexists").text(folder)
