"""Data-quality views over landed crawls and the stored table.

They answer operational questions: which threads a crawl landed twice, which
records fail validation, which stored comments were edited or re-liked since,
which new comments arrived late, and where stored rows disagree with the
catalog or the hand labels. All are joins and aggregations keyed by
comment_id or by (video, crawl), so they scale with the landed data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from murmur.functions.text import clean_text
from murmur.operators.ingest import LANDING_ORDER, reject_reason
from murmur.operators.reports import latest_gold_labels, normalized_label
from murmur.sources.landed import PAIR_KEY


def duplicate_threads(flat: DataFrame) -> DataFrame:
    """Thread ids landed more than once within one crawl of a video."""
    return (flat.where(F.col("comment_id").isNotNull())
            .groupBy("video_id", "crawl_id", "comment_id").agg(
                F.count(F.lit(1)).alias("occurrences"),
                F.min("page_no").alias("first_page"),
                F.max("page_no").alias("last_page"))
            .where(F.col("occurrences") > 1))


def crawl_new_counts(flat: DataFrame, success: DataFrame, comments: DataFrame) -> DataFrame:
    """Per successful crawl: records, distinct ids, new and known ids, rejects.

    One chain: records are marked known or new by one join with the stored
    ids, counted per (crawl, id), then per crawl.
    """
    ok = flat.join(success, PAIR_KEY, "left_semi")
    known = comments.select("comment_id", F.lit(1).alias("_known"))
    per_id = (ok.withColumn("_rej", reject_reason().isNotNull())
              .join(known, "comment_id", "left")
              .groupBy(*PAIR_KEY, "comment_id").agg(
                  F.count(F.lit(1)).alias("_rows"),
                  F.count_if("_rej").alias("_rejected"),
                  F.max("_known").alias("_known")))
    has_id = F.col("comment_id").isNotNull()
    per_pair = per_id.groupBy(*PAIR_KEY).agg(
        F.sum("_rows").alias("records"),
        F.count_if(has_id).alias("distinct_ids"),
        F.count_if(has_id & F.col("_known").isNull()).alias("new_ids"),
        F.count_if(has_id & F.col("_known").isNotNull()).alias("known_ids"),
        F.sum("_rejected").alias("rejected"))
    out = success.join(per_pair, PAIR_KEY, "left")
    return out.select(*PAIR_KEY, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                   ("records", "distinct_ids", "new_ids", "known_ids",
                                    "rejected")])


def _last_per_id(rows: DataFrame, cols: list[str], stored: list[str]) -> DataFrame:
    """Per comment_id, the listed columns of its last landing, plus stored
    columns that are the same on every row of the id."""
    seq = F.struct(*[F.col(c) for c in LANDING_ORDER])
    return rows.groupBy("comment_id").agg(
        F.max_by(F.struct(*cols), seq).alias("_l"),
        *[F.first(c).alias(c) for c in stored]).select(
        "comment_id", *[F.col(f"_l.{c}").alias(c) for c in cols], *stored)


def edited_comments(flat: DataFrame, success: DataFrame, comments: DataFrame) -> DataFrame:
    """Stored comments whose text, cleaned, changed in their latest successful crawl."""
    stored = comments.select("comment_id", F.col("video_id").alias("_stored_video"),
                             F.col("cleaned_text").alias("stored_cleaned_text"))
    cands = flat.join(success, PAIR_KEY, "left_semi").join(stored, "comment_id")
    last = _last_per_id(cands, ["crawl_id", "text"], ["_stored_video", "stored_cleaned_text"])
    return (last.select("comment_id", F.col("_stored_video").alias("video_id"), "crawl_id",
                        "stored_cleaned_text", clean_text("text").alias("new_cleaned_text"))
            .where(~F.col("new_cleaned_text").eqNullSafe(F.col("stored_cleaned_text"))))


def like_count_changes(valid: DataFrame, success: DataFrame, comments: DataFrame) -> DataFrame:
    """Movement of like counts between the stored table and the latest
    successful crawl that saw each stored comment."""
    stored = comments.select("comment_id", F.col("video_id").alias("_stored_video"),
                             F.col("like_count").alias("stored_like_count"))
    cands = valid.join(success, PAIR_KEY, "left_semi").join(stored, "comment_id")
    last = _last_per_id(cands, ["crawl_id", "like_count"], ["_stored_video", "stored_like_count"])
    return last.select(
        "comment_id", F.col("_stored_video").alias("video_id"), "crawl_id", "stored_like_count",
        F.col("like_count").alias("new_like_count"),
        (F.col("like_count").cast("long") - F.col("stored_like_count").cast("long"))
        .alias("delta"))


def late_comments(valid: DataFrame, success: DataFrame, comments: DataFrame) -> DataFrame:
    """New comments published before the newest stored comment of their video."""
    latest = comments.groupBy("video_id").agg(F.max("published_at").alias("stored_latest"))
    cands = (valid.join(success, PAIR_KEY, "left_semi")
             .join(comments.select("comment_id"), "comment_id", "left_anti")
             .join(latest, "video_id"))
    seq = F.struct(*[F.col(c) for c in LANDING_ORDER])
    first = cands.groupBy("comment_id").agg(F.min_by(
        F.struct("video_id", "crawl_id", "page_no", "published_at", "stored_latest"), seq)
        .alias("_f")).select("comment_id", "_f.*")
    return (first.where(F.col("published_at") < F.col("stored_latest"))
            .select("comment_id", "video_id", "crawl_id", "page_no", "published_at",
                    "stored_latest"))


def stale_scores(comments: DataFrame) -> DataFrame:
    """Labelled comments whose stored cleaned text no longer matches their text."""
    return (comments.where(F.col("sentiment_label").isNotNull())
            .select("comment_id", "video_id", "sentiment_label", "sentiment_score",
                    "cleaned_text", clean_text("text").alias("recleaned_text"))
            .where(~F.col("cleaned_text").eqNullSafe(F.col("recleaned_text"))))


def category_changes(comments: DataFrame, catalog_videos: DataFrame) -> DataFrame:
    """Videos whose stored comments carry two or more categories."""
    per = (comments.where(F.col("category").isNotNull())
           .groupBy("video_id", "category").agg(F.count(F.lit(1)).alias("n")))
    multi = (per.groupBy("video_id")
             .agg(F.sort_array(F.collect_list(F.struct("category", "n"))).alias("_c"))
             .where(F.size("_c") >= 2))
    return (multi.join(catalog_videos.select("video_id",
                                             F.col("category").alias("catalog_category")),
                       "video_id", "left")
            .select("video_id", F.col("_c.category").alias("categories"),
                    F.col("_c.n").alias("rows_per_category"), "catalog_category"))


def orphan_comments(comments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored videos that are no longer in the catalog, with their row counts."""
    per = comments.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count("sentiment_label").alias("labelled"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"))
    return per.join(catalog.select("video_id"), "video_id", "left_anti")


def gold_label_conflicts(gold: DataFrame) -> DataFrame:
    """Hand-labelled comments on which reviewers disagree."""
    per = gold.groupBy("comment_id").agg(
        F.array_sort(F.collect_set(normalized_label())).alias("labels"),
        F.count(F.lit(1)).alias("reviews"))
    conflicts = per.where(F.size("labels") >= 2)
    latest = latest_gold_labels(gold).withColumnRenamed("gold_label", "latest_label")
    return conflicts.join(latest, "comment_id").select("comment_id", "labels", "reviews",
                                                       "latest_label")


__all__ = ["duplicate_threads", "crawl_new_counts", "edited_comments", "like_count_changes",
           "late_comments", "stale_scores", "category_changes", "orphan_comments",
           "gold_label_conflicts"]
