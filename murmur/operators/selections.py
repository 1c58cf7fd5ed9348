"""All reports of the comment page for every choice of its filters, from one pass over the comments.

A selection is a category or 'All' with a label or 'All'. Comments are first counted at the finest grain
(category, label and what a report groups by). Only those counts are dealt to the up to four selections that they
belong to, so the comments are neither scanned nor shuffled once per selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from murmur.functions.text import truncate_title, utc_date
from murmur.operators.cloud import cloud_terms
from murmur.operators.reports import ALL

FILTERS = ["category", "label"]


def _choices(value: str) -> Column:
    return F.array_distinct(F.array_compact(F.array(F.col(value), F.lit(ALL))))


def _selected(counts: DataFrame) -> DataFrame:
    """Each row once for every selection that it belongs to; its label stays as `sentiment_label`."""
    return (counts.withColumn("label", F.explode(_choices("sentiment_label")))
            .withColumn("category", F.explode(_choices("category"))))


def every_selection(analyzed: DataFrame) -> DataFrame:
    """Every category with every label, each led by 'All', also those that no comment matches."""
    return analyzed.agg(*[F.array_union(F.array(F.lit(ALL)), F.collect_set(source)).alias(name)
                          for source, name in (("category", "category"), ("sentiment_label", "label"))]).select(
        F.explode("category").alias("category"), "label").select("category", F.explode("label").alias("label"))


def _best(counts: DataFrame, k: int, order: list[Column]) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*FILTERS).orderBy(*order)).cast("int")
    return counts.withColumn("rank", rank).where(F.col("rank") <= k)


def daily_counts(analyzed: DataFrame) -> DataFrame:
    """(category, label, day, sentiment_label, comments) of every selection."""
    days = analyzed.groupBy("category", "sentiment_label", utc_date("published_at").alias("day")).agg(F.count("*").alias("n"))
    return _selected(days).groupBy(*FILTERS, "day", "sentiment_label").agg(F.sum("n").alias("comments"))


def video_figures(analyzed: DataFrame) -> DataFrame:
    """Per selection and video: comments, of each label too, mean score and the video's earliest category."""
    first = F.when(F.col("category").isNotNull(), F.struct("published_at", "comment_id", "category"))
    videos = analyzed.withColumn("first", first).groupBy("category", "sentiment_label", "video_id").agg(
        F.count("*").alias("n"), F.sum("sentiment_score").alias("total"), F.count("sentiment_score").alias("scores"),
        F.min("first").alias("first"))
    return _selected(videos).groupBy(*FILTERS, "video_id").agg(
        F.sum("n").alias("comment_count"), F.sum("total").alias("total"), F.sum("scores").alias("scores"),
        *[F.sum(F.when(F.col("sentiment_label") == name, F.col("n")).otherwise(0)).alias(name)
          for name in ("positive", "neutral", "negative")],
        F.min("first")["category"].alias("video_category"))


def top_videos(figures: DataFrame, titles: DataFrame, k: int = 12, title_length: int = 60) -> DataFrame:
    """The k most discussed videos of every selection, with titles."""
    best = _best(figures, k, [F.desc("comment_count"), F.asc("video_id")])
    title = F.coalesce("title", "video_id")
    return best.join(titles, "video_id", "left").select(
        *FILTERS, "rank", "video_id", "comment_count", F.try_divide("total", "scores").alias("avg_sentiment"), "video_category",
        title.alias("title_full"), truncate_title(title, title_length).alias("title_short"))


def top_phrases(phrase_rows: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent phrases of every selection."""
    counts = phrase_rows.groupBy("category", "sentiment_label", "phrase").agg(F.count("*").alias("n"))
    counts = _selected(counts).groupBy(*FILTERS, "phrase").agg(F.sum("n").alias("occurrences"))
    return _best(counts, k, [F.desc("occurrences"), F.asc("phrase")]).select(*FILTERS, "rank", "phrase", "occurrences")


def cloud_of_selections(phrase_rows: DataFrame, stop_words: list[str]) -> DataFrame:
    """Word-cloud terms per sentiment label of every selection.

    A label's terms depend on the category alone, so each (category, sentiment label) is one group of
    `cloud_terms` and serves the selections with and without that label.
    """
    grouped = phrase_rows.select(F.explode(_choices("category")).alias("category"), "sentiment_label", "phrase").select(
        F.struct("category", "sentiment_label").alias("sentiment_label"), "phrase")
    terms = cloud_terms(grouped, stop_words)
    group = F.col("sentiment_label")
    return terms.select(group["category"].alias("category"), F.explode(F.array(F.lit(ALL), group["sentiment_label"])).alias("label"),
                        group["sentiment_label"].alias("sentiment_label"), "rank", "term", "count", "weight")


def headline_figures(selections: DataFrame, figures: DataFrame, phrases: DataFrame) -> DataFrame:
    """One row per selection: total, label shares, mean score, videos, top phrase and top video.

    Where nothing matches, total and videos are 0 and the rest is null.
    """
    total = F.sum("comment_count")
    kpis = figures.groupBy(*FILTERS).agg(
        total.alias("total"), *[(100.0 * F.sum(c) / total).alias(f"{c}_pct") for c in ("positive", "neutral", "negative")],
        F.try_divide(F.sum("total"), F.sum("scores")).alias("avg_score"), F.count("*").alias("videos"),
        F.min(F.struct(-F.col("comment_count"), "video_id"))["video_id"].alias("top_video"))
    first = phrases.where("rank = 1").select(*FILTERS, F.col("phrase").alias("top_phrase"))
    return (selections.join(kpis, FILTERS, "left").join(first, FILTERS, "left")
            .select(*FILTERS, F.coalesce("total", F.lit(0)).alias("total"), "positive_pct", "neutral_pct", "negative_pct",
                    "avg_score", F.coalesce("videos", F.lit(0)).alias("videos"), "top_phrase", "top_video"))
