"""Reports over the analysed comments.

Every report starts from `analyzed_comments` (stored rows with a sentiment
label), optionally narrowed by `filter_comments`, and ends in a small
aggregate. Aggregations are exact and keyed by low-cardinality columns, so
Spark combines them map-side and shuffles only partial results; top-k cuts
use a total order so that results never depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from murmur.functions.text import (
    format_count, format_pct, format_score, strip_ws, truncate_title, utc_date, utc_wall,
    word_count,
)

ALL = "All"
LABELS = ("positive", "neutral", "negative")
REPORT_COLUMNS = ["comment_id", "video_id", "category", "text", "like_count",
                  "published_at", "sentiment_label", "sentiment_score", "phrases"]
DEFAULT_START = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
STRONGLY_NEGATIVE_BELOW = -0.7


def analyzed_comments(comments: DataFrame) -> DataFrame:
    """Stored comments that have a sentiment label, with the report columns."""
    return comments.where(F.col("sentiment_label").isNotNull()).select(*REPORT_COLUMNS)


def filter_comments(analyzed: DataFrame, category: str = ALL, label: str = ALL) -> DataFrame:
    """Optional exact-match filters on category and label ('All' turns one off)."""
    out = analyzed
    if category != ALL:
        out = out.where(F.col("category") == F.lit(category))
    if label != ALL:
        out = out.where(F.col("sentiment_label") == F.lit(label))
    return out


def comments_since(analyzed: DataFrame, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Rows published at or after `start` (inclusive)."""
    return analyzed.where(F.col("published_at") >= F.lit(start))


def publish_day(c: str = "published_at") -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date(c)


def _share(count_col: str, total: Column) -> Column:
    return F.col(count_col) * F.lit(100.0) / total


def _label_pct(label: str) -> Column:
    return F.try_divide(F.count_if(F.col("sentiment_label") == label) * F.lit(100.0),
                        F.count(F.lit(1)))


def sentiment_kpis(filtered: DataFrame) -> DataFrame:
    """Total, percent of each label and mean score; total 0 and NULLs when empty."""
    return filtered.agg(
        F.count(F.lit(1)).alias("total"),
        _label_pct("positive").alias("positive_pct"),
        _label_pct("neutral").alias("neutral_pct"),
        _label_pct("negative").alias("negative_pct"),
        F.avg("sentiment_score").alias("avg_score"),
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """KPI row as display text."""
    return kpis.select(
        format_count("total").alias("total"),
        format_pct("positive_pct").alias("positive"),
        format_pct("neutral_pct").alias("neutral"),
        format_pct("negative_pct").alias("negative"),
        format_score("avg_score").alias("avg_score"),
    )


def sentiment_by_category(analyzed: DataFrame) -> DataFrame:
    """Comments per (category, label); NULL categories left out."""
    return (analyzed.where(F.col("category").isNotNull())
            .groupBy("category", "sentiment_label").agg(F.count(F.lit(1)).alias("comments")))


def sentiment_timeline(filtered: DataFrame, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Comments per (publish day, label) from `start`; gaps are not filled."""
    return (comments_since(filtered, start)
            .groupBy(publish_day().alias("day"), "sentiment_label")
            .agg(F.count(F.lit(1)).alias("comments")))


def video_stats(filtered: DataFrame) -> DataFrame:
    """Per video: comment count, mean score and its earliest non-null category.

    The category comes from the row with the smallest (published_at,
    comment_id) among rows that have one, so a video moved between categories
    reports where it started.
    """
    order_key = F.when(F.col("category").isNotNull(),
                       F.struct("published_at", "comment_id"))
    return filtered.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.min_by("category", order_key).alias("category"),
    )


def distinct_videos(filtered: DataFrame) -> DataFrame:
    """Number of distinct videos."""
    return filtered.agg(F.count_distinct("video_id").alias("videos"))


def sentiment_distribution(filtered: DataFrame) -> DataFrame:
    """Count and percent share of each label."""
    counts = filtered.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("comments"))
    # The window runs over the handful of label rows only.
    return counts.withColumn("share_pct",
                             _share("comments", F.sum("comments").over(Window.partitionBy())))


def category_distribution(analyzed: DataFrame) -> DataFrame:
    """Count and percent share of each non-null category."""
    counts = (analyzed.where(F.col("category").isNotNull())
              .groupBy("category").agg(F.count(F.lit(1)).alias("comments")))
    return counts.withColumn("share_pct",
                             _share("comments", F.sum("comments").over(Window.partitionBy())))


def filter_options(analyzed: DataFrame) -> DataFrame:
    """Filter choices: 'All' then the distinct categories / labels, ascending."""
    values = (analyzed.select(
        F.explode(F.array(
            F.struct(F.lit("category").alias("kind"), F.col("category").alias("value")),
            F.struct(F.lit("label").alias("kind"), F.col("sentiment_label").alias("value")),
        )).alias("o"))
        .select("o.kind", "o.value")
        .where(F.col("value").isNotNull())
        .distinct())
    ranked = values.withColumn(
        "position",
        (F.row_number().over(Window.partitionBy("kind").orderBy(F.col("value").cast("binary")))
         + 1).cast("int"))
    leads = ranked.select("kind").distinct().union(
        ranked.sparkSession.createDataFrame([("category",), ("label",)], "kind string")
    ).distinct().select("kind", F.lit(1).alias("position"), F.lit(ALL).alias("value"))
    return ranked.select("kind", "position", "value").unionByName(leads)


def _usable(phrase: Column, report_fillers: list[str]) -> Column:
    return ((word_count(phrase) >= 2) & (F.length(phrase) >= 5)
            & ~F.lower(strip_ws(phrase)).isin(sorted(set(report_fillers))))


def explode_phrases(analyzed: DataFrame, report_fillers: list[str],
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per usable stored phrase: 2+ words, 5+ characters, not a report filler.

    The phrase is output as stored; the filler test uses its lower-cased,
    trimmed form. Columns named in `carried` come along.
    """
    rows = (analyzed.select("comment_id", "video_id", "category", "sentiment_label", *carried,
                            F.explode("phrases").alias("phrase"))
            .where(F.col("phrase").isNotNull()))
    return rows.where(_usable(F.col("phrase"), report_fillers))


def distinct_phrases(report_fillers: list[str]) -> Column:
    """The usable phrases of a comment, lower-cased and trimmed, each once. Null for null lists."""
    usable = F.filter("phrases", lambda p: p.isNotNull() & _usable(p, report_fillers))
    return F.array_distinct(F.transform(usable, lambda p: F.lower(strip_ws(p))))


def phrases_by_sentiment(phrase_rows: DataFrame) -> DataFrame:
    """Occurrences of each phrase per label."""
    return (phrase_rows.groupBy("sentiment_label", "phrase")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def _top_k(counts: DataFrame, k: int, order: list[Column], select: list) -> DataFrame:
    """The first k rows by `order`, ranked 1..k (planned as a top-k, not a full sort)."""
    top = counts.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", *select))


def top_phrases(phrase_rows: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent phrases, ties by phrase ascending."""
    counts = phrase_rows.groupBy("phrase").agg(F.count(F.lit(1)).alias("occurrences"))
    return _top_k(counts, k, [F.desc("occurrences"), F.col("phrase").cast("binary")],
                  ["phrase", "occurrences"])


def top_videos(stats: DataFrame, titles: DataFrame, k: int = 12,
               title_length: int = 60) -> DataFrame:
    """The k videos with most comments, with full and shortened titles.

    `titles` maps video_id to a title (videos without one fall back to their
    id); it only meets the k winners, which are broadcast to it.
    """
    top = _top_k(stats, k, [F.desc("comment_count"), F.col("video_id").cast("binary")],
                 ["video_id", "comment_count", "avg_sentiment", "category"])
    wanted = titles.join(F.broadcast(top.select("video_id")), "video_id", "left_semi")
    joined = top.join(wanted, "video_id", "left")
    full = F.coalesce(F.col("title"), F.col("video_id"))
    return joined.select("rank", "video_id", "comment_count", "avg_sentiment", "category",
                         full.alias("title_full"),
                         truncate_title(full, title_length).alias("title_short"))


def volume_spikes(analyzed: DataFrame, k: int = 10) -> DataFrame:
    """The k publish days with most analysed comments, ties by earlier day."""
    counts = analyzed.groupBy(publish_day().alias("day")).agg(F.count(F.lit(1)).alias("comments"))
    return _top_k(counts, k, [F.desc("comments"), F.asc("day")], ["day", "comments"])


def video_daily_sentiment(analyzed: DataFrame) -> DataFrame:
    """Per video and publish day: count, count per label and mean score."""
    return analyzed.groupBy("video_id", publish_day().alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        *[F.count_if(F.col("sentiment_label") == lab).alias(lab) for lab in LABELS],
        F.avg("sentiment_score").alias("avg_score"),
    )


def video_label_counts(comments: DataFrame) -> DataFrame:
    """Stored comments per (video, label), old and new rows alike."""
    return (comments.where(F.col("sentiment_label").isNotNull())
            .groupBy("video_id", "sentiment_label").agg(F.count(F.lit(1)).alias("comments")))


def dataset_overview(comments: DataFrame) -> DataFrame:
    """Corpus size overall ('all') and per non-null category ('category')."""
    aggs = [F.count(F.lit(1)).alias("comments"),
            F.count_distinct("video_id").alias("videos"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published")]
    rolled = comments.rollup("category").agg(*aggs, F.grouping("category").alias("_g"))
    return (rolled.where((F.col("_g") == 1) | F.col("category").isNotNull())
            .select(F.when(F.col("_g") == 1, "all").otherwise("category").alias("level"),
                    "category", "comments", "videos", "first_published", "last_published"))


def label_summary(analyzed: DataFrame) -> DataFrame:
    """Per label: count, share, mean score and percent of strongly negative scores."""
    per = analyzed.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg("sentiment_score").alias("avg_score"),
        (F.count_if(F.col("sentiment_score") < STRONGLY_NEGATIVE_BELOW) * F.lit(100.0)
         / F.count(F.lit(1))).alias("below_minus_07_pct"),
    )
    return per.select("sentiment_label", "comments",
                      _share("comments", F.sum("comments").over(Window.partitionBy()))
                      .alias("share_pct"),
                      "avg_score", "below_minus_07_pct")


def category_summary(analyzed: DataFrame) -> DataFrame:
    """Per non-null category: count, share and mean score."""
    per = (analyzed.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("sentiment_score").alias("avg_score")))
    return per.select("category", "comments",
                      _share("comments", F.sum("comments").over(Window.partitionBy()))
                      .alias("share_pct"), "avg_score")


def category_extremes(stats: DataFrame) -> DataFrame:
    """Best and worst video of each category by mean score, and their gap."""
    usable = stats.where(F.col("avg_sentiment").isNotNull() & F.col("category").isNotNull())
    # Ties go to the smaller video id.
    video = F.struct("video_id", "avg_sentiment")
    per = usable.groupBy("category").agg(
        F.min_by(video, F.struct(-F.col("avg_sentiment"), "video_id")).alias("best"),
        F.min_by(video, F.struct("avg_sentiment", "video_id")).alias("worst"),
    )
    return per.select("category",
                      F.col("best.video_id").alias("best_video"),
                      F.col("best.avg_sentiment").alias("best_avg"),
                      F.col("worst.video_id").alias("worst_video"),
                      F.col("worst.avg_sentiment").alias("worst_avg"),
                      (F.col("best.avg_sentiment") - F.col("worst.avg_sentiment")).alias("spread"))


def volume_sentiment_corr(stats: DataFrame) -> DataFrame:
    """Pearson correlation of a video's comment count with its mean score.

    NULL with fewer than two videos or a constant column.
    """
    usable = stats.where(F.col("avg_sentiment").isNotNull())
    x = F.col("comment_count").cast("double")
    y = F.col("avg_sentiment")
    return usable.agg(
        F.count(F.lit(1)).alias("videos"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    ).select("videos",
             F.when((F.col("videos") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                    F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("correlation"))


def chronological_comments(comments: DataFrame) -> DataFrame:
    """Each comment's 1-based position in its video by (published_at, comment_id).

    Positions are computed with range partitioning (see `positions_within`),
    so the largest video is spread over many tasks.
    """
    from murmur.operators.ordering import positions_within

    return positions_within(comments.select("video_id", "comment_id", "published_at"),
                            "video_id", ["published_at", "comment_id"])


def approx_distinct_authors(comments: DataFrame, precision: int = 14) -> DataFrame:
    """Per video: exact comment count and a HyperLogLog estimate of distinct
    authors (2 ** `precision` registers at most), in bounded memory per video."""
    return comments.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.hll_sketch_estimate(F.hll_sketch_agg("author", F.lit(precision))).alias("authors"),
    )


def label_agreement(analyzed: DataFrame, gold: DataFrame) -> DataFrame:
    """Agreement of stored labels with the latest hand label of each comment."""
    latest = latest_gold_labels(gold)
    pairs = analyzed.select("comment_id", "sentiment_label").join(latest, "comment_id")
    agreed = (F.col("sentiment_label") == F.col("gold_label")).cast("int")
    per = pairs.groupBy("gold_label").agg(F.count(F.lit(1)).alias("compared"),
                                          F.sum(agreed).cast("long").alias("agreed"))
    overall = pairs.agg(F.lit("all").alias("gold_label"), F.count(F.lit(1)).alias("compared"),
                        F.coalesce(F.sum(agreed), F.lit(0)).cast("long").alias("agreed"))
    return (per.unionByName(overall)
            .withColumn("agreement", F.try_divide(F.col("agreed").cast("double"),
                                                  F.col("compared"))))


def normalized_label(c: str = "label") -> Column:
    """Hand label lower-cased and trimmed of white space."""
    return F.lower(strip_ws(c))


def latest_gold_labels(gold: DataFrame) -> DataFrame:
    """Per comment, the normalised label of its latest review (ties: reviewer, then label ascending)."""
    w = Window.partitionBy("comment_id").orderBy(F.desc("labelled_at"),
                                                 F.col("reviewer").cast("binary"), normalized_label())
    return (gold.select("comment_id", normalized_label().alias("gold_label"),
                        F.row_number().over(w).alias("_rn"))
            .where("_rn = 1").drop("_rn"))


def video_engagement(analyzed: DataFrame) -> DataFrame:
    """Per video and publish week (weeks start on Monday): analysed comments,
    likes and replies they gathered, and their mean score.

    `analyzed` is the stored rows with a label (all columns, reply_count included).
    """
    week = F.to_date(F.date_trunc("week", utc_wall("published_at")))
    return analyzed.groupBy("video_id", week.alias("week")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.coalesce(F.sum("like_count"), F.lit(0)).cast("long").alias("likes"),
        F.coalesce(F.sum("reply_count"), F.lit(0)).cast("long").alias("replies"),
        F.avg("sentiment_score").alias("avg_score"),
    )


def author_activity(comments: DataFrame) -> DataFrame:
    """Per non-null author: stored comments, distinct videos, labels of the
    analysed ones and the publish span, to spot accounts that flood videos."""
    return comments.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("video_id").alias("videos"),
        *[F.count_if(F.col("sentiment_label") == lab).alias(lab) for lab in LABELS],
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )


def phrase_trends(phrase_rows: DataFrame, k: int = 10) -> DataFrame:
    """Per category and publish week, the k most frequent usable phrases
    (ties by phrase), to see which topics rise.

    `phrase_rows` are explode_phrases rows that carry their publish `week`. The rank filter runs as a per-partition group limit before
    the shuffle, so no group is sorted whole.
    """
    counts = (phrase_rows.where(F.col("category").isNotNull())
              .groupBy("category", "week", "phrase")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    w = Window.partitionBy("category", "week").orderBy(F.desc("occurrences"), "phrase")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("category", "week", "rank", "phrase", "occurrences"))
