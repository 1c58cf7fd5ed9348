"""Findings about sentiment and attention, each with the figures that back it.

All of them start from sums per video or category and day, which Spark combines before it shuffles
anything, so later steps see as many rows as there are days, never comments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from murmur.functions.text import utc_date

BASE_DAYS, BASE_SCORES, ALERT_AT = 28, 30, 3.0
NORMAL_95 = 1.96


def _scored(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("sentiment_label").isNotNull() & F.col("sentiment_score").isNotNull())


def _sample_variance(n: Column, total: Column, squares: Column) -> Column:
    return F.greatest((squares - total * total / n) / (n - 1), F.lit(0.0))


def sentiment_alerts(comments: DataFrame, base_days: int = BASE_DAYS, least_scores: int = BASE_SCORES,
                     at: float = ALERT_AT) -> DataFrame:
    """Days on which a video's mean score lies `at` or more standard errors from its own recent past.

    The past of a day is the `base_days` calendar days before it. It needs `least_scores` scores that are
    not all equal. Sums, squares and extremes of each day are enough to combine any run of days, so the
    moving window passes over days only.
    """
    score = F.col("sentiment_score")
    days = _scored(comments).groupBy("video_id", utc_date("published_at").alias("day")).agg(
        F.count("*").alias("comments"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"),
        F.min(score).alias("low"), F.max(score).alias("high"))
    past = Window.partitionBy("video_id").orderBy(F.unix_date("day")).rangeBetween(-base_days, -1)
    n, total, squares = (F.sum(c).over(past) for c in ("comments", "total", "squares"))
    based = days.select(
        "video_id", "day", "comments", (F.col("total") / F.col("comments")).alias("avg_score"), n.alias("n"),
        (total / n).alias("baseline_avg"), _sample_variance(n, total, squares).alias("variance"),
        (F.min("low").over(past) < F.max("high").over(past)).alias("varied"))
    error = F.sqrt(F.col("variance") / F.col("comments"))
    deviation = F.try_divide(F.col("avg_score") - F.col("baseline_avg"), error)
    return (based.where((F.col("n") >= least_scores) & F.col("varied")).withColumn("deviation", deviation)
            .where(F.abs("deviation") >= at).select("video_id", "day", "comments", "avg_score", "baseline_avg", "deviation"))


def category_contrasts(comments: DataFrame) -> DataFrame:
    """Difference in mean score of every two categories, with its standard error and 95% interval.

    A category needs two scores. The pairs are made from one row that holds a few numbers per category.
    """
    per = (_scored(comments).where(F.col("category").isNotNull()).groupBy("category")
           .agg(F.avg("sentiment_score").alias("mean"), F.var_samp("sentiment_score").alias("variance"), F.count("*").alias("n"))
           .where("n > 1"))
    listed = per.agg(F.array_sort(F.collect_list(F.struct("category", "mean", (F.col("variance") / F.col("n")).alias("error")))).alias("all"))
    pairs = (listed.select("all", F.posexplode("all").alias("at", "a"))
             .select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b")))
    error = F.sqrt(F.col("a.error") + F.col("b.error"))
    return (pairs.select(F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b"),
                         (F.col("a.mean") - F.col("b.mean")).alias("difference"), error.alias("std_error"))
            .withColumn("low", F.col("difference") - NORMAL_95 * F.col("std_error"))
            .withColumn("high", F.col("difference") + NORMAL_95 * F.col("std_error"))
            .withColumn("differs", (F.col("low") > 0) | (F.col("high") < 0)))


def attention_span(comments: DataFrame) -> DataFrame:
    """Per video its peak day, and the days from its first comment until half and nine tenths were in."""
    days = comments.groupBy("video_id", utc_date("published_at").alias("day")).agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("video_id").orderBy("day"))
    whole = F.sum("n").over(Window.partitionBy("video_id"))
    days = days.withColumn("so_far", so_far).withColumn("whole", whole)

    def reached(tenths: int) -> Column:
        first = F.min(F.when(10 * F.col("so_far") >= tenths * F.col("whole"), F.col("day")))
        return F.date_diff(first, F.min("day"))

    return days.groupBy("video_id").agg(
        F.sum("n").alias("comments"), F.min("day").alias("first_day"),
        F.min_by("day", F.struct(-F.col("n"), "day")).alias("peak_day"), F.max("n").alias("peak_comments"),
        reached(5).alias("days_to_half"), reached(9).alias("days_to_90_pct"))


def sentiment_shift(comments: DataFrame) -> DataFrame:
    """Change of each category's monthly mean score, split into changed opinions and a changed mix of videos.

    opinion_part weighs the change of each video's mean by the average of its shares in the two months;
    mix_part is the rest. Months whose predecessor has no scores are left out.
    """
    month = F.trunc(utc_date("published_at"), "month")
    videos = (_scored(comments).where(F.col("category").isNotNull()).groupBy("category", month.alias("month"), "video_id")
              .agg(F.count("*").alias("n"), F.sum("sentiment_score").alias("total")))
    months = videos.groupBy("category", "month").agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))

    def following(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(*[c for c in df.columns if c not in ("month", *names)], F.add_months("month", 1).alias("month"),
                         *[F.col(c).alias(f"old_{c}") for c in names])

    months = months.join(following(months, ["all_n", "all_total"]), ["category", "month"])
    both = (videos.join(following(videos, ["n", "total"]), ["category", "month", "video_id"])
            .join(months, ["category", "month"]))
    opinion = ((F.col("total") / F.col("n") - F.col("old_total") / F.col("old_n"))
               * (F.col("n") / F.col("all_n") + F.col("old_n") / F.col("old_all_n")) / 2)
    parts = both.groupBy("category", "month").agg(F.sum(opinion).alias("opinion"))
    change = F.col("all_total") / F.col("all_n") - F.col("old_all_total") / F.col("old_all_n")
    opinion_part = F.coalesce("opinion", F.lit(0.0))
    return months.join(parts, ["category", "month"], "left").select(
        "category", "month", F.round(change, 12).alias("change"), F.round(opinion_part, 12).alias("opinion_part"),
        F.round(change - opinion_part, 12).alias("mix_part"))


def commenter_retention(comments: DataFrame) -> DataFrame:
    """Of the authors who first wrote in a week, how many wrote again in each later week.

    Every week up to the newest one has a row, also if nobody of the group wrote in it.
    """
    week = F.to_date(F.date_trunc("week", utc_date("published_at")))
    active = comments.where(F.col("author").isNotNull()).select("author", week.alias("week")).distinct()
    first = active.groupBy("author").agg(F.min("week").alias("first_week"))
    seen = active.join(first, "author").groupBy("first_week", "week").agg(F.count("*").alias("active"))
    # One row per pair of weeks by now, so this window is small.
    seen = seen.withColumn("newest", F.max("week").over(Window.partitionBy()))
    groups = seen.where("week = first_week").select(
        "first_week", F.col("active").alias("commenters"),
        F.explode(F.expr("sequence(first_week, newest, interval 7 days)")).alias("week"))
    written = F.coalesce("active", F.lit(0))
    return groups.join(seen.drop("newest"), ["first_week", "week"], "left").select(
        "first_week", (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later"), "commenters",
        written.alias("active"), (written / F.col("commenters")).alias("share"))


def shared_audiences(comments: DataFrame) -> DataFrame:
    """Pairs of videos with common commenters: both audiences, the common part and its share of the two together.

    An author brings a pair for every two videos under which they wrote, so even one who wrote everywhere
    brings no more rows than the result has.
    """
    audience = comments.where(F.col("author").isNotNull() & F.col("video_id").isNotNull()).select("author", "video_id").distinct()
    sizes = audience.groupBy("video_id").agg(F.count("*").alias("n"))
    left = audience.select("author", F.col("video_id").alias("video_a"))
    right = audience.select("author", F.col("video_id").alias("video_b"))
    pairs = (left.join(right, "author").where("video_a < video_b").groupBy("video_a", "video_b").agg(F.count("*").alias("shared"))
             .join(sizes.toDF("video_a", "authors_a"), "video_a").join(sizes.toDF("video_b", "authors_b"), "video_b"))
    return pairs.select("video_a", "video_b", "authors_a", "authors_b", "shared",
                        (F.col("shared") / (F.col("authors_a") + F.col("authors_b") - F.col("shared"))).alias("overlap"))
