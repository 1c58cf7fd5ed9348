"""What people discuss: bursts of attention and their drivers, phrases said together, comments to quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from murmur.functions.text import distinct_words, utc_date
from murmur.operators.reports import distinct_phrases

BASE_DAYS, LEAST_TOGETHER, QUOTES, QUOTABLE_WORDS = 28, 5, 5, 5


def _driver(daily: DataFrame, roles: DataFrame, value: str) -> DataFrame:
    """(first_day, value): of the values seen in a burst, the one whose daily comments grew most.

    Growth is compared in whole numbers, so ties are exact; the least value wins them.
    """
    inside = F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0))
    before = F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n")))
    grown = (daily.join(roles, "day").groupBy("first_day", "length", value)
             .agg(inside.alias("inside"), (inside * BASE_DAYS - before * F.col("length")).alias("growth")).where("inside > 0"))
    return grown.groupBy("first_day").agg(F.min_by(value, F.struct(-F.col("growth"), value)).alias(value))


def attention_bursts(comments: DataFrame, report_fillers: list[str]) -> DataFrame:
    """Runs of days with more than twice the mean comments of the 28 days before, and what drove them.

    The first 28 days have no such past. driver_video and driver_phrase gained most daily comments against
    the 28 days before the burst; a phrase counts once per comment and is null if the burst has none.
    """
    day = utc_date("published_at").alias("day")
    videos = comments.groupBy("video_id", day).agg(F.count("*").alias("n"))
    phrases = (comments.select(day, F.explode(distinct_phrases(report_fillers)).alias("phrase"))
               .groupBy("phrase", "day").agg(F.count("*").alias("n")))
    # One row per calendar day from here on, so windows without a partition are small.
    days = videos.groupBy("day").agg(F.sum("n").alias("n"))
    past = Window.orderBy(F.unix_date("day")).rangeBetween(-BASE_DAYS, -1)
    busy = (days.withColumn("base", F.coalesce(F.sum("n").over(past), F.lit(0)))
            .withColumn("earliest", F.min("day").over(Window.partitionBy()))
            .where((F.date_diff("day", "earliest") >= BASE_DAYS) & (BASE_DAYS * F.col("n") > 2 * F.col("base"))))
    run = F.unix_date("day") - F.row_number().over(Window.orderBy("day"))
    bursts = busy.withColumn("run", run).groupBy("run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.min_by("day", F.struct(-F.col("n"), "day")).alias("peak_day"), F.sum("n").alias("comments")).drop("run")
    # Each day of a burst and of its past; a day can lie in the past of several bursts.
    roles = bursts.select(
        "first_day", (F.date_diff("last_day", "first_day") + 1).alias("length"),
        F.explode(F.sequence(F.date_sub("first_day", BASE_DAYS), F.col("last_day"))).alias("day")
    ).withColumn("inside", F.col("day") >= F.col("first_day"))
    return (bursts.join(_driver(videos, roles, "video_id"), "first_day", "left")
            .join(_driver(phrases, roles, "phrase"), "first_day", "left")
            .select("first_day", "last_day", "peak_day", "comments", F.col("video_id").alias("driver_video"),
                    F.col("phrase").alias("driver_phrase")))


def phrase_links(analyzed: DataFrame, report_fillers: list[str], min_comments: int = LEAST_TOGETHER) -> DataFrame:
    """Pairs of phrases that share `min_comments` comments or more, and more than chance would give.

    lift compares their common comments with those expected if the phrases were independent. Pairs are made
    inside one comment's short list, so rows grow with the comments only.
    """
    listed = analyzed.select("sentiment_score", F.array_sort(distinct_phrases(report_fillers)).alias("all")).where(F.size("all") > 0)
    total = listed.agg(F.count("*").alias("total"))
    single = listed.select(F.explode("all").alias("phrase")).groupBy("phrase").agg(F.count("*").alias("n")).where(F.col("n") >= min_comments)
    pairs = (listed.select("sentiment_score", "all", F.posexplode("all").alias("at", "phrase_a"))
             .select("sentiment_score", "phrase_a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("phrase_b"))
             .groupBy("phrase_a", "phrase_b").agg(F.count("*").alias("comments"), F.avg("sentiment_score").alias("avg_score"))
             .where(F.col("comments") >= min_comments))
    lift = F.col("comments").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))
    # `total` is one row.
    return (pairs.join(single.toDF("phrase_a", "n_a"), "phrase_a").join(single.toDF("phrase_b", "n_b"), "phrase_b")
            .join(F.broadcast(total)).withColumn("lift", lift).where("lift > 1")
            .select("phrase_a", "phrase_b", "comments", "lift", F.round("avg_score", 9).alias("avg_score")))


def typical_comments(comments: DataFrame, quotes: int = QUOTES) -> DataFrame:
    """The comments of each category and label whose words best set the group apart from all others.

    A word weighs the share of the group's comments that hold it minus its share of all comments. A comment's
    typicality is the mean weight of its words. It needs five words; of comments with the same words in
    one group, the least comment_id speaks for all.
    """
    group = ["category", "sentiment_label"]
    grouped = comments.where(F.col("category").isNotNull() & F.col("sentiment_label").isNotNull())
    # Equal sets of words travel once, with their number.
    sets = (grouped.select(*group, "comment_id", F.array_sort(distinct_words("cleaned_text")).alias("words"))
            .groupBy(*group, "words").agg(F.min("comment_id").alias("comment_id"), F.count("*").alias("n")))
    sizes = grouped.groupBy(*group).agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("whole", F.sum("size").over(Window.partitionBy()))
    held = sets.select(*group, "n", F.explode("words").alias("word")).groupBy("word", *group).agg(F.sum("n").alias("n"))
    everywhere = held.groupBy("word").agg(F.sum("n").alias("everywhere"))
    weights = held.join(everywhere, "word").join(sizes, group).select(
        "word", *group, (F.col("n") / F.col("size") - F.col("everywhere") / F.col("whole")).alias("weight"))
    words = sets.where(F.size("words") >= QUOTABLE_WORDS).select(*group, "comment_id", F.explode("words").alias("word"))
    judged = (words.join(weights, ["word", *group]).groupBy(*group, "comment_id")
              .agg(F.round(F.avg("weight"), 9).alias("typicality")))
    best = Window.partitionBy(*group).orderBy(F.desc("typicality"), "comment_id")
    chosen = judged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= quotes)
    return chosen.join(comments.select("comment_id", "cleaned_text"), "comment_id").select(
        *group, "rank", "comment_id", "cleaned_text", "typicality")
