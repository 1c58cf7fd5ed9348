"""Text jobs over the stored table: sentiment, phrases, cloud terms, phrase sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from murmur.operators import reports as R
from murmur.operators.cloud import cloud_terms as _cloud_terms
from murmur.operators.phrases import key_phrases as _key_phrases, rank_phrases as _rank
from murmur.operators.sentiment import score_sentiment as _score
from murmur.operators.wordlists import REPORT_FILLER, WordLists, read_word_list
from murmur.sources.tables import Tables

# Items that a frequent-items sketch tracks, and sketches that share the phrases.
SKETCH_ITEMS = 10_000
SKETCH_BUCKETS = 32


def _keyed(t: Tables) -> DataFrame:
    return t.comments.select("comment_id", "cleaned_text").repartition("comment_id")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment score and label of every stored comment's cleaned text."""
    t = Tables(spark, data_dir)
    return _score(_keyed(t), t.lexicon, WordLists.from_table(t.word_lists))


def rank_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked candidate phrases of every stored comment."""
    t = Tables(spark, data_dir)
    return _rank(_keyed(t), WordLists.from_table(t.word_lists).stop)


def key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five key phrases of every stored comment."""
    t = Tables(spark, data_dir)
    return _key_phrases(_keyed(t), WordLists.from_table(t.word_lists))


def cloud_terms(spark: SparkSession, data_dir: str, category: str = R.ALL,
                label: str = R.ALL) -> DataFrame:
    """Word-cloud terms and weights per sentiment label."""
    t = Tables(spark, data_dir)
    words = WordLists.from_table(t.word_lists)
    rows = R.explode_phrases(R.filter_comments(R.analyzed_comments(t.comments), category, label),
                             words.report_filler)
    return _cloud_terms(rows, words.stop)


def approx_top_phrases(phrase_rows: DataFrame, k: int = 20,
                       items: int = SKETCH_ITEMS) -> DataFrame:
    """Approximate top-k phrases with mergeable frequent-items sketches.

    Phrases are dealt to buckets by hash and each bucket has a sketch of at most
    `items` counters, so memory is bounded whatever the number of distinct
    phrases, and an estimate is off by at most about 3.5 / items of its bucket's
    rows. Where no phrase stands out, the sketches name none; each bucket then
    offers its least phrase, counted once, so that k ranks are filled.
    """
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(max(SKETCH_BUCKETS, k)))
    top = phrase_rows.groupBy(bucket.alias("bucket")).agg(
        F.expr(f"approx_top_k(phrase, {int(k) * 4}, {int(items)})").alias("t"), F.min("phrase").alias("least"))
    est = (top.select(F.explode("t").alias("e")).select(F.col("e.item").alias("phrase"), F.col("e.count").alias("n"))
           .unionAll(top.where("least IS NOT NULL").select("least", F.lit(1).cast("long")))
           .groupBy("phrase").agg(F.max("n").alias("occurrences")))
    w = Window.orderBy(F.desc("occurrences"), "phrase")
    return (est.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("rank", "phrase", "occurrences"))


def approx_top_phrases_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Approximate twenty most frequent usable phrases of the whole corpus."""
    t = Tables(spark, data_dir)
    rows = R.explode_phrases(R.analyzed_comments(t.comments),
                             read_word_list(t.word_lists, REPORT_FILLER))
    return approx_top_phrases(rows, k)
