"""Jobs that learn from the comments: sentiment labels and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from murmur.operators import learned, reports as R, topics as T
from murmur.operators.wordlists import STOP, WordLists, read_word_list
from murmur.plans.landing import WHITE_SPACE
from murmur.session import shared_dir
from murmur.sources.tables import Tables


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned label for every stored comment; its agreement with the hand labels is written beside
    that of the stored labels."""
    t = Tables(spark, data_dir)
    path = shared_dir(spark, "learned-sentiment")
    learned.learned_sentiment(t.comments, R.latest_gold_labels(t.gold_labels)).write.parquet(f"{path}/labels")
    labels = spark.read.parquet(f"{path}/labels")
    agreement(labels, t).write.parquet(f"{path}/agreement")
    return labels


def agreement(labels: DataFrame, tables: Tables) -> DataFrame:
    """How often learned and stored labels equal the hand labels, per hand label and overall."""
    both = {"learned": labels.withColumnRenamed("predicted_label", "sentiment_label"), "stored": R.analyzed_comments(tables.comments)}
    rated = [R.label_agreement(rows, tables.gold_labels).select(F.lit(name).alias("labels"), "*") for name, rows in both.items()]
    return rated[0].unionByName(rated[1])


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics of all comments: their words, how many comments each has and how positive these are.

    The topic of every single comment is written as a table. The row without a topic counts comments
    that say nothing in the vocabulary.
    """
    t = Tables(spark, data_dir)
    worded = T.with_words(t.comments.select("comment_id", "cleaned_text", "sentiment_score"), read_word_list(t.word_lists, STOP))
    vocabulary, model = T.fit_topics(worded)
    path = shared_dir(spark, "comment-topics")
    T.assign_topics(worded, vocabulary, model).select("comment_id", "topic", "part", "sentiment_score").write.parquet(path)
    sizes = spark.read.parquet(path).groupBy("topic").agg(
        F.count("*").alias("comments"), F.avg("part").alias("avg_part"), F.avg("sentiment_score").alias("avg_score"))
    return sizes.join(T.topic_terms(vocabulary, model), "topic", "left").select("topic", "terms", "comments", "avg_part", "avg_score")


def lexicon_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the sentiment lexicon lacks, or values against the hand-labelled comments."""
    t = Tables(spark, data_dir)
    words = WordLists.from_table(t.word_lists)
    return learned.lexicon_review(t.comments, R.latest_gold_labels(t.gold_labels), t.lexicon,
                                  words.negator + words.booster_up + words.booster_down)


# Reference SQL (DuckDB) for the job above.

LEXICON_REVIEW_SQL = rf"""
WITH g AS (SELECT comment_id, lower(regexp_replace(label, '^{WHITE_SPACE}|{WHITE_SPACE}$', '', 'g')) AS label FROM gold_labels
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY labelled_at DESC, reviewer, lower(trim(label))) = 1),
     j AS (SELECT comment_id, label, lower(cleaned_text) AS text FROM comments JOIN g USING (comment_id)
           WHERE label IN ('positive', 'negative')),
     n AS (SELECT count_if(label = 'positive') AS p, count_if(label = 'negative') AS n FROM j),
     l AS (SELECT lower(token) AS word, arg_min(valence, token) AS valence FROM lexicon GROUP BY ALL),
     s AS (SELECT comment_id, label, unnest(string_split_regex(text, '{WHITE_SPACE}')) AS piece FROM j),
     w AS (SELECT DISTINCT comment_id, label, CASE WHEN piece IN (SELECT word FROM l) THEN piece
                  ELSE regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') END AS word FROM s),
     c AS (SELECT word, count_if(label = 'positive') AS positive, count_if(label = 'negative') AS negative FROM w
           WHERE word <> '' AND word NOT IN (SELECT word FROM word_lists WHERE list_name IN ('negator', 'booster_up', 'booster_down'))
           GROUP BY ALL),
     e AS (SELECT c.*, round(ln((positive + 0.5) / (p - positive + 0.5)) - ln((negative + 0.5) / (n - negative + 0.5)), 9) AS evidence,
                  1.96 * sqrt(1 / (positive + 0.5) + 1 / (p - positive + 0.5) + 1 / (negative + 0.5) + 1 / (n - negative + 0.5)) AS bound
           FROM c, n)
SELECT word, positive, negative, evidence, valence, CASE WHEN abs(evidence) <= bound THEN NULL WHEN valence IS NULL THEN 'add'
       WHEN valence * evidence < 0 THEN 'correct' END AS advice
FROM e LEFT JOIN l USING (word)
"""
