"""Findings over the stored comments of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import insights as N
from murmur.sources.tables import read_table


def sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a video's sentiment departs from its own recent past."""
    return N.sentiment_alerts(read_table(spark, data_dir, "comments"))


def category_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether categories differ in mean sentiment beyond chance."""
    return N.category_contrasts(read_table(spark, data_dir, "comments"))


def attention_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast attention to each video fades."""
    return N.attention_span(read_table(spark, data_dir, "comments"))


def sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change of sentiment by changed opinions and by a changed mix of videos."""
    return N.sentiment_shift(read_table(spark, data_dir, "comments"))


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's first-time commenters write again."""
    return N.commenter_retention(read_table(spark, data_dir, "comments"))


def shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which videos draw the same commenters."""
    return N.shared_audiences(read_table(spark, data_dir, "comments"))


# Reference SQL (DuckDB) for the jobs above.

_SCORED = """(SELECT *, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day FROM comments
              WHERE sentiment_label IS NOT NULL AND sentiment_score IS NOT NULL)"""

SENTIMENT_ALERTS_SQL = f"""
WITH days AS (SELECT video_id, day, count(*) AS comments, avg(sentiment_score) AS avg_score FROM {_SCORED} s GROUP BY ALL),
     based AS (SELECT d.video_id, d.day, d.comments, d.avg_score, avg(s.sentiment_score) AS baseline_avg,
                      (d.avg_score - avg(s.sentiment_score)) / (stddev_samp(s.sentiment_score) / sqrt(d.comments)) AS deviation
               FROM days d JOIN {_SCORED} s ON s.video_id = d.video_id AND s.day BETWEEN d.day - 28 AND d.day - 1
               GROUP BY d.video_id, d.day, d.comments, d.avg_score HAVING count(*) >= 30 AND min(s.sentiment_score) < max(s.sentiment_score))
SELECT * FROM based WHERE abs(deviation) >= 3
"""

CATEGORY_CONTRASTS_SQL = f"""
WITH c AS (SELECT category, avg(sentiment_score) AS m, var_samp(sentiment_score) / count(*) AS e FROM {_SCORED} s
           WHERE category IS NOT NULL GROUP BY category HAVING count(*) > 1),
     d AS (SELECT a.category AS category_a, b.category AS category_b, a.m - b.m AS difference, sqrt(a.e + b.e) AS std_error
           FROM c a JOIN c b ON a.category < b.category)
SELECT *, difference - 1.96 * std_error AS low, difference + 1.96 * std_error AS high,
       difference - 1.96 * std_error > 0 OR difference + 1.96 * std_error < 0 AS differs FROM d
"""

ATTENTION_SPAN_SQL = """
WITH d AS (SELECT video_id, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM comments GROUP BY ALL),
     w AS (SELECT *, sum(n) OVER (PARTITION BY video_id ORDER BY day) AS so_far, sum(n) OVER (PARTITION BY video_id) AS whole FROM d)
SELECT video_id, CAST(sum(n) AS BIGINT) AS comments, min(day) AS first_day, arg_max(day, (n, -epoch(day))) AS peak_day,
       max(n) AS peak_comments, CAST(min(day) FILTER (so_far * 2 >= whole) - min(day) AS INTEGER) AS days_to_half,
       CAST(min(day) FILTER (so_far * 10 >= whole * 9) - min(day) AS INTEGER) AS days_to_90_pct
FROM w GROUP BY video_id
"""

SENTIMENT_SHIFT_SQL = f"""
WITH s AS (SELECT *, date_trunc('month', day)::DATE AS month FROM {_SCORED} s WHERE category IS NOT NULL),
     m AS (SELECT category, month, avg(sentiment_score) AS mean, count(*) AS n FROM s GROUP BY ALL),
     v AS (SELECT category, month, video_id, avg(sentiment_score) AS mean, count(*) AS n FROM s GROUP BY ALL),
     o AS (SELECT a.category, a.month, sum((a.mean - b.mean) * (a.n / ma.n + b.n / mb.n) / 2) AS opinion
           FROM v a JOIN v b ON b.category = a.category AND b.video_id = a.video_id AND b.month + INTERVAL 1 MONTH = a.month
           JOIN m ma ON ma.category = a.category AND ma.month = a.month
           JOIN m mb ON mb.category = b.category AND mb.month = b.month GROUP BY ALL)
SELECT a.category, a.month, round(a.mean - b.mean, 12) AS change, round(coalesce(o.opinion, 0), 12) AS opinion_part,
       round(a.mean - b.mean - coalesce(o.opinion, 0), 12) AS mix_part
FROM m a JOIN m b ON b.category = a.category AND b.month + INTERVAL 1 MONTH = a.month
LEFT JOIN o ON o.category = a.category AND o.month = a.month
"""

COMMENTER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT author, date_trunc('week', published_at AT TIME ZONE 'UTC')::DATE AS week
           FROM comments WHERE author IS NOT NULL),
     f AS (SELECT author, min(week) AS first_week FROM a GROUP BY author),
     g AS (SELECT first_week, count(*) AS commenters FROM f GROUP BY ALL),
     w AS (SELECT first_week, commenters,
                  unnest(generate_series(0, CAST(((SELECT max(week) FROM a) - first_week) / 7 AS BIGINT))) AS later FROM g),
     n AS (SELECT first_week, (week - first_week) // 7 AS later, count(*) AS active FROM a JOIN f USING (author) GROUP BY ALL)
SELECT first_week, CAST(later AS INTEGER) AS weeks_later, commenters, coalesce(active, 0) AS active,
       coalesce(active, 0) / commenters AS share
FROM w LEFT JOIN n USING (first_week, later)
"""

SHARED_AUDIENCES_SQL = """
WITH a AS (SELECT DISTINCT author, video_id FROM comments WHERE author IS NOT NULL),
     n AS (SELECT video_id, count(*) AS n FROM a GROUP BY ALL),
     p AS (SELECT x.video_id AS video_a, y.video_id AS video_b, count(*) AS shared
           FROM a x JOIN a y ON x.author = y.author AND x.video_id < y.video_id GROUP BY ALL)
SELECT video_a, video_b, na.n AS authors_a, nb.n AS authors_b, shared, shared / (na.n + nb.n - shared) AS overlap
FROM p JOIN n na ON na.video_id = video_a JOIN n nb ON nb.video_id = video_b
"""
