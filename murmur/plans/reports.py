"""Report jobs over the stored comments table of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from murmur.functions.text import utc_wall
from murmur.operators import reports as R
from murmur.operators.phrases import reselect_stored_phrases
from murmur.operators.wordlists import REPORT_FILLER, EXTRACT_FILLER, read_word_list
from murmur.sources.landed import latest_titles
from murmur.sources.tables import Tables


def _analyzed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.analyzed_comments(Tables(spark, data_dir).comments)


def _filtered(spark, data_dir, category=R.ALL, label=R.ALL) -> DataFrame:
    return R.filter_comments(_analyzed(spark, data_dir), category, label)


def _phrase_rows(spark, data_dir, category=R.ALL, label=R.ALL) -> DataFrame:
    t = Tables(spark, data_dir)
    fillers = read_word_list(t.word_lists, REPORT_FILLER)
    return R.explode_phrases(R.filter_comments(R.analyzed_comments(t.comments), category, label),
                             fillers)


def analyzed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysed view behind every report."""
    return _analyzed(spark, data_dir)


def filter_comments(spark: SparkSession, data_dir: str, category: str = R.ALL,
                    label: str = R.ALL) -> DataFrame:
    """Analysed comments narrowed by the report filters."""
    return _filtered(spark, data_dir, category, label)


def comments_since(spark: SparkSession, data_dir: str,
                   start: dt.datetime = R.DEFAULT_START) -> DataFrame:
    """Analysed comments published from `start` on."""
    return R.comments_since(_analyzed(spark, data_dir), start)


def sentiment_kpis(spark, data_dir, category=R.ALL, label=R.ALL) -> DataFrame:
    """Headline figures of the filtered comments."""
    return R.sentiment_kpis(_filtered(spark, data_dir, category, label))


def format_kpis(spark, data_dir, category=R.ALL, label=R.ALL) -> DataFrame:
    """Headline figures as display text."""
    return R.format_kpis(R.sentiment_kpis(_filtered(spark, data_dir, category, label)))


def sentiment_by_category(spark, data_dir) -> DataFrame:
    """Comments per category and label (filters do not apply)."""
    return R.sentiment_by_category(_analyzed(spark, data_dir))


def sentiment_timeline(spark, data_dir, category=R.ALL, label=R.ALL,
                       start: dt.datetime = R.DEFAULT_START) -> DataFrame:
    """Daily comments per label since `start`."""
    return R.sentiment_timeline(_filtered(spark, data_dir, category, label), start)


def video_stats(spark, data_dir, category=R.ALL, label=R.ALL) -> DataFrame:
    """Per-video count, mean score and category."""
    return R.video_stats(_filtered(spark, data_dir, category, label))


def distinct_videos(spark, data_dir, category=R.ALL, label=R.ALL) -> DataFrame:
    """Number of videos among the filtered comments."""
    return R.distinct_videos(_filtered(spark, data_dir, category, label))


def sentiment_distribution(spark, data_dir, category=R.ALL, label=R.ALL) -> DataFrame:
    """Count and share per label."""
    return R.sentiment_distribution(_filtered(spark, data_dir, category, label))


def category_distribution(spark, data_dir) -> DataFrame:
    """Count and share per category (filters do not apply)."""
    return R.category_distribution(_analyzed(spark, data_dir))


def filter_options(spark, data_dir) -> DataFrame:
    """Choices of the report filters."""
    return R.filter_options(_analyzed(spark, data_dir))


def explode_phrases(spark, data_dir) -> DataFrame:
    """One row per usable stored phrase of the analysed comments."""
    return _phrase_rows(spark, data_dir)


def phrases_by_sentiment(spark, data_dir, category=R.ALL, label=R.ALL) -> DataFrame:
    """Phrase occurrences per label."""
    return R.phrases_by_sentiment(_phrase_rows(spark, data_dir, category, label))


def top_phrases(spark, data_dir, category=R.ALL, label=R.ALL, k: int = 20) -> DataFrame:
    """The k most frequent usable phrases."""
    return R.top_phrases(_phrase_rows(spark, data_dir, category, label), k)


def top_videos(spark, data_dir, category=R.ALL, label=R.ALL, k: int = 12) -> DataFrame:
    """The k most discussed videos with full and display titles."""
    t = Tables(spark, data_dir)
    stats = R.video_stats(R.filter_comments(R.analyzed_comments(t.comments), category, label))
    # Every top video has stored comments, so its title is the latest good
    # response title or its id: no need to list all known videos.
    return R.top_videos(stats, latest_titles(t.video_responses), k)


def volume_spikes(spark, data_dir, k: int = 10) -> DataFrame:
    """The k busiest publish days."""
    return R.volume_spikes(_analyzed(spark, data_dir), k)


def video_daily_sentiment(spark, data_dir) -> DataFrame:
    """Per video and day: counts per label and mean score."""
    return R.video_daily_sentiment(_analyzed(spark, data_dir))


def video_label_counts(spark, data_dir) -> DataFrame:
    """Stored comments per video and label."""
    return R.video_label_counts(Tables(spark, data_dir).comments)


def dataset_overview(spark, data_dir) -> DataFrame:
    """Corpus size overall and per category."""
    return R.dataset_overview(Tables(spark, data_dir).comments)


def label_summary(spark, data_dir) -> DataFrame:
    """Per label: count, share, mean score, share of strongly negative scores."""
    return R.label_summary(_analyzed(spark, data_dir))


def category_summary(spark, data_dir) -> DataFrame:
    """Per category: count, share and mean score."""
    return R.category_summary(_analyzed(spark, data_dir))


def category_extremes(spark, data_dir) -> DataFrame:
    """Best and worst video per category."""
    return R.category_extremes(R.video_stats(_analyzed(spark, data_dir)))


def volume_sentiment_corr(spark, data_dir) -> DataFrame:
    """Correlation of video volume with mean score."""
    return R.volume_sentiment_corr(R.video_stats(_analyzed(spark, data_dir)))


def chronological_comments(spark, data_dir) -> DataFrame:
    """Position of each comment in its video's publish order."""
    return R.chronological_comments(Tables(spark, data_dir).comments)


def approx_distinct_authors(spark, data_dir) -> DataFrame:
    """Per video: comments and approximate distinct authors."""
    return R.approx_distinct_authors(Tables(spark, data_dir).comments)


def label_agreement(spark, data_dir) -> DataFrame:
    """Agreement of stored labels with the hand-labelled sample."""
    t = Tables(spark, data_dir)
    return R.label_agreement(R.analyzed_comments(t.comments), t.gold_labels)


def select_key_phrases(spark, data_dir) -> DataFrame:
    """Stored phrase lists with the five-phrase selection applied again."""
    t = Tables(spark, data_dir)
    return reselect_stored_phrases(t.comments, read_word_list(t.word_lists, EXTRACT_FILLER))


def video_engagement(spark, data_dir) -> DataFrame:
    """Weekly comments, likes, replies and mean score per video."""
    comments = Tables(spark, data_dir).comments
    return R.video_engagement(comments.where(comments.sentiment_label.isNotNull()))


def author_activity(spark, data_dir) -> DataFrame:
    """Per-author volume, spread over videos and label mix."""
    return R.author_activity(Tables(spark, data_dir).comments)


def phrase_trends(spark, data_dir, k: int = 10) -> DataFrame:
    """Top phrases per category and publish week."""
    t = Tables(spark, data_dir)
    analyzed = R.analyzed_comments(t.comments).withColumn(
        "week", F.to_date(F.date_trunc("week", utc_wall("published_at"))))
    rows = R.explode_phrases(analyzed, read_word_list(t.word_lists, REPORT_FILLER), ("week",))
    return R.phrase_trends(rows, k)


_ANALYZED = "(SELECT * FROM comments WHERE sentiment_label IS NOT NULL)"
# White space as the library cleans it, and stripping it from both ends.
_WS = (r"[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]+")


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}|{_WS}$', '', 'g')"



_DAY = "CAST(timezone('UTC', published_at) AS DATE)"

ANALYZED_COMMENTS_SQL = f"""
SELECT comment_id, video_id, category, text, like_count, published_at, sentiment_label,
       sentiment_score, phrases
FROM {_ANALYZED} a
"""

FILTER_COMMENTS_SQL = ANALYZED_COMMENTS_SQL

COMMENTS_SINCE_SQL = ANALYZED_COMMENTS_SQL + """
WHERE published_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

SENTIMENT_BY_CATEGORY_SQL = f"""
SELECT category, sentiment_label, count(*) AS comments
FROM {_ANALYZED} a WHERE category IS NOT NULL
GROUP BY ALL
"""

SENTIMENT_KPIS_SQL = f"""
SELECT count(*) AS total,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(sentiment_label = 'positive') / count(*) END
         AS positive_pct,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(sentiment_label = 'neutral') / count(*) END
         AS neutral_pct,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(sentiment_label = 'negative') / count(*) END
         AS negative_pct,
       avg(sentiment_score) AS avg_score
FROM {_ANALYZED} a
"""

SENTIMENT_TIMELINE_SQL = f"""
SELECT {_DAY} AS day, sentiment_label, count(*) AS comments
FROM {_ANALYZED} a WHERE published_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY ALL
"""

VIDEO_STATS_SQL = f"""
SELECT video_id, count(*) AS comment_count, avg(sentiment_score) AS avg_sentiment,
       arg_min(category, (published_at, comment_id)) FILTER (WHERE category IS NOT NULL)
         AS category
FROM {_ANALYZED} a GROUP BY video_id
"""

DISTINCT_VIDEOS_SQL = f"SELECT count(DISTINCT video_id) AS videos FROM {_ANALYZED} a"

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT sentiment_label, count(*) AS comments,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct
FROM {_ANALYZED} a GROUP BY sentiment_label
"""

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT category, count(*) AS comments,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct
FROM {_ANALYZED} a WHERE category IS NOT NULL GROUP BY category
"""

FILTER_OPTIONS_SQL = f"""
WITH v AS (
  SELECT DISTINCT 'category' AS kind, category AS value FROM {_ANALYZED} a WHERE category IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'label', sentiment_label FROM {_ANALYZED} b
)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) + 1 AS INTEGER) AS position,
       value FROM v
UNION ALL SELECT 'category', 1, 'All'
UNION ALL SELECT 'label', 1, 'All'
"""

_PHRASE_ROWS = f"""
(SELECT a.comment_id, a.video_id, a.category, a.sentiment_label, p.phrase
 FROM {_ANALYZED} a, unnest(a.phrases) AS p(phrase)
 WHERE p.phrase IS NOT NULL
   AND len(string_split_regex({_strip("p.phrase")}, '{_WS}')) >= 2
   AND {_strip("p.phrase")} <> ''
   AND length(p.phrase) >= 5
   AND lower({_strip("p.phrase")}) NOT IN
       (SELECT word FROM word_lists WHERE list_name = 'report_filler'))
"""

EXPLODE_PHRASES_SQL = f"SELECT * FROM {_PHRASE_ROWS} e"

PHRASES_BY_SENTIMENT_SQL = f"""
SELECT sentiment_label, phrase, count(*) AS occurrences FROM {_PHRASE_ROWS} e GROUP BY ALL
"""

TOP_PHRASES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, phrase) AS INTEGER) AS rank,
       phrase, count(*) AS occurrences
FROM {_PHRASE_ROWS} e GROUP BY phrase
ORDER BY occurrences DESC, phrase LIMIT 20
"""

_TITLES = """
(WITH ids AS (SELECT video_id FROM video_catalog UNION SELECT video_id FROM video_responses
              UNION SELECT video_id FROM comments),
      good AS (SELECT video_id, arg_max(items[1].snippet.title, (crawl_id, fetched_at)) AS title
               FROM video_responses
               WHERE http_status = 200 AND len(items) > 0 AND items[1].snippet.title IS NOT NULL
               GROUP BY video_id)
 SELECT ids.video_id, coalesce(good.title, ids.video_id) AS title
 FROM ids LEFT JOIN good USING (video_id) WHERE ids.video_id IS NOT NULL)
"""

TOP_VIDEOS_SQL = f"""
WITH s AS ({VIDEO_STATS_SQL}),
     top AS (SELECT *, CAST(row_number() OVER (ORDER BY comment_count DESC, video_id) AS INTEGER)
                       AS rank FROM s)
SELECT rank, top.video_id, comment_count, avg_sentiment, category,
       coalesce(t.title, top.video_id) AS title_full,
       CASE WHEN length(coalesce(t.title, top.video_id)) <= 60 THEN coalesce(t.title, top.video_id)
            ELSE regexp_replace(substring(coalesce(t.title, top.video_id), 1, 60), ' [^ ]*$', '')
                 || '...' END AS title_short
FROM top LEFT JOIN {_TITLES} t USING (video_id)
WHERE rank <= 12
"""

VOLUME_SPIKES_SQL = f"""
WITH d AS (SELECT {_DAY} AS day, count(*) AS comments FROM {_ANALYZED} a GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, day) AS INTEGER) AS rank, day, comments
FROM d ORDER BY rank LIMIT 10
"""

VIDEO_DAILY_SENTIMENT_SQL = f"""
SELECT video_id, {_DAY} AS day, count(*) AS comments,
       count_if(sentiment_label = 'positive') AS positive,
       count_if(sentiment_label = 'neutral') AS neutral,
       count_if(sentiment_label = 'negative') AS negative,
       avg(sentiment_score) AS avg_score
FROM {_ANALYZED} a GROUP BY ALL
"""

VIDEO_LABEL_COUNTS_SQL = f"""
SELECT video_id, sentiment_label, count(*) AS comments FROM {_ANALYZED} a GROUP BY ALL
"""

DATASET_OVERVIEW_SQL = """
SELECT 'all' AS level, NULL::VARCHAR AS category, count(*) AS comments,
       count(DISTINCT video_id) AS videos, min(published_at) AS first_published,
       max(published_at) AS last_published
FROM comments
UNION ALL
SELECT 'category', category, count(*), count(DISTINCT video_id), min(published_at),
       max(published_at)
FROM comments WHERE category IS NOT NULL GROUP BY category
"""

LABEL_SUMMARY_SQL = f"""
SELECT sentiment_label, count(*) AS comments,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(sentiment_score) AS avg_score,
       100.0::DOUBLE * count(*) FILTER (WHERE sentiment_score < -0.7) / count(*) AS below_minus_07_pct
FROM {_ANALYZED} a GROUP BY sentiment_label
"""

CATEGORY_SUMMARY_SQL = f"""
SELECT category, count(*) AS comments,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(sentiment_score) AS avg_score
FROM {_ANALYZED} a WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_EXTREMES_SQL = f"""
WITH s AS ({VIDEO_STATS_SQL}),
     u AS (SELECT * FROM s WHERE avg_sentiment IS NOT NULL AND category IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY avg_sentiment DESC, video_id)
                       AS best_rn,
                     row_number() OVER (PARTITION BY category ORDER BY avg_sentiment, video_id)
                       AS worst_rn FROM u)
SELECT b.category, b.video_id AS best_video, b.avg_sentiment AS best_avg,
       w.video_id AS worst_video, w.avg_sentiment AS worst_avg,
       b.avg_sentiment - w.avg_sentiment AS spread
FROM r b JOIN r w ON b.category = w.category AND b.best_rn = 1 AND w.worst_rn = 1
"""

VOLUME_SENTIMENT_CORR_SQL = f"""
WITH s AS ({VIDEO_STATS_SQL}), u AS (SELECT * FROM s WHERE avg_sentiment IS NOT NULL)
SELECT count(*) AS videos,
       CASE WHEN count(*) >= 2 AND stddev_samp(comment_count) > 0 AND stddev_samp(avg_sentiment) > 0
            THEN covar_samp(comment_count, avg_sentiment)
                 / (stddev_samp(comment_count) * stddev_samp(avg_sentiment)) END AS correlation
FROM u
"""

CHRONOLOGICAL_COMMENTS_SQL = """
SELECT video_id, comment_id, published_at,
       row_number() OVER (PARTITION BY video_id ORDER BY published_at, comment_id) AS position
FROM comments
"""

LABEL_AGREEMENT_SQL = f"""
WITH latest AS (
  SELECT comment_id, gold_label FROM (
    SELECT comment_id, lower({_strip("label")}) AS gold_label,
           row_number() OVER (PARTITION BY comment_id ORDER BY labelled_at DESC, reviewer) AS rn
    FROM gold_labels) WHERE rn = 1
), pairs AS (
  SELECT a.sentiment_label, l.gold_label FROM {_ANALYZED} a JOIN latest l USING (comment_id)
)
SELECT gold_label, count(*) AS compared,
       CAST(sum(CAST(sentiment_label = gold_label AS INTEGER)) AS BIGINT) AS agreed,
       CAST(sum(CAST(sentiment_label = gold_label AS INTEGER)) AS DOUBLE) / count(*) AS agreement
FROM pairs GROUP BY gold_label
UNION ALL
SELECT 'all', count(*), CAST(coalesce(sum(CAST(sentiment_label = gold_label AS INTEGER)), 0) AS BIGINT),
       CAST(sum(CAST(sentiment_label = gold_label AS INTEGER)) AS DOUBLE) / nullif(count(*), 0)
FROM pairs
"""

SELECT_KEY_PHRASES_SQL = """
WITH e AS (
  SELECT c.comment_id, p.phrase, p.pos
  FROM comments c, unnest(c.phrases) WITH ORDINALITY AS p(phrase, pos)
  WHERE c.phrases IS NOT NULL
), usable AS (
  SELECT * FROM e
  WHERE phrase IS NOT NULL AND length(phrase) >= 5
    AND NOT regexp_full_match(replace(phrase, ' ', ''), '\\p{Nd}+')
    AND phrase NOT IN (SELECT word FROM word_lists WHERE list_name = 'extract_filler')
), firsts AS (
  SELECT comment_id, phrase, min(pos) AS pos FROM usable GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY pos) AS rn FROM firsts
)
SELECT c.comment_id,
       coalesce((SELECT list(r.phrase ORDER BY r.pos) FROM ranked r
                 WHERE r.comment_id = c.comment_id AND r.rn <= 5), []::VARCHAR[]) AS phrases
FROM comments c WHERE c.phrases IS NOT NULL
"""

VIDEO_ENGAGEMENT_SQL = f"""
SELECT video_id, CAST(date_trunc('week', timezone('UTC', published_at)) AS DATE) AS week,
       count(*) AS comments, CAST(coalesce(sum(like_count), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(reply_count), 0) AS BIGINT) AS replies, avg(sentiment_score) AS avg_score
FROM {_ANALYZED} a GROUP BY ALL
"""

AUTHOR_ACTIVITY_SQL = """
SELECT author, count(*) AS comments, count(DISTINCT video_id) AS videos,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM comments WHERE author IS NOT NULL GROUP BY author
"""

PHRASE_TRENDS_SQL = f"""
WITH e AS (SELECT * FROM {_PHRASE_ROWS} p WHERE category IS NOT NULL),
     w AS (SELECT comment_id, CAST(date_trunc('week', timezone('UTC', published_at)) AS DATE) AS week
           FROM {_ANALYZED} a),
     c AS (SELECT e.category, w.week, e.phrase, count(*) AS occurrences
           FROM e JOIN w USING (comment_id) GROUP BY ALL),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category, week
                                            ORDER BY occurrences DESC, phrase) AS INTEGER) AS rank
           FROM c)
SELECT category, week, rank, phrase, occurrences FROM r WHERE rank <= 10
"""
