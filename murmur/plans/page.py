"""The report page in tables: whoever views it reads a few rows and scans no comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import reports as R
from murmur.operators import selections as S
from murmur.operators.wordlists import WordLists
from murmur.session import checkpoint_root, shared_dir
from murmur.sources.landed import latest_titles
from murmur.sources.tables import Tables

PAGE_TABLES = ["headline", "timeline", "top_phrases", "top_videos", "cloud_terms", "category_labels"]


def write_report_tables(spark: SparkSession, tables: Tables, root: str) -> dict[str, DataFrame]:
    """Write all tables of the page under the new folder `root`; returns them by name, as written."""
    checkpoint_root(spark)
    analyzed = R.analyzed_comments(tables.comments)
    words = WordLists.from_table(tables.word_lists)
    # The phrases are taken from the comments once; counts of them are all that follows.
    phrase_rows = R.explode_phrases(analyzed, words.report_filler)

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    figures = written("video_figures", S.video_figures(analyzed))
    phrases = written("top_phrases", S.top_phrases(phrase_rows))
    return {
        "headline": written("headline", S.headline_figures(S.every_selection(analyzed), figures, phrases)),
        "timeline": written("timeline", S.daily_counts(analyzed)),
        "top_phrases": phrases,
        "top_videos": written("top_videos", S.top_videos(figures, latest_titles(tables.video_responses))),
        "cloud_terms": written("cloud_terms", S.cloud_of_selections(phrase_rows, words.stop)),
        "category_labels": written("category_labels", R.sentiment_by_category(analyzed)),
    }


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every selection, after writing all tables of the page."""
    return write_report_tables(spark, Tables(spark, data_dir), shared_dir(spark, "report-page"))["headline"]


# Reference SQL (DuckDB) for the job above.

REPORT_TABLES_SQL = r"""
WITH a AS (SELECT * FROM comments WHERE sentiment_label IS NOT NULL),
     grid AS (SELECT * FROM (SELECT 'All' AS category UNION SELECT DISTINCT category FROM a WHERE category IS NOT NULL) c,
                            (SELECT 'All' AS label UNION SELECT DISTINCT sentiment_label FROM a) l),
     m AS (SELECT g.category AS c, g.label AS l, a.* FROM grid g JOIN a
           ON (g.category = 'All' OR a.category = g.category) AND (g.label = 'All' OR a.sentiment_label = g.label)),
     k AS (SELECT c, l, count(*) AS total, 100.0 * count_if(sentiment_label = 'positive') / count(*) AS pos,
                  100.0 * count_if(sentiment_label = 'neutral') / count(*) AS neu,
                  100.0 * count_if(sentiment_label = 'negative') / count(*) AS neg,
                  avg(sentiment_score) AS avg_score, count(DISTINCT video_id) AS videos FROM m GROUP BY ALL),
     v AS (SELECT c, l, video_id FROM m GROUP BY c, l, video_id
           QUALIFY row_number() OVER (PARTITION BY c, l ORDER BY count(*) DESC, video_id) = 1),
     u AS (SELECT c, l, unnest(phrases) AS phrase FROM m),
     t AS (SELECT *, regexp_replace(phrase, '^[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS bare FROM u),
     p AS (SELECT c, l, phrase FROM t
           WHERE length(phrase) >= 5 AND regexp_matches(bare, '[^\s][\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+[^\s]')
             AND lower(bare) NOT IN (SELECT word FROM word_lists WHERE list_name = 'report_filler')
           GROUP BY c, l, phrase QUALIFY row_number() OVER (PARTITION BY c, l ORDER BY count(*) DESC, phrase) = 1)
SELECT g.category, g.label, coalesce(total, 0) AS total, pos, neu, neg, avg_score, coalesce(videos, 0) AS videos,
       p.phrase AS top_phrase, v.video_id AS top_video
FROM grid g LEFT JOIN k ON k.c = g.category AND k.l = g.label
LEFT JOIN p ON p.c = g.category AND p.l = g.label LEFT JOIN v ON v.c = g.category AND v.l = g.label
"""
