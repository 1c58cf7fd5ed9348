"""Jobs over landed crawl data: flattening, outcomes, validation, merge and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import ingest as I
from murmur.operators import quality as Q
from murmur.sources import landed as L
from murmur.session import checkpoint_root, shared_dir
from murmur.sources.tables import Tables

# Run time used when a merge job is not given one.
DEFAULT_RUN_TS = dt.datetime(2025, 11, 28, tzinfo=dt.timezone.utc)


def _flat(t: Tables) -> DataFrame:
    return L.flatten_comment_pages(t.comment_pages)


def _success(t: Tables) -> DataFrame:
    """Successful (video, crawl) pairs, computed once: a checkpoint of at most
    one row per video and crawl, reused by every branch of a job."""
    checkpoint_root(t.spark)
    return (L.successful_crawls(L.fetch_outcomes(t.video_responses, t.comment_pages))
            .checkpoint(eager=True))


def _valid(t: Tables) -> DataFrame:
    return I.normalize_comments(_flat(t), L.catalog_videos(t.video_catalog))[0]


def catalog_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog flattened to one row per video."""
    return L.catalog_videos(Tables(spark, data_dir).video_catalog)


def video_metadata(spark, data_dir) -> DataFrame:
    """Latest metadata landing per video and crawl."""
    return L.video_metadata(Tables(spark, data_dir).video_responses)


def flatten_comment_pages(spark, data_dir) -> DataFrame:
    """One flat record per landed thread."""
    return _flat(Tables(spark, data_dir))


def fetch_outcomes(spark, data_dir) -> DataFrame:
    """Outcome of each video crawl."""
    t = Tables(spark, data_dir)
    return L.fetch_outcomes(t.video_responses, t.comment_pages)


def video_titles(spark, data_dir) -> DataFrame:
    """Title lookup of every known video."""
    t = Tables(spark, data_dir)
    return L.video_titles(t.video_catalog, t.video_responses, t.comments)


def normalize_comments(spark, data_dir) -> DataFrame:
    """Valid records of catalog videos as comment-table rows; rejected records
    are written to a quarantine folder with their first failed rule."""
    t = Tables(spark, data_dir)
    valid, quarantine = I.normalize_comments(_flat(t), L.catalog_videos(t.video_catalog))
    quarantine.write.mode("errorifexists").parquet(shared_dir(spark, "quarantine"))
    return valid


def normalize_quarantine(spark, data_dir) -> DataFrame:
    """Records of catalog videos that failed validation, with the reason."""
    t = Tables(spark, data_dir)
    return I.normalize_comments(_flat(t), L.catalog_videos(t.video_catalog))[1]


def rejected_records(spark, data_dir) -> DataFrame:
    """Landed records failing validation, with reason, for review."""
    return I.rejected_records(_flat(Tables(spark, data_dir)))


def new_comments(spark, data_dir) -> DataFrame:
    """Landed records whose id is not stored yet."""
    t = Tables(spark, data_dir)
    return I.new_comments(_flat(t), t.comments).select(
        "video_id", "crawl_id", "page_no", "item_pos", "comment_id")


def reject_summary(spark, data_dir) -> DataFrame:
    """Records failing validation, per reason."""
    return I.reject_summary(_flat(Tables(spark, data_dir)))


def incremental_cutoff(spark, data_dir) -> DataFrame:
    """Pages an early-stopping crawl reads."""
    t = Tables(spark, data_dir)
    return I.incremental_cutoff(t.comment_pages, t.comments)


def upsert_comments(spark, data_dir, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The table merged with every valid record of successful crawls, written
    as a new table version that becomes current only once it is complete."""
    from murmur.plans.ingest import merge_only, new_store

    t = Tables(spark, data_dir)
    batch = _valid(t).join(_success(t), L.PAIR_KEY, "left_semi")
    store = new_store(spark, t, "upsert")
    merge_only(store, batch, run_ts)
    return store.read()


def duplicate_threads(spark, data_dir) -> DataFrame:
    """Threads landed twice within one crawl."""
    return Q.duplicate_threads(_flat(Tables(spark, data_dir)))


def crawl_new_counts(spark, data_dir) -> DataFrame:
    """New and known ids per successful crawl."""
    t = Tables(spark, data_dir)
    return Q.crawl_new_counts(_flat(t), _success(t), t.comments)


def edited_comments(spark, data_dir) -> DataFrame:
    """Stored comments whose text changed since."""
    t = Tables(spark, data_dir)
    return Q.edited_comments(_flat(t), _success(t), t.comments)


def like_count_changes(spark, data_dir) -> DataFrame:
    """Like-count movement of stored comments."""
    t = Tables(spark, data_dir)
    return Q.like_count_changes(_valid(t), _success(t), t.comments)


def late_comments(spark, data_dir) -> DataFrame:
    """New comments older than their video's newest stored comment."""
    t = Tables(spark, data_dir)
    return Q.late_comments(_valid(t), _success(t), t.comments)


def stale_scores(spark, data_dir) -> DataFrame:
    """Labelled comments whose cleaned text was replaced after scoring."""
    return Q.stale_scores(Tables(spark, data_dir).comments)


def category_changes(spark, data_dir) -> DataFrame:
    """Videos stored under several categories."""
    t = Tables(spark, data_dir)
    return Q.category_changes(t.comments, L.catalog_videos(t.video_catalog))


def orphan_comments(spark, data_dir) -> DataFrame:
    """Stored videos missing from the catalog."""
    t = Tables(spark, data_dir)
    return Q.orphan_comments(t.comments, t.video_catalog)


def gold_label_conflicts(spark, data_dir) -> DataFrame:
    """Hand-labelled comments with disagreeing reviewers."""
    return Q.gold_label_conflicts(Tables(spark, data_dir).gold_labels)


def pending_comments(spark, data_dir, video_id: str | None = None) -> DataFrame:
    """Stored comments still needing sentiment or phrases."""
    return I.pending_comments(Tables(spark, data_dir).comments, video_id)


# Reference SQL (DuckDB) for the jobs above.

WHITE_SPACE = (r"[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]+")


_STRIP = f"regexp_replace(label, '^{WHITE_SPACE}|{WHITE_SPACE}$', '', 'g')"


def _clean(col: str) -> str:
    return f"trim(regexp_replace(coalesce({col}, ''), '{WHITE_SPACE}', ' ', 'g'), ' ')"


def iso_timestamp_sql(col: str) -> str:
    zoned = (f"CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {col} "
             f"ELSE {col} || 'Z' END")
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
    return (f"CASE WHEN regexp_full_match({col}, '{pattern}') "
            f"THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END")


FLAT_RECORDS = """
(WITH dp AS (SELECT * FROM comment_pages WHERE http_status = 200
             QUALIFY row_number() OVER (PARTITION BY video_id, crawl_id, page_no) = 1),
      e AS (SELECT video_id, crawl_id, page_no, items,
                   unnest(generate_series(1, len(items))) AS item_pos
            FROM dp WHERE items IS NOT NULL AND len(items) > 0)
 SELECT video_id, crawl_id, page_no, CAST(item_pos AS INTEGER) AS item_pos,
        items[item_pos].id AS comment_id,
        items[item_pos].snippet.topLevelComment.snippet.authorDisplayName AS author,
        items[item_pos].snippet.topLevelComment.snippet.textDisplay AS text,
        items[item_pos].snippet.topLevelComment.snippet.likeCount AS like_count,
        items[item_pos].snippet.totalReplyCount AS reply_count,
        items[item_pos].snippet.topLevelComment.snippet.publishedAt AS published_at_text
 FROM e)
"""

_CATALOG = "(SELECT video_id, min(category) AS category, count(*) AS listings " \
           "FROM video_catalog GROUP BY video_id)"

_REASON = f"""CASE WHEN comment_id IS NULL THEN 'missing_id'
     WHEN author IS NULL THEN 'missing_author'
     WHEN like_count IS NULL THEN 'missing_like_count'
     WHEN {iso_timestamp_sql('published_at_text')} IS NULL THEN 'bad_published_at' END"""

_OUTCOMES = """
(WITH r AS (SELECT video_id, crawl_id,
                   arg_max(http_status, fetched_at) AS status,
                   arg_max(coalesce(len(items), 0), fetched_at) AS n_items
            FROM video_responses GROUP BY ALL),
      pp AS (SELECT video_id, crawl_id, page_no, max(http_status) AS http_status,
                    max(CASE WHEN http_status = 200 THEN coalesce(len(items), 0) END) AS n_items
             FROM comment_pages GROUP BY ALL),
      p AS (SELECT video_id, crawl_id, count(*) AS pages, coalesce(sum(n_items), 0) AS comments,
                   bool_or(http_status = 403) AS any_403, bool_or(http_status <> 200) AS any_bad
            FROM pp GROUP BY ALL)
 SELECT coalesce(r.video_id, p.video_id) AS video_id, coalesce(r.crawl_id, p.crawl_id) AS crawl_id,
        CASE WHEN r.video_id IS NULL THEN 'error'
             WHEN r.status = 403 THEN 'Quota/Disabled'
             WHEN r.status <> 200 THEN 'error'
             WHEN r.n_items <= 0 THEN 'Video not found'
             WHEN coalesce(p.any_403, false) THEN 'Quota/Disabled'
             WHEN coalesce(p.any_bad, false) THEN 'error'
             ELSE 'success' END AS outcome,
        CAST(coalesce(p.pages, 0) AS BIGINT) AS pages,
        CAST(coalesce(p.comments, 0) AS BIGINT) AS comments
 FROM r FULL JOIN p ON r.video_id = p.video_id AND r.crawl_id = p.crawl_id)
"""

SUCCESSFUL_CRAWLS = f"(SELECT video_id, crawl_id FROM {_OUTCOMES} o WHERE outcome = 'success')"

VALID_RECORDS = f"""
(SELECT f.video_id, f.crawl_id, f.page_no, f.item_pos, f.comment_id, c.category, f.author,
        coalesce(f.text, '') AS text, {_clean('f.text')} AS cleaned_text, f.like_count,
        coalesce(f.reply_count, 0) AS reply_count,
        {iso_timestamp_sql('f.published_at_text')} AS published_at
 FROM {FLAT_RECORDS} f JOIN {_CATALOG} c USING (video_id)
 WHERE ({_REASON}) IS NULL)
"""

CATALOG_VIDEOS_SQL = f"SELECT * FROM {_CATALOG} c"

VIDEO_METADATA_SQL = """
SELECT video_id, crawl_id, arg_max_null(http_status, fetched_at) AS http_status,
       CASE WHEN arg_max_null(http_status, fetched_at) = 200
            THEN coalesce(arg_max_null(len(items), fetched_at), 0) > 0 END AS found,
       arg_max_null(items[1].snippet.title, fetched_at) AS title,
       arg_max_null(items[1].snippet.channelTitle, fetched_at) AS channel_title
FROM video_responses GROUP BY ALL
"""

FLATTEN_COMMENT_PAGES_SQL = f"SELECT * FROM {FLAT_RECORDS} f"

FETCH_OUTCOMES_SQL = f"SELECT * FROM {_OUTCOMES} o"

VIDEO_TITLES_SQL = """
WITH ids AS (SELECT video_id FROM video_catalog UNION SELECT video_id FROM video_responses
             UNION SELECT video_id FROM comments),
     good AS (SELECT video_id, arg_max(items[1].snippet.title, (crawl_id, fetched_at)) AS title
              FROM video_responses
              WHERE http_status = 200 AND len(items) > 0 AND items[1].snippet.title IS NOT NULL
              GROUP BY video_id)
SELECT ids.video_id, coalesce(good.title, ids.video_id) AS title
FROM ids LEFT JOIN good USING (video_id) WHERE ids.video_id IS NOT NULL
"""

NORMALIZE_COMMENTS_SQL = f"SELECT * FROM {VALID_RECORDS} v"

NEW_COMMENTS_SQL = f"""
SELECT video_id, crawl_id, page_no, item_pos, comment_id FROM {FLAT_RECORDS} f
WHERE comment_id IS NULL OR comment_id NOT IN (SELECT comment_id FROM comments)
"""

REJECTED_RECORDS_SQL = f"""
SELECT video_id, crawl_id, page_no, item_pos, comment_id, author, like_count, published_at_text,
       {_REASON} AS reason
FROM {FLAT_RECORDS} f WHERE ({_REASON}) IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
SELECT reason, count(*) AS records FROM (SELECT {_REASON} AS reason FROM {FLAT_RECORDS} f)
WHERE reason IS NOT NULL GROUP BY reason
"""

INCREMENTAL_CUTOFF_SQL = """
WITH dp AS (SELECT * FROM comment_pages
            QUALIFY row_number() OVER (PARTITION BY video_id, crawl_id, page_no) = 1),
     fb AS (SELECT video_id, crawl_id, min(page_no) AS first_bad FROM dp WHERE http_status <> 200
            GROUP BY ALL),
     ok AS (SELECT dp.* FROM dp LEFT JOIN fb USING (video_id, crawl_id)
            WHERE dp.http_status = 200 AND (fb.first_bad IS NULL OR dp.page_no < fb.first_bad)),
     counts AS (SELECT video_id, crawl_id, page_no,
                       CAST((SELECT count(*) FROM unnest(ok.items) AS u(it)
                             WHERE it.id IS NULL OR it.id NOT IN (SELECT comment_id FROM comments))
                            AS BIGINT) AS new_ids
                FROM ok),
     flagged AS (SELECT *,
                   count(*) OVER w = 3 AND sum(new_ids) OVER w = 0 AS stop
                 FROM counts
                 WINDOW w AS (PARTITION BY video_id, crawl_id ORDER BY page_no
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
     stops AS (SELECT video_id, crawl_id, min(page_no) FILTER (WHERE stop) AS stop_at
               FROM flagged GROUP BY ALL)
SELECT f.video_id, f.crawl_id, f.page_no, f.new_ids
FROM flagged f JOIN stops s USING (video_id, crawl_id)
WHERE f.video_id NOT IN (SELECT video_id FROM comments) OR s.stop_at IS NULL
   OR f.page_no <= s.stop_at
"""

UPSERT_COMMENTS_SQL = f"""
WITH b AS (SELECT v.* FROM {VALID_RECORDS} v JOIN {SUCCESSFUL_CRAWLS} s USING (video_id, crawl_id)),
     c AS (SELECT comment_id,
                  arg_min(video_id, (crawl_id, page_no, item_pos)) AS video_id,
                  arg_min(category, (crawl_id, page_no, item_pos)) AS category,
                  arg_min(author, (crawl_id, page_no, item_pos)) AS author,
                  arg_min(text, (crawl_id, page_no, item_pos)) AS text,
                  arg_min(published_at, (crawl_id, page_no, item_pos)) AS published_at,
                  arg_max(cleaned_text, (crawl_id, page_no, item_pos)) AS cleaned_text,
                  arg_max(like_count, (crawl_id, page_no, item_pos)) AS like_count,
                  arg_max(reply_count, (crawl_id, page_no, item_pos)) AS reply_count
           FROM b GROUP BY comment_id)
SELECT coalesce(t.comment_id, c.comment_id) AS comment_id,
       CASE WHEN t.comment_id IS NOT NULL THEN t.video_id ELSE c.video_id END AS video_id,
       CASE WHEN t.comment_id IS NOT NULL THEN t.category ELSE c.category END AS category,
       CASE WHEN t.comment_id IS NOT NULL THEN t.author ELSE c.author END AS author,
       CASE WHEN t.comment_id IS NOT NULL THEN t.text ELSE c.text END AS text,
       CASE WHEN c.comment_id IS NOT NULL THEN c.cleaned_text ELSE t.cleaned_text END AS cleaned_text,
       CASE WHEN c.comment_id IS NOT NULL THEN c.like_count ELSE t.like_count END AS like_count,
       CASE WHEN c.comment_id IS NOT NULL THEN c.reply_count ELSE t.reply_count END AS reply_count,
       CASE WHEN t.comment_id IS NOT NULL THEN t.published_at ELSE c.published_at END AS published_at,
       CASE WHEN c.comment_id IS NOT NULL THEN NULL ELSE t.updated_at END AS updated_at,
       CASE WHEN t.comment_id IS NOT NULL THEN t.processed_at
            ELSE TIMESTAMPTZ '2025-11-28 00:00:00+00' END AS processed_at,
       t.sentiment_label, t.sentiment_score, t.phrases,
       CASE WHEN c.comment_id IS NOT NULL THEN TIMESTAMPTZ '2025-11-28 00:00:00+00'
            ELSE t.ingested_at END AS ingested_at
FROM comments t FULL JOIN c ON t.comment_id = c.comment_id
"""

DUPLICATE_THREADS_SQL = f"""
SELECT video_id, crawl_id, comment_id, count(*) AS occurrences, min(page_no) AS first_page,
       max(page_no) AS last_page
FROM {FLAT_RECORDS} f WHERE comment_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CRAWL_NEW_COUNTS_SQL = f"""
WITH f AS (SELECT f.* FROM {FLAT_RECORDS} f JOIN {SUCCESSFUL_CRAWLS} s USING (video_id, crawl_id)),
     agg AS (SELECT video_id, crawl_id, count(*) AS records,
                    count_if(({_REASON}) IS NOT NULL) AS rejected FROM f GROUP BY ALL),
     ids AS (SELECT DISTINCT video_id, crawl_id, comment_id FROM f WHERE comment_id IS NOT NULL),
     idc AS (SELECT video_id, crawl_id, count(*) AS distinct_ids,
                    count_if(comment_id NOT IN (SELECT comment_id FROM comments)) AS new_ids,
                    count_if(comment_id IN (SELECT comment_id FROM comments)) AS known_ids
             FROM ids GROUP BY ALL)
SELECT s.video_id, s.crawl_id,
       CAST(coalesce(records, 0) AS BIGINT) AS records,
       CAST(coalesce(distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(new_ids, 0) AS BIGINT) AS new_ids,
       CAST(coalesce(known_ids, 0) AS BIGINT) AS known_ids,
       CAST(coalesce(rejected, 0) AS BIGINT) AS rejected
FROM {SUCCESSFUL_CRAWLS} s LEFT JOIN agg USING (video_id, crawl_id) LEFT JOIN idc USING (video_id, crawl_id)
"""

EDITED_COMMENTS_SQL = f"""
WITH cand AS (SELECT f.* FROM {FLAT_RECORDS} f JOIN {SUCCESSFUL_CRAWLS} s USING (video_id, crawl_id)
              WHERE f.comment_id IN (SELECT comment_id FROM comments)),
     last AS (SELECT comment_id, arg_max(crawl_id, (crawl_id, page_no, item_pos)) AS crawl_id,
                     arg_max_null(text, (crawl_id, page_no, item_pos)) AS text
              FROM cand GROUP BY comment_id)
SELECT l.comment_id, c.video_id, l.crawl_id, c.cleaned_text AS stored_cleaned_text,
       {_clean('l.text')} AS new_cleaned_text
FROM last l JOIN comments c USING (comment_id)
WHERE c.cleaned_text IS DISTINCT FROM {_clean('l.text')}
"""

LIKE_COUNT_CHANGES_SQL = f"""
WITH cand AS (SELECT v.* FROM {VALID_RECORDS} v JOIN {SUCCESSFUL_CRAWLS} s USING (video_id, crawl_id)
              WHERE v.comment_id IN (SELECT comment_id FROM comments)),
     last AS (SELECT comment_id, arg_max(crawl_id, (crawl_id, page_no, item_pos)) AS crawl_id,
                     arg_max(like_count, (crawl_id, page_no, item_pos)) AS like_count
              FROM cand GROUP BY comment_id)
SELECT l.comment_id, c.video_id, l.crawl_id, c.like_count AS stored_like_count,
       l.like_count AS new_like_count,
       CAST(l.like_count AS BIGINT) - CAST(c.like_count AS BIGINT) AS delta
FROM last l JOIN comments c USING (comment_id)
"""

LATE_COMMENTS_SQL = f"""
WITH latest AS (SELECT video_id, max(published_at) AS stored_latest FROM comments GROUP BY ALL),
     cand AS (SELECT v.*, l.stored_latest FROM {VALID_RECORDS} v JOIN {SUCCESSFUL_CRAWLS} s USING (video_id, crawl_id)
              JOIN latest l USING (video_id)
              WHERE v.comment_id NOT IN (SELECT comment_id FROM comments)),
     first AS (SELECT comment_id,
                      arg_min(video_id, (crawl_id, page_no, item_pos)) AS video_id,
                      arg_min(crawl_id, (crawl_id, page_no, item_pos)) AS crawl_id,
                      arg_min(page_no, (crawl_id, page_no, item_pos)) AS page_no,
                      arg_min(published_at, (crawl_id, page_no, item_pos)) AS published_at,
                      arg_min(stored_latest, (crawl_id, page_no, item_pos)) AS stored_latest
               FROM cand GROUP BY comment_id)
SELECT * FROM first WHERE published_at < stored_latest
"""

STALE_SCORES_SQL = f"""
SELECT comment_id, video_id, sentiment_label, sentiment_score, cleaned_text,
       {_clean('text')} AS recleaned_text
FROM comments
WHERE sentiment_label IS NOT NULL AND cleaned_text IS DISTINCT FROM {_clean('text')}
"""

CATEGORY_CHANGES_SQL = f"""
WITH per AS (SELECT video_id, category, count(*) AS n FROM comments WHERE category IS NOT NULL
             GROUP BY ALL),
     multi AS (SELECT video_id, list(category ORDER BY category) AS categories,
                      list(n ORDER BY category) AS rows_per_category
               FROM per GROUP BY video_id HAVING count(*) >= 2)
SELECT m.video_id, m.categories, m.rows_per_category, c.category AS catalog_category
FROM multi m LEFT JOIN {_CATALOG} c USING (video_id)
"""

ORPHAN_COMMENTS_SQL = """
SELECT video_id, count(*) AS comments, count(sentiment_label) AS labelled,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM comments WHERE video_id NOT IN (SELECT video_id FROM video_catalog) GROUP BY video_id
"""

GOLD_LABEL_CONFLICTS_SQL = """
WITH g AS (SELECT *, lower(""" + _STRIP + """) AS norm FROM gold_labels),
     per AS (SELECT comment_id, list(DISTINCT norm ORDER BY norm) AS labels, count(*) AS reviews
             FROM g GROUP BY comment_id HAVING count(DISTINCT norm) >= 2),
     latest AS (SELECT comment_id, norm AS latest_label FROM g
                QUALIFY row_number() OVER (PARTITION BY comment_id
                                           ORDER BY labelled_at DESC, reviewer) = 1)
SELECT per.comment_id, per.labels, per.reviews, latest.latest_label
FROM per JOIN latest USING (comment_id)
"""

PENDING_COMMENTS_SQL = """
SELECT comment_id, video_id, cleaned_text FROM comments
WHERE sentiment_label IS NULL OR phrases IS NULL
"""
