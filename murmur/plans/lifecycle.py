"""Jobs that follow stored comments over the crawls: their history, and removal of deleted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from murmur.operators import ingest as I
from murmur.operators import lifecycle as C
from murmur.plans.ingest import new_store
from murmur.plans.landing import FLAT_RECORDS, SUCCESSFUL_CRAWLS, VALID_RECORDS, iso_timestamp_sql
from murmur.session import checkpoint_root, shared_dir
from murmur.sources import landed as L
from murmur.sources.table_store import TableStore
from murmur.sources.tables import Tables


def _crawled_states(t: Tables) -> DataFrame:
    flat = L.flatten_comment_pages(t.comment_pages)
    valid, _ = I.normalize_comments(flat, L.catalog_videos(t.video_catalog))
    success = L.successful_crawls(L.fetch_outcomes(t.video_responses, t.comment_pages))
    return C.crawled_states(valid.join(success, L.PAIR_KEY, "left_semi"), t.comment_pages)


def comment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every comment, from its stored row and all landed crawls, written as a table."""
    t = Tables(spark, data_dir)
    store = TableStore(spark, shared_dir(spark, "comment-history"), schema=None)
    store.write(C.comment_versions(C.stored_states(t.comments).unionByName(_crawled_states(t))))
    return store.read()


def update_history(store: TableStore, tables: Tables, after_crawl: int) -> int:
    """Add the landed crawls later than `after_crawl` to the history in `store`; returns its new version."""
    states = _crawled_states(tables).where(F.col("crawl_id") > after_crawl)
    return store.write(C.extend_history(store.read(), states))


def remove_from_store(store: TableStore, removed: DataFrame) -> int:
    """Commit the comments table without the `removed` rows (comment_id, published_at).

    Only the partitions that hold some are rewritten. Readers see them until the new version is complete.
    """
    version = store.version()
    periods = sorted(r.p for r in removed.select(store.period().alias("p")).distinct().collect())
    part = store.read(periods)
    return store.write_months(part.join(removed.select("comment_id"), "comment_id", "left_anti"), periods, after=version)


def removed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored comments deleted at the source since; the comments table is written without them."""
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    success = L.successful_crawls(L.fetch_outcomes(t.video_responses, t.comment_pages))
    removed = C.removed_comments(t.comments, L.flatten_comment_pages(t.comment_pages), success).checkpoint()
    remove_from_store(new_store(spark, t, "without-removed"), removed)
    return removed


# Reference SQL (DuckDB) for the jobs above.

COMMENT_HISTORY_SQL = f"""
WITH landed AS (SELECT video_id, crawl_id, page_no, min(fetched_at) AS fetched_at FROM comment_pages GROUP BY ALL),
     crawled AS (SELECT v.* FROM {VALID_RECORDS} v JOIN {SUCCESSFUL_CRAWLS} s USING (video_id, crawl_id)
                 QUALIFY row_number() OVER (PARTITION BY comment_id, crawl_id
                                            ORDER BY page_no DESC, item_pos DESC, video_id DESC) = 1),
     states AS (SELECT comment_id, video_id, NULL::INTEGER AS crawl_id, ingested_at AS valid_from, cleaned_text,
                       like_count, reply_count FROM comments
                UNION ALL
                SELECT comment_id, video_id, crawl_id, fetched_at, cleaned_text, like_count, reply_count
                FROM crawled JOIN landed USING (video_id, crawl_id, page_no)),
     marked AS (SELECT *, row_number() OVER w = 1 OR (cleaned_text, like_count, reply_count) IS DISTINCT FROM
                       (lag(cleaned_text) OVER w, lag(like_count) OVER w, lag(reply_count) OVER w) AS opens
                FROM states WINDOW w AS (PARTITION BY comment_id ORDER BY crawl_id NULLS FIRST))
SELECT comment_id, CAST(row_number() OVER w AS INTEGER) AS version, video_id, crawl_id, valid_from,
       lead(valid_from) OVER w AS valid_to, cleaned_text, like_count, reply_count
FROM marked WHERE opens WINDOW w AS (PARTITION BY comment_id ORDER BY crawl_id NULLS FIRST)
"""

REMOVED_COMMENTS_SQL = f"""
WITH r AS (SELECT f.*, {iso_timestamp_sql('published_at_text')} AS sent
           FROM {FLAT_RECORDS} f JOIN {SUCCESSFUL_CRAWLS} s USING (video_id, crawl_id)),
     pages AS (SELECT video_id, crawl_id, page_no, min(sent) AS begins, max(sent) AS ends FROM r GROUP BY ALL),
     seen AS (SELECT video_id, comment_id, max(crawl_id) AS last_seen FROM r GROUP BY ALL)
SELECT c.comment_id, c.video_id, c.published_at, min(p.crawl_id) AS missing_since
FROM comments c JOIN pages p ON p.video_id = c.video_id AND p.begins < c.published_at AND c.published_at < p.ends
LEFT JOIN seen s ON s.video_id = c.video_id AND s.comment_id = c.comment_id
WHERE s.last_seen IS NULL OR p.crawl_id > s.last_seen
GROUP BY ALL
"""
