"""Batch ingest runs: landed crawl -> validated batch -> merged table -> enrichment.

`incremental_run` is the production entry point. It reads one crawl's landed
responses and pages, keeps the videos whose crawl succeeded, validates and
cleans their records (rejects go to a quarantine folder with their reason),
merges the new comments into the comments table, enriches every pending row
and commits the result as a new table version. Re-running with the same
input and run time changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from murmur.operators import ingest as I
from murmur.operators.enrich import enrich_comments
from murmur.operators.reports import video_label_counts
from murmur.operators.wordlists import WordLists
from murmur.session import checkpoint_root, shared_dir
from murmur.sources.landed import (
    catalog_videos, fetch_outcomes, flatten_comment_pages, successful_crawls,
)
from murmur.sources.table_store import TableStore
from murmur.sources.tables import Tables, table_path


@dataclass
class RunResult:
    table: DataFrame        # the committed table after the run
    quarantine: DataFrame   # rejected records with their reason
    summary: DataFrame      # per-video summary of the run
    version: int            # committed table version


def crawl_run_ts(pages: DataFrame, crawl_id: int) -> dt.datetime:
    """Default run time of a crawl: when its last page landed (UTC)."""
    row = (pages.where(F.col("crawl_id") == crawl_id)
           .agg(F.unix_micros(F.max("fetched_at")).alias("us")).first())
    micros = row.us if row and row.us is not None else 0
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def crawl_batch(tables: Tables, crawl_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid records of successful videos, quarantine, successful pairs) of one crawl."""
    pages = tables.comment_pages.where(F.col("crawl_id") == crawl_id)
    responses = tables.video_responses.where(F.col("crawl_id") == crawl_id)
    success = successful_crawls(fetch_outcomes(responses, pages))
    valid, quarantine = I.normalize_comments(flatten_comment_pages(pages),
                                             catalog_videos(tables.video_catalog))
    batch = valid.join(success, ["video_id", "crawl_id"], "left_semi")
    return batch, quarantine, success


def run_summary(table_after: DataFrame, enriched: DataFrame, success: DataFrame) -> DataFrame:
    """Per video that was crawled or had rows analysed in the run: those rows and its label
    counts afterwards; a final row with video_id NULL holds the totals."""
    videos = success.select("video_id").union(enriched.select("video_id")).distinct()
    analysed = enriched.groupBy("video_id").agg(F.count(F.lit(1)).alias("analysed"))
    labels = (video_label_counts(table_after.join(videos, "video_id", "left_semi"))
              .groupBy("video_id").pivot("sentiment_label", ["positive", "neutral", "negative"])
              .agg(F.first("comments")))
    per = (videos.join(analysed, "video_id", "left").join(labels, "video_id", "left")
           .select("video_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("analysed", "positive", "neutral", "negative")]))
    total = per.agg(F.lit(None).cast("string").alias("video_id"),
                    *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                      for c in ("analysed", "positive", "neutral", "negative")])
    return per.unionByName(total)


def _touched_merge(store: TableStore, batch: DataFrame, run_ts: dt.datetime,
                   order: list[str], skip_known: bool,
                   with_pending: bool = True) -> tuple[int, list[str], DataFrame, DataFrame]:
    """(version read, months to rewrite, their changed and new rows, their other rows).

    Months are rewritten where stored rows are matched or, `with_pending`, still
    pending; the stored ids are probed with a column-pruned scan. New rows of other
    months come along and are added to them as files of their own. Only stored rows that
    are pending or may be matched are joined with the batch; all others are copied.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    version = store.version()
    # Materialise one row per id and measure them before choosing join strategies.
    batch = I.collapse_batch(batch, order).checkpoint(eager=True)
    small = I.fits_broadcast(batch)
    bits = I.id_bits(batch).checkpoint(eager=True)
    table = store.read()
    pending = F.col("sentiment_label").isNull() | F.col("phrases").isNull()
    pending_months = (table.where(pending)
                      .select(store.period().alias("m"))).where(F.lit(with_pending))
    near = I.may_hold(table.select("comment_id", store.period().alias("m")), bits).where("_may").drop("_may")
    if skip_known:
        # Known ids leave the batch, so no stored row is matched.
        batch = I.new_comments(batch, near, broadcast_landed=small)
        months = pending_months
    else:
        ids = batch.select("comment_id")
        matched = near.join(F.broadcast(ids) if small else ids, "comment_id", "left_semi")
        months = pending_months.union(matched.select("m"))
    # Partitions are bounded by the table's time span, not by its size.
    touched = sorted(r.m for r in months.distinct().collect() if r.m is not None)
    part = I.may_hold(store.read(touched), bits).withColumn("_may", F.col("_may") | (pending & F.lit(with_pending)))
    merged = I.upsert_collapsed(part.where("_may").drop("_may"), batch, run_ts, broadcast_batch=small)
    return -1 if version is None else version, touched, merged, part.where("NOT _may").drop("_may")


def merge_only(store: TableStore, batch: DataFrame, run_ts: dt.datetime,
               order: list[str] = I.LANDING_ORDER, tag: str | None = None) -> int:
    """Merge validated records into the store without enrichment and commit."""
    read, touched, merged, others = _touched_merge(store, batch, run_ts, order, skip_known=False, with_pending=False)
    return store.write_months(merged.unionByName(others), touched, tag, after=read)


def merge_batch(store: TableStore, batch: DataFrame, run_ts: dt.datetime,
                lexicon: DataFrame, words: WordLists, order: list[str] = I.LANDING_ORDER,
                skip_known: bool = False, tag: str | None = None) -> tuple[int, DataFrame]:
    """Merge validated records into the store, enrich pending rows, and commit.

    Only the publish months with matched or pending rows are read, merged and
    rewritten. Returns (committed version, enriched rows).
    """
    read, touched, merged, others = _touched_merge(store, batch, run_ts, order, skip_known)
    final, enriched = enrich_comments(merged, lexicon, words)
    version = store.write_months(final.unionByName(others), touched, tag, after=read)
    return version, enriched


def run_crawl(spark: SparkSession, tables: Tables, store: TableStore, crawl_id: int,
              run_ts: dt.datetime | None = None, refresh: bool = False,
              report_dir: str | None = None) -> RunResult:
    """Apply one crawl to the table in `store` and commit the new version.

    With `refresh`, known comments are not skipped: their like and reply
    counts and cleaned text are refreshed from the crawl (text is kept and
    not rescored). With `report_dir`, the run's quarantined records (with
    their reason) and its per-video summary are written under it, in a new
    folder per run.
    """
    if run_ts is None:
        run_ts = crawl_run_ts(tables.comment_pages, crawl_id)
    batch, quarantine, success = crawl_batch(tables, crawl_id)
    version, enriched = merge_batch(store, batch, run_ts, tables.lexicon,
                                    WordLists.from_table(tables.word_lists),
                                    skip_known=not refresh)
    after = store.read()
    summary = run_summary(after, enriched, success)
    if report_dir:
        run = f"crawl_id={crawl_id}/version={version}"
        quarantine.write.mode("errorifexists").parquet(f"{report_dir}/quarantine/{run}")
        summary.write.mode("errorifexists").parquet(f"{report_dir}/summary/{run}")
    return RunResult(after, quarantine, summary, version)


def new_store(spark: SparkSession, tables: Tables, purpose: str) -> TableStore:
    """A new store under the shared checkpoint folder, starting from the
    files of the folder's comments table."""
    store = TableStore(spark, shared_dir(spark, purpose))
    store.start_from(table_path(tables.data_dir, "comments"))
    return store


def incremental_run(spark: SparkSession, data_dir: str, crawl_id: int = 1,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """The comments table after applying one crawl of the folder's landed data."""
    tables = Tables(spark, data_dir)
    store = new_store(spark, tables, "incremental-run")
    return run_crawl(spark, tables, store, crawl_id, run_ts,
                     report_dir=shared_dir(spark, "run-reports")).table


def incremental_refresh_run(spark: SparkSession, data_dir: str, crawl_id: int = 1,
                            run_ts: dt.datetime | None = None) -> DataFrame:
    """As incremental_run, refreshing counts and cleaned text of known comments."""
    tables = Tables(spark, data_dir)
    store = new_store(spark, tables, "refresh-run")
    return run_crawl(spark, tables, store, crawl_id, run_ts, refresh=True,
                     report_dir=shared_dir(spark, "run-reports")).table


def replay_crawls(spark: SparkSession, data_dir: str,
                  run_ts: dict[int, dt.datetime] | None = None) -> DataFrame:
    """Apply every landed crawl in ascending crawl_id, each to the table left
    by the previous one, committing the table after each crawl."""
    tables = Tables(spark, data_dir)
    store = new_store(spark, tables, "replay")
    crawls = sorted(r.crawl_id for r in
                    tables.comment_pages.select("crawl_id").distinct().collect()
                    if r.crawl_id is not None)
    reports = shared_dir(spark, "run-reports")
    for c in crawls:
        run_crawl(spark, tables, store, c, (run_ts or {}).get(c), report_dir=reports)
    return store.read()


def run_summary_job(spark: SparkSession, data_dir: str, crawl_id: int = 1) -> DataFrame:
    """Per-video summary of one incremental run."""
    tables = Tables(spark, data_dir)
    store = new_store(spark, tables, "run-summary")
    return run_crawl(spark, tables, store, crawl_id).summary


def enrich_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with every pending comment scored and phrased."""
    tables = Tables(spark, data_dir)
    table, _ = enrich_comments(tables.comments, tables.lexicon,
                               WordLists.from_table(tables.word_lists))
    return table
