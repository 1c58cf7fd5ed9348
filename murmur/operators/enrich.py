"""Enrichment: score and phrase every pending comment, then write the results back.

Pending rows are repartitioned by comment_id once and persisted. A cached
relation keeps the hash partitioning of the plan it caches, so the sentiment
and phrase aggregations (both keyed by comment_id) and the join of their
results run without any further exchange: the pending texts cross the
network once. Blocks lost with an executor are recomputed from that one
shuffle. The write-back joins the enriched rows to the table by comment_id.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from murmur.operators.ingest import apply_enrichment, fits_broadcast, pending_comments
from murmur.operators.phrases import key_phrases
from murmur.operators.sentiment import score_sentiment
from murmur.operators.wordlists import WordLists
from murmur.session import checkpoint_root


# Pending comments per text task once the pending set outgrows the cores.
ROWS_PER_TASK = 100_000


def enrich_pending(pending: DataFrame, lexicon: DataFrame, words: WordLists,
                   partitions: int | None = None) -> DataFrame:
    """(comment_id, video_id, sentiment_label, sentiment_score, phrases) per pending row.

    Eager: the result is checkpointed to the shared checkpoint folder, so the
    expensive text work is never recomputed after an executor loss. NULL text
    is treated as ''.
    """
    spark = pending.sparkSession
    checkpoint_root(spark)
    base = pending.select("comment_id", "video_id",
                          F.coalesce("cleaned_text", F.lit("")).alias("cleaned_text"))
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    keyed = None
    try:
        # Size the text work by what is pending: at least one task per core,
        # and about ROWS_PER_TASK comments per task beyond that.
        rows = base.count()
        n = partitions or max(spark.sparkContext.defaultParallelism,
                              math.ceil(rows / ROWS_PER_TASK))
        # An explicit count keeps the shuffle from being coalesced, so the
        # cache reports hash partitioning on comment_id.
        keyed = base.repartition(n, "comment_id").persist(StorageLevel.MEMORY_AND_DISK)
        # Materialise now: only a computed cache reports its partitioning to
        # the plans built on it.
        keyed.count()
        base.unpersist()
        scores = score_sentiment(keyed, lexicon, words)
        phrases = key_phrases(keyed, words)
        enriched = (keyed.select("comment_id", "video_id")
                    .join(scores, "comment_id").join(phrases, "comment_id"))
        return enriched.checkpoint(eager=True)
    finally:
        base.unpersist()
        if keyed is not None:
            keyed.unpersist()


def enrich_comments(table: DataFrame, lexicon: DataFrame,
                    words: WordLists) -> tuple[DataFrame, DataFrame]:
    """Returns (table with every pending row enriched, enriched rows)."""
    enriched = enrich_pending(pending_comments(table), lexicon, words)
    return apply_enrichment(table, enriched, broadcast_enriched=fits_broadcast(enriched)), enriched
