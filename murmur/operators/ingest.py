"""Ingest: validate landed thread records and merge them into the comments table.

The comments table is keyed by comment_id. A merge never looks a key up row
by row: the batch is collapsed per key with min_by / max_by over its landing
order, then joined to the table once. When the collapsed batch is known to be
small it is broadcast and the table is only scanned, never shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from murmur.functions.text import clean_text, iso_timestamp
from murmur.schemas import COMMENT_COLUMNS

# Validation rules, tested in this order; the first that fails is the reason.
REJECT_RULES = ("missing_id", "missing_author", "missing_like_count", "bad_published_at")

LANDING_ORDER = ["crawl_id", "page_no", "item_pos"]

# Columns a repeated key replaces; all others keep their stored value.
REPLACED = ["cleaned_text", "like_count", "reply_count"]
KEPT_FROM_FIRST = ["video_id", "category", "author", "text", "published_at"]


# Rows are sent to every task of a table scan up to this many bytes.
BROADCAST_BYTES = 64 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` are small enough to broadcast, measured in bytes. They are read whole, so
    they should be checkpointed."""
    size = F.octet_length(F.to_json(F.struct("*"))) + 100
    return (rows.agg(F.sum(size).alias("bytes")).first()["bytes"] or 0) <= BROADCAST_BYTES


def reject_reason(id_col: str = "comment_id", author_col: str = "author",
                  like_col: str = "like_count", published_col: str = "published_at_text") -> Column:
    """The first failed validation rule of a record, NULL when it is valid."""
    ts = iso_timestamp(published_col)
    return (F.when(F.col(id_col).isNull(), F.lit(REJECT_RULES[0]))
            .when(F.col(author_col).isNull(), F.lit(REJECT_RULES[1]))
            .when(F.col(like_col).isNull(), F.lit(REJECT_RULES[2]))
            .when(ts.isNull(), F.lit(REJECT_RULES[3])))


def reject_summary(flat: DataFrame) -> DataFrame:
    """Records failing validation, counted per first failed rule."""
    return (flat.select(reject_reason().alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("records")))


def rejected_records(flat: DataFrame) -> DataFrame:
    """Landed records failing validation, with their first failed rule and raw fields."""
    return (flat.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
            .select("video_id", "crawl_id", "page_no", "item_pos", "comment_id", "author",
                    "like_count", "published_at_text", "reason"))


def normalize_comments(flat: DataFrame, catalog_videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn flat thread records of catalog videos into comment-table rows.

    Returns (valid, quarantine). Records of unlisted videos are dropped; a
    record failing validation goes to quarantine with its reason and raw
    fields. Repeats stay: the merge decides which landing wins.
    """
    listed = flat.join(catalog_videos.select("video_id", "category"), "video_id")
    checked = listed.withColumn("reason", reject_reason())
    valid = checked.where(F.col("reason").isNull()).select(
        "video_id", "crawl_id", "page_no", "item_pos", "comment_id", "category", "author",
        F.coalesce("text", F.lit("")).alias("text"),
        clean_text("text").alias("cleaned_text"),
        "like_count",
        F.coalesce("reply_count", F.lit(0)).alias("reply_count"),
        iso_timestamp("published_at_text").alias("published_at"),
    )
    quarantine = checked.where(F.col("reason").isNotNull())
    return valid, quarantine


def new_comments(flat: DataFrame, comments: DataFrame, broadcast_landed: bool = False) -> DataFrame:
    """Landed records whose id is not stored under any video (a NULL id never is).

    With `broadcast_landed` (only when the landed ids were measured to be
    few), the stored ids are probed with a broadcast of the landed ids and the
    table is scanned without a shuffle; otherwise one sort-merge anti join.
    """
    if not broadcast_landed:
        return flat.join(comments.select("comment_id"), "comment_id", "left_anti")
    landed = flat.select("comment_id").where(F.col("comment_id").isNotNull()).distinct()
    known = comments.select("comment_id").join(F.broadcast(landed), "comment_id", "left_semi")
    return flat.join(F.broadcast(known), "comment_id", "left_anti")


def incremental_cutoff(pages: DataFrame, comments: DataFrame, run: int = 3) -> DataFrame:
    """Pages an early-stopping crawl reads, with their count of new ids.

    Pages are read in page_no order up to the first failed page. For a video
    that already has stored comments, reading stops after the first page that
    completes `run` pages in a row with no new id; a first load reads all.

    No step groups a whole crawl into one task: pages are ranked within their
    crawl by range partitioning, runs of empty pages are found by joining each
    page to the pages just before it (keys include the rank, so they spread
    evenly), and per-crawl cut points are partial aggregates.
    """
    from murmur.operators.ordering import positions_within
    from murmur.sources.landed import PAIR_KEY, distinct_pages

    dp = distinct_pages(pages)
    first_bad = (dp.where(F.col("http_status") != 200).groupBy(*PAIR_KEY)
                 .agg(F.min("page_no").alias("first_bad")))
    readable = (dp.where(F.col("http_status") == 200)
                .join(first_bad, PAIR_KEY, "left")
                .where(F.col("first_bad").isNull() | (F.col("page_no") < F.col("first_bad"))))
    items = readable.select(*PAIR_KEY, "page_no",
                            F.explode_outer(F.col("items.id")).alias("comment_id"),
                            F.size("items").alias("_n"))
    known = comments.select("comment_id", F.lit(1).alias("_known"))
    marked = items.join(known, "comment_id", "left")
    is_new = (F.col("_n") > 0) & F.col("_known").isNull()
    per_page = marked.groupBy(*PAIR_KEY, "page_no").agg(
        F.count_if(is_new).cast("long").alias("new_ids"))
    ranked = positions_within(per_page, PAIR_KEY, ["page_no"], out="_rank")
    empty = ranked.where(F.col("new_ids") == 0).select(*PAIR_KEY, "_rank")
    ends = empty
    for back in range(1, run):
        earlier = empty.select(*PAIR_KEY, (F.col("_rank") + back).alias("_rank"))
        ends = ends.join(earlier, [*PAIR_KEY, "_rank"], "left_semi")
    stop_at = ends.groupBy(*PAIR_KEY).agg(F.min("_rank").alias("_stop_rank"))
    stored_videos = comments.select("video_id").distinct().withColumn("_stored", F.lit(True))
    return (ranked.join(stop_at, PAIR_KEY, "left").join(stored_videos, "video_id", "left")
            .where(F.col("_stored").isNull() | F.col("_stop_rank").isNull()
                   | (F.col("_rank") <= F.col("_stop_rank")))
            .select(*PAIR_KEY, "page_no", "new_ids"))


def collapse_batch(batch: DataFrame, order: list[str] = LANDING_ORDER) -> DataFrame:
    """One row per comment_id: kept columns from its first landing, replaced
    columns from its last (NULLs included)."""
    seq = F.struct(*[F.col(c) for c in order])
    return batch.groupBy("comment_id").agg(
        F.min_by(F.struct(*KEPT_FROM_FIRST), seq).alias("first"),
        F.max_by(F.struct(*REPLACED), seq).alias("last"),
    )


def _merged_columns(run_ts: dt.datetime) -> list[Column]:
    matched = F.col("last").isNotNull()
    stored = F.col("_stored").isNotNull()
    ts = F.lit(run_ts).cast("timestamp")
    out = []
    for c in COMMENT_COLUMNS:
        if c == "comment_id":
            out.append(F.col("comment_id"))
        elif c in REPLACED:
            out.append(F.when(matched, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c))
        elif c in KEPT_FROM_FIRST:
            out.append(F.when(stored, F.col(c)).otherwise(F.col(f"first.{c}")).alias(c))
        elif c == "updated_at":
            out.append(F.when(matched, F.lit(None).cast("timestamp"))
                       .otherwise(F.col(c)).alias(c))
        elif c == "ingested_at":
            out.append(F.when(matched, ts).otherwise(F.col(c)).alias(c))
        elif c == "processed_at":
            out.append(F.when(stored, F.col(c)).otherwise(ts).alias(c))
        else:
            out.append(F.col(c))
    return out


# Bits that tell ids apart in `id_bits`, 64 to a row.
ID_BITS = 1 << 26


def _id_slot(shift: int) -> Column:
    return F.shiftright(F.xxhash64("comment_id").bitwiseAND(ID_BITS - 1), shift)


def id_bits(ids: DataFrame) -> DataFrame:
    """A set of hashed ids for `may_hold`, of bounded size however many ids there are."""
    bit = F.expr("shiftleft(1L, cast(_slot & 63 AS int))")
    return (ids.select(_id_slot(0).alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word"))
            .agg(F.bit_or(bit).alias("_bits")))


def may_hold(table: DataFrame, bits: DataFrame, out: str = "_may") -> DataFrame:
    """`table` with a flag that is false only where comment_id is in none of the ids of `bits`.

    The ids are sent to the rows, so rows that a batch cannot change need not be moved for its joins.
    """
    marked = table.withColumn("_word", _id_slot(6)).join(F.broadcast(bits), "_word", "left")
    place = _id_slot(0).bitwiseAND(63).cast("int")
    hit = F.call_function("shiftright", F.col("_bits"), place).bitwiseAND(1) == 1
    return marked.withColumn(out, F.coalesce(hit, F.lit(False))).drop("_word", "_bits")


def upsert_comments(table: DataFrame, batch: DataFrame, run_ts: dt.datetime,
                    broadcast_batch: bool = False,
                    order: list[str] = LANDING_ORDER) -> DataFrame:
    """Merge validated records into the comments table by comment_id.

    For a key in the batch, its last landing sets like_count, reply_count and
    cleaned_text (even NULL), updated_at becomes NULL and ingested_at run_ts.
    A stored key keeps every other column; a new key takes its first
    landing's values, processed_at = run_ts and no enrichment yet.

    `broadcast_batch` must only be set when the collapsed batch has been
    measured to fit in memory: the table is then scanned and joined map-side
    without a shuffle. Otherwise one sort-merge full outer join on the key is
    used, which scales with both sides.
    """
    return upsert_collapsed(table, collapse_batch(batch, order), run_ts, broadcast_batch)


def upsert_collapsed(table: DataFrame, collapsed: DataFrame, run_ts: dt.datetime,
                     broadcast_batch: bool = False) -> DataFrame:
    """As upsert_comments, for records that `collapse_batch` has collapsed."""
    stored = table.withColumn("_stored", F.lit(1))
    if broadcast_batch:
        small = F.broadcast(collapsed)
        updated = stored.join(small, "comment_id", "left")
        matched_ids = stored.select("comment_id").join(
            F.broadcast(collapsed.select("comment_id")), "comment_id", "left_semi")
        inserted = (collapsed.join(F.broadcast(matched_ids), "comment_id", "left_anti")
                    .select(*[F.lit(None).cast(f.dataType).alias(f.name)
                              for f in table.schema.fields if f.name != "comment_id"],
                            "comment_id", "first", "last",
                            F.lit(None).cast("int").alias("_stored")))
        merged = updated.unionByName(inserted)
    else:
        merged = stored.join(collapsed, "comment_id", "full")
    return merged.select(*_merged_columns(run_ts))


def apply_enrichment(table: DataFrame, enriched: DataFrame,
                     broadcast_enriched: bool = False) -> DataFrame:
    """Set label, score and phrases of the enriched ids; other rows unchanged,
    unknown ids ignored. Set `broadcast_enriched` only when the enriched rows
    were measured to fit in memory; the table is then joined without a shuffle."""
    e = enriched.select("comment_id",
                        F.col("sentiment_label").alias("_label"),
                        F.col("sentiment_score").alias("_score"),
                        F.col("phrases").alias("_phrases"),
                        F.lit(1).alias("_hit"))
    joined = table.join(F.broadcast(e) if broadcast_enriched else e, "comment_id", "left")
    hit = F.col("_hit").isNotNull()
    cols = []
    for c in COMMENT_COLUMNS:
        if c == "sentiment_label":
            cols.append(F.when(hit, F.col("_label")).otherwise(F.col(c)).alias(c))
        elif c == "sentiment_score":
            cols.append(F.when(hit, F.col("_score")).otherwise(F.col(c)).alias(c))
        elif c == "phrases":
            cols.append(F.when(hit, F.col("_phrases")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def pending_comments(comments: DataFrame, video_id: str | None = None) -> DataFrame:
    """Stored comments still lacking a label or a phrase list (an empty list is done)."""
    out = comments.where(F.col("sentiment_label").isNull() | F.col("phrases").isNull())
    if video_id is not None:
        out = out.where(F.col("video_id") == F.lit(video_id))
    return out.select("comment_id", "video_id", "cleaned_text")
