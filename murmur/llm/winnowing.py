"""Benchmark decontamination by winnowing.

Of every `window` consecutive k-grams of words, the one with the least hash is kept as a
fingerprint, on the benchmark's side and on the documents' side alike. Two texts that share
`span = window + k - 1` words therefore share a fingerprint. Fingerprints are joined in Spark, and
each hit is extended over the words around it, which are carried along; runs of at least `span`
equal words count. An item of fewer words has itself as its only k-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from murmur.llm import flat
from murmur.llm.presence import may_hold, presence

GRAM, SPAN = 5, 10
MARK = "array<struct<hash: bigint, at: int, size: int, around: array<bigint>>>"
_MARK_ARROW = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("size", pa.int32()),
                                  ("around", pa.list_(pa.int64()))]))


def _selected(words: np.ndarray, owner: np.ndarray, gram: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams that winnowing keeps."""
    window, n = span - gram + 1, len(words)
    if n < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = flat.run_hashes(words, gram)
    least = flat.sliding_min(grams, window)
    # Windows across two texts keep nothing.
    least[owner[:n - span + 1] != owner[span - 1:]] = 0
    padded = np.zeros(len(grams) + window - 1, np.uint64)
    padded[window - 1:window - 1 + len(least)] = least
    most = ~flat.sliding_min(~padded, window)
    at = np.flatnonzero(grams == most)
    return at, grams[at]


def _fingerprints(key: str, text: str, gram: int, span: int, whole: tuple[int, ...], known, filler: int,
                  short_only_whole: bool):
    """A mapInArrow function: one row per text with its word count and fingerprints.

    `whole` lists the word counts below `span` whose every run is kept. With `short_only_whole`, a
    text of such a length keeps itself only, as benchmark items do.
    """
    reach = span - gram

    def run(batches):
        for part, texts in flat.slices(batches, text):
            data = flat.LOWER[texts.data]
            starts, ends, owner = flat.word_spans(texts, data, flat.ALPHANUMERIC)
            words = flat.span_hashes(data, starts, ends)
            count = np.bincount(owner, minlength=len(texts))
            first = np.cumsum(count) - count
            at, value = _selected(words, owner, gram, span)
            size = np.full(len(at), gram)
            for n in whole:
                runs = flat.run_hashes(words, n)
                fits = owner[:len(runs)] == owner[n - 1:] if len(runs) else np.zeros(0, bool)
                if short_only_whole:
                    fits &= count[owner[:len(runs)]] == n
                there = np.flatnonzero(fits)
                at, value, size = np.r_[at, there], np.r_[value, runs[there]], np.r_[size, np.full(len(there), -n)]
            value = value.view(np.int64)
            if known is not None:
                keep = may_hold(known, value)
                at, value, size = at[keep], value[keep], size[keep]
            text_of = owner[at] if len(at) else np.zeros(0, np.int64)
            order = np.argsort(text_of, kind="stable")
            at, value, size, text_of = at[order], value[order], size[order], text_of[order]
            spread = at[:, None] + np.arange(-reach, gram + reach)
            inside = (spread >= first[text_of][:, None]) & (spread < (first + count)[text_of][:, None])
            around = np.where(inside, words[np.clip(spread, 0, max(len(words) - 1, 0))].view(np.int64)
                              if len(words) else 0, filler)
            wide = pa.ListArray.from_arrays(
                pa.array(np.arange(len(at) + 1) * (gram + 2 * reach), pa.int32()), pa.array(around.ravel(), pa.int64()))
            marks = pa.StructArray.from_arrays(
                [pa.array(value), pa.array(at - first[text_of], pa.int32()), pa.array(size, pa.int32()), wide],
                fields=list(_MARK_ARROW.value_type))
            offsets = np.r_[0, np.cumsum(np.bincount(text_of, minlength=len(texts)))]
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(count, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), marks)],
                names=["key", "n_words", "marks"])
    return run


def _equal_ahead(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays of one length are equal."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: x == y), False)
    return F.when(first == 0, F.size(a)).otherwise(first - 1).cast("int")


def find_shared_spans(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                      text: str = "text", gram: int = GRAM, span: int = SPAN) -> DataFrame:
    """Per document id: `n_words`, `spans` (start and end word of shared runs, ordered) and `items`.

    Runs of at least `span` consecutive equal words count, and whole items of fewer words. Words are
    runs of letters a-z (any case), digits and non-ASCII characters. Null and empty texts have no
    words and share nothing; an item that repeats under another id is listed under both. Documents
    that share an id, null included, are reported together. An empty table gives no rows, or rows
    without spans. Only the named columns are read.
    """
    key_type = docs.schema[doc_id].dataType.simpleString()
    item_type = items.schema[item_id].dataType.simpleString()
    schema = "key {}, n_words bigint, marks " + MARK
    # Word counts of items shorter than a span: at most span - 1 values.
    marked = items.select(item_id, text).mapInArrow(
        _fingerprints(item_id, text, gram, span, tuple(range(1, span)), None, 1, True), schema.format(item_type))
    marked = marked.select(F.col("key").alias("item"), F.inline("marks")).select(
        "item", "hash", "size", F.col("around").alias("item_around")).checkpoint()
    short = tuple(sorted(-r[0] for r in marked.where("size < 0").select("size").distinct().collect()))
    found = docs.select(doc_id, text).mapInArrow(
        _fingerprints(doc_id, text, gram, span, short, presence(marked, "hash"), 0, False), schema.format(key_type))
    # One row per document keeps its word count, whether or not anything is shared.
    rows = found.select("key", "n_words", F.explode_outer("marks").alias("m")).select("key", "n_words", "m.*")
    joined = rows.join(marked, ["hash", "size"], "left")
    reach = span - gram

    def side(name: str, ahead: bool) -> Column:
        part = F.slice(name, gram + reach + 1, reach) if ahead else F.reverse(F.slice(name, 1, reach))
        return part

    left = _equal_ahead(side("around", False), side("item_around", False))
    right = _equal_ahead(side("around", True), side("item_around", True))
    grown = joined.withColumn("l", F.when(F.col("size") > 0, left).otherwise(0)).withColumn(
        "r", F.when(F.col("size") > 0, right).otherwise(0))
    hit = F.col("item_around").isNotNull() & ((F.col("size") < 0) | (F.col("l") + F.col("r") + gram >= span))
    spot = F.struct((F.col("at") - F.col("l")).alias("start"), (F.col("at") + F.abs("size") + F.col("r")).alias("end"))
    return grown.groupBy(F.col("key").alias(doc_id)).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(hit, spot))).alias("spans"),
        F.collect_set(F.when(hit, F.col("item"))).alias("items"))


def covered(spans: Column) -> Column:
    """Number of words inside ordered spans, each counted once."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["to"], s["end"]).alias("to"),
                              (a["n"] + F.greatest(s["end"] - F.greatest(a["to"], s["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"])
