"""Similarity join of documents on their word n-grams, by vertical partitioning.

All n-grams stand in one order, rare ones first. It is cut into fragments, so every document's set
falls into segments. The overlap of two documents is counted segment by segment, each on its own, and
summed per pair: no long document has to be held whole, and partners of a much-copied one are dealt
over as many tasks as there are fragments.

Pairs come from the front of the order: similar sets share several of their first n-grams. N-grams are
ordered by how often their hash slot occurs in all documents; the table of slots has the same size for every
corpus. As several are shared, each document is listed under the truly rarest of its front alone, and most
documents, which share fewer with all others together, under none. Documents listed under one n-gram are compared with the most typical of them, then those that are still in
different components with each other. Where a list is long, exact frequencies first order the n-grams
of its documents anew, which leaves few pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from murmur.llm import flat
from murmur.llm.across import map_wanted, meet, pairs_across
from murmur.operators.components import components
from murmur.session import shared_dir

WORDS, PERCENT = 5, 80
SLOTS, FRAGMENTS = 1 << 16, 8
LONG_LIST = 100
# Fronts are longer by this part of a set, which is how many n-grams similar sets share there.
SPARE = 0.1


def _slots(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64(SLOTS - 1)).astype(np.int64)


def _survey(batches):
    """Size and digests of each document's set, then one row with the task's count of every slot."""
    names = ["doc_id", "n_shingles", "sum", "xor", "often"]
    often = np.zeros(SLOTS, np.int64)
    for part, texts in flat.slices(batches):
        sets = flat.shingle_sets(texts, WORDS)
        often += np.bincount(_slots(np.concatenate(sets)), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *flat.set_columns(sets), pa.nulls(len(sets), pa.list_(pa.int64()))], names=names)
    yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 4 + [pa.array([often])], names=names)


def _front(n: int) -> int:
    """Length of the front of a set of `n`: similar sets share their first ceil(SPARE * n) common n-grams there."""
    return n - math.ceil(PERCENT * n / 100) + math.ceil(SPARE * n)


class Order:
    """The global order of n-grams: by the count of their slot, then by hash."""

    def __init__(self, often: np.ndarray):
        self.often = often
        by_count = np.argsort(often, kind="stable")
        self.rank = np.empty(SLOTS, np.int64)
        self.rank[by_count] = np.arange(SLOTS)
        # Fragments hold about as many n-grams each.
        through = np.cumsum(often[by_count])
        self.fragment = np.empty(SLOTS, np.int64)
        self.fragment[by_count] = np.minimum(FRAGMENTS - 1, (through - often[by_count]) * FRAGMENTS // max(1, through[-1]))

    def fronts(self, batches):
        """The first n-grams of each set, and how common all of it is (16 steps for each doubling)."""
        for part, texts in flat.slices(batches):
            sets = flat.shingle_sets(texts, WORDS)
            fronts = [s[np.argsort(self.rank[_slots(s)], kind="stable")[:_front(len(s))]] for s in sets]
            weight = [round(16 * math.log2(self.often[_slots(s)].mean())) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(weight, pa.int32()), flat.list_column(fronts)], names=["doc_id", "weight", "front"])

    def segments(self, batches):
        """Each document's n-grams, one row for every fragment that holds some."""
        for part, texts in flat.slices(batches):
            owner, fragment, cut = [], [], []
            for at, s in enumerate(flat.shingle_sets(texts, WORDS)):
                place = self.fragment[_slots(s)]
                for f in np.flatnonzero(np.bincount(place, minlength=FRAGMENTS)):
                    owner.append(at), fragment.append(f), cut.append(s[place == f])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(fragment, pa.int32()), flat.list_column(cut)],
                names=["id", "fragment", "segment"])


def _similar(pairs: DataFrame, sizes: DataFrame, docs: DataFrame, order: Order) -> DataFrame:
    """Pairs (a, b) whose overlaps, counted in every fragment and summed, reach the wanted similarity."""
    def of(name: str) -> DataFrame:
        return sizes.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"))

    sized = pairs.join(of("a"), "a").join(of("b"), "b").where(
        100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")).checkpoint()
    ids = sized.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    cut = (map_wanted(docs, ids, order.segments, "id bigint, fragment int, segment array<bigint>")
           .join(ids, "id", "left_semi"))
    both = (sized.join(cut.select(F.col("id").alias("a"), "fragment", F.col("segment").alias("of_a")), "a")
            .join(cut.select(F.col("id").alias("b"), "fragment", F.col("segment").alias("of_b")), ["b", "fragment"]))
    partial = both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return total.where(100 * F.col("shared") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b").checkpoint()


def join_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (bigint `doc_id`, `text`).

    Documents whose sets of five-word runs, A-Z lower-cased, reach a Jaccard similarity of 0.8 are linked;
    a component is named by its least doc_id. A text of fewer words has one run. Null texts and texts
    without words have none and stay alone, as does a row with a null doc_id (its component is null). Rows that
    repeat a doc_id are expected to be copies. Other columns are not read.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    surveyed = docs.mapInArrow(
        _survey, "doc_id bigint, n_shingles bigint, sum bigint, xor bigint, often array<bigint>").checkpoint()
    counts = surveyed.where("often IS NOT NULL").select(F.posexplode("often")).groupBy("pos").agg(F.sum("col").alias("n")).toArrow()
    often = np.zeros(SLOTS, np.int64)
    often[counts.column("pos").to_numpy()] = counts.column("n").to_numpy()
    order = Order(often)

    # Documents with equal sets stand behind the one of the least id.
    sizes, same = surveyed.where("often IS NULL").drop("often"), ["n_shingles", "sum", "xor"]
    classes = sizes.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("head")).checkpoint()
    heads = classes.select(F.col("head").alias("doc_id"), "n_shingles")

    fronts = map_wanted(docs, classes.select(F.col("head").alias("id")), order.fronts,
                        "doc_id bigint, weight int, front array<bigint>")
    lists = fronts.select(F.explode("front").alias("value"), F.struct("weight", (-F.col("doc_id")).alias("minus")).alias("doc")).repartition("value")
    seen = lists.groupBy("value").agg(F.max("doc").alias("centre"), F.count("*").alias("members")).where("members > 1")
    held = (lists.join(seen, "value").groupBy("doc").agg(
                F.array_sort(F.collect_list(F.struct("members", "value", (-F.col("centre")["minus"]).alias("centre")))).alias("held"))
            .select((-F.col("doc")["minus"]).alias("doc_id"), "held").join(heads, "doc_id"))
    n, size = F.col("n_shingles"), F.size("held")
    least = F.ceil(PERCENT * n / 100)
    common = F.ceil(SPARE * least)  # by the smallest partner's front
    room = (size - common + 1).cast("int")
    path = shared_dir(spark, "listed-documents")
    # N-grams that no other front holds come first in the order by exact numbers.
    (held.where(room > 0).select("doc_id", n, (least - F.ceil(SPARE * n) + size).alias("left"), F.posexplode(F.slice("held", 1, room)).alias("at", "v"))
     .select("doc_id", n, "v.*", (F.col("left") - F.col("at")).alias("onward")).write.parquet(path))
    listed = spark.read.parquet(path)
    pairs = listed.where("doc_id != centre").select(
        F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    links = _similar(pairs, heads, docs, order)

    # Lists of two have been compared in full.
    near = components(links)
    placed = listed.where("members > 2").join(near, F.col("doc_id") == near["id"], "left").select(
        "value", F.col("doc_id").alias("id"), F.coalesce("component", "doc_id").alias("part"), "n_shingles", "onward", "members")
    mixed = placed.groupBy("value").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    placed = placed.join(mixed.select("value"), "value", "left_semi").checkpoint()
    rest = placed.where(F.col("members") > LONG_LIST).select("id", "part", "n_shingles").distinct().checkpoint()
    pairs = meet(placed.where(F.col("members") <= LONG_LIST), PERCENT).unionAll(pairs_across(rest, docs, WORDS, PERCENT)).distinct()
    found = components(links.unionAll(_similar(pairs, heads, docs, order)))

    named = classes.join(found, classes["head"] == found["id"], "left").select(
        *same, F.coalesce("component", "head").alias("component_id"))
    return sizes.join(named, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
