"""Near-duplicate documents by bottom-k sketches.

One hash function orders all shingles; a document's sketch is its k least hashes. Inverted lists of
retained values bring documents together, the k least values of two sketches' union estimate their
similarity, and the full shingle sets confirm it.

Two rules keep the lists short. Similar documents share at least `FEWEST` of their retained values, but
for about 5 in a million pairs of large sets at exactly the wanted similarity, and fewer above it; such a
pair is not linked directly. So each document needs to be listed only under its rarest ones: a passage
that thousands of documents quote sorts last and brings no pairs. And a long list is first compared
with one document at its centre. Documents of such lists that are still in different components are
then listed under the rarest of all their shingles, which loses no link and leaves few pairs even where
thousands of edited copies resemble each other without being linked.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from murmur.llm import flat
from murmur.llm.across import map_wanted, pairs_across
from murmur.operators.components import components

WORDS, KEPT, FEWEST = 5, 64, 32
PERCENT = 75


def _sketch(batches):
    for part, texts in flat.slices(batches):
        sets = flat.shingle_sets(texts, WORDS)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *flat.set_columns(sets), flat.list_column([s[:KEPT] for s in sets])],
            names=["doc_id", "n_shingles", "sum", "xor", "sketch"])


def _full_sets(batches):
    for part, texts in flat.slices(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), flat.list_column(flat.shingle_sets(texts, WORDS))], names=["id", "shingles"])


def _alike(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sketches share enough of the least values of their union."""
    def of(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"s_{name}"))

    union = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, KEPT)
    common = F.size(F.array_intersect(union, F.array_intersect("s_a", "s_b")))
    fewest = F.least(F.lit(FEWEST), F.floor(F.size(union) * PERCENT / 100))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(common >= fewest).select("a", "b")


def _confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the wanted similarity."""
    def of(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"))

    likely = pairs.join(of("a"), "a").join(of("b"), "b").where(
        100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")).checkpoint()
    ids = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = map_wanted(docs, ids, _full_sets, "id bigint, shingles array<bigint>").join(ids, "id", "left_semi")
    both = (likely.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= PERCENT * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b").checkpoint()


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (bigint `doc_id`, `text`).

    A shingle is five consecutive words, A-Z lower-cased; fewer words form one shingle. Documents are
    linked when their sets reach a Jaccard similarity of 0.75, and a component is named by its least
    doc_id. Null texts and texts without words have no shingles and stay alone, as does a row with a
    null doc_id. Rows that repeat a doc_id are expected to be copies. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    sketched = docs.mapInArrow(
        _sketch, "doc_id bigint, n_shingles bigint, sum bigint, xor bigint, sketch array<bigint>").checkpoint()
    # Documents with equal sets stand behind the one of the least id.
    same = ["n_shingles", "sum", "xor"]
    classes = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("head"))
    heads = sketched.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    heads = heads.select("doc_id", "n_shingles", "sketch").checkpoint()

    values = heads.select("doc_id", F.explode("sketch").alias("value"))
    often = values.groupBy("value").count().where("count > 1")
    held = (values.join(often, "value").groupBy("doc_id")
            .agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("held"), F.sum("count").alias("weight"))
            .join(heads.select("doc_id", F.size("sketch").alias("size")), "doc_id"))
    # Values of one document only come first in the order of rarity, and bring no partner.
    fewest = F.least(F.lit(FEWEST), F.ceil(F.col("size") * PERCENT / 100))
    room = (F.size("held") + 1 - fewest).cast("int")
    lists = held.where(room > 0).select("doc_id", "weight", F.explode(F.slice("held", 1, room)).alias("v")).select(
        F.col("v")["value"].alias("value"), "doc_id", "weight").checkpoint()

    centre = lists.groupBy("value").agg(F.max(F.struct("weight", -F.col("doc_id"))).alias("m")).select(
        "value", (-F.col("m")["col2"]).alias("a"))
    pairs = lists.join(centre, "value").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()
    links = _confirmed(_alike(heads, pairs), heads, docs)
    near = components(links)

    placed = lists.join(near, lists["doc_id"] == near["id"], "left").select(
        "value", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    mixed = placed.groupBy("value").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    rest = (placed.join(mixed.select("value"), "value", "left_semi").select(F.col("doc_id").alias("id"), "part").distinct()
            .join(heads.select(F.col("doc_id").alias("id"), "n_shingles"), "id").checkpoint())
    found = components(links.unionAll(_confirmed(pairs_across(rest, docs, WORDS, PERCENT), heads, docs)))

    named = classes.join(found, classes["head"] == found["id"], "left").select(
        *same, F.coalesce("component", "head").alias("component_id"))
    return sketched.join(named, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
