"""Exact candidates for links between components of sets that are mostly linked already.

Two linked sets of m and n values share at least t * (m + n) / (1 + t) of them. With all values in one
order, rarest first, the first one they share therefore has as many from it on in both sets. Sets that
hold a common template and too much of their own beside it have none such inside the template, so
thousands of them bring no pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from murmur.llm import flat
from murmur.llm.presence import may_hold, presence

BAND = math.log(1.05)


def map_wanted(docs: DataFrame, ids: DataFrame, run, schema: str) -> DataFrame:
    """`docs` (bigint `doc_id`, `text`) mapped by `run`, given only rows whose doc_id may be in column `id` of `ids`.

    A few others pass as well, so an exact join has to follow.
    """
    table = presence(ids, "id")

    def wanted(batches):
        for batch in batches:
            found = batch.column("doc_id")
            held = may_hold(table, found.fill_null(0).to_numpy(zero_copy_only=False))
            keep = np.flatnonzero(held & found.is_valid().to_numpy(zero_copy_only=False))
            if len(keep):
                yield batch.take(pa.array(keep))

    return docs.select("doc_id", "text").mapInArrow(lambda batches: run(wanted(batches)), schema)


def _band(size: Column) -> Column:
    return F.floor(F.ln(size) / BAND + 1e-9)


def meet(listed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different parts that one value lists and that may reach a similarity of `percent`.

    `listed` has value, id, part, n_shingles and `onward`, the number of the set's values from this one on.
    Pairs meet in the band of sizes of the smaller set, so sets whose sizes rule each other out never do.
    """
    n, onward = F.col("n_shingles"), F.col("onward")
    small = listed.where((100 + percent) * onward >= 2 * percent * n).withColumn("band", _band(n))
    # Sizes that a smaller partner can have.
    most = F.least(n.cast("double"), onward * ((100 + percent) / percent) - n)
    large = listed.withColumn("band", F.explode(F.sequence(_band(n * (percent / 100)), _band(most))))
    s, l = small.alias("s"), large.alias("l")
    needed = percent * (F.col("s.n_shingles") + F.col("l.n_shingles"))
    met = s.join(l, (F.col("s.value") == F.col("l.value")) & (F.col("s.band") == F.col("l.band"))
                 & (F.col("s.part") != F.col("l.part")) & (F.col("s.n_shingles") <= F.col("l.n_shingles"))
                 & ((100 + percent) * F.least("s.onward", "l.onward") >= needed))
    return met.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")).distinct()


def pairs_across(rest: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different parts that may reach a similarity of `percent`; `rest`: id, part, n_shingles.

    Values are ordered by the number of these sets that hold them. Those that one part holds alone cannot be
    shared and are left out.
    """
    def sets(batches):
        for part, texts in flat.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), flat.list_column(flat.shingle_sets(texts, words))], names=["id", "shingles"])

    full = map_wanted(docs, rest, sets, "id bigint, shingles array<bigint>").join(rest, "id").checkpoint()
    values = full.select("id", "part", F.explode("shingles").alias("value"))
    often = (values.groupBy("value").agg(F.count("*").alias("count"), F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low != high").select("value", "count"))
    # A set, as rows that repeat a doc_id bring their shingles again.
    held = (values.join(often, "value").groupBy("id")
            .agg(F.array_sort(F.collect_set(F.struct("count", "value"))).alias("held")).join(rest, "id"))
    front = (F.size("held") + 1 - F.ceil(F.col("n_shingles") * percent / 100)).cast("int")
    listed = (held.where(front > 0)
              .select("id", "part", "n_shingles", F.size("held").alias("size"), F.posexplode(F.slice("held", 1, front)).alias("at", "v"))
              .select(F.col("v")["value"].alias("value"), "id", "part", "n_shingles", (F.col("size") - F.col("at")).alias("onward"))
              .checkpoint())
    return meet(listed, percent)
