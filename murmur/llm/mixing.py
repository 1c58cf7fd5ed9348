"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words, so each of its documents is taken a whole number of
times and once more with the fraction that remains. The cube method turns these fractions into
choices: they move along directions that change neither the expected words nor the expected
documents, until each reaches zero or one. Blocks of bounded size do this side by side; the two or
so fractions that each leaves over meet in new blocks, until one small block per source lands.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from murmur.operators.ordering import positions_within

BLOCK = 4096
_NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(key, source_size, target) for a table of (key, last, source, source_size).

    Sources in code-point order, null last, take `weights` in turn, and share `share` times all
    words. No target passes `most` times its source; what is over is shared again by weight.
    """
    ranked = positions_within(sizes.withColumn("all", F.lit(0)), "all", ["last", "source"], out="place")
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.select("key", "source_size", (most * F.col("source_size")).alias("cap"),
                           F.get(table, ((F.col("place") - 1) % len(weights)).cast("int")).alias("weight")).checkpoint()
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        over = (F.col("weight") * level > F.col("cap")) | (F.col("cap") == 0)
        row = ranked.agg(F.sum(F.when(over, F.col("cap"))), F.sum(F.when(~over, F.col("weight"))), F.sum(over.cast("int"))).first()
        if not row[1] or row[2] == capped:
            break
        capped, level = row[2], (share * total - (row[0] or 0)) / row[1]
    return ranked.select("key", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def fly(share: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move fractions through the null space of (documents, words) until at most two are left.

    With `land`, these are settled too: the first step still keeps the words, the last is a draw.
    """
    share, size = share.tolist(), size.tolist()

    def move(units: list[int], way: list[float]) -> list[int]:
        up = min((1 - share[k]) / w if w > 0 else -share[k] / w for k, w in zip(units, way) if w)
        down = min(share[k] / w if w > 0 else (share[k] - 1) / w for k, w in zip(units, way) if w)
        step = up if rng.random() * (up + down) < down else -down
        for k, w in zip(units, way):
            share[k] += step * w
            share[k] = 0.0 if share[k] < _NEAR else 1.0 if share[k] > 1 - _NEAR else share[k]
        return [k for k in units if 0 < share[k] < 1]

    units: list[int] = []
    for k in range(len(share)):
        if 0 < share[k] < 1:
            units.append(k)
        while len(units) == 3:
            a, b, c = (size[k] for k in units)
            units = move(units, [b - c, c - a, a - b] if not a == b == c else [1, -1, 0])
    while land and units:
        if len(units) == 2:
            a, b = (size[k] for k in units)
            units = move(units, [b, -a] if a and b else [1, -1])
        else:
            share[units[0]] = float(rng.random() < share[units[0]])
            units = []
    return np.array(share)


def _settle(turn: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents move first, so what is left over is small.
        rows = rows.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], ignore_index=True)
        seed = [zlib.crc32(rows["key"][0].encode()), int(rows["block"][0]), turn]
        rows["share"] = fly(rows["share"].to_numpy(), rows["size"].to_numpy(), np.random.default_rng(seed),
                            bool(rows["blocks"][0] == 1))
        return rows.drop(columns=["block", "blocks"])
    return run


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        block: int = BLOCK, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often to take each row of `docs` (`doc_id`, `source`, `size`): adds `source_size`, `target`, `copies`.

    A null source is a source of its own. Rows of size zero, null sizes included, are never taken.
    Rows that repeat a doc_id count each for itself. Choices depend on ids and sizes only, so reruns
    agree. An empty table gives no rows; of other columns, those in `keep` are returned.
    """
    key = F.when(F.col("source").isNull(), "null").otherwise(F.concat(F.lit("="), F.col("source")))
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), key.alias("key"), *keep).checkpoint()
    sizes = docs.groupBy("key", "source").agg(F.sum("size").alias("source_size")).withColumn("last", F.col("source").isNull())
    targets = source_targets(sizes, weights, share, most).checkpoint()
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A ratio within rounding of a whole number is that number.
    whole = F.floor(ratio + _NEAR).cast("int")
    left = F.greatest(ratio - whole, F.lit(0.0))
    units = docs.join(targets, "key").select(
        "doc_id", "key", "size", "source_size", "target", whole.alias("copies"),
        F.when(left > _NEAR, left).otherwise(0.0).alias("share"), F.xxhash64("doc_id", "size").alias("order"), *keep)
    schema = units.schema
    settled, pending, turn = units.where("share = 0"), units.where("share > 0"), 0
    while True:
        counts = pending.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
        dealt = pending.join(counts, "key").withColumn(
            "block", F.pmod(F.xxhash64("order", F.lit(turn)), F.col("blocks")).cast("int"))
        moved = dealt.groupBy("key", "block").applyInPandas(_settle(turn), schema).checkpoint()
        settled = settled.unionAll(moved.where("share IN (0, 1)"))
        pending, turn = moved.where("share > 0 AND share < 1"), turn + 1
        if pending.isEmpty():
            break
    source = F.when(F.col("key") != "null", F.expr("substring(key, 2)"))
    return settled.select("doc_id", source.alias("source"), "size", "source_size", "target",
                          (F.col("copies") + F.col("share")).cast("int").alias("copies"), *keep)
