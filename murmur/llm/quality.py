"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure of a document and every comparison with its threshold is a Spark expression, so a
pass over the documents needs no shuffle and no Python worker.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from murmur.llm.expressions import bind, split_words

# Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "on", "was",
              "der", "die", "das", "und", "den", "des", "zu", "mit", "sich", "ein", "ist", "auf",
              "le", "la", "les", "et", "une", "que", "dans", "est", "pour", "sur", "pas",
              "el", "los", "las", "y", "en", "de", "se", "un", "del", "por", "con")


class Rule(NamedTuple):
    """A document passes when `least <= measure <= most`; None leaves a side open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "mean_word_length", 2, 15),
    Rule("symbols", "symbols_per_word", None, 0.25),
    Rule("stop_words", "stop_word_ratio", 0.03, None),
    Rule("repeated_lines", "duplicate_line_ratio", None, 0.5),
)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """`docs` with `_words`, `_lines`, `_symbols`, `_stop` and `_repeated` columns.

    Repeated three-word windows are found by sorting: 33 bits of a window's hash and its position
    share one long, so equal windows become neighbours; the few with a like neighbour are then
    compared by their full hash.
    """
    words, packed = F.col("_words"), F.col("_packed")

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def alike(x: Column, i: Column) -> Column:
        head = F.shiftright(x, 31)
        return (head == F.shiftright(F.get(packed, i + 1), 31)) | (head == F.shiftright(F.get(packed, i - 1), 31))

    def same(full: Column) -> Column:
        return F.filter(full, lambda x, i: (x["h"] == F.get(full, i + 1)["h"]) | (x["h"] == F.get(full, i - 1)["h"]))

    position = F.transform(F.filter(packed, alike), lambda x: x.bitwiseAND((1 << 31) - 1).cast("int"))
    full = F.sort_array(F.transform(position, lambda i: F.struct(window(i).alias("h"), i.alias("i"))))
    starts = F.array_sort(F.transform(bind(full, same), lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(3))).alias("n")),
        lambda a: a["n"])
    body = F.coalesce(F.col(text), F.lit(""))
    windows = F.transform(words, lambda w, i: F.shiftleft(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), 31).bitwiseOR(i.cast("long")))
    return (docs.withColumn("_words", split_words(body))
            .withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
            .withColumn("_symbols", F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("_packed", F.sort_array(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0)))))
            .withColumn("_stop", F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))))
            .withColumn("_repeated", covered))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", out: str = "quality") -> DataFrame:
    """`docs` with a struct column `out`: the counts, the ratios, `failed` (names of broken rules).

    Null and empty texts count zero words and ratios of zero, and break the rules that ask for a
    least value. Rows are judged alone: repeated rows get equal results, and other columns stay.
    """
    n_words, lines = F.size("_words").cast("long"), F.col("_lines")
    counts = {
        "n_words": n_words,
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.col("_symbols"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.col("_repeated"),
        "n_stop_words": F.col("_stop"),
        "n_lines": F.size(lines),
    }
    c = F.col("_counts")
    words = F.greatest(c["n_words"], F.lit(1))
    values = {
        "n_words": c["n_words"],
        "mean_word_length": c["word_chars"] / words,
        "symbols_per_word": c["n_symbols"] / words,
        "stop_word_ratio": c["n_stop_words"] / words,
        "duplicate_line_ratio": c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)),
        "repeated_word_ratio": c["n_repeat_words"] / words,
    }
    broken = []
    for rule in rules:
        value, bad = values[rule.measure], F.lit(False)
        if rule.least is not None:
            bad = bad | (value < rule.least)
        if rule.most is not None:
            bad = bad | (value > rule.most)
        broken.append(F.when(bad, F.lit(rule.name)))
    ratios = [v.alias(k) for k, v in values.items() if k != "n_words"]
    return (_measured(docs, text)
            .withColumn("_counts", F.struct(*[v.alias(k) for k, v in counts.items()]))
            .withColumn(out, F.struct("_counts.*", *ratios, F.array_compact(F.array(*broken)).alias("failed")))
            .drop("_words", "_lines", "_symbols", "_packed", "_stop", "_repeated", "_counts"))
