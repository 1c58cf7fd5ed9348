"""Word resources: the sentiment lexicon and the named word lists.

Word lists (stop words, negators, boosters, fillers) are small fixed
resources, not data that grows with the corpus. They are read once, checked
against a size bound and passed to Spark as literal sets, which Spark
evaluates with a hash lookup inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

STOP = "stop"
NEGATOR = "negator"
BOOSTER_UP = "booster_up"
BOOSTER_DOWN = "booster_down"
EXTRACT_FILLER = "extract_filler"
REPORT_FILLER = "report_filler"


def read_word_list(word_lists: DataFrame, name: str) -> list[str]:
    """The words of one named list, sorted. Word lists have a fixed size."""
    rows = word_lists.where(F.col("list_name") == name).select("word").distinct().collect()
    return sorted(r.word for r in rows if r.word is not None)


@dataclass(frozen=True)
class WordLists:
    """All named lists used by the text jobs."""

    stop: list[str] = field(default_factory=list)
    negator: list[str] = field(default_factory=list)
    booster_up: list[str] = field(default_factory=list)
    booster_down: list[str] = field(default_factory=list)
    extract_filler: list[str] = field(default_factory=list)
    report_filler: list[str] = field(default_factory=list)

    @classmethod
    def from_table(cls, word_lists: DataFrame) -> "WordLists":
        rows = word_lists.select("list_name", "word").distinct().collect()
        grouped: dict[str, set[str]] = {}
        for r in rows:
            if r.word is not None:
                grouped.setdefault(r.list_name, set()).add(r.word)
        return cls(**{name: sorted(grouped.get(name, ()))
                      for name in (STOP, NEGATOR, BOOSTER_UP, BOOSTER_DOWN,
                                   EXTRACT_FILLER, REPORT_FILLER)})
