"""A fixed-size table of which values occur, sent to scanning tasks to skip rows early.

It answers "perhaps" or "certainly not": values share SLOTS places, so its size is the same for
every input, and an exact join always follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

SLOTS = 4_194_301


def presence(values: DataFrame, column: str) -> np.ndarray:
    """Boolean table over SLOTS places, true where some value of the bigint `column` falls."""
    places = values.select(F.pmod(F.col(column), F.lit(SLOTS)).cast("int").alias("place")).distinct()
    table = np.zeros(SLOTS, dtype=bool)
    table[places.where("place IS NOT NULL").toArrow().column(0).to_numpy()] = True
    return table


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of `values` may be present."""
    return table[values.astype(np.int64) % SLOTS]
