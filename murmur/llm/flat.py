"""Numpy kernels over flattened text columns: words, word hashes and bounded slices of batches.

Texts arrive as Arrow string columns. Their UTF-8 bytes already lie end to end in one buffer, so a
whole slice of documents is tokenised and hashed with a few array operations instead of a loop
over rows. Slices hold a few megabytes at most (a longer text forms its own), which bounds the
memory of a task whatever the row count of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

SLICE_BYTES = 2 << 20
_STEP = 0x9E3779B97F4A7C15

# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words are runs of anything but space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

# Words are runs of a-z, 0-9 and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Texts:
    """One slice of a string column: `data` (bytes end to end) and each text's `starts`, `ends`.

    A null text counts as an empty one.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "") if column.null_count else column
        wide = pa.types.is_large_string(column.type)
        offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
        offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.starts = offsets[:-1] - offsets[0]
        self.ends = offsets[1:] - offsets[0]

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def slices(batches, column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows whose `column` holds at most `most` bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = Texts(batch.column(column)).ends
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            part = batch.slice(at, to - at)
            yield part, Texts(part.column(column))
            at = to


def word_spans(texts: Texts, data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word of `data`; no word crosses two texts."""
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = texts.ends > texts.starts
    heads, tails = texts.starts[full], texts.ends[full] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    # A text's last byte ends a word, so the next text's first byte starts one.
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, texts.owner(starts)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _STEP, np.uint64)
    down = np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a polynomial over every prefix of `data`, and the factors that move a span's sum to the front."""
    up, down = _powers(1 << max(22, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = sums[1:]
    np.add(data, np.uint64(1), out=terms, dtype=np.uint64)
    terms *= up[:len(data)]
    np.cumsum(terms, out=terms)
    return sums, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, from prefix sums of one polynomial."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums, down = _prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts])


def blocks(count: int, size: int = 1 << 14) -> Iterator[slice]:
    """Consecutive slices of `count` positions, so short that their arrays stay in the processor's cache."""
    for at in range(0, count, size):
        yield slice(at, min(at + size, count))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """`span_hashes` of every window of `size` bytes, one for each start; meant for short pieces of data."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    sums, down = _prefix_sums(data)
    return mix((sums[size:] - sums[:-size]) * down[:len(data) - size + 1])


@lru_cache(maxsize=16)
def _weights(n: int) -> tuple[np.uint64, ...]:
    return tuple(mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1))


def run_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every `n` consecutive values, one for each start."""
    count = max(0, len(values) - n + 1)
    total = np.full(count, n, np.uint64)
    for k, weight in enumerate(_weights(n)):
        total += values[k:k + count] * weight
    return mix(total)


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Sorted distinct 63-bit hashes of the runs of `words` words of each text, A-Z lower-cased.

    A text of fewer words has one run, all of it; one without words has none.
    """
    data = LOWER[texts.data]
    starts, ends, owner = word_spans(texts, data, NOT_SPACE)
    hashes = span_hashes(data, starts, ends)
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    grams = run_hashes(hashes, words) >> np.uint64(1)
    sets = []
    for at, n in zip(first, count):
        if n >= words:
            values = np.sort(grams[at:at + n - words + 1])
            sets.append(values[np.r_[True, values[1:] != values[:-1]]])
        else:
            sets.append(run_hashes(hashes[at:at + n], int(n)) >> np.uint64(1) if n else hashes[:0])
    return sets


def set_columns(sets: list[np.ndarray]) -> list[pa.Array]:
    """Size and two digests of each set; sets that agree in all three are equal."""
    total = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
    other = np.array([np.bitwise_xor.reduce(mix(~s)) for s in sets], np.uint64).view(np.int64)
    return [pa.array([len(s) for s in sets], pa.int64()), pa.array(total), pa.array(other)]


def list_column(values: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit values as an array<bigint> column."""
    ends = np.r_[0, np.cumsum([len(v) for v in values])]
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def sliding_min(values: np.ndarray, window: int) -> np.ndarray:
    """Least value of every full window, by doubling."""
    out, span = values, 1
    while span * 2 <= window:
        out = np.minimum(out[:-span], out[span:]) if len(out) > span else out[:0]
        span *= 2
    rest = window - span
    return np.minimum(out[:-rest], out[rest:]) if rest and len(out) > rest else out[:0] if rest else out


def with_word_counts(docs: DataFrame, text: str = "text", out: str = "size") -> DataFrame:
    """`docs` with the number of words (runs without white space) of `text` in its place, as `out`."""
    rest = [c for c in docs.columns if c not in (text, out)]

    def run(batches):
        for part, texts in slices(batches, "_text"):
            _, _, owner = word_spans(texts, texts.data, NOT_SPACE)
            count = pa.array(np.bincount(owner, minlength=len(texts)), pa.int64())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], count], names=[*rest, out])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(rest).schema)
    return docs.select(*rest, F.col(text).alias("_text")).mapInArrow(run, f"{fields}`{out}` bigint")
