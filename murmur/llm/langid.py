"""Language identification by a small convolutional network over bytes.

Byte embeddings pass through filters of several widths; each filter's greatest response over a
window feeds a softmax layer. The network is trained in numpy on the driver, from a bounded sample
of labelled excerpts, and its few thousand weights travel to the tasks, which read every text in
windows of a fixed length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from murmur.llm import flat

WIDTHS, FILTERS, DEPTH, WINDOW = (2, 3, 4), 8, 8, 256
UNKNOWN = "und"
_ROWS = 256  # windows judged at once


class Network(NamedTuple):
    languages: tuple[str, ...]
    embed: np.ndarray      # byte, depth
    filters: tuple         # per width: (width, depth, filter)
    bias: np.ndarray       # over all filters
    out: np.ndarray        # filter, language
    out_bias: np.ndarray


def _responses(net: Network, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Greatest response of every filter in each window, and where it was."""
    tops, places = [], []
    for width, weights in zip(WIDTHS, net.filters):
        span = x.shape[1] - width + 1
        # A filter's share of each byte value is a table, so a convolution is a sum of look-ups.
        total = sum((net.embed @ weights[j])[x[:, j:j + span]] for j in range(width))
        places.append(total.argmax(axis=1))
        tops.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
    return np.concatenate(tops, axis=1) + net.bias, places


class Scorer:
    """The trained network arranged for speed: look-ups by pairs of bytes, four filters at a time.

    Four 32-bit responses fill one 16-byte element, which numpy gathers much faster than a row.
    """

    def __init__(self, net: Network):
        self.net, self.tables = net, []
        for width, weights in zip(WIDTHS, net.filters):
            parts = [net.embed @ weights[j] for j in range(width)]
            for q in range(0, FILTERS, 4):
                looks = []
                for j in range(0, width, 2):
                    pair = parts[j][:, None, q:q + 4]
                    pair = pair + (parts[j + 1][None, :, q:q + 4] if j + 1 < width else np.zeros((1, 256, 4)))
                    looks.append((j, np.ascontiguousarray(pair, np.float32).reshape(-1).view(np.complex128)))
                self.tables.append((width, looks))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Softmax over the languages for windows of bytes, one per row."""
        tops = []
        pairs = x.astype(np.int64) << 8
        pairs[:, :-1] |= x[:, 1:]  # the last byte pairs with zero, which only an odd width reads
        for width, looks in self.tables:
            span = x.shape[1] - width + 1
            total = None
            for j, table in looks:
                found = table.take(pairs[:, j:j + span]).view(np.float32).reshape(len(x), span, 4)
                total = found if total is None else np.add(total, found, out=total)
            while span > 1:  # greatest of each window, by halves
                half = span // 2
                np.maximum(total[:, :half], total[:, span - half:span], out=total[:, :half])
                span -= half
            tops.append(total[:, 0])
        score = np.maximum(np.concatenate(tops, axis=1) + self.net.bias, 0) @ self.net.out + self.net.out_bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def fit(excerpts: list[bytes], labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.004,
        seed: int = 7) -> Network:
    """Train on excerpts of at most WINDOW bytes (shorter ones are padded) with Adam."""
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    y = np.array([languages.index(v) for v in labels])
    x = np.zeros((len(excerpts), WINDOW), np.uint8)
    for row, excerpt in zip(x, excerpts):
        row[:len(excerpt[:WINDOW])] = flat.LOWER[np.frombuffer(excerpt[:WINDOW], np.uint8)]
    total = FILTERS * len(WIDTHS)
    values = [rng.normal(0, 0.5, (256, DEPTH)),
              *[rng.normal(0, 1 / np.sqrt(w * DEPTH), (w, DEPTH, FILTERS)) for w in WIDTHS],
              np.zeros(total), rng.normal(0, 0.1, (total, len(languages))), np.zeros(len(languages))]

    def network() -> Network:
        return Network(languages, values[0], tuple(values[1:1 + len(WIDTHS)]), *values[1 + len(WIDTHS):])

    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    # Rare languages weigh as much as frequent ones.
    weight = (len(y) / np.bincount(y, minlength=len(languages)) / len(languages))[y] if len(y) else y
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            net, xs = network(), x[rows]
            top, places = _responses(net, xs)
            active = np.maximum(top, 0)
            score = active @ net.out + net.out_bias
            p = np.exp(score - score.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p *= weight[rows, None] / len(rows)
            back = (p @ net.out.T) * (top > 0)
            grads = [np.zeros_like(net.embed)]
            for k, width in enumerate(WIDTHS):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                grad = np.zeros_like(net.filters[k])
                for j in range(width):
                    seen = np.take_along_axis(xs, places[k] + j, axis=1)  # the byte each filter chose
                    grad[j] = np.einsum("nfd,nf->df", net.embed[seen], part)
                    np.add.at(grads[0], seen, part[:, :, None] * net.filters[k][j].T)
                grads.append(grad)
            grads += [back.sum(axis=0), active.T @ p, p.sum(axis=0)]
            step += 1
            for v, g, m, s in zip(values, grads, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return network()


def sample(docs: DataFrame, label: str = "lang", text: str = "text", per_language: int = 600) -> DataFrame:
    """At most `per_language` labelled excerpts of each language, from places spread over the texts.

    Rows without a text or a label are left out. Rows and places are chosen by hashes of the text,
    so reruns agree. The bound keeps the sample small enough for the driver, whatever the input.
    """
    key = F.xxhash64(text)
    start = F.pmod(key, F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1) + 1
    excerpts = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(label).alias("label"), key.alias("key"), F.col(text).substr(start.cast("int"), F.lit(WINDOW)).alias("excerpt"))
    order = Window.partitionBy("label").orderBy("key", "excerpt")
    return excerpts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language).select("label", "excerpt")


def train(docs: DataFrame, label: str = "lang", text: str = "text", per_language: int = 600) -> Network | None:
    """A network for the languages of a labelled table, or None if it has no labelled text."""
    rows = sorted((r["label"], r["excerpt"]) for r in sample(docs, label, text, per_language).collect())
    return fit([e.encode() for _, e in rows], [v for v, _ in rows]) if rows else None


def _has_letter(data: np.ndarray) -> bool:
    if ((data >= 97) & (data <= 122)).any():
        return True
    return bool((data >= 128).any()) and any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace"))


def _judge(net: Network | None, text: str, out: list[str]):
    def run(batches):
        scorer = Scorer(net) if net else None
        for part, texts in flat.slices(batches, text):
            data, size = flat.LOWER[texts.data], texts.ends - texts.starts
            count = -(-size // WINDOW)
            owner = np.repeat(np.arange(len(texts)), count)
            order = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            start = texts.starts[owner] + order * WINDOW
            length = np.minimum(texts.ends[owner] - start, WINDOW)
            # Padding follows a text's last window.
            padded = np.r_[data, np.zeros(WINDOW, np.uint8)]
            votes = np.zeros((len(texts), len(net.languages) if net else 1))
            for at in range(0, len(owner) if net else 0, _ROWS):
                rows = slice(at, at + _ROWS)
                x = padded[start[rows, None] + np.arange(WINDOW)]
                x[np.arange(WINDOW) >= length[rows, None]] = 0
                np.add.at(votes, owner[rows], scorer.probabilities(x) * length[rows, None])
            known = np.array([net is not None and _has_letter(data[a:b]) for a, b in zip(texts.starts, texts.ends)], bool)
            best = votes.argmax(axis=1)
            names = [net.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            score = np.where(known, votes.max(axis=1) / np.maximum(size, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0))],
                                             names=[*part.schema.names, *out])
    return run


def identify(docs: DataFrame, net: Network | None, text: str = "text",
             out: tuple[str, str] = ("lang_pred", "lang_score")) -> DataFrame:
    """`docs` with the predicted language and its mean probability over the text.

    Every window of a text votes by its length. A null text or one without a letter is `und` with a
    score of zero, as is every text if there was nothing to learn from. Columns of `docs` with one
    of the new names are replaced.
    """
    docs = docs.drop(*out)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(_judge(net, text, list(out)), f"{fields}`{out[0]}` string, `{out[1]}` double")
