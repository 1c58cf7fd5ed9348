"""Token ids packed into rows of a fixed length, for training without padding waste.

Texts are tokenised with a public vocabulary, and pieces go, longest first, to the row with the
least room that still fits. A segment tree over the possible amounts of room finds that row.
Each task packs bounded groups of documents as it reads them, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from murmur.llm import flat

# The published split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
LENGTH, GROUP_TOKENS = 2048, 1 << 21


def read_ranks(path: str) -> bytes:
    """A rank file of a byte-level vocabulary; the driver reads it and sends it to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encoder(ranks: bytes):
    """A tiktoken encoding; its ids run from zero without gaps, so their number is free as padding."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _chunks(texts: flat.Texts) -> np.ndarray:
    """Places where a text may be cut without changing its tokens.

    A single space between two visible characters always opens a new piece of the split pattern. Only
    ASCII and Latin letters with accents (two bytes, the first 0xC3) are taken for visible here.
    """
    data = texts.data
    cut = np.zeros(len(data), bool)
    seen = (data > 32) & (data < 127)
    after = seen | (data == 0xC3)
    before = seen
    before[1:] |= data[:-1] == 0xC3
    cut[1:-1] = (data[1:-1] == 32) & before[:-2] & after[2:]
    full = texts.ends > texts.starts
    cut[texts.ends[full] - 1] = False
    cut[texts.starts[full]] = True
    return np.flatnonzero(cut)


def encode_all(code, widths: np.ndarray, texts: flat.Texts) -> list[np.ndarray]:
    """Token ids of every text; each distinct chunk of the slice is encoded once.

    `widths` holds the number of bytes of each token.
    """
    starts = _chunks(texts)
    if not len(starts):
        return [np.zeros(0, np.uint32)] * len(texts)
    data = texts.data
    ends = np.r_[starts[1:], len(data)]
    _, first, which = np.unique(flat.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    head, size = starts[first], (ends - starts)[first]
    count, pool, held = np.zeros(len(first), np.int64), [], 0
    offset = np.zeros(len(first), np.int64)
    # Chunks that open with a space keep their tokens when they stand one after another. White space around a
    # text could merge with its neighbour's, so the first and last chunk of each text stand alone.
    joins = data[head] == 32
    opens = np.searchsorted(starts, texts.starts[texts.ends > texts.starts])
    joins[which[np.r_[opens, opens[1:] - 1, len(starts) - 1]]] = False
    spaced = np.flatnonzero(joins)
    at = np.cumsum(size[spaced])
    take = np.arange(at[-1] if len(at) else 0) + np.repeat(head[spaced] - (at - size[spaced]), size[spaced])
    ids = code.encode_to_numpy(data[take].tobytes().decode(), disallowed_special=()) if len(take) else np.zeros(0, np.uint32)
    stops = np.searchsorted(np.cumsum(widths[ids]), at, side="right")
    count[spaced] = np.diff(np.r_[0, stops])
    offset[spaced] = stops - count[spaced]
    pool.append(ids)
    held = len(ids)
    for k in np.flatnonzero(~joins).tolist():
        ids = code.encode_to_numpy(data[head[k]:head[k] + size[k]].tobytes().decode(), disallowed_special=())
        count[k], offset[k] = len(ids), held
        pool.append(ids)
        held += len(ids)
    sizes = count[which]
    upto = np.cumsum(sizes)
    tokens = np.concatenate(pool)[np.arange(upto[-1]) + np.repeat(offset[which] - (upto - sizes), sizes)]
    per_text = np.bincount(texts.owner(starts), weights=sizes, minlength=len(texts)).astype(np.int64)
    return np.split(tokens, np.cumsum(per_text)[:-1])


class Room:
    """Rows by the room they have left; finds the least room of at least a given amount."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        at = room + self.leaves
        while at:
            self.filled[at] += 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, row) of the best fit, removed from the tree; None if nothing fits."""
        at = need + self.leaves
        if not self.filled[at]:
            # Up to the first right sibling with a row, then down its left-most path.
            while at > 1 and (at & 1 or not self.filled[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.filled[2 * at] else 2 * at + 1
        room = at - self.leaves
        while at:
            self.filled[at] -= 1
            at >>= 1
        return room, self.rows[room].pop()


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers, longest pieces first; equal sizes keep their order."""
    room, rows = Room(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = room.take(size)
        left, row = found if found else (length, len(rows))
        if not found:
            rows.append([])
        rows[row].append(piece)
        room.add(left - size, row)
    return rows


def _pack(ranks: bytes, text: str, length: int, group: int, id_type: pa.DataType):
    segment = pa.struct([("doc_id", id_type), ("start", pa.int64()), ("length", pa.int32())])
    schema = pa.schema([("ids", pa.binary()), ("n_tokens", pa.int32()), ("cu_seqlens", pa.list_(pa.int32())),
                        ("position_resets", pa.list_(pa.int32())), ("segments", pa.list_(segment))])

    def emit(docs: list, tokens: list[np.ndarray], pad: int):
        size = np.array([len(t) for t in tokens])
        count = np.maximum(-(-size // length), 1)
        owner = np.repeat(np.arange(len(tokens)), count)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * length
        sizes = np.minimum(size[owner] - start, length)
        kind = np.uint16 if pad < 1 << 16 else np.uint32
        out: dict[str, list] = {name: [] for name in schema.names}
        for row in best_fit(sizes, length):
            ids, ends = np.full(length, pad, kind), np.cumsum(sizes[row])
            for piece, end in zip(row, ends):
                ids[end - sizes[piece]:end] = tokens[owner[piece]][start[piece]:start[piece] + sizes[piece]]
            bounds = [0, *ends.tolist()]
            out["ids"].append(ids.tobytes())
            out["n_tokens"].append(bounds[-1])
            out["cu_seqlens"].append(bounds)
            out["position_resets"].append(sorted({b for b, e in zip(bounds, bounds[1:]) if e > b}))
            out["segments"].append([{"doc_id": docs[owner[p]], "start": int(start[p]), "length": int(sizes[p])} for p in row])
            if len(out["ids"]) == 256:
                yield pa.RecordBatch.from_pydict(out, schema=schema)
                out = {name: [] for name in schema.names}
        if out["ids"]:
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    def run(batches):
        code = encoder(ranks)
        widths = np.array([len(code.decode_single_token_bytes(i)) for i in range(code.n_vocab)])
        docs, tokens, held = [], [], 0
        for part, texts in flat.slices(batches, text, 2 * flat.SLICE_BYTES):
            for doc, ids in zip(part.column(0).to_pylist(), encode_all(code, widths, texts)):
                docs.append(doc)
                tokens.append(ids)
                held += len(ids) + 1
                if held >= group:
                    yield from emit(docs, tokens, code.n_vocab)
                    docs, tokens, held = [], [], 0
        if docs:
            yield from emit(docs, tokens, code.n_vocab)
    return run


def pack(docs: DataFrame, ranks: bytes, length: int = LENGTH, group: int = GROUP_TOKENS,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of `length` token ids that hold every token of every document once.

    `ids` is a row of the id matrix: little-endian 16-bit numbers (32-bit for larger vocabularies),
    filled up with the first unused id. `cu_seqlens` are the cumulative lengths of its segments,
    `position_resets` the places where positions start again from zero, and `segments` the document,
    first token and length of each. A document longer than a row is cut into pieces, which `start`
    puts in order again. Null and empty texts have one segment of length zero; repeated rows are
    packed each for itself. Other columns are not read.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    field = docs.schema[doc_id]
    schema = ("ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
              f"segments array<struct<doc_id: {field.dataType.simpleString()}, start: bigint, length: int>>")
    return docs.select(doc_id, text).mapInArrow(_pack(ranks, text, length, group, to_arrow_type(field.dataType)), schema)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
