"""Repeated passages across documents, from common-prefix intervals of suffix arrays.

Passages of `depth` bytes that occur twice hold the same runs of `run` bytes, so they choose the same
anchor: the run that is rarest in the corpus by the count of its hash slot, then by hash. Passages
meet by anchor. A passage that very many documents share has common anchors only inside it, where all of
them read alike; near its ends they choose anchors of their own. Equal passages are therefore merged
first, within each slice of texts before the shuffle, and a much-quoted one reaches its anchor
once per slice, not once per document.

Where the passages of one anchor differ, one of each kind enters an enhanced suffix array: suffixes in
order with the length that neighbours have in common. A stack scan builds the tree of common-prefix
intervals from it. An interval whose occurrences continue to the left in different ways is a maximal
repeat; its occurrences after the first document are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from murmur.llm import flat

DEPTH, RUN = 50, 16
SLOTS = 1 << 16
BUNDLE_BYTES = 1 << 20
SEPARATOR = 0


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _count_slots(run: int):
    def count(batches):
        often = np.zeros(SLOTS, np.int64)
        for _, texts in flat.slices(batches):
            for at in flat.blocks(len(texts.data) - run + 1, SLOTS):
                often += np.bincount(_slots(flat.window_hashes(texts.data[at.start:at.stop + run - 1], run)), minlength=SLOTS)
        held = np.flatnonzero(often)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(often[held])], names=["slot", "n"])
    return count


def commonness(docs: DataFrame, run: int) -> np.ndarray:
    """How often each hash slot occurs among the runs of all texts: 0 up to twice the mean, then one more per doubling."""
    # At most one row for each slot.
    found = docs.select("text").mapInArrow(_count_slots(run), "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(SLOTS)
    often[found["slot"].to_numpy()] = found["n"].to_numpy()
    return np.clip(np.log2(np.maximum(often / max(often.mean(), 1e-9), 1)), 0, 15).astype(np.uint64)


def _anchors(depth: int, run: int, common: np.ndarray):
    """Rows (anchor, digest, doc_id, place): neighbouring windows that share their anchor, and a digest of their text.

    `place` is the first window's start times the most windows of a row, plus their number less one. Rows
    whose text a lesser document of the same slice holds too are settled: they have no digest, and any anchor.
    Anchors keep 48 bits; the rare strangers that meet by one are told apart by their suffixes. Texts count as
    equal if anchor and digest are, 96 bits in all.
    """
    most = depth - run + 1

    def find(batches):
        for part, texts in flat.slices(batches):
            n = len(texts.data)
            if n < depth:
                continue
            least = np.empty(n - depth + 1, np.uint64)
            for at in flat.blocks(len(least)):
                hashes = flat.window_hashes(texts.data[at.start:at.stop + depth - 1], run)
                least[at] = flat.sliding_min(common[_slots(hashes)] << np.uint64(60) | hashes >> np.uint64(4), most)
            # Between two texts there is always a gap of windows that lie in neither.
            long = texts.ends - texts.starts >= depth
            change = np.r_[True, least[1:] != least[:-1], True]
            change[texts.starts[long]] = change[texts.ends[long] - depth + 1] = True
            bounds = np.flatnonzero(change)
            start, windows = bounds[:-1], np.diff(bounds)
            owner = texts.owner(start)
            inside = start <= texts.ends[owner] - depth
            start, windows, owner = start[inside], windows[inside], owner[inside]
            if not len(start):
                continue
            # Equal hashes close by make a longer run; a row covers as many windows as hold one of them.
            rows = -(-windows // most)
            done = most * (np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows))
            start, owner = np.repeat(start, rows) + done, np.repeat(owner, rows)
            windows = np.minimum(np.repeat(windows, rows) - done, most)
            doc = part.column("doc_id").to_numpy()[owner].astype(np.int64)
            # Zero bits lie side by side with those of other columns, which shuffles then compress.
            anchor = least[start] & ~np.uint64(0xFFFF)
            digest = flat.span_hashes(texts.data, start, start + windows - 1 + depth) >> np.uint64(16)
            kind = np.unique(flat.mix(anchor) ^ digest, return_inverse=True)[1]
            order = np.lexsort((doc, kind))
            first = np.r_[True, kind[order][1:] != kind[order][:-1]]
            settled = doc > doc[order][first][kind]
            inner = start - texts.starts[owner]
            spread = flat.mix(doc.view(np.uint64) * np.uint64(depth) ^ inner.astype(np.uint64)) >> np.uint64(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(settled, -1 - spread.view(np.int64), anchor.view(np.int64))),
                 pa.array(digest.view(np.int64), mask=settled), pa.array(doc), pa.array(inner * most + windows - 1)],
                names=["anchor", "digest", "doc_id", "place"])
    return find


def _met(anchors: DataFrame) -> DataFrame:
    """Rows of `_anchors` brought together by anchor.

    On the way, places fill the bits that anchors and digests leave free: these 16 bytes are what a row adds to the
    compressed shuffle, besides its doc_id. `far` is the rest of the place, or -1 less the rest if there is no digest.
    """
    low = lambda c: F.col(c).bitwiseAND(0xFFFF)
    anchor, far = F.col("anchor").bitwiseAND(-0x10000), F.shiftright("place", 32)
    small = anchors.select(
        anchor.bitwiseOR(low("place")).alias("anchor"),
        F.shiftleft(F.coalesce("digest", F.lit(0)), 16).bitwiseOR(F.shiftright("place", 16).bitwiseAND(0xFFFF)).alias("digest"),
        "doc_id", F.when(F.col("digest").isNull(), -1 - far).otherwise(far).alias("far"))
    settled = F.col("far") < 0
    far = F.when(settled, -1 - F.col("far")).otherwise(F.col("far"))
    return small.repartition(anchor).select(
        anchor.alias("anchor"), F.when(~settled, F.shiftrightunsigned("digest", 16)).alias("digest"), "doc_id",
        (F.shiftleft(far, 32) + F.shiftleft(low("digest"), 16) + low("anchor")).alias("place"))


def _pack(batches):
    """Texts compressed one by one, as they are shuffled whole."""
    for batch in batches:
        text = [pa.compress(t.as_buffer(), codec="zstd", asbytes=True) if t.is_valid else None for t in batch.column("text")]
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(text, pa.binary())], names=["doc_id", "size", "packed"])


def packed(docs: DataFrame) -> DataFrame:
    """(doc_id, size, packed): texts as find_repeats and remove_repeats shuffle them; both can read one shuffle."""
    return docs.select("doc_id", "text").mapInArrow(_pack, "doc_id bigint, size bigint, packed binary")


def _unpacked(batches):
    """Batches of packed texts with the texts in their place, in slices of bounded size."""
    for batch in batches:
        size = batch.column("size").to_numpy()
        block = np.cumsum(size) // flat.SLICE_BYTES
        bounds = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True]) if len(size) else []
        for a, b in zip(bounds[:-1], bounds[1:]):
            part = batch.slice(a, b - a)
            body = b"".join(pa.decompress(t.as_buffer(), int(n), codec="zstd", asbytes=True)
                            for t, n in zip(part.column("packed"), size[a:b]) if n)
            ends = pa.py_buffer(np.r_[0, np.cumsum(size[a:b])])
            yield part, flat.Texts(pa.Array.from_buffers(pa.large_string(), b - a, [None, ends, pa.py_buffer(body)]))


def _lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Row number of every entry of a list column, and the entries."""
    count = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    return np.repeat(np.arange(len(column)), count), column.flatten()


def _covered(texts: flat.Texts, owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each byte lies in a span of its text, and whether a run of such bytes starts there."""
    n = len(texts.data) + 1
    first = texts.starts[owner]
    inside = np.cumsum(np.bincount(first + start, minlength=n) - np.bincount(first + end, minlength=n))[:-1] > 0
    head = inside & ~np.r_[False, inside[:-1]]
    edges = texts.starts[texts.ends > texts.starts]
    head[edges] = inside[edges]
    return inside, head


def _cut(depth: int, most: int):
    """Rows (anchor, doc_id, start, end, passage): the text of each place where passages differ.

    Places of equal passages are joined to spans, which need no text; they get any anchor.
    """
    def cut(batches):
        names = ["anchor", "doc_id", "start", "end", "passage"]
        for part, texts in _unpacked(batches):
            ids = part.column("doc_id")
            owner, place = _lists(part.column("equal"))
            if len(owner):
                place = place.to_numpy()
                inside, head = _covered(texts, owner, place // most, place // most + place % most + depth)
                start = np.flatnonzero(head)
                owner = texts.owner(start)
                stops = np.flatnonzero(np.r_[head | ~inside, True])
                end = stops[np.searchsorted(stops, start, side="right")]
                spread = flat.mix(ids.take(pa.array(owner)).to_numpy().astype(np.uint64)) >> np.uint64(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(-1 - spread.view(np.int64)), ids.take(pa.array(owner)), pa.array(start - texts.starts[owner], pa.int32()),
                     pa.array(end - texts.starts[owner], pa.int32()), pa.nulls(len(start), pa.binary())], names=names)
            owner, marks = _lists(part.column("differ"))
            if len(owner):
                anchor, place = (marks.field(i) for i in range(2))
                place = place.to_numpy()
                start, size = place // most, place % most + depth
                at = np.cumsum(size) - size
                body = texts.data[np.repeat(texts.starts[owner] + start - at, size) + np.arange(size.sum())]
                offsets = pa.py_buffer(np.r_[at, size.sum()].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [anchor, ids.take(pa.array(owner)), pa.array(start, pa.int32()), pa.array(start + size, pa.int32()),
                     pa.Array.from_buffers(pa.binary(), len(size), [None, offsets, pa.py_buffer(body)])], names=names)
    return cut


class SuffixArray:
    """Suffixes of passages that are joined with separators, ranked by prefix doubling beyond the longest passage."""

    def __init__(self, symbols: np.ndarray, longest: int):
        # Seven symbols of nine bits fit one number, so ranking starts there.
        self.symbols, known, n = np.r_[symbols, np.zeros(7, np.int64)], 7, len(symbols)
        ranks = np.zeros(n, np.int64)
        for k in range(known):
            ranks = ranks << 9 | self.symbols[k:k + n]
        ranks = np.unique(ranks, return_inverse=True)[1] + 1
        self.levels = [(known, ranks)]
        while known <= longest:
            after = np.r_[ranks[known:], np.zeros(min(known, n), np.int64)]
            ranks, known = np.unique(ranks << 32 | after, return_inverse=True)[1] + 1, known * 2
            self.levels.append((known, ranks))

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes a and b, `most` where it is longer."""
        last, length = len(self.symbols) - 1, np.zeros(len(a), np.int64)
        for known, ranks in self.levels[::-1]:
            x, y = np.minimum(a + length, len(ranks) - 1), np.minimum(b + length, len(ranks) - 1)
            length += known * ((length < most) & (ranks[x] == ranks[y]))
        for _ in range(6):
            length += self.symbols[np.minimum(a + length, last)] == self.symbols[np.minimum(b + length, last)]
        return np.minimum(length, most)


def scan_intervals(common: list[int], docs: list[int], left: list[int]) -> list[tuple[int, int]]:
    """(occurrence, length) of the longest maximal repeat in which each occurrence follows a lesser document.

    Occurrences come in suffix order; common[k] is the prefix length that k shares with k - 1, and 0
    starts a new tree. `left` is the symbol before each occurrence. Intervals close from the longest
    prefix to the shortest. One whose occurrences all have the same symbol before them is part of a
    longer repeat, which starts there and reports them.
    """
    found, stack = [], []
    for k, doc in enumerate(docs):
        bound = common[k + 1] if k + 1 < len(docs) else 0
        # Least document, shared symbol to the left (None: several), occurrences that no longer repeat reported.
        least, before, open_ = doc, left[k], [k]
        while stack and stack[-1][0] >= bound:
            length, other, symbol, waiting = stack.pop()
            least, before = min(least, other), before if before == symbol else None
            waiting += open_
            if length == bound:
                open_ = waiting
                break
            if before is None:
                found += [(i, length) for i in waiting if docs[i] > least]
            open_ = [i for i in waiting if docs[i] == least]
        if bound:
            stack.append((bound, least, before, open_))
    return found


def repeated(passages: pa.Array, docs: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage number, start and end of text that a passage of a lesser document holds as well."""
    size = pc.binary_length(passages).to_numpy().astype(np.int64)
    offsets = np.frombuffer(passages.buffers()[1], np.int32)[passages.offset:]
    body = np.frombuffer(passages.buffers()[2], np.uint8)[offsets[0]:offsets[len(passages)]]
    # Most passages meet by a short common run alone; only those with a window that occurs twice are ranked.
    at = np.cumsum(size) - size
    windows = size - depth + 1
    first = np.cumsum(windows) - windows
    start = np.arange(windows.sum()) + np.repeat(at - first, windows)
    hashes = flat.span_hashes(body, start, start + depth)
    ordered = np.sort(hashes)
    twice = np.r_[ordered[1:][ordered[1:] == ordered[:-1]], ordered[-1:]]
    kept = np.flatnonzero(np.logical_or.reduceat(twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes, first))
    body = body[np.repeat(np.isin(np.arange(len(size)), kept), size)]
    size, docs = size[kept], docs[kept]
    begin = np.cumsum(size + 1) - size - 1
    symbols = np.full(size.sum() + len(size), SEPARATOR, np.int64)
    symbols[np.arange(len(body)) + np.repeat(np.arange(len(size)), size)] = body.astype(np.int64) + 1
    array = SuffixArray(symbols, int(size.max()))
    owner = np.repeat(np.arange(len(size)), size + 1)
    rest = (begin + size)[owner] - np.arange(len(symbols))
    at = np.flatnonzero(rest >= depth)
    at = at[np.argsort(array.levels[-1][1][at], kind="stable")]
    common = np.r_[0, array.common(at[:-1], at[1:], np.minimum(rest[at[:-1]], rest[at[1:]]))]
    common[common < depth] = 0
    # A passage's first suffix continues to the left like no other.
    left = np.where(at == begin[owner[at]], -1 - at, symbols[at - 1])
    # Trees of one document, or with one symbol before all occurrences, hold nothing to report.
    tree = np.flatnonzero(common == 0)
    doc = docs[owner[at]]
    varied = [np.minimum.reduceat(v, tree) < np.maximum.reduceat(v, tree) for v in (doc, left)]
    keep = np.repeat(varied[0] & varied[1], np.diff(np.r_[tree, len(at)]))
    at = at[keep]
    found = np.array(scan_intervals(common[keep].tolist(), doc[keep].tolist(), left[keep].tolist()), np.int64).reshape(-1, 2)
    start = at[found[:, 0]]
    number = owner[start]
    return kept[number], start - begin[number], start - begin[number] + found[:, 1]


def _rank_bundles(depth: int):
    """Spans of repeats among the passages of each anchor; a bundle holds whole groups of many anchors.

    Rows without a passage are spans already.
    """
    names = ["doc_id", "start", "end"]

    def spans(table: pa.Table) -> pa.RecordBatch:
        passages = table["passage"].combine_chunks()
        docs, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
        number, start, end = repeated(passages.chunk(0) if isinstance(passages, pa.ChunkedArray) else passages, docs, depth)
        return pa.RecordBatch.from_arrays([pa.array(docs[number]), pa.array(starts[number] + start, pa.int32()),
                                           pa.array(starts[number] + end, pa.int32())], names=names)

    def run(batches):
        held, size, wanted = [], 0, BUNDLE_BYTES
        for batch in batches:
            ready = pc.is_null(batch.column("passage"))
            yield batch.filter(ready).select(names)
            batch = batch.filter(pc.invert(ready))
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size < wanted:
                continue
            table = pa.Table.from_batches(held)
            key = table["anchor"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield spans(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size, wanted = sum(b.nbytes for b in held), BUNDLE_BYTES
            wanted = max(wanted, 2 * size)
        if held:
            yield spans(pa.Table.from_batches(held))
    return run


def find_repeats(docs: DataFrame, depth: int = DEPTH, run: int = RUN) -> DataFrame:
    """(doc_id, start, end): bytes of a document inside a passage that a lesser doc_id holds as well.

    Passages of at least `depth` bytes of UTF-8 count, and never cross documents. Spans may overlap.
    Null, empty and shorter texts have none; rows with a null doc_id are left out, and rows that
    repeat a doc_id are expected to be copies. Other columns are not read.
    """
    most = depth - run + 1
    anchors = docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        _anchors(depth, run, commonness(docs, run)), "anchor bigint, digest bigint, doc_id bigint, place bigint")
    alike, group = Window.partitionBy("anchor", "digest"), Window.partitionBy("anchor")
    met = (_met(anchors).withColumn("equal", F.col("digest").isNull() | (F.min("doc_id").over(alike) < F.col("doc_id")))
           .withColumn("differ", (F.min("digest").over(group) < F.max("digest").over(group))
                       & (F.min("doc_id").over(group) < F.max("doc_id").over(group))))
    marks = met.where("equal OR differ").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("equal"), F.col("place"))).alias("equal"),
        F.collect_list(F.when(~F.col("equal"), F.struct("anchor", "place"))).alias("differ"))
    # A left join, as in remove_repeats, so that both can read one shuffle of the texts.
    passages = packed(docs).join(marks, "doc_id", "left").select("doc_id", "size", "packed", "equal", "differ").mapInArrow(
        _cut(depth, most), "anchor bigint, doc_id bigint, start int, end int, passage binary")
    return passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _rank_bundles(depth), "doc_id bigint, start int, end int")


def _remove(batches):
    for part, texts in _unpacked(batches):
        owner, spans = _lists(part.column("spans"))
        gone, head = _covered(texts, owner, *(spans.field(i).to_numpy() for i in range(2)))
        removed, runs = (np.diff(np.r_[0, np.cumsum(v)][np.r_[texts.starts, len(gone)]]) for v in (gone, head))
        size = texts.ends - texts.starts
        kept = memoryview(texts.data[~gone])
        stop = np.cumsum(size - removed)
        digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(stop - size + removed, stop)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(size), pa.array(removed), pa.array(runs), pa.array(digests, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per document: bytes, bytes inside `repeats`, maximal removed runs, and a digest of what is left."""
    spans = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return packed(docs).join(spans, "doc_id", "left").select("doc_id", "size", "packed", "spans").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
