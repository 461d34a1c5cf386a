"""Removal of long passages that an earlier document already has, found by difference-cover anchors.

Two equal windows of ``WINDOW`` words seldom start at matching places of their
documents, so hashing every n-th place would miss most.  A difference cover of
a period holds, for every distance, two places that lie so far apart.  Short
anchors hashed only at those places, counted from the start of the document,
therefore meet in any two equal windows, wherever the windows start.

1. Anchors seen more than once in the corpus are marked in a bitmap of fixed
   size.  When it fills up, more windows are checked; results stay the same.
2. Marked anchors are extended: every full window around one is hashed, and
   the smallest document with that window is found.
3. Words covered by a window of a smaller document are removed.

A task settles repeats within its own batch and passes on only the smallest
document of each window, so a passage that a third of all documents share does
not gather in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.textblocks import row_blocks, utf8_parts, window_hashes, word_hashes, words

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)    # every difference modulo 31 occurs between two of these
ANCHOR = WINDOW - PERIOD + 1      # words; any window holds anchors at all places modulo 31
BITMAP_BITS = 27                  # 16 MB
GROUP_CHARS = 1 << 26           # text whose windows are compared in one group, about
BLOCK = 1 << 21


class _Block:
    """The hashed words of some texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, self.before = words(data, offsets)
        self.hashes = word_hashes(data, starts, ends)
        count = np.diff(self.before)
        self.row = np.repeat(np.arange(len(count), dtype=np.int32), count)
        self.place = np.arange(len(starts)) - self.before[:-1][self.row]
        self.left = count[self.row] - self.place    # words from here to the text's end

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and hashes of the anchors of texts that have a full window."""
        cover = np.zeros(PERIOD, bool)
        cover[list(COVER)] = True
        at = np.flatnonzero(cover[self.place % PERIOD] & (self.left >= ANCHOR)
                            & (self.left + self.place >= WINDOW))
        return at, window_hashes(self.hashes, at, ANCHOR)

    def windows_around(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and hashes of the full windows that hold one of the anchors."""
        edge = np.zeros(len(self.hashes) + 1, np.int32)
        low = np.maximum(anchors - (WINDOW - ANCHOR), self.before[:-1][self.row[anchors]])
        np.add.at(edge, low, 1)
        np.add.at(edge, anchors + 1, -1)
        at = np.flatnonzero((np.cumsum(edge[:-1]) > 0) & (self.left >= WINDOW))
        return at, window_hashes(self.hashes, at, WINDOW)


def _blocks(column: pa.Array) -> Iterator[tuple[int, _Block]]:
    data, offsets = utf8_parts(column)
    for a, b in row_blocks(offsets, BLOCK):
        part = offsets[a:b + 1]
        yield a, _Block(data[part[0]:part[-1]], part - part[0])


def _by_group(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Runs of sorted 64-bit hashes that share their first ``bits`` bits."""
    group = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.append(0, np.flatnonzero(np.diff(group)) + 1)
    for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
        if b > a:
            yield int(group[a]), slice(a, b)


def _group_bits(docs: DataFrame) -> int:
    """As many hash groups, a power of two, as the amount of text asks for."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return int(min(max(np.ceil(np.log2(max(chars / GROUP_CHARS, 1))), 4), BITMAP_BITS - 3))


def _repeated_anchors(docs: DataFrame, bits: int) -> np.ndarray:
    """Bitmap over the first bits of anchor hashes: set where an anchor occurs more than once."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in _blocks(batch.column(0)):
                keys, count = np.unique(block.anchors()[1], return_counts=True)
                rows = [(g, keys[s].tobytes(), keys[s][count[s] > 1].tobytes()) for g, s in _by_group(keys, bits)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                     pa.array([r[2] for r in rows], pa.binary())], ["part", "once", "more"])

    size = 1 << (BITMAP_BITS - bits)

    def mark(part: tuple, table: pa.Table) -> pa.Table:
        once = np.sort(np.frombuffer(b"".join(table["once"].to_pylist()), np.uint64))
        more = np.frombuffer(b"".join(table["more"].to_pylist()), np.uint64)
        found = np.concatenate([once[1:][once[1:] == once[:-1]], more])
        places = np.zeros(size, bool)
        places[(found >> np.uint64(64 - BITMAP_BITS)).astype(np.int64) % size] = True
        return pa.table({"part": [part[0].as_py()], "places": pa.array([np.packbits(places).tobytes()], pa.binary())})

    parts = docs.select("text").mapInArrow(collect, "part long, once binary, more binary") \
        .groupBy("part").applyInArrow(mark, "part long, places binary")
    bitmap = np.zeros((1 << bits, size // 8), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"]] = np.frombuffer(row["places"], np.uint8)
    return bitmap.ravel()


def _positions(docs: np.ndarray, places: np.ndarray) -> tuple[list, list]:
    """Documents and their packed window places, one entry per document."""
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order].astype(np.int32)
    cuts = np.flatnonzero(np.diff(docs)) + 1
    return docs[np.append(0, cuts)].tolist() if len(docs) else [], \
        [p.tobytes() for p in np.split(places, cuts)] if len(docs) else []


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, places): packed 32-bit word places where a window starts that a smaller document has.

    A document has at most one row for each group its windows are compared in.
    """
    bits = _group_bits(docs)
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(docs, bits))

    def settle(keys: np.ndarray, ids: np.ndarray, places: np.ndarray):
        """Sorted by window and document; which rows have an earlier document."""
        order = np.lexsort((places, ids, keys))
        keys, ids, places = keys[order], ids[order], places[order]
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        least = ids[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
        return keys, ids, places, ids > least

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            names = batch.column(1).to_numpy()
            for row, block in _blocks(batch.column(0)):
                at, anchor = block.anchors()
                bit = (anchor >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                at = at[(bitmap[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1]
                at, window = block.windows_around(at)
                if not len(at):
                    continue
                keys, ids, places, later = settle(window, names[row + block.row[at]], block.place[at])
                done = _positions(ids[later], places[later])
                keys, ids, places = keys[~later], ids[~later], places[~later].astype(np.int32)
                parts = [(g, keys[s].tobytes(), ids[s].tobytes(), places[s].tobytes())
                         for g, s in _by_group(keys, bits)]
                none = [None] * len(parts)
                # What is settled here needs no comparison; any group passes it on.
                yield pa.RecordBatch.from_arrays([
                    pa.array([p[0] for p in parts] + [d % (1 << bits) for d in done[0]], pa.int64()),
                    pa.array(none + done[0], pa.int64()),
                    pa.array([p[1] for p in parts] + [None] * len(done[0]), pa.binary()),
                    pa.array([p[2] for p in parts] + [None] * len(done[0]), pa.binary()),
                    pa.array([p[3] for p in parts] + done[1], pa.binary()),
                ], ["part", "doc_id", "windows", "ids", "places"])

    def compare(table: pa.Table) -> pa.Table:
        known = np.array(table["doc_id"].is_valid())
        done, open_ = table.filter(pa.array(known)), table.filter(pa.array(~known))
        joined = [np.frombuffer(b"".join(open_[c].to_pylist()), kind)
                  for c, kind in (("windows", np.uint64), ("ids", np.int64), ("places", np.int32))]
        _, ids, places, later = settle(*joined)
        ids, places = _positions(ids[later], places[later])
        return pa.table({"doc_id": pa.array(done["doc_id"].to_pylist() + ids, pa.int64()),
                         "places": pa.array(done["places"].to_pylist() + places, pa.binary())})

    return docs.select("text", "doc_id").mapInArrow(
        collect, "part long, doc_id long, windows binary, ids binary, places binary") \
        .groupBy("part").applyInArrow(compare, "doc_id long, places binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed): every text without the passages smaller documents have.

    ``docs`` holds (doc_id, text) with unique whole numbers as ids.  A word is a
    run without ASCII white space; the words that stay are joined by one space.
    A null text has no words.  Repeats within one document stay.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list("places").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                own = (text.as_py() or "").encode().split()
                total.append(len(own))
                keep = np.ones(len(own), bool)
                if places.is_valid:
                    edge = np.zeros(len(own) + 1, np.int64)
                    at = np.unique(np.frombuffer(b"".join(places.as_py()), np.int32))
                    at = at[at + WINDOW <= len(own)]  # repeated ids can have texts of other lengths
                    edge[at] += 1
                    edge[at + WINDOW] -= 1
                    keep = np.cumsum(edge[:-1]) == 0
                    own = compress(own, keep.tolist())
                gone.append(int((~keep).sum()))
                texts.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()),
                 pa.array(gone, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return docs.join(found, "doc_id", "left").select("doc_id", "text", "places") \
        .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
