"""Ranked lexical search: the best documents for every item of a query table, by presence masks.

The score adds up, for each term of an item, the term's rarity times a measure
of its frequency in the document, held down for long documents.  It is computed
in whole numbers, so that ranks don't depend on the order of additions.

Texts are read once per block of items; what is kept of a document is its length
and how often it has the items' terms.  Then every task takes its documents in
segments.  For each item, a mask per document tells which of the item's terms it
has.  Documents with the same mask share the highest score that a mask allows
within the segment.  They are scored exactly, mask by mask from the highest such
bound down, until no mask left can reach the item's list.  Tasks pass on their
lists only.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gavel.llm.textblocks import cut_at_spaces, lowering_table, row_blocks, utf8_parts
from gavel.workspace import run_dir

BEST = 20
ITEM_TERMS = 1 << 18        # terms of the items that are searched in one pass
SEGMENT_POSTINGS = 1 << 22  # (document, term) pairs that a task ranks at once
_SCORED = 512               # documents scored exactly before the bounds are looked at again
_MERGED = 64                # parts in which an item's lists are merged first

_TERMS = lowering_table(b"", (string.ascii_letters + string.digits).encode())

# An item as its place, and how often it has each of its terms.
Item = tuple[int, dict[int, int]]


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, part by part: runs of ASCII letters, digits and non-ASCII characters."""
    for part in cut_at_spaces(text.translate(_TERMS)):
        yield part.split()


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, dict[bytes, int], list[Item]]]:
    """Ids, numbered terms and items, at most ``ITEM_TERMS`` terms at a time (or one item)."""
    ids, numbers, block, size = [], {}, [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        counts = Counter(t for part in terms_of((row["text"] or "").encode()) for t in part)
        if block and size + len(counts) > ITEM_TERMS:
            yield ids, numbers, block
            ids, numbers, block, size = [], {}, [], 0
        block.append((len(ids), {numbers.setdefault(t, len(numbers)): n for t, n in counts.items()}))
        ids.append(row["item_id"])
        size += len(counts)
    if block:
        yield ids, numbers, block


def _term_counter(numbers: dict[bytes, int]) -> Callable:
    """Each document's length in terms, and the numbered terms that it has with their frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_parts(batch.column("text"))
            for a, b in row_blocks(offsets):
                lengths, keys = np.zeros(b - a, np.int64), [np.zeros(0, np.int64)]
                for row in range(b - a):
                    for terms in terms_of(data[offsets[a + row]:offsets[a + row + 1]].tobytes()):
                        lengths[row] += len(terms)
                        found = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
                        keys.append(found[found >= 0] + row * len(numbers))
                pairs, times = np.unique(np.concatenate(keys), return_counts=True)
                starts = np.searchsorted(pairs, np.arange(b - a + 1) * len(numbers)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(a, b - a), "length": lengths,
                    "terms": pa.ListArray.from_arrays(starts, (pairs % max(len(numbers), 1)).astype(np.int32)),
                    "times": pa.ListArray.from_arrays(starts, times)})

    return count


class _Segment:
    """Some documents with their terms, and what each term adds to the score of each document."""

    def __init__(self, table: pa.Table, weights: np.ndarray, documents: int, total: int):
        self.ids = table.column("doc_id").to_numpy()
        counts = pc.list_value_length(table.column("terms")).to_numpy()
        self.offsets = np.append(0, np.cumsum(counts))
        self.terms = pc.list_flatten(table.column("terms")).to_numpy()
        times = pc.list_flatten(table.column("times")).to_numpy()
        damping = 75 + 25 * table.column("length").to_numpy() * documents // total
        self.gains = weights[self.terms] * (1_000_000_000 * times // (1000 * times + 12 * np.repeat(damping, counts)))
        # The same pairs by term, to mark the documents that have it.
        order = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(counts)), counts)[order]
        self.starts = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, self.terms, self.gains)
        self.repeats = np.zeros(len(weights), np.int64)

    def bounds(self, terms: list[int]) -> np.ndarray:
        """For every document the highest score that its mask of the terms allows here."""
        bounds = np.zeros(1, np.int64)
        groups = np.zeros(len(self.ids), np.int64)
        for at in range(0, len(terms), 64):   # a longer item has its masks in several words
            part = terms[at:at + 64]
            masks = np.zeros(len(self.ids), np.uint64)
            for bit, term in enumerate(part):
                masks[self.holders[self.starts[term]:self.starts[term + 1]]] |= np.uint64(1 << bit)
            distinct, word = np.unique(masks, return_inverse=True)
            highest = np.zeros(len(distinct), np.int64)
            for bit, term in enumerate(part):
                held = (distinct >> np.uint64(bit) & np.uint64(1)).astype(np.int64)
                highest += held * (self.repeats[term] * self.highest[term])
            both, groups = np.unique(groups * len(distinct) + word, return_inverse=True)
            bounds = bounds[both // len(distinct)] + highest[both % len(distinct)]
        return bounds[groups]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Exact scores of documents that have a term each, for the item in ``repeats``."""
        starts, sizes = self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        firsts = np.append(0, np.cumsum(sizes)[:-1])
        pairs = np.repeat(starts - firsts, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(self.repeats[self.terms[pairs]] * self.gains[pairs], firsts)

    def rank(self, item: dict[int, int], best: int, step: int, scores: np.ndarray, ids: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
        """An item's best ``scores`` and documents so far, with those of this segment."""
        terms = list(item)
        self.repeats[terms] = list(item.values())
        bounds = self.bounds(terms)
        least = scores[-1] if len(scores) == best else 1
        rows = np.flatnonzero(bounds >= least)
        rows = rows[np.argsort(-bounds[rows], kind="stable")]
        for at in range(0, len(rows), step):
            if len(scores) == best and bounds[rows[at]] < scores[-1]:
                break
            some = rows[at:at + step]
            scores, ids = np.append(scores, self.scores(some)), np.append(ids, self.ids[some])
            order = np.lexsort((ids, -scores))[:best]
            order = order[scores[order] > 0]
            scores, ids = scores[order], ids[order]
        self.repeats[terms] = 0
        return scores, ids


def _segments(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    held, pairs = [], 0
    for batch in batches:
        held.append(batch)
        pairs += len(pc.list_flatten(batch.column("terms")))
        if pairs >= most:
            yield pa.Table.from_batches(held)
            held, pairs = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _ranker(items: list[Item], ids: pa.Array, weights: np.ndarray, documents: int, total: int, best: int) -> Callable:
    """Every item's best documents among those of one task."""
    most, step = SEGMENT_POSTINGS, _SCORED

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for table in _segments(batches, most):
            segment = _Segment(table, weights, documents, total)
            lists = [segment.rank(item, best, step, *found) for (_, item), found in zip(items, lists)]
        for (place, _), (scores, docs) in zip(items, lists):
            if len(docs):
                places = np.full(len(docs), place)
                yield pa.record_batch({"item": places, "item_id": ids.take(pa.array(places)), "doc_id": docs,
                                       "score": scores})

    return rank


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of every item, best first.

    ``docs`` needs doc_id (a whole number) and text, ``items`` item_id and text.
    Equal scores are ranked by doc_id, and only scores above 0 count.  Null and
    empty texts have no terms.  Documents with a null doc_id count in the
    statistics but are not listed; a repeated doc_id is listed as often as it is
    among the best.  Equal items count once; different texts under one item_id
    get a list each.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType
    item_id = f"item_id {id_type.simpleString()}"
    ranked = [spark.createDataFrame([], f"{item_id}, rank int, doc_id long, score long")]
    for ids, numbers, block in _item_blocks(items):
        folder = run_dir(spark, "ranking")
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _term_counter(numbers), "doc_id long, length long, terms array<int>, times array<long>").write.parquet(folder)
        counted = spark.read.parquet(folder)
        documents, total = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        weights = np.zeros(len(numbers), np.int64)
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        lists = counted.where(F.col("doc_id").isNotNull()).mapInArrow(
            _ranker(block, pa.array(ids, to_arrow_type(id_type)), weights, documents, total or 1, best),
            f"item long, {item_id}, doc_id long, score long")
        # An item's lists come from every task, so they are merged in parts first.
        for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGED))], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        ranked.append(lists.select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, ranked)
