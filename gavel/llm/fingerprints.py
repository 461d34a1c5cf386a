"""SimHash near-copies: texts whose 64-bit fingerprints differ in at most three bits, by anchor points.

A bit of a fingerprint is set if it is set in over half of the hashes of the
text's three-word shingles.  Two fingerprints that differ in three bits have a
half that differs in one bit at most.  The anchors of a half are the words of a
Hamming code over 31 of its bits, which covers all of them: every half lies
within one bit of exactly one anchor, its home.  A fingerprint is copied to all
anchors within two bits, sixteen at most, so it meets everything near it at that
one's home.  Fingerprints are compared per anchor only.

Equal fingerprints are joined first and take part once.  What meets at an anchor
leaves it as a tree of links, not as pairs.  Crowded anchors, which large groups
of near copies make, are compared in blocks by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.textblocks import cut_at_spaces, lowering_table
from gavel.operators.graph import connected_components
from gavel.operators.skew import join_split
from gavel.workspace import checkpoint_root, run_dir

SHINGLE_WORDS = 3
SEED = 42
DIFFERING = 3        # bits in which linked fingerprints may differ
BLOCK = 2048         # fingerprints of one anchor that are compared in one go
_ROWS = 1 << 16      # rows that a task compares at once
_PAIRS = 1 << 20     # links that it holds before it joins them

_LOWER = lowering_table(b"\t\n\v\f\r ")
_HALF = (1 << 31) - 1


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text; 0 without words."""
    ones, total, words = np.zeros(64, np.uint64), 0, []
    for part in cut_at_spaces(text.translate(_LOWER)):
        words = words[-(SHINGLE_WORDS - 1):] + part.split() if total else words + part.split()
        if len(words) >= SHINGLE_WORDS:
            total += _count_bits(zip(*[words[i:] for i in range(SHINGLE_WORDS)]), ones)
    if words and not total:
        total = _count_bits([words], ones)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _count_bits(shingles, ones: np.ndarray) -> int:
    """Adds each bit's number of set ones over the shingles' hashes; returns the number of shingles."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0)
    return len(hashes)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        found = np.fromiter((fingerprint(t.as_py() or b"") for t in texts), np.uint64, len(texts))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)})


def _flips() -> np.ndarray:
    """Per syndrome of a half, what turns it into the anchors within two bits; the home comes first.

    Bit i of a half has the number i + 1, and the syndrome is the exclusive or
    of the numbers of its set bits.  A half with syndrome 0 is an anchor itself
    and has no other within two bits; its other places hold -1.
    """
    bit = [0] + [1 << i for i in range(31)]
    rows = [[0] + [-1] * 15]
    rows += [[bit[s]] + [bit[i] | bit[i ^ s] for i in range(1, 32) if i < i ^ s] for s in range(1, 32)]
    return np.array(rows, np.int64)


_FLIPS = _flips()
_CHECKS = np.array([sum(1 << i for i in range(31) if i + 1 >> k & 1) for k in range(5)], np.int64)


def anchors(halves: np.ndarray) -> np.ndarray:
    """Up to 16 anchors within two bits of each 31-bit half, its home first; -1 fills the row."""
    syndromes = sum((np.bitwise_count(halves & check) & 1).astype(np.int64) << k for k, check in enumerate(_CHECKS))
    flips = _FLIPS[syndromes]
    return np.where(flips < 0, -1, halves[:, None] ^ flips)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint at its anchors, those of the second half being odd."""
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        for half in (0, 1):
            near = anchors(prints >> (32 * half) & _HALF)
            row, place = np.nonzero(near >= 0)
            yield pa.record_batch({
                "anchor": near[row, place] * 2 + half, "home": place == 0,
                "fingerprint": prints[row], "doc_id": batch.column("doc_id").take(pa.array(row))})


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives all that a link connects the same root, the smallest place among them."""
    while len(a):
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def link_groups(groups: np.ndarray, home: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Per fingerprint, the first place that it is linked to within its group, directly or not.

    Rows of a group follow each other, those at home first: each of these is
    compared with every row after it.
    """
    places = np.arange(len(prints))
    ends = np.append(np.flatnonzero(np.diff(groups)) + 1, len(prints))
    ends = ends[np.searchsorted(ends, places, side="right")]
    roots, held, size = places.copy(), [], 0
    first, step = places[home], 1
    while len(first := first[first + step < ends[first]]):
        near = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= DIFFERING]
        near = near[roots[near] != roots[near + step]]
        held.append((near, near + step))
        size += len(near)
        if size > _PAIRS:
            _join(roots, *map(np.concatenate, zip(*held)))
            held, size = [], 0
        step += 1
    if size:
        _join(roots, *map(np.concatenate, zip(*held)))
    return roots


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b) documents linked at an anchor, from rows sorted by group; holds whole groups only."""
    kept: list[pa.RecordBatch] = []

    def links(table: pa.Table) -> pa.RecordBatch:
        groups, home, prints, ids = (table.column(c).to_numpy() for c in ("group", "home", "fingerprint", "doc_id"))
        roots = link_groups(groups, home, prints)
        linked = roots != np.arange(len(roots))
        return pa.record_batch({"a": ids[linked], "b": ids[roots[linked]]})

    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) < _ROWS:
            continue
        table = pa.Table.from_batches(kept)
        groups = table.column("group").to_numpy()
        whole = np.count_nonzero(groups != groups[-1])
        if whole:
            yield links(table.slice(0, whole))
        kept = table.slice(whole).to_batches()
    if kept:
        yield links(pa.Table.from_batches(kept))


def _links(prints: DataFrame) -> DataFrame:
    """(a, b): linked documents, enough to connect all that are linked."""
    members = prints.mapInArrow(_place, "anchor long, home boolean, fingerprint long, doc_id long")
    crowded = members.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")) \
        .where(F.col("blocks") > 1).persist()
    if crowded.count() == 0:
        grouped = members.withColumn("group", F.col("anchor"))
    else:
        # A row of a crowded anchor belongs to one block and meets every block, its own too.
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
        meets = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
        grouped = members.join(crowded, "anchor", "left").withColumn("own", F.coalesce(own, F.lit(0))) \
            .withColumn("other", meets) \
            .withColumn("group", F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")))
    return grouped.select("group", "home", "fingerprint", "doc_id").repartition("group") \
        .sortWithinPartitions("group", F.desc("home")).mapInArrow(_compare, "a long, b long")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id reachable over links, its own included.

    ``docs`` needs doc_id (a whole number) and text.  Null texts and texts
    without words have the fingerprint 0 and are linked like any other.  A
    repeated doc_id gives a row each time.  A null doc_id is never a component
    and gets null if nothing but null ids is linked to it.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = run_dir(spark, "fingerprints")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long") \
        .write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where(F.col("doc_id").isNotNull())
    _links(first).write.parquet(f"{folder}/links")
    reached = connected_components(spark.read.parquet(f"{folder}/links"), "a", "b").withColumnRenamed("node", "doc_id")
    components = first.join(reached, "doc_id", "left") \
        .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return join_split(prints, components, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
