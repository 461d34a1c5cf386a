"""N-gram Jaccard join by chosen paths: documents that share most of their five-word shingles.

Every text gets a row of MinHash coordinates.  A run starts with all texts in
one node and splits it on sampled coordinates: texts that agree on a sampled
one stay together.  One coordinate is always sampled and a second one often
enough that a pair at the threshold shares one child on average, so it is not
lost as nodes are split further.  Nodes that are small enough are compared by
brute force; so are, in blocks, the ones that no split makes smaller, such as a
large group of near copies.  Runs repeat until the target recall.

Texts with equal shingle sets are joined first and take part once, with their
number.  A pair that meets in several nodes counts in the first of them, so
links can be summed without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.textblocks import mixed, row_blocks, utf8_parts, window_hashes, word_hashes, words
from gavel.operators.graph import connected_components
from gavel.operators.skew import join_split
from gavel.workspace import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
COORDINATES = 64
RECALL = 0.9999
DEPTH = 2            # splits before what is left is compared in blocks
NODE_SIZE = 400      # texts that are few enough not to be split further
BLOCK_SIZE = 1600    # texts compared by brute force at once, where no split is left
BLOCK_SHINGLES = 1 << 21  # their shingles together, so that long texts fit into memory too
_FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def runs_for(recall: float = RECALL, threshold: float = THRESHOLD, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    A pair's coordinates agree about as often as its shingles do; two standard
    deviations are taken off for pairs that are unlucky with theirs.
    """
    agree = threshold - 2 * math.sqrt(threshold * (1 - threshold) / COORDINATES)
    second, lost = 1 / threshold - 1, 0.0
    for _ in range(depth):
        apart = 1 - agree + agree * lost
        lost = (1 - second) * apart + second * apart ** 2
    return math.ceil(math.log(1 - recall) / math.log(lost))


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's shingles, repeats included, and where each row's begin.

    A text of fewer than five words has one shingle: all of its words.
    """
    starts, ends, before = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    count = np.diff(before)
    full = np.maximum(count - SHINGLE_WORDS + 1, 0)
    sizes = np.where(count > 0, np.maximum(full, 1), 0)
    bounds = np.append(0, np.cumsum(sizes))
    at = np.arange(bounds[-1]) + np.repeat(before[:-1] - bounds[:-1], sizes)
    width = np.repeat(np.minimum(count, SHINGLE_WORDS), sizes)
    out = np.empty(len(at), np.uint64)
    for size in range(1, SHINGLE_WORDS + 1):
        chosen = width == size
        if chosen.any():
            out[chosen] = window_hashes(hashes, at[chosen], size)
    return out, bounds


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, same, check, n, coordinates) of each text with a word."""
    for batch in batches:
        data, offsets = utf8_parts(batch.column(0))
        for a, b in row_blocks(offsets, 1 << 18):
            part = offsets[a:b + 1]
            found, bounds = shingles(data[part[0]:part[-1]], part - part[0])
            rows = np.repeat(np.arange(b - a), np.diff(bounds))
            order = np.lexsort((found, rows))
            found, rows = found[order], rows[order]
            fresh = np.ones(len(found), bool)
            fresh[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
            found, rows = found[fresh], rows[fresh]
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            if not len(starts):
                continue
            table = np.empty((len(starts), COORDINATES), np.uint32)
            for column, factor in enumerate(_FACTORS):
                table[:, column] = np.minimum.reduceat((found * factor) >> np.uint64(32), starts)
            yield pa.RecordBatch.from_arrays([
                batch.column(1).slice(a, b - a).take(pa.array(rows[starts])),
                pa.array(np.add.reduceat(found, starts).view(np.int64)),
                pa.array(np.add.reduceat(mixed(found), starts).view(np.int64)),
                pa.array(np.diff(np.append(starts, len(found)))),
                pa.array(list(table.view(np.int32)), pa.list_(pa.int32())),
            ], ["doc_id", "same", "check", "n", "coordinates"])


def _split(nodes: DataFrame, threshold: float) -> DataFrame:
    """(node, rep, n, coordinates) after one split; ``nodes`` has the same columns."""
    pick = F.pmod(F.xxhash64("node", F.lit("first")), F.lit(COORDINATES)).cast("int")
    step = F.pmod(F.xxhash64("node", F.lit("step")), F.lit(COORDINATES - 1)).cast("int") + 1
    more = F.pmod(F.xxhash64("node", F.lit("more")), F.lit(1 << 20)) < int((1 / threshold - 1) * (1 << 20))
    picks = F.when(more, F.array(pick, F.pmod(pick + step, F.lit(COORDINATES)))).otherwise(F.array(pick))
    return nodes.select("node", "rep", "n", "coordinates", F.explode(picks).alias("pick")).select(
        F.xxhash64("node", "pick", F.get("coordinates", F.col("pick"))).alias("node"), "rep", "n", "coordinates")


def _leaves(sets: DataFrame, runs: int, depth: int, threshold: float, node_size: int,
            block_size: int) -> DataFrame:
    """(node, side, rep): the texts to compare in each node, by side if ``side`` is not null."""
    at = sets.select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("node"),
                     F.col("doc_id").alias("rep"), "n", "coordinates")
    light = F.col("shingles") <= BLOCK_SHINGLES
    found = None
    for level in range(1, depth + 1):
        at = _split(at, threshold)
        sizes = at.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles")) \
            .where(F.col("size") > 1)
        at = at.join(sizes, "node").checkpoint()
        fits = (F.col("size") <= node_size) & light
        small = at.where(fits).select("node", F.lit(None).cast("int").alias("side"), "rep")
        found = small if found is None else found.unionByName(small)
        at = at.where(~fits)
        if level < depth:
            at = at.drop("size", "shingles")
    # Blocks of half the size that is compared at once meet in pairs; a block also meets itself.
    blocks = F.when((F.col("size") <= block_size) & light, 1).otherwise(F.ceil(F.greatest(
        F.col("size") / (block_size / 2), F.col("shingles") / (BLOCK_SHINGLES / 2)))).cast("int")
    own = F.pmod(F.xxhash64("rep", "node"), blocks).cast("int")
    pairs = at.select("node", "rep", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return found.unionByName(pairs.select(
        F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"),
        F.when(F.col("own") != F.col("other"), (F.col("own") > F.col("other")).cast("int")).alias("side"), "rep"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with an equal first column, which is sorted, also across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(key)) + 1
        if held and held[-1].column(0)[0].as_py() != key[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(np.append(0, cuts), cuts):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(int(cuts[-1]) if len(cuts) else 0))
    if held:
        yield pa.Table.from_batches(held)


def similar_matrix(texts: pa.Array, threshold: float) -> np.ndarray:
    """Which pairs of texts have a shingle Jaccard similarity of at least ``threshold``."""
    found, bounds = shingles(*utf8_parts(texts))
    n = len(bounds) - 1
    codes, column = np.unique(found, return_inverse=True)
    pair = np.unique(np.repeat(np.arange(n), np.diff(bounds)) * np.int64(len(codes)) + column)
    row, column = pair // max(len(codes), 1), pair % max(len(codes), 1)
    size = np.bincount(row, minlength=n)
    often = np.bincount(column, minlength=len(codes)) > 1
    place = np.cumsum(often) - 1
    row, column = row[often[column]], place[column[often[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((n, min(4096, int(often.sum()) - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    union = size[:, None] + size[None, :] - shared
    return (shared >= threshold * union - 1e-6) & (shared > 0) & ~np.eye(n, dtype=bool)


def _compare(threshold: float):
    """One row per text and node: its links that count here, and the smallest text it is tied to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reps, links, roots = [], [], []
        for group in _groups(batches):
            node, rep = group["node"][0].as_py(), group["rep"].to_numpy()
            near = similar_matrix(group["text"].combine_chunks(), threshold)
            if group["side"].null_count == 0:
                side = group["side"].to_numpy()
                near &= side[:, None] != side[None, :]
            if not near.any():
                continue
            label = rep.copy()
            while True:  # texts tied within the node take the smallest id among them
                lower = np.minimum(label, np.where(near, label[None, :], np.iinfo(np.int64).max).min(1))
                if (lower == label).all():
                    break
                label = lower
            counted = near.copy()
            ids = group["nodes"].combine_chunks()
            who = np.repeat(np.arange(len(rep)), ids.value_lengths().to_numpy())
            ids, sides = ids.flatten().to_numpy(), group["sides"].combine_chunks().flatten().to_numpy()
            for earlier in np.unique(ids[ids < node]):
                at = np.flatnonzero(ids == earlier)
                if len(at) > 1:  # these texts also meet in a node that counts first
                    met = sides[at][:, None] != sides[at][None, :] if sides[at[0]] >= 0 else True
                    counted[np.ix_(who[at], who[at])] &= ~np.broadcast_to(met, (len(at), len(at)))
            weight = group["copies"].to_numpy()
            at = near.any(1)
            reps.append(rep[at]), links.append((counted @ weight)[at]), roots.append(label[at])
            if len(reps) > 2000:
                yield _linked(reps, links, roots)
                reps, links, roots = [], [], []
        if reps:
            yield _linked(reps, links, roots)

    return run


def _linked(reps: list, links: list, roots: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(reps)), pa.array(np.concatenate(links).astype(np.int64)),
         pa.array(np.concatenate(roots))], ["rep", "links", "root"])


def join_similar(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                 node_size: int = NODE_SIZE, depth: int = DEPTH, block_size: int = BLOCK_SIZE) -> DataFrame:
    """(doc_id, class_id, links) of every row of ``docs`` (doc_id, text), whose ids are unique whole numbers.

    ``links`` counts the other documents at or above the threshold.  Documents
    tied by links share a class, named by the smallest id in it.  A document
    without words, or with a null text, has no links and is its own class.
    Found with probability ``recall`` at the threshold, and more surely above.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = docs.where(F.col("text").isNotNull()).select("text", "doc_id").mapInArrow(
        _sketches, "doc_id long, same long, check long, n long, coordinates array<int>").checkpoint()
    copied = sketched.select("doc_id", F.concat_ws("/", "same", "check", "n").alias("content"))
    firsts = copied.groupBy("content").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    # One text may make up much of the corpus: its copies are dealt to several tasks.
    member = join_split(copied, firsts, "content").select("doc_id", "rep", "copies").checkpoint()
    sets = member.where(F.col("doc_id") == F.col("rep")).select("doc_id", "copies")
    leaves = _leaves(sets.join(sketched, "doc_id"), runs_for(recall, threshold, depth), depth, threshold,
                     node_size, block_size)
    # Runs often gather the same texts again: such a node is compared once.
    twins = leaves.groupBy("node").agg(
        F.sum(F.xxhash64("rep", "side").cast("decimal(38,0)")).alias("all"), F.count(F.lit(1)).alias("size")) \
        .groupBy("all", "size").agg(F.min("node").alias("node")).select("node")
    leaves = leaves.join(twins, "node", "left_semi")
    nodes = leaves.groupBy("rep").agg(F.collect_list(
        F.struct("node", F.coalesce("side", F.lit(-1)).alias("side"))).alias("all"))
    filled = nodes.join(sets.withColumnRenamed("doc_id", "rep"), "rep") \
        .join(docs.withColumnRenamed("doc_id", "rep"), "rep") \
        .select(F.explode("all").alias("at"), "rep", "copies", F.col("all.node").alias("nodes"),
                F.col("all.side").alias("sides"), "text") \
        .select("at.node", F.when(F.col("at.side") >= 0, F.col("at.side")).alias("side"),
                "rep", "copies", "nodes", "sides", "text")
    linked = filled.repartition("node").sortWithinPartitions("node") \
        .mapInArrow(_compare(threshold), "rep long, links long, root long").checkpoint()
    classes = connected_components(linked.where(F.col("rep") != F.col("root")), "rep", "root") \
        .select(F.col("node").alias("rep"), F.col("component").alias("class_id"))
    found = linked.groupBy("rep").agg(F.sum("links").alias("links")).join(classes, "rep", "left")
    known = join_split(member, found, "rep", "left").select(
        "doc_id", F.coalesce("class_id", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return docs.select("doc_id").join(known, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))
