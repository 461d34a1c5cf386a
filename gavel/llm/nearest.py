"""Exact top-k search by inner product over an impact-ordered index of integer vectors.

The index holds blocks of vectors.  In a block, every dimension's vectors are
sorted by value and cut into posting segments.  A query ranks the segments of
all dimensions by their impact, the most that a vector in them can gain from
that dimension, and adds them up in this order.  What a vector may still gain
is bounded by the impact reached.  Once only a few vectors can be among the
best k under that bound, the search of the block stops, and those vectors are
scored exactly.  The bound is a proof, so the result equals a full scan's.

Each block moves once.  Packed groups of queries stream past it, so a task
holds one block and one group at a time, however many queries there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096
QUERY_VECTORS = 2048
SEGMENTS = 16        # posting segments of a dimension
STEP = 0.25          # share of all segments added between two looks at the bound
FEW = 0.3            # share of a block that is scored exactly rather than narrowed further
PACKED = "n long, ids binary, type string, values binary"


def build_index(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """(block, n, ids, type, values, order): one row per block of ``vectors`` (vec_id long, vector array<long>).

    Rows with a null vector or a null component are left out.  Shorter vectors
    count as filled up with zeros.
    """
    vectors = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    blocks = max(1, math.ceil(vectors.count() / block_vectors))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        ids, values = _matrix(table)
        # Segments are equally long; the last places repeat to fill them up.
        order = np.argsort(values, axis=0, kind="stable").T.astype(np.int32)
        return pa.table({"block": [key[0].as_py()], **_packed(ids, values),
                         "order": pa.array([order.tobytes()], pa.binary())})

    return vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "vector") \
        .groupBy("block").applyInArrow(build, f"block long, {PACKED}, order binary")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table["vector"].combine_chunks()
    length = lists.value_lengths().to_numpy().astype(np.int64)
    values = np.zeros((len(length), max(int(length.max(initial=0)), 1)), np.int64)
    row = np.repeat(np.arange(len(length)), length)
    column = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    values[row, column] = lists.flatten().to_numpy()
    return table["vec_id"].to_numpy(), values


def _packed(ids: np.ndarray, values: np.ndarray) -> dict:
    """One row of ``PACKED``; the values take the smallest type that holds them."""
    low, high = values.min(initial=0), values.max(initial=0)
    kind = next(t for t in ("int8", "int16", "int32", "int64") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return {"n": [len(ids)], "ids": pa.array([ids.tobytes()], pa.binary()), "type": [kind],
            "values": pa.array([values.astype(kind).tobytes()], pa.binary())}


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(row["values"], row["type"]).astype(np.int64)
    return np.frombuffer(row["ids"], np.int64), values.reshape(row["n"], -1)


class _Block:
    """An index row ready to be searched."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, order: np.ndarray):
        self.ids, self.values = ids, values
        n, width = values.shape
        cuts = np.unique(np.linspace(0, n, min(SEGMENTS, n) + 1).astype(int))
        self.size, parts = np.diff(cuts), len(cuts) - 1
        self.low = np.stack([values[order[j, cuts[:-1]], j] for j in range(width)])
        self.high = np.stack([values[order[j, cuts[1:] - 1], j] for j in range(width)])
        order = order.astype(np.intp)
        self.postings = [order[j, a:b] for j in range(width) for a, b in zip(cuts, cuts[1:])]
        self.dimension = np.repeat(np.arange(width), parts)
        self.length = np.tile(self.size, width)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, fewer if the block is smaller; ``own`` is left out."""
        n = len(self.ids)
        allowed = self.ids != own
        floor = np.minimum(query * self.low[:, 0], query * self.high[:, -1])[:, None]
        gain = (np.maximum(query[:, None] * self.low, query[:, None] * self.high) - floor).ravel()
        ranked = np.argsort(-gain, kind="stable")
        most = gain.reshape(len(query), -1).max(1)
        base = int(floor.sum())
        gained, seen = np.zeros(n), np.zeros(n)
        step = max(1, int(len(ranked) * STEP))
        for at in range(0, len(ranked), step):
            part = ranked[at:at + step]
            where = np.concatenate([self.postings[s] for s in part])
            gained += np.bincount(where, np.repeat(gain[part], self.length[part]), n)
            seen += np.bincount(where, minlength=n)
            reached = gain[ranked[at + step]] if at + step < len(ranked) else 0
            begun = most > reached
            bound = base + gained + most[~begun].sum() + reached * np.maximum(begun.sum() - seen, 0)
            bound[~allowed] = -np.inf
            top = np.argpartition(-bound, min(4 * k, n - 1))[:4 * k]
            top = top[allowed[top]]
            if len(top) < k:
                break
            least = np.partition(self.values[top] @ query, len(top) - k)[len(top) - k]
            possible = np.flatnonzero(bound >= least)
            if len(possible) <= max(FEW * n, 4 * k):
                return self.exact(query, possible, k)
        else:
            return self.exact(query, possible, k)
        return self.exact(query, np.flatnonzero(allowed), k)

    def exact(self, query: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores, ids = self.values[rows] @ query, self.ids[rows]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def search(index: DataFrame, queries: DataFrame, k: int, query_vectors: int = QUERY_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best vectors of every query, its own id left out.

    ``queries`` holds (vec_id, vector) like the indexed table.  Equal scores are
    ranked by the smaller id.  A query gets fewer rows if there are fewer
    vectors, and none without a usable vector.
    """
    queries = queries.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())) \
        .dropDuplicates(["vec_id"])
    parts = max(1, math.ceil(queries.count() / query_vectors))
    blocks = (index.agg(F.max("block")).first()[0] or 0) + 1

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(_packed(*_matrix(table)))

    packed = queries.select(F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(parts)).alias("part"),
                            "vec_id", "vector") \
        .groupBy("part").applyInArrow(pack, PACKED)
    # Every group of queries goes to every block: the work is that of a search, not more rows.
    asked = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block = None, None
        for batch in batches:
            for place in range(batch.num_rows):
                row = batch.slice(place, 1).to_pylist()[0]
                ids, values = _unpacked(row)
                if row["order"] is not None:
                    at, width = row["block"], values.shape[1]
                    block = _Block(ids, values, np.frombuffer(row["order"], np.int32).reshape(width, -1))
                elif row["block"] == at:  # a block without vectors has no row
                    wanted = np.pad(values, ((0, 0), (0, max(0, width - values.shape[1]))))[:, :width]
                    near = [block.best(query, own, k) for own, query in zip(ids, wanted)]
                    yield pa.RecordBatch.from_arrays(
                        [np.repeat(ids, [len(n) for n, _ in near]), *map(np.concatenate, zip(*near))],
                        ["query_id", "vec_id", "score"])

    near = index.unionByName(asked, allowMissingColumns=True).repartition("block") \
        .sortWithinPartitions("block", F.col("order").isNull()) \
        .mapInArrow(find, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
