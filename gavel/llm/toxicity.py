"""Toxicity scores from two class-conditional Kneser-Ney models of letters.

A toxic and an ordinary model predict each letter of a word from the letters
before it.  Their top order is counted per class; below it both fall back on
the same continuation counts, so a spelling seen in neither class says nothing
about either.  A word's two log-likelihoods are compared per letter, with a few
letters added to the length so that a short word cannot stand out by one
letter alone.  A text is compared with a mixture in which one word in a thousand
is toxic: one clear insult or several doubtful ones tell, in a note as in a book,
while each harmless word takes away next to nothing.

The shared counts come from all texts, the others from a bounded number of
labelled ones.  A fifth of these is kept back to turn the comparison into a
probability, with each class weighing as much as it has labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gavel.llm.textblocks import BASE, CODE_BITS, letter_grams, text_blocks

ORDER = 5            # letters in a gram, the predicted one included
BACKOFF = (3, 1)     # shared lower orders
DISCOUNT = 0.75
EXTRA_LETTERS = 12    # added to a word's length when its log-likelihoods are compared
TOXIC_WORDS = 0.001  # share of toxic words in the mixture
STRENGTH = 60        # how much a word's difference per letter counts in it
ROWS_PER_CLASS = 20_000  # labelled texts of each class to learn from
SLOT_BITS = 20       # the model table has 2**20 slots, 6 MB
BLOCK = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Per gram the log-likelihood difference, in a hashed table, and the calibration."""

    difference: np.ndarray
    check: np.ndarray
    slope: float = 1.0
    middle: float = 0.0


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot and check bits of packed grams."""
    h = grams * np.uint64(BASE)
    return (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (h >> np.uint64(16)).astype(np.uint16)


def learning_rows(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS
                  ) -> tuple[DataFrame, dict[int, int]]:
    """(doc_id, text, toxic) of at most about ``rows_per_class`` texts of each class, and the classes' full sizes.

    Rows are taken by a hash of their id, in the share that gives this number, so
    the chosen ids fit into every task and the texts need not be shuffled to them.
    Ids with a null label, or labelled both ways, teach nothing, and labels of
    documents outside ``docs`` are not looked at.
    """
    marked = labels.where(F.col("toxic").isNotNull()).join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id") \
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")) \
        .where(F.col("toxic") == F.col("other"))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for value in (0, 1):
        share = F.when(F.col("toxic") == value, min(1.0, rows_per_class / max(sizes.get(value, 0), 1))) \
            .otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = marked.where(place < share).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), sizes


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different grams of a whole task."""
    known = np.zeros(0, np.uint64)
    for batch in batches:
        for _, _, texts in text_blocks(batch.column(0)):
            known = np.union1d(known, letter_grams(texts, ORDER)[0])
    yield pa.record_batch({"gram": known.astype(np.int64)})


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a whole task, merged as it goes, so that a gram leaves it once."""
    known, sums = np.zeros(0, np.uint64), np.zeros((2, 0))
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for a, b, texts in text_blocks(batch.column(0)):
            grams, _, ends = letter_grams(texts, ORDER)
            bad = np.repeat(toxic[a:b], np.diff(ends))
            keys, at = np.unique(np.concatenate([known, grams]), return_inverse=True)
            sums = np.stack([np.bincount(at, np.concatenate([old, new]), len(keys))
                             for old, new in zip(sums, (bad, ~bad))])
            known = keys
    yield pa.RecordBatch.from_arrays(
        [pa.array(_slots(known)[0]), pa.array(known.astype(np.int64)),
         *(pa.array(s.astype(np.int64)) for s in sums)], ["slot", "gram", "bad", "good"])


def _shared(grams: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """(tail, shared): Kneser-Ney probability of the last letter of each tail of ``orders[0]`` letters."""
    width = CODE_BITS * orders[0]
    tails = grams.select(F.col("gram").bitwiseAND((1 << width) - 1).alias("tail")) \
        .groupBy("tail").agg(F.count(F.lit(1)).alias("kinds"))
    tails = tails.withColumn("context", F.shiftright("tail", CODE_BITS))
    sums = tails.groupBy("context").agg(F.sum("kinds").alias("all"), F.count(F.lit(1)).alias("next"))
    tails = tails.join(sums, "context")
    if len(orders) > 1:
        low = (1 << CODE_BITS * orders[1]) - 1
        tails = tails.withColumn("low", F.col("tail").bitwiseAND(low)) \
            .join(_shared(grams, orders[1:]).withColumnsRenamed({"tail": "low", "shared": "below"}), "low")
    else:
        tails = tails.withColumn("below", F.lit(2.0 ** -CODE_BITS))
    return tails.select("tail", ((F.greatest(F.col("kinds") - DISCOUNT, F.lit(0.0))
                                  + DISCOUNT * F.col("next") * F.col("below")) / F.col("all")).alias("shared"))


def gram_differences(grams: DataFrame, spellings: DataFrame) -> DataFrame:
    """Adds ``difference``: toxic minus ordinary log-probability of a gram's last letter.

    ``grams`` holds (gram, bad, good) counts, one row per gram, and ``spellings``
    every gram of the corpus once.
    """
    context = F.shiftright("gram", CODE_BITS)
    below = _shared(spellings, BACKOFF)
    sums = grams.groupBy(context.alias("context")).agg(
        F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"),
        F.sum((F.col("bad") > 0).cast("int")).alias("next_bad"),
        F.sum((F.col("good") > 0).cast("int")).alias("next_good"))
    both = grams.withColumn("context", context) \
        .withColumn("tail", F.col("gram").bitwiseAND((1 << CODE_BITS * BACKOFF[0]) - 1)) \
        .join(sums, "context").join(below, "tail")

    def probability(kind: str):
        known = (F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0))
                 + DISCOUNT * F.col(f"next_{kind}") * F.col("shared")) / F.col(f"all_{kind}")
        return F.when(F.col(f"all_{kind}") > 0, known).otherwise(F.col("shared"))

    return both.select(*grams.columns, F.log(probability("bad") / probability("good")).alias("difference"))


def _evidence(texts: list[str], model: ToxicityModel) -> np.ndarray:
    """How much likelier each text is with toxic words in it, on a scale that evens out strong cases."""
    grams, place, ends = letter_grams(texts, ORDER)
    slot, check = _slots(grams)
    value = np.where(model.check[slot] == check, model.difference[slot], np.float32(0))
    starts = np.flatnonzero(place == 0)
    found = np.zeros(len(texts))
    if len(starts):
        length = np.diff(np.append(starts, len(place)))
        word = np.add.reduceat(value, starts, dtype=np.float64) / (length + EXTRA_LETTERS)
        word = np.log1p(TOXIC_WORDS * np.expm1(np.minimum(STRENGTH * word, 500)))
        before = np.searchsorted(starts, ends)
        has = np.flatnonzero(np.diff(before))
        found[has] = np.add.reduceat(word, before[:-1][has])
    return np.log(np.maximum(found, 0) + 0.5)


def _raw_scores(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``rows`` and ``raw``, the evidence in each text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    place = rows.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.zeros(0)]
            raw += [_evidence(texts, shared.value) for _, _, texts in text_blocks(batch.column(place), BLOCK)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(raw))],
                                             [*batch.schema.names, "raw"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("raw", DoubleType())]))


def _calibration(raw: np.ndarray, toxic: np.ndarray, sizes: dict[int, int]) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits the labels, classes weighted by their ``sizes``."""
    if len(set(toxic.tolist())) < 2:
        return 8.0, 1.0
    middle = (raw[toxic == 1].mean() + raw[toxic == 0].mean()) / 2
    spread = max(raw.std(), 1e-6)
    x = np.stack([(raw - middle) / spread, np.ones(len(raw))], 1)
    weight = np.where(toxic == 1, sizes[1] / (toxic == 1).sum(), sizes[0] / (toxic == 0).sum()) / (sizes[0] + sizes[1])
    w = np.zeros(2)
    for _ in range(50):  # Newton steps; the penalty keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + np.array([1e-3, 0]) * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-9])
        w -= np.linalg.solve(bend, slope)
    if w[0] <= 0:
        return 8.0, 1.0
    return float(w[0] / spread), float(middle - w[1] / w[0] * spread)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) marks.

    Null and empty texts teach nothing.  Without labelled texts of both classes
    the model finds nothing toxic.
    """
    rows, sizes = learning_rows(docs, labels, rows_per_class)
    rows = rows.persist()
    kept_back = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    counts = rows.where(~kept_back).select("text", F.col("toxic").cast("int").alias("toxic")) \
        .mapInArrow(_count_grams, "slot long, gram long, bad long, good long") \
        .groupBy("slot", "gram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).persist()
    both = counts.agg(F.sum("bad") > 0, F.sum("good") > 0).first()
    difference, check = np.zeros(1 << SLOT_BITS, np.float32), np.zeros(1 << SLOT_BITS, np.uint16)
    if not (both[0] and both[1]):
        rows.unpersist(), counts.unpersist()
        return ToxicityModel(difference, check, 8.0, 1.0)
    # Where two grams share a slot, the more telling one stays.
    spellings = docs.select("text").mapInArrow(_spellings, "gram long").distinct().persist()
    table = gram_differences(counts, spellings).groupBy("slot") \
        .agg(F.max(F.struct(F.abs("difference").alias("size"), "gram", "difference")).alias("top")) \
        .select("top.gram", "top.difference").toPandas()
    slot, bits = _slots(table["gram"].to_numpy().astype(np.uint64))
    difference[slot], check[slot] = table["difference"].to_numpy(), bits
    held = _raw_scores(rows.where(kept_back), ToxicityModel(difference, check)).select("toxic", "raw").toPandas()
    rows.unpersist(), counts.unpersist(), spellings.unpersist()
    slope, middle = _calibration(held["raw"].to_numpy(), held["toxic"].to_numpy().astype(int), sizes)
    return ToxicityModel(difference, check, slope, middle)


def _probability(model: ToxicityModel):
    raw = F.least(F.greatest(model.slope * (F.col("raw") - model.middle), F.lit(-40.0)), F.lit(40.0))
    return 1 / (1 + F.exp(-raw))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): the probability that each text is toxic; null and empty texts are not.

    One row for every row of ``docs`` (doc_id, text), repeated ids included;
    other columns are left out.
    """
    return _raw_scores(docs.select("text", "doc_id"), model).select("doc_id", _probability(model).alias("score"))


def mark_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with all its columns and ``toxicity``, the score; a column of that name is replaced."""
    names = [c for c in docs.columns if c not in ("toxicity", "raw")]
    return _raw_scores(docs.select(*names), model).select(*names, _probability(model).alias("toxicity"))
