"""Language identification: multinomial naive Bayes over hashed letter n-grams.

Grams of one to three letters are hashed into a fixed number of buckets.  Every
learned language gets a row of log-probabilities over the buckets; a text's
score for a language is the sum over its grams.  The matrix is broadcast: its
size is the number of languages times the number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.textblocks import BASE, CODE_BITS, letter_grams, text_blocks

SIZES = (1, 2, 3)
BUCKET_BITS = 16
ROWS_PER_LANGUAGE = 2_000   # labelled texts of each language to learn from
UNDETERMINED = "und"
BLOCK = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Languages in ascending order, and log-probabilities by (language, bucket)."""

    languages: list[str]
    weights: np.ndarray


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(size, letter) buckets of the grams that end at each letter, and the texts' letter bounds."""
    grams, _, ends = letter_grams(texts, max(SIZES))
    out = np.empty((len(SIZES), len(grams)), np.int32)
    for row, size in enumerate(SIZES):
        short = (grams & np.uint64((1 << CODE_BITS * size) - 1)) | np.uint64(size << 60)
        out[row] = (short * np.uint64(BASE)) >> np.uint64(64 - BUCKET_BITS)
    return out, ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for a, b, texts in text_blocks(batch.column(0), BLOCK):
            own = languages[a:b]
            for name in set(own):
                buckets, _ = _buckets([t for t, x in zip(texts, own) if x == name])
                sums.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                sums[name] += np.bincount(buckets.ravel(), minlength=1 << BUCKET_BITS)
    for name, count in sums.items():
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(count[at])],
            ["lang", "bucket", "n"])


def fit_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows with a null lang or text teach nothing.

    At most about ``rows_per_language`` texts of each language are used, taken
    by a hash of their id.  The shares go to every task: they are one number per
    language, where the model itself has a row of weights.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), rows_per_language / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sums = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang") \
        .mapInArrow(_count, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    counts[np.searchsorted(languages, sums["lang"]), sums["bucket"]] += sums["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def _posteriors(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, language) probabilities, and whether each text has a letter."""
    buckets, ends = _buckets(texts)
    has = np.flatnonzero(np.diff(ends))
    total = np.zeros((len(texts), len(weights)))
    if len(has):
        for column, row in enumerate(weights):
            letter = row[buckets[0]]
            for more in buckets[1:]:
                letter += row[more]
            total[has, column] = np.add.reduceat(letter, ends[:-1][has], dtype=np.float64)
    total = np.exp(total - total.max(1, keepdims=True))
    return total / total.sum(1, keepdims=True), np.diff(ends) > 0


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score): each text's most probable language and its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned.  Ties go to the first language in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, _, texts in text_blocks(batch.column(0), BLOCK):
                if len(names) == 1:
                    best.append(np.zeros(len(texts), np.int64)), score.append(np.zeros(len(texts)))
                    continue
                p, lettered = _posteriors(texts, shared.value.weights)
                best.append(np.where(lettered, p.argmax(1), len(names) - 1))
                score.append(np.where(lettered, p.max(1), 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(names[np.concatenate(best)], pa.string()),
                 pa.array(np.concatenate(score))], ["doc_id", "lang_pred", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("text", "doc_id").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
