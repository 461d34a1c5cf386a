"""Benchmark decontamination: test items hidden in long documents, by size-partitioned MinHash containment.

A short item in a long document has a high containment but a tiny Jaccard
similarity, so the document's own signature says little.  Instead the item's
bottom MinHash values are looked up among all shingles of the document.  Items
are partitioned by size, and a partition's sketch is just long enough that a
document holding the required share of an item must hold a sketched shingle:
at most ``(1 - containment) * size`` shingles can be missing.  Candidates are
then verified by the exact share of the item's shingles.

Shingles have five words.  A shorter item is one shingle of its own length, and
documents get shingles of that length too if there is such an item.  In scripts
without spaces every character is a word.

Everything here is a built-in DataFrame function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BROADCAST_ROWS = 200_000   # sketch rows (16 bytes each) that may be copied to every task


# Scripts that put no spaces between words.
_UNSPACED = "[" + "".join(rf"\p{{Is{script}}}" for script in (
    "Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")) + "]"


def _words(text: str) -> Column:
    """Lower-case words of letters and digits; punctuation and layout don't matter."""
    spaced = F.when(F.col(text).rlike(_UNSPACED), F.regexp_replace(text, f"({_UNSPACED})", " $1 ")).otherwise(F.col(text))
    return F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: str, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order."""
    hashed = F.transform(words, lambda w, i: F.when(
        i <= F.size(words) - length, F.xxhash64(w, *(F.get(words, i + k) for k in range(1, length)))))
    return F.filter(hashed, lambda h: h.isNotNull())


def with_shingles(rows: DataFrame, text: str = "text", shorter: tuple[int, ...] = ()) -> DataFrame:
    """Replaces ``text`` by ``shingles``: hashes of all runs of five words, and of the ``shorter`` lengths.

    Don't filter on ``shingles`` or explode them other than with ``explode_outer``:
    Spark would push the filter down and cut the text into words again for each.
    """
    counted = rows.withColumn("_words", _words(text)).drop(text)
    runs = [_runs("_words", length) for length in (SHINGLE_WORDS, *shorter)]
    return counted.withColumn("shingles", F.concat(*runs) if shorter else runs[0]).drop("_words")


def item_shingles(items: DataFrame) -> tuple[DataFrame, tuple[int, ...]]:
    """(item_id, shingles) of the items with a word, and the lengths of those under five words."""
    words = items.where(F.col("text").isNotNull()).select("item_id", _words("text").alias("words"))
    runs = F.array_distinct(_runs("words", SHINGLE_WORDS))
    for length in range(1, SHINGLE_WORDS):
        runs = F.when(F.size("words") == length, _runs("words", length)).otherwise(runs)
    sizes = words.where(F.size("words") < SHINGLE_WORDS).select(F.size("words").alias("n")).distinct().collect()
    return words.where(F.size("words") > 0).select("item_id", runs.alias("shingles")), \
        tuple(sorted(r["n"] for r in sizes if r["n"]))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(item_id, shingle): the smallest hashes of each item, as many as its size partition needs.

    ``items`` holds (item_id, shingles), shingles being distinct.
    """
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(F.size("shingles"), F.lit(1)))) + 1) - 1
    needed = (F.floor((1 - containment) * largest + 1e-9) + 1).cast("int")
    return items.select("item_id", F.explode_outer(
        F.slice(F.array_sort("shingles"), F.lit(1), needed)).alias("shingle")).where(F.col("shingle").isNotNull())


def find_items(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) wherever a document holds that share of an item's shingles.

    ``docs`` holds (doc_id, text), ``benchmark`` (item_id, text).  Null texts and
    items without a word match nothing; equal items are all reported.
    """
    docs = docs.select("doc_id", "text")
    items, shorter = item_shingles(benchmark.select("item_id", "text"))
    sketches = item_sketches(items, containment)
    if sketches.count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    held = with_shingles(docs.where(F.col("text").isNotNull()), shorter=shorter) \
        .select("doc_id", F.explode_outer("shingles").alias("shingle"))
    candidates = held.join(sketches, "shingle").select("doc_id", "item_id").distinct()
    found = docs.join(candidates, "doc_id")
    both = with_shingles(found, shorter=shorter).join(items.withColumnRenamed("shingles", "wanted"), "item_id")
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    return both.select("doc_id", "item_id", share.alias("containment")) \
        .where(F.col("containment") >= containment).distinct()


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    found = find_items(docs, benchmark, containment).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
