"""Phrases whose words keep company: the best collocations of each language, by best-first growth.

A phrase that occurs a times is cut in two; with l and r occurrences of the
parts among n words it scores a * n / (l * r), and its lowest-scoring cut counts.
A part occurs at least as often as the phrase, so no phrase scores above n
over the frequency of its first word, or of its last one.  Words are therefore opened
from the rarest up, and only phrases that begin or end with an open word are
counted.  Phrases grow word by word, and only from parts that were frequent
themselves.  A language is settled once its list is full and its last score is
above what any word still closed allows; otherwise more words are opened, as far
as that score demands.

Counts are exact and cover all texts.  Which phrases may grow is passed to the
tasks as a bitmap of fixed size.  When it fills up, more phrases are counted that
turn out to be rare, and the result stays the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.textblocks import BASE, cut_at_spaces, lowering_table, mixed
from gavel.workspace import run_dir

LEAST = 100          # occurrences of a phrase that counts
LONGEST = 5          # words
BEST = 2000          # phrases per language
FIRST_SHARE = 10_000  # at first, words are opened that are rarer than one in this many

_BITS = 1 << 26
_HELD_TOKENS = 1 << 22   # words that a task counts at once
_HELD_BYTES = 1 << 26    # and the text that they come from
_BREAK = b"A"            # ends a piece of text; no A is left once texts are in lower case
_ENDS = b".,;:!?\n\v\f\r"
_TABLE = lowering_table(b"\t").translate(bytes.maketrans(_ENDS, _BREAK * len(_ENDS)))
_COUNTS = "lang string, phrase string, size int, occurrences long"


def _word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(xxhash.xxh64_intdigest(lang.encode()))),
                       np.uint64, len(words))


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases that have a word more."""
    return mixed(phrase * np.uint64(BASE) + word)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for each (lang, phrase), by hash; at most ``_BITS`` / 64 numbers reach the driver."""
    size = np.uint64(_BITS)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, np.uint64)
            for row, (lang, phrase) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("lang", "phrase")))):
                hashes = _word_hashes(phrase.encode().split(b" "), lang)
                found[row] = reduce(_longer, hashes[1:, None], hashes[:1])[0] % size
            yield pa.record_batch({"place": found.astype(np.int64)})

    place = F.col("place")
    filled = phrases.select("lang", "phrase").mapInArrow(places, "place long") \
        .select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit")) \
        .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    bitmap = np.zeros(_BITS // 64, np.int64)
    bitmap[filled.column("word").to_numpy()] = filled.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def _within(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes % np.uint64(64 * len(bitmap))
    return bitmap[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1) == 1


class _Words:
    """Words of several languages as numbers, in the order of the texts; 0 ends a piece of text."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[_BREAK]
        self.texts: dict[str, list[np.ndarray]] = defaultdict(list)
        self.tokens = self.bytes = 0

    def add(self, lang: str, text: bytes) -> None:
        for part in cut_at_spaces(text.translate(_TABLE).replace(_BREAK, b" A ")):
            words = part.split()
            self.texts[lang].append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            self.tokens += len(words)
        self.texts[lang].append(np.zeros(1, np.int64))
        self.bytes += len(text)


def _grow(words: np.ndarray, names: list[bytes], sizes: list[int], lang: str, frequent: np.ndarray, opened: np.ndarray
          ) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Per size the phrases with an open end whose parts may be frequent, and how often they occur.

    Shorter phrases than ``sizes`` are known: those in the bitmap are frequent.
    """
    known, spelled = np.unique(words[words > 0]), pa.array(names, pa.large_binary())
    hashes, common, free = np.zeros(len(names), np.uint64), np.zeros(len(names), bool), np.zeros(len(names), bool)
    hashes[known] = _word_hashes([names[i] for i in known], lang)
    common[known] = _within(frequent, hashes[known])
    free[known] = common[known] & _within(opened, hashes[known])
    common, free = common[words], free[words]
    grown, at = common, np.flatnonzero(common)   # whether a phrase that may be frequent begins at a place, and where
    phrase = hashes[words[at]]
    for size in range(2, max(sizes) + 1):
        inside = at + size <= len(words)
        at, phrase = at[inside], phrase[inside]
        last = at + size - 1
        may = (free[at] | free[last]) & common[last] & (~free[at] | grown[at]) & (~free[last] | grown[at + 1])
        grown = np.zeros(len(words), bool)
        if size in sizes:
            grown[at[may]] = True
            yield size, *_count_phrases(words, spelled, at[may], size)
        else:
            phrase = _longer(phrase, hashes[words[last]])
            grown[at[may]] = _within(frequent, phrase[may])


def _count_phrases(words: np.ndarray, names: pa.Array, at: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
    """The different phrases of ``size`` words that begin at any of ``at``, and how often they occur there."""
    number, columns = words[at], []
    for place in range(1, size):
        pairs = number << 32 | words[at + place]
        if place < size - 1:
            pairs, number = np.unique(pairs, return_inverse=True)
        else:
            pairs, times = np.unique(pairs, return_counts=True)
        before, last = pairs >> 32, pairs & 0xFFFFFFFF
        columns = [c[before] for c in columns] + [last] if columns else [before, last]
    return pc.binary_join_element_wise(*[names.take(pa.array(c)) for c in columns], pa.scalar(b" ", names.type)), times


def _phrase_counter(sizes: list[int], frequent: np.ndarray | None = None, opened: np.ndarray | None = None) -> Callable:
    """Occurrences of phrases of ``sizes`` words, added up over as much text as a task may hold."""
    most_tokens, most_bytes = _HELD_TOKENS, _HELD_BYTES

    def counted(held: _Words) -> Iterator[pa.RecordBatch]:
        names = list(held.numbers)
        for lang, texts in held.texts.items():
            words = np.concatenate(texts)
            if sizes == [1]:
                found, times = np.unique(words[words > 0], return_counts=True)
                grown = [(1, pa.array([names[w] for w in found], pa.large_binary()), times)]
            else:
                grown = _grow(words, names, sizes, lang, frequent, opened)
            for size, phrases, times in grown:
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(phrases), pa.string()),
                    "phrase": phrases.cast(pa.large_string()).cast(pa.string()),
                    "size": np.full(len(phrases), size, np.int32), "occurrences": times.astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Words()
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text").cast(pa.large_binary())):
                held.add(lang.as_py(), text.as_py())
                if held.tokens > most_tokens or held.bytes > most_bytes:
                    yield from counted(held)
                    held = _Words()
        yield from counted(held)

    return count


def _scored(counts: DataFrame, totals: DataFrame, limits: DataFrame, best: int) -> DataFrame:
    """Each language's best phrases with open ends, less those that a longer one explains."""
    words = F.split("phrase", " ")
    opened = counts.where(F.col("size") == 1).join(F.broadcast(limits), "lang") \
        .where(F.col("occurrences") <= F.col("limit")).select("lang", F.col("phrase").alias("word"))
    phrases = counts.where(F.col("size") > 1)
    for end in (1, -1):
        phrases = phrases.withColumn("word", F.element_at(words, end)).join(opened, ["lang", "word"], "left_semi")
    phrases = phrases.select("lang", "phrase", "size", F.col("occurrences").alias("a"))

    def part(first, length):
        return F.array_join(F.slice(words, first, length), " ")

    # Whatever contains a phrase contains it with a word more on one side, at least as often.
    longer = counts.where(F.col("size") > 2).select(
        "lang", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"),
        "occurrences").groupBy("lang", "phrase").agg(F.max("occurrences").alias("within"))
    phrases = phrases.join(longer, ["lang", "phrase"], "left") \
        .where(F.col("within").isNull() | (F.col("within") < F.col("a")))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
        part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("occurrences").alias(count)),
                         ["lang", name])
    wide = "decimal(19,0)"
    score = F.expr(f"(1000 * (CAST(a AS {wide}) * CAST(n AS {wide}))) div (CAST(l AS {wide}) * CAST(r AS {wide}))")
    lowest = cuts.join(F.broadcast(totals), "lang").groupBy("lang", "phrase", "a", "n") \
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of every language.

    ``docs`` needs text and lang.  A-Z count as lower case, and no phrase runs
    over ``.,;:!?`` or a line end.  Phrases have 2 to ``longest`` words and occur
    ``least`` times or more.  One that a longer phrase contains as often as it
    occurs at all is left out.  ``score`` is 1000 * a * n / (l * r), rounded down.
    Null texts count as empty, a null lang is ``und``.  One row per language
    reaches the driver.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def write_counts(rows: DataFrame, path: str, sizes: list[int], **bitmaps) -> DataFrame:
        rows.mapInArrow(_phrase_counter(sizes, **bitmaps), _COUNTS).groupBy("lang", "phrase", "size") \
            .agg(F.sum("occurrences").alias("occurrences")) \
            .where((F.col("occurrences") >= least) | (F.col("size") == 1)).write.parquet(path)
        return spark.read.schema(_COUNTS).parquet(path)

    words = write_counts(texts, f"{folder}/words", [1])
    totals = words.groupBy("lang").agg(F.sum("occurrences").alias("n")).checkpoint()
    words = words.where(F.col("occurrences") >= least)
    n = {r["lang"]: r["n"] for r in totals.collect()}
    limits = {lang: max(count // FIRST_SHARE, least) for lang, count in n.items()}
    result = spark.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
    turn, longer = 0, list(range(2, longest + 1))
    while limits:
        turn += 1
        bounds = spark.createDataFrame(list(limits.items()), "lang string, limit long")
        rows, counts = texts.where(F.col("lang").isin(*limits)), words.where(F.col("lang").isin(*limits))
        opened = _bitmap(counts.join(F.broadcast(bounds), "lang").where(F.col("occurrences") <= F.col("limit")))
        # Frequent phrases soon get few, so that all beyond three words are counted in one go.
        for sizes in filter(None, (longer[:1], longer[1:2], longer[2:])):
            counts = counts.unionByName(write_counts(rows, f"{folder}/{turn}-{sizes[0]}", sizes,
                                                     frequent=_bitmap(counts), opened=opened))
        _scored(counts, totals, bounds, best).write.parquet(f"{folder}/{turn}")
        found = spark.read.parquet(f"{folder}/{turn}")
        last = {r["lang"]: r["score"] for r in found.where(F.col("rank") == best).collect()}
        wanted = {lang: 1000 * n[lang] // last[lang] if last.get(lang) else n[lang] for lang in limits}
        settled = [lang for lang, limit in limits.items() if limit >= min(wanted[lang], n[lang])]
        result = result.unionByName(found.where(F.col("lang").isin(settled)).select(*result.columns))
        limits = {lang: wanted[lang] for lang in limits if lang not in settled}
    return result
