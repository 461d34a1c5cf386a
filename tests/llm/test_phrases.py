"""Mined phrases against counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gavel.llm import jobs, phrases


def plain_phrases(docs, least, best, longest=5):
    """{(lang, rank): (phrase, a, l, r, n, score)} from the counts of all phrases up to ``longest`` words."""
    counts = defaultdict(Counter)
    for text, lang in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts["und" if lang is None else lang].update(zip(*[words[i:] for i in range(size)]))
    out = {}
    for lang, found in counts.items():
        n = sum(a for p, a in found.items() if len(p) == 1)
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        explained = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                     if j - i < len(p) and a >= found[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in explained:
                score, cut = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]], n))
        for rank, (score, a, p, left, right, n) in enumerate(sorted(rows)[:best], 1):
            out[lang, rank] = (p.decode(), -a, left, right, n, -score)
    return out


def phrases_of(df):
    rows = df.collect()
    got = {(r["lang"], r["rank"]): tuple(r[c] for c in ("phrase", "a", "l", "r", "n", "score")) for r in rows}
    assert len(got) == len(rows)
    return got


def invented(rng, count):
    """Texts made up for the test: frequent and rare words, with set phrases in between."""
    vocabulary = [f"w{int(rng.expovariate(0.03))}" for _ in range(500)]
    phrases = [rng.choices(vocabulary, k=rng.randrange(2, 7)) for _ in range(40)]
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(40)):
            words += rng.choice(phrases) if rng.random() < 0.3 else rng.choices(vocabulary, k=1)
            words.append(rng.choice(["", "", "", "", ".", "\t", "! ", "\n", "\x0c"]))
        yield rng.choice([" ".join(words), " ".join(words).upper()])


@pytest.mark.parametrize("best", [5, 40, 100_000])
def test_best_phrases_match_all_counts(spark, monkeypatch, best):
    monkeypatch.setattr(phrases, "FIRST_SHARE", 400)   # so that words are still closed at first
    monkeypatch.setattr(phrases, "_HELD_TOKENS", 3000)
    rng = random.Random(11)
    docs = [(t, rng.choice(["en", "en", "en", "de", None])) for t in invented(rng, 900)]
    docs += [(None, "en"), ("", "fr"), ("a a a a a a a a a a", "fr"), ("é É naïve", "en"), ("x\x0by", "en")]
    df = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 AS phrase", "2 AS n", "3 AS word")
    got = phrases_of(phrases.mine_phrases(df.repartition(4), least=6, best=best))
    assert got == plain_phrases(docs, 6, best)


def test_full_bitmap_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_BITS", 64)
    docs = [(t, "en") for t in invented(random.Random(12), 300)]
    got = phrases_of(phrases.mine_phrases(spark.createDataFrame(docs, "text string, lang string"), least=5, best=50))
    assert got == plain_phrases(docs, 5, 50)


def test_no_rows_and_only_rare_phrases(spark):
    df = spark.createDataFrame([("one two", "en"), ("one two", None)], "text string, lang string")
    assert phrases.mine_phrases(df).collect() == []
    assert phrases.mine_phrases(df.limit(0)).collect() == []
    assert len(phrases.mine_phrases(df, least=1).collect()) == 2


def test_whole_table_matches_all_counts(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang").collect()]
    assert phrases_of(jobs.language_phrases(spark, odd_dir)) == plain_phrases(docs, 100, 2000)
