"""Ranked lists against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from gavel.llm import jobs, ranking


def plain_terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def plain_lists(docs, items, best=20):
    """{(item_id, rank): (doc_id, score)} from the score of every document for every item."""
    counts = [(d, Counter(plain_terms(t))) for d, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n, total = sum(k > 0 for k in lengths), sum(lengths)
    holders = Counter(t for _, c in counts for t in c)
    out = {}
    for item_id, text in items:
        found = []
        for (doc, c), length in zip(counts, lengths):
            score = 0
            for t in plain_terms(text):
                if t in c:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                    m = 100 - 25 + 25 * length * n // total
                    score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                found.append((-score, doc))
        out |= {(item_id, k + 1): (d, -s) for k, (s, d) in enumerate(sorted(found)[:best])}
    return out


def lists_of(df):
    rows = df.collect()
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("segment", [1, 1 << 22])
def test_lists_match_a_full_scan(spark, monkeypatch, segment):
    monkeypatch.setattr(ranking, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(ranking, "_SCORED", 8)
    rng = random.Random(2)
    vocabulary = [f"t{int(rng.expovariate(0.02))}" for _ in range(400)] + ["É", "日本語", "naïve", "X2"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 60, 300]))) for _ in range(300)]
    texts += [None, "", "--- !", texts[0], texts[0], texts[1].upper(), "x2,X2;x2"]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([1, 2, 10, 40, 150])]
    items += [(90, None), (91, ""), (92, "nowhere"), (93, "x2"), (94, " ".join(f"t{i}" for i in range(200)))]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS item", "3 AS terms")
    got = lists_of(ranking.rank_documents(df.repartition(3), spark.createDataFrame(items, "item_id int, text string")))
    assert got == plain_lists(docs, items)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ITEM_TERMS", 3)
    docs = [(1, "red green"), (2, "green blue blue"), (3, "yellow")]
    items = [("a", "red"), ("b", "blue green yellow"), ("c", "green"), ("c", "green"), (None, "yellow")]
    got = lists_of(ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id string, text string")))
    assert got == plain_lists(docs, set(items))


def test_null_ids_and_no_rows(spark):
    items = spark.createDataFrame([("a", "red")], "item_id string, text string")
    rows = spark.createDataFrame([(None, "red"), (4, "red"), (4, "red"), (5, "green"), (6, "blue")],
                                 "doc_id long, text string")
    got = [(r["rank"], r["doc_id"]) for r in ranking.rank_documents(rows, items).collect()]
    assert sorted(got) == [(1, 4), (2, 4)]
    assert ranking.rank_documents(rows.limit(0), items).collect() == []
    assert ranking.rank_documents(rows, items.limit(0)).collect() == []


@pytest.mark.parametrize("tables", ["odd_dir", "sf_small"])
def test_whole_table_matches_a_full_scan(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert lists_of(jobs.ranked_documents(spark, folder)) == plain_lists(docs, items)
