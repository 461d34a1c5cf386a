"""Fingerprint groups against fingerprints and components computed pair by pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from gavel.llm import fingerprints, jobs


def plain_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """{doc_id: smallest reachable doc_id} over all pairs of (doc_id, fingerprint)."""
    group = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if group[b] < group[a] and (x ^ y).bit_count() <= 3:
                    group[a], changed = group[b], True
    return group


def rows_of(df):
    return {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in df.collect()}


def test_every_half_has_one_home_and_meets_its_neighbours_there():
    rng = np.random.default_rng(1)
    halves = rng.integers(0, 1 << 31, 2000)
    home = fingerprints.anchors(halves)[:, 0]
    assert (np.bitwise_count(home ^ halves) <= 1).all()
    for bit in range(31):
        near = fingerprints.anchors(halves ^ (1 << bit))
        assert (near == home[:, None]).any(axis=1).all()


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "One", "one", "two words", "TWO\x0bwords", "a b c", "a  b\tc d", "É é A", "x\x1cy z"]
    for _ in range(30):
        base = rng.choices(vocabulary, k=rng.choice([40, 150, 400]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):   # copies with a word or two replaced
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .selectExpr("*", "1 AS fingerprint", "'x' AS anchor", "0 AS component")
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    group = plain_groups(prints)
    assert len(set(group.values())) < len(set(f for _, f in prints))
    assert rows_of(fingerprints.group_near_copies(docs)) == {i: (f"{f:016x}", group[i]) for i, f in prints}


def test_crowded_anchors_are_split_without_losing_links(spark, monkeypatch):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    near = {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(150)}
    prints = [(i, f) for i, f in enumerate(sorted(near | {rng.getrandbits(64) for _ in range(50)}))]
    rows = spark.createDataFrame([(i, f - (1 << 64) if f >> 63 else f) for i, f in prints],
                                 "doc_id long, fingerprint long")
    monkeypatch.setattr(fingerprints, "BLOCK", 16)
    links = [(r["a"], r["b"]) for r in fingerprints._links(rows).collect()]
    group = {i: i for i, _ in prints}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(prints)
    assert len(links) < 20 * len(prints)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(5, "same text here"), (5, "same text here"), (None, "same text here"), (None, "only without an id")]
    got = fingerprints.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert fingerprints.group_near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_text_longer_than_a_part_keeps_its_shingles():
    text = " ".join(f"word{i % 977}" for i in range(300_000))
    assert fingerprints.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("tables", ["odd_dir", "sf_small"])
def test_whole_table_matches_all_pairs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    prints = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs]
    group = plain_groups(prints)
    assert rows_of(jobs.fingerprint_components(spark, folder)) == {i: (f"{f:016x}", group[i]) for i, f in prints}
