"""People under several ids against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gavel.operators import duplicates
from gavel.operators.decode import decoded_topic
from gavel.operators.entities import latest_persons
from gavel.plans import people
from gavel.sources.tables import read_archive


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_people(rows):
    """{id: (person, ids)} from all pairs of (id, name, card)."""
    known = [(i, " ".join((n or "").lower().split()), "".join(c for c in card or "" if c in "0123456789"))
             for i, n, card in rows]
    known = [k for k in known if k[1] and k[2]]
    group = {i: i for i, _, _ in known}
    links = [(a[0], b[0]) for k, a in enumerate(known) for b in known[:k]
             if abs(len(a[2]) - len(b[2])) < 2 and sum((Counter(a[2]) - Counter(b[2])).values()) < 2
             and edits(a[2], b[2]) <= 1 and edits(a[1], b[1]) <= 2]
    for _ in known:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    sizes = Counter(group.values())
    return {i: (p, sizes[p]) for i, p in group.items() if sizes[p] > 1}


def people_of(df):
    return {r["id"]: (r["person"], r["ids"]) for r in df.collect()}


@pytest.mark.parametrize("crowd", [1, 100])
def test_people_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(duplicates, "CROWD", crowd)
    rng = random.Random(8)

    def slip(text, alphabet):
        at = rng.randrange(len(text) + 1)
        return text[:at] + rng.choice([rng.choice(alphabet), ""]) + text[at + rng.randrange(2):]

    # Names and card numbers made up for the test.
    rows = [(1, None, "1234"), (2, "Ann", None), (3, " ", "1234"), (4, "Ann", "- -"), (5, "Li", "77"), (6, "L", "7")]
    for _ in range(60):
        name, card = "".join(rng.choices("abcdeé ", k=rng.randrange(3, 12))), "".join(rng.choices("0123456789", k=12))
        for _ in range(rng.randrange(1, 5)):
            rows.append((len(rows) + 10, slip(slip(name, "xyz"), "xyz").upper(), slip(card, "0123456789 -")))
    rows += [(1000 + i, "".join(rng.choices("abc", k=6)), "4444 3333") for i in range(80)]   # one card, many names
    rng.shuffle(rows)
    got = people_of(duplicates.linked_ids(spark.createDataFrame(rows, "id long, name string, creditCard string")))
    assert got == plain_people(rows)


def test_job_matches_all_pairs(spark, odd_dir):
    persons = latest_persons(decoded_topic(read_archive(spark, odd_dir))).select("id", "name", "creditCard").collect()
    want = plain_people([tuple(p) for p in persons])
    assert want and people_of(people.person_duplicates(spark, odd_dir)) == want


def test_only_shared_remainders_carry_names(spark):
    # Names and card numbers made up for the test.
    people = [(1, "ann", "123456"), (2, "anna", "12345"), (3, "bob", "987654"), (4, "cy", "555555")]
    rows = duplicates._shared_remainders(spark.createDataFrame(people, "id long, name string, card string")).collect()
    assert sorted((r["id"], r["name"]) for r in rows) == [(1, "ann"), (2, "anna")]
