"""A linked sample has the asked size and no reference that the whole topic could fill."""

from __future__ import annotations

import pytest

from gavel.plans import topic
from gavel.sources.tables import read_topic


@pytest.mark.parametrize("tables", ["odd_dir", "sf_mid", "sf_small"])
def test_references_stay_whole(spark, request, tables):
    folder = request.getfixturevalue(tables)
    whole = {r["record_id"]: r for r in read_topic(spark, folder).collect()}
    rows = topic.linked_topic_sample(spark, folder).collect()
    sample = {r["record_id"]: r for r in rows}
    assert len(sample) == len(rows) and all(whole[i] == r for i, r in sample.items())
    assert 0.09 * len(whole) <= len(sample) <= 0.11 * len(whole)

    def auctions(records):
        return {r["auction"]["id"] for r in records.values() if r["event_type"] == 1 and r["auction"]} - {None}

    chosen = auctions(sample)
    assert len(chosen) >= 0.05 * len(auctions(whole))
    linked = {i for i, r in whole.items() if r["event_type"] == 1 and r["auction"] and r["auction"]["id"] in chosen
              or r["event_type"] == 2 and r["bid"] and r["bid"]["auction"] in chosen}
    named = {whole[i]["auction"]["seller"] if whole[i]["event_type"] == 1 else whole[i]["bid"]["bidder"] for i in linked}
    persons = {i for i, r in whole.items() if r["event_type"] == 0 and r["person"] and r["person"]["id"] in named - {None}}
    assert set(sample) == linked | persons


def test_no_records(spark, sf_small):
    from gavel.operators.sample import linked_sample

    assert linked_sample(read_topic(spark, sf_small).limit(0)).count() == 0
