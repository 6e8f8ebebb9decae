"""Contacts that keep their ids, and contacts whose employer is found, on small rows made up for the test and on the extracts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicsift.operators import employers, ids
from civicsift.plans import jobs


@pytest.mark.parametrize("block", [1_000_000, 3])  # a small block splits every group
def test_ids_are_kept_in_order(spark, monkeypatch, block):
    monkeypatch.setattr(ids, "RANK_BLOCK", block)
    rng = random.Random(block)
    key = lambda: (rng.choice([None, 1, 2]), rng.choice([None, "", "a", "A"]))
    stored = [(i * 3, *key()) for i in range(1, 60)]
    extract = [(i, *key(), f"row {i}") for i in range(90)]
    free = defaultdict(list)
    for i, *k in sorted(stored):
        free[tuple(k)].append(i)
    want, following = {}, max(stored)[0]
    for i, a, b, _ in extract:
        if free[a, b]:
            want[f"row {i}"] = free[a, b].pop(0)
        else:
            following += 1
            want[f"row {i}"] = following
    old = spark.createDataFrame(stored, "id bigint, place_id bigint, emails string")
    new = spark.createDataFrame(extract, "at bigint, place_id bigint, emails string, note string").repartition(5)
    got = ids.keep_ids(new, old, ["place_id", "emails"], "at")
    assert got.columns == ["id", "place_id", "emails", "note"]
    rows = got.collect()
    assert len(rows) == len(extract) and {r.note: r.id for r in rows} == want
    if block == 3:
        first = ids.keep_ids(new, old.limit(0), ["place_id", "emails"], "at").collect()
        assert {r.note: r.id for r in first} == {f"row {i}": i + 1 for i in range(90)}
        assert ids.keep_ids(new.limit(0), old, ["place_id", "emails"], "at").collect() == []


def test_employers_by_domain(spark):
    rows = [  # invented people
        (1, 10, "a@city.test"), (2, 10, "b@CITY.test; c@city.test"), (3, 20, "d@city.test"),
        (4, 10, "e@mail.test"), (5, 20, "f@mail.test"), (6, 20, "g@county.test"),
        (7, None, "h@City.test"), (8, 99, "i@mail.test, j@county.test"), (9, None, "k@city.test;l@county.test"),
        (10, None, "m@mail.test"), (11, 99, None), (12, None, "none"), (13, None, "x@y@city.test"),
    ]
    contacts = spark.createDataFrame(rows, "id bigint, place_id bigint, emails string")
    entities = spark.createDataFrame([(10,), (20,), (20,), (30,), (None,)], "place_id bigint")
    found = employers.find_places(contacts, entities)
    assert dict(found.collect()) == {7: 10, 8: 20, 9: None, 10: None, 11: None, 12: None, 13: 10}
    repaired = employers.with_found_places(contacts, found)
    assert repaired.columns == contacts.columns
    places = {r.id: r.place_id for r in repaired.collect()}
    assert places == {i: p for i, p, _ in rows} | {7: 10, 8: 20, 13: 10}
    assert employers.find_places(contacts.limit(0), entities).collect() == []
    assert {r.found_place_id for r in employers.find_places(contacts, entities.limit(0)).collect()} == {None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_places_of_the_extracts(spark, data_root, folder):
    t = jobs.cleaned(spark, f"{data_root}/{folder}")
    known = {r.place_id for r in t["entities"].select("place_id").collect()} - {None}
    rows = t["contacts"].select("id", "place_id", "emails").collect()

    def domains(emails):
        parts = [a.strip().lower() for a in (emails or "").replace(",", ";").split(";")]
        return {a.rsplit("@", 1)[1] for a in parts if "@" in a}

    counts = defaultdict(Counter)
    for r in rows:
        if r.place_id in known:
            for d in domains(r.emails):
                counts[d][r.place_id] += 1
    owner = {d: p for d, c in counts.items() for p, n in c.items() if 2 * n > c.total()}
    want = {}
    for r in rows:
        if r.place_id not in known:
            places = {owner[d] for d in domains(r.emails) if d in owner}
            want[r.id] = places.pop() if len(places) == 1 else None
    got = jobs.repair_contact_places(spark, f"{data_root}/{folder}")
    assert got.count() == len(want) and dict(got.collect()) == want
    assert got.where(F.col("found_place_id").isNotNull()).count() == sum(p is not None for p in want.values())
