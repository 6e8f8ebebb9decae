"""Merged persons, prospects, saved searches and row checks, on small rows made up for the test and on the extracts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicsift.operators import fulltext, quarantine
from civicsift.operators.persons import resolve_contacts
from civicsift.operators.prospects import prospect_scores
from civicsift.plans import jobs


def test_persons_chain_by_name_and_address(spark):
    day = [dt.datetime(2020, 1, d) for d in range(1, 10)]
    rows = [  # invented people
        (1, "Ana", "Roe", "a@x.test", day[3]), (2, "ANA", "roe", "A@x.test; b@x.test", day[5]),
        (3, "ana", "Roe", " b@x.test ,none", None), (4, "Bo", "Roe", "a@x.test", day[1]),
        (5, None, "Roe", "a@x.test", day[1]), (6, "Ana", "", "a@x.test", None), (7, "Ana", "Roe", None, None),
        (8, "Cy", "Lee", "c@x.test", day[2]), (9, "Cy", "Lee", "c@x.test", day[2]),
    ]
    df = spark.createDataFrame(rows, "id bigint, first_name string, last_name string, emails string, created_at timestamp")
    found = {r[0]: tuple(r[1:]) for r in resolve_contacts(df).collect()}
    assert found == {
        1: ([1, 2, 3], ["a@x.test", "b@x.test"], 2), 4: ([4], ["a@x.test"], 4), 5: ([5], ["a@x.test"], 5),
        6: ([6], ["a@x.test"], 6), 7: ([7], [], 7), 8: ([8, 9], ["c@x.test"], 9),
    }
    assert resolve_contacts(df.limit(0)).collect() == []


def test_every_contact_is_in_one_person(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ids = [i for r in jobs.resolve_contacts(spark, folder).collect() for i in r["contact_ids"]]
    assert sorted(ids) == list(range(1, jobs.raw(spark, folder, "contacts").count() + 1))


def test_prospect_scores_are_at_the_minimum(spark):
    rng = np.random.default_rng(1)
    n, names = 80, ["alpha", "beta", "gamma"]
    population, uses = rng.integers(0, 5000, n), rng.random((n, 3)) < 0.4
    label = (rng.random(n) < 0.2 + 0.5 * uses[:, 0]).astype(float)
    entities = spark.createDataFrame([(i, int(p)) for i, p in enumerate(population)], "place_id bigint, pop_estimate_2022 bigint")
    tech = spark.createDataFrame([(i, names[j].upper()) for i, j in np.argwhere(uses).tolist()], "place_id bigint, name string")
    crm = spark.createDataFrame([(f"id{i}", int(i)) for i in np.flatnonzero(label)], "sfdc_id string, place_id bigint")
    x = np.column_stack([np.ones(n), np.log1p(population), uses])
    w, ridge = np.zeros(5), np.diag([0, 0.01, 0.01, 0.01, 0.01])
    for _ in range(50):  # Newton's method on the same loss
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / n + ridge, x.T @ (p - label) / n + ridge @ w)
    expected = 1 / (1 + np.exp(-x @ w))
    found = dict(prospect_scores(entities, tech, crm, "sfdc_id").collect())
    assert sorted(found) == np.flatnonzero(label == 0).tolist()
    assert all(found[i] == pytest.approx(expected[i], abs=1e-5) for i in found)
    assert {s for _, s in prospect_scores(entities, tech.limit(0), crm.limit(0), "sfdc_id").collect()} == {0.0}
    assert len(prospect_scores(entities, tech.limit(0), crm, "sfdc_id").collect()) == len(found)


def test_saved_searches_equal_single_searches(spark):
    flat = spark.createDataFrame(
        [(1, ["financ", "director"]), (1, ["financ", "director"]), (2, ["director"]), (3, ["clerk"]), (4, [])],
        "contact_id bigint, document array<string>",
    )
    texts = ["Finance Directors", "director of finance", "directors", "the", "clerk director", "unseen"]
    found = fulltext.match_searches(flat, spark.createDataFrame([(t.lower(),) for t in texts], "search string")).collect()
    expected = {(t.lower(), r[0]) for t in texts for r in fulltext.fulltext_match(flat, t).collect()}
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) == 4


def test_row_checks_give_the_first_reason(spark):
    entities = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "place_id bigint, url string")
    checked = quarantine.check_entities(entities)
    assert sorted(r["reason"] for r in checked.collect()) == ["accepted", "repeated_key", "repeated_key"]
    places = checked.where("reason = 'accepted'").select("place_id")
    rows = [("00ABCDEFGH12", 1), ("00abcdefgh12", 9), (None, None), ("00ABCDEFGH13", 2), ("00ABCDEFGH14", None),
            ("00ABCDEFGH15", 7), ("00ABCDEFGH15", 8), ("00ABCDEFGH16\n", 3)]
    mapping = spark.createDataFrame(rows, "sfdc_id string, place_id bigint")
    found = {tuple(r[:2]): r[2] for r in quarantine.check_mapping(mapping, "sfdc_id", places).collect()}
    assert [found[r] for r in rows] == ["accepted", "bad_id", "bad_id", "unknown_place", "accepted",
                                        "repeated_key", "repeated_key", "bad_id"]
    contacts = spark.createDataFrame([(1, "x"), (2, None), (None, None)], "place_id bigint, url string")
    reasons = quarantine.check_places(contacts, places, ("no_url", F.col("url").isNull())).collect()
    assert sorted(r["reason"] for r in reasons) == ["accepted", "no_url", "unknown_place"]


def test_quarantine_counts_add_up(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = jobs.quarantine_invalid_rows(spark, folder).groupBy("table_name").agg(F.sum("row_count")).collect()
    assert dict(found) == {name: df.count() for name, df in jobs.cleaned(spark, folder).items()}
