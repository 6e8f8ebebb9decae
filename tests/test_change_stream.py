"""The search table kept current from made-up contact changes, against a table built at once."""

from __future__ import annotations

import pytest

from civicsift.plans.flatten import flat_search_table

SCHEMA = "id bigint, version bigint, deleted boolean, place_id bigint, emails string, title string"
FEED = [  # in order of arrival; three batches
    [(1, 3, True, None, None, None), (2, 1, False, 7, "a@b.example", "Clerk"), (3, 1, False, 8, None, None)],
    [(1, 1, False, 7, "x@b.example", "Mayor"), (2, 3, False, 8, None, "Finance Director"), (2, 3, False, 8, None, "Finance Director"),
     (4, 1, False, 99, "no@entity.example", "Clerk"), (5, 1, False, 7, None, "Old")],
    [(2, 2, False, 7, "late@b.example", "Late"), (5, 2, False, None, None, "No place"), (3, 2, False, 7, "c@b.example", "Sheriff")],
]
LAST = [(2, 8, None, "Finance Director"), (3, 7, "c@b.example", "Sheriff"), (4, 99, "no@entity.example", "Clerk"), (5, None, None, "No place")]


@pytest.fixture(scope="module")
def places(spark):
    return {
        "entities": spark.createDataFrame(
            [(7, "Norford", 10, 1.0, 2.0), (8, "Fenbrook", None, None, None), (7, "Norford ii", 11, 1.0, 2.0)],
            "place_id bigint, display_name string, pop_estimate_2022 bigint, lat double, long double"),
        "techstacks": spark.createDataFrame([(7, "Permitly", "x"), (7, "Payit", None)], "place_id bigint, name string, type string"),
        "customera": spark.createDataFrame([("00A", 7), ("00B", 7)], "sfdc_id string, place_id bigint"),
        "customerb": spark.createDataFrame([("h1", 8)], "hubspot_id string, place_id bigint"),
    }


def test_contacts_without_entity_are_marked_in_the_same_join(spark, places):
    contacts = spark.createDataFrame(LAST[1:3], "id bigint, place_id bigint, emails string, title string")
    rows = flat_search_table(contacts, *places.values(), mark_gone=True).collect()
    assert {(r["contact_id"], r["gone"]) for r in rows} == {(3, False), (4, True)}
    assert [r["emails"] for r in rows if r["gone"]] == [None]
