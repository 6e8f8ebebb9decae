"""Refreshes from CSV folders, SQL on stored tables, ingest order and place hierarchy.

All names, addresses and ids are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from civicsift.operators import reports
from civicsift.streaming.ingest import ingest_contacts

FILES = {
    "contacts.csv": "Id,place_id,first_name,last_name,emails,phone,url,title,department,created_at,Source\n"
    '30,1,Ann,"Lee, jr",a@alder.example,007,,Finance Director,,2024-03-07, Import \n'
    '10,2,Bo,"Ray\nMoe",b@birch.example,,,Chief of finance,,NA, Import \n'
    "20,,Cy,Poe,c@cedar.example,,,Clerk,,, Import \n",
    "places.csv": "Place_ID,Display_Name,Pop_Estimate_2022,Place_FIPS,URL\n"
    "1,Alder,20000,0800001,alder.example\n2,Birch,30000,,\n",
    "techstacks.csv": "place_id,name,type\n1,Permits,CMS\n",
    "customerA_mapping.csv": "sfdc_id,place_id\n00AAAAAAAAA1,2\n",
    "customerB_mapping.csv": "hubspot_id,place_id\nhubB0001,9\n",
}


def test_ingest_numbers_files_in_path_order(spark, tmp_path):
    source = tmp_path / "contacts.parquet"
    source.mkdir()
    schema = "place_id long, first_name string, created_at string"
    for i, name in enumerate(["a", "b", "c"]):
        part = tmp_path / f"part-{name}"
        spark.createDataFrame([(i, f"{name}1", None), (i, f"{name}2", None)], schema).coalesce(1).write.parquet(str(part))
        file = next(part.glob("*.parquet"))
        (source / f"{name}.parquet").write_bytes(file.read_bytes())
        os.utime(source / f"{name}.parquet", (1_700_000_000 - i * 1000,) * 2)
    stored = ingest_contacts(spark, str(source), str(tmp_path / "root")).collect()
    assert [r.first_name for r in sorted(stored, key=lambda r: r.id)] == ["a1", "a2", "b1", "b2", "c1", "c2"]


def test_hierarchy_counts_each_contact_once(spark):
    # 1 is a state holding 2, which holds 3; 4 and 5 hold each other; 9 is unknown.
    entities = spark.createDataFrame(
        [(1, None, "040"), (2, 1, "050"), (3, 2, "160"), (3, 1, "160"), (4, 5, None), (5, 4, None), (6, 9, None)],
        "place_id long, parent_id long, sum_lev string",
    )
    contacts = spark.createDataFrame([(p,) for p in (1, 2, 3, 3, 4, 5, 5, 9, None)], "place_id long")
    rows = {r.place_id: tuple(r)[1:] for r in reports.entity_hierarchy_rollup(contacts, entities).collect()}
    assert rows == {1: (True, 1, 4), 2: (False, 1, 3), 3: (False, 2, 2), 4: (False, 1, 3), 5: (False, 2, 3),
                    6: (False, 0, 0)}
