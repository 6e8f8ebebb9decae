"""Edge cases on small tables built by the tests.

All names, addresses and ids below are made up for the tests.  Place ids
1..4 stand for four entities; 9 is an orphan.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicsift.operators import clean, fulltext, profile, search
from civicsift.plans import flatten, jobs
from civicsift.sources.tables import read_csv, read_extract, write_csv
from civicsift.streaming.ingest import ingest_contacts, read_ingested

CONTACTS = {
    "place_id": [1, 1, 1, 2, 3, 9, None],
    "first_name": ["Ann", "Ann", "Bo", "Cy", "Di", "Ed", "Fay"],
    "last_name": ["Lee", "Lee", "NA", "Ray", "Moe", "Poe", "Kay"],
    "emails": ["Bob@Alder.example", "Bob@Alder.example", "ann@alder.example",
               "bobbie@birch.example", "bob_c@cedar.example", "eve@nowhere.example", None],
    "phone": [None] * 7,
    "url": ["alder.example/bob", "alder.example/bob", None, None, None, None, None],
    "title": [" Finance Director ", " Finance Director ", "IT Manager", "Clerk, Finances", "NA",
              "Mayor", "Finance Analyst"],
    "department": [None] * 7,
    "created_at": [
        "Tue Mar 05 2024 14:07:09 GMT+0000 (Coordinated Universal Time)",
        "Tue Mar 05 2024 14:07:09 GMT+0000 (Coordinated Universal Time)",
        "not a date", None,
        "Wed Mar 06 2024 09:00:00 GMT-0500 (Eastern Standard Time)", "2024-02-30", "2024-03-07",
    ],
}
ENTITIES = {
    "Place_ID": [1, 2, 3, 4, 4],
    "State_Abbr": ["CO", "NC", "MN", "TX", "TX"],
    "Lat": [40.5, 35.25, 44.0, 30.0, 30.0],
    "Long": [-105.25, -80.5, -93.0, -97.75, -97.75],
    "Pop_Estimate_2022": [25000, 10000, None, 800, 800],
    "Place_FIPS": ["0800001", None, None, None, None],
    "Sum_Lev": ["160"] * 5,
    "URL": ["alder.example", "birch.example", "cedar.example", "dogwood.example", "dogwood.example"],
    "LSADC": ["25"] * 5,
    "Display_Name": [" Alder City ", "Birch Town", "Cedar County", "Dogwood Village",
                     "Dogwood Village "],
    "Parent_ID": [None, None, None, 3, 3],
    "Address": ["1 Main St\nSuite 2", None, None, None, None],
}
TECH = {
    "place_id": [1, 1, 1, 1, 2, 2],
    "name": ["Accela", "Accela", "Civic Web", "Civic Web ", "Accela", None],
    "type": ["permitting", "payment", "CMS", "CMS", "permitting", "CMS"],
}
CUSTA = {"sfdc_id": ["00AAAAAAAAA1", "00AAAAAAAAA2"], "place_id": [1, 1]}
CUSTB = {"hubspot_id": ["hubB0002", "hubB0004"], "place_id": [2, 4]}


def _write(folder, name, data, types):
    table = pa.table({k: pa.array(v, type=types.get(k, pa.string())) for k, v in data.items()})
    pq.write_table(table, f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    d = tmp_path_factory.mktemp("extracts")
    i64 = pa.int64()
    _write(d, "contacts", CONTACTS, {"place_id": i64})
    _write(d, "entities", ENTITIES, {"Place_ID": i64, "Lat": pa.float64(), "Long": pa.float64(),
                                     "Pop_Estimate_2022": i64, "Parent_ID": i64})
    _write(d, "techstacks", TECH, {"place_id": i64})
    _write(d, "customera", CUSTA, {"place_id": i64})
    _write(d, "customerb", CUSTB, {"place_id": i64})
    return str(d)


def row_key(r):
    return tuple(str(v) for v in r)


def ids(df, col="contact_id"):
    return sorted(r[col] for r in df.collect())


def test_clean_counts_and_duplicate_contacts_survive(spark, folder):
    counts = {r["table_name"]: r["row_count"] for r in jobs.table_counts(spark, folder).collect()}
    assert counts == {"contacts": 7, "entities": 4, "techstacks": 5, "customera": 2, "customerb": 2}
    first = jobs.clean_contacts_dedupe_first(spark, folder).collect()
    assert sorted(r["id"] for r in first) == [1, 2, 3, 4, 5, 6]


def test_created_at_parsing(spark, folder):
    got = {r["id"]: r["created_at"] for r in jobs.clean_contacts(spark, folder).collect()}
    assert got[1] == got[2] == dt.datetime(2024, 3, 5, 14, 7, 9)
    assert got[5] == dt.datetime(2024, 3, 6, 14, 0, 0)
    assert got[7] == dt.datetime(2024, 3, 7)
    assert got[3] is None and got[4] is None and got[6] is None


def test_trimming_is_idempotent(spark, folder):
    once = clean.trim_strings(read_extract(spark, folder, "contacts", tokens_as_null=False))
    twice = clean.trim_strings(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_flat_and_wide_tables(spark, folder):
    flat = jobs.flat_search_table(spark, folder)
    assert ids(flat) == [1, 1, 2, 2, 3, 3, 4, 5]
    tech = {r["contact_id"]: r["tech_names"] for r in flat.collect()}
    assert tech[1] == "accela accela civic web" and tech[4] == "accela" and tech[5] == ""
    assert ids(jobs.wide_contact_table(spark, folder), "id") == [1, 1, 2, 2, 3, 3, 4, 5, 6, 7]


def test_flat_general_grouping_agrees(spark, folder):
    t = jobs.cleaned(spark, folder)
    args = (t["contacts"], t["entities"], t["techstacks"], t["customera"], t["customerb"])
    fast = flatten.flat_search_table(*args)
    general = flatten.flat_search_table(*args, unique_contact_ids=False)
    assert sorted(map(row_key, fast.collect())) == sorted(map(row_key, general.collect()))


def test_entity_rows_differing_outside_keys_merge(spark, folder):
    t = jobs.cleaned(spark, folder)
    # A second row for entity 1 that differs only in url: the contact is not
    # duplicated, its technologies repeat.
    extra = t["entities"].where("place_id = 1").withColumn("url", F.lit("other.example"))
    entities = t["entities"].unionByName(extra)
    flat = flatten.flat_search_table(t["contacts"], entities, t["techstacks"], t["customera"],
                                     t["customerb"])
    rows = [r for r in flat.collect() if r["contact_id"] == 1]
    assert len(rows) == 2
    assert rows[0]["tech_names"] == "accela accela accela accela civic web civic web"


def test_searches(spark, folder):
    flat = jobs.flat_search_table(spark, folder)
    assert ids(search.title_contains(flat, "FINANCE")) == [1, 1, 2, 2, 4]
    assert ids(search.emails_contains(flat, "bob")) == [1, 1, 2, 2, 4, 5]
    assert ids(search.emails_contains(flat, "bob_", pattern=True)) == [1, 1, 2, 2, 4, 5]
    assert ids(search.emails_contains(flat, "bob_")) == [5]
    assert ids(search.emails_contains(flat, "%")) == []
    assert ids(search.combined_filter(flat, "bob", "Accela", ">", 10000)) == [1, 1, 2, 2]
    assert ids(search.combined_filter(flat, "bob", "Accela", ">=", 10000)) == [1, 1, 2, 2, 4]
    assert [search.crm_members(flat, c).count() for c in ("a", "b", "all")] == [6, 1, 7]
    with pytest.raises(ValueError):
        search.numeric_filter(flat, "lat", "~", 3)


def test_fulltext_rules(spark, folder):
    flat = jobs.flat_search_table(spark, folder)
    assert ids(fulltext.fulltext_match(flat, "bob@alder.example")) == [1, 1, 2, 2]
    assert ids(fulltext.fulltext_match(flat, "bob")) == []
    assert ids(fulltext.fulltext_match(flat, "it")) == []
    assert ids(fulltext.fulltext_match(flat, "finances")) == [1, 1, 2, 2, 4]


def test_count_preview_with_no_match(spark, folder):
    flat = jobs.flat_search_table(spark, folder)
    out = search.count_and_preview(search.title_contains(flat, "astronaut"),
                                   ["contact_id"], ["contact_id", "title"]).collect()
    assert len(out) == 1 and out[0]["total"] == 0 and out[0]["contact_id"] is None


def test_histogram_and_density_of_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    h = sorted(profile.histogram(df, "v").collect(), key=lambda r: r["bin"])
    assert len(h) == 30 and sum(r["count"] for r in h) == 2
    assert h[0]["bin_start"] == 4.5 and h[-1]["bin_end"] == 5.5
    assert sorted(r["count"] for r in h)[-2:] == [0, 2]
    assert profile.kernel_density(df, "v").count() == 0
    empty = spark.createDataFrame([(None,)], "v double")
    assert profile.histogram(empty, "v").count() == 0


def test_lowercase_headers_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "A int, b int").toDF("A", "a")
    with pytest.raises(ValueError):
        clean.lowercase_headers(df)


def test_missing_extract_becomes_typed_empty_table(spark, tmp_path):
    df = read_extract(spark, str(tmp_path), "customera")
    assert df.count() == 0 and df.columns == ["sfdc_id", "place_id"]


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Made-up rows with a quoted comma, a line break, padding and NULLs.
    rows = [("a, b", 1), ("line\nbreak", None), ("  padded\t", 3), (None, 4), ("", 5)]
    df = spark.createDataFrame(rows, "s string, n bigint")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_streaming_ingest_equals_batch_and_restarts(spark, folder, tmp_path):
    root = str(tmp_path / "stream")
    kw = dict(file_filter="contacts.parquet")
    first = ingest_contacts(spark, folder, root, **kw)
    again = ingest_contacts(spark, folder, root, **kw)
    batch = jobs.clean_contacts(spark, folder)
    assert sorted(map(row_key, first.collect())) == sorted(map(row_key, batch.collect()))
    assert again.count() == batch.count()
    assert read_ingested(spark, root).count() == 7


def test_general_comparisons_and_null_safe_join(spark, folder):
    from civicsift.operators import joins

    flat = jobs.flat_search_table(spark, folder)
    assert ids(search.general_filter(flat, "long", "<", -100)) == [1, 1, 2, 2, 3, 3]
    assert ids(search.general_filter(flat, "contact_id", "in", [4, 5])) == [4, 5]
    assert ids(search.general_filter(flat, "pop_estimate_2022", "is null")) == [5]
    assert ids(search.general_filter(flat, "emails", "like", "bob%")) == [1, 1, 2, 2, 4, 5]
    assert ids(search.general_filter(flat, "lat", "<>", F.col("long"))) == [1, 1, 2, 2, 3, 3, 4, 5]
    with pytest.raises(ValueError):
        search.general_filter(flat, "lat", "between", 1)
    left = spark.createDataFrame([(None, "x"), (1, "y")], "k bigint, url string")
    right = spark.createDataFrame([(None, "p"), (1, "q")], "k bigint, url string")
    sql_style = joins.left_join_with_suffixes(left, right, "k", ("_x", "_y")).collect()
    frame_style = joins.left_join_with_suffixes(left, right, "k", ("_x", "_y"), null_safe=True).collect()
    assert sorted((r["url_x"], r["url_y"]) for r in sql_style) == [("x", None), ("y", "q")]
    assert sorted((r["url_x"], r["url_y"]) for r in frame_style) == [("x", "p"), ("y", "q")]
