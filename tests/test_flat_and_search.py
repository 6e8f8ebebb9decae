"""The flat search table and the searches over it.

The flat table's columns are compared with rows put together in plain Python
from the cleaned extracts; each search is compared with its predicate applied
row by row to those rows.
"""

from __future__ import annotations

import re
from collections import defaultdict

import duckdb
import pytest

from civicsift.plans import jobs, jobs_sql
from tests.conftest import norm_rows

TABLES = ("contacts", "entities", "techstacks", "customera", "customerb")
COLS = ["contact_id", "emails", "title", "display_name", "pop_estimate_2022", "lat", "long",
        "tech_names", "sfdc_id", "hubspot_id"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def want_rows(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    def cleaned(statement):
        cur = con.execute(statement)
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]

    def by_place(statement):
        found = defaultdict(list)
        for row in cleaned(statement):
            if row["place_id"] is not None:
                found[row["place_id"]].append(row)
        return found

    entities, techs = by_place(jobs_sql.CLEAN_ENTITIES_SQL), by_place(jobs_sql.CLEAN_TECHSTACKS_SQL)
    crm_a, crm_b = by_place(jobs_sql.CLEAN_CUSTOMERA_SQL), by_place(jobs_sql.CLEAN_CUSTOMERB_SQL)
    low = lambda v: None if v is None else v.lower()
    names = defaultdict(list)
    for c in cleaned(jobs_sql.CLEAN_CONTACTS_SQL):
        place = c["place_id"]
        for e in entities.get(place, []):
            for a in crm_a.get(place, [{"sfdc_id": None}]):
                for b in crm_b.get(place, [{"hubspot_id": None}]):
                    key = (c["id"], low(c["emails"]), low(c["title"]), low(e["display_name"]),
                           e["pop_estimate_2022"], e["lat"], e["long"], a["sfdc_id"], b["hubspot_id"])
                    names[key] += [t["name"].lower() for t in techs.get(place, []) if t["name"] is not None]
    return [dict(zip(COLS, (*k[:7], " ".join(sorted(n)), *k[7:]))) for k, n in names.items()]


def rows_of(df):
    return norm_rows([tuple(r[c] for c in COLS) for r in df.collect()])


def expect(rows, pred):
    return norm_rows([tuple(r[c] for c in COLS) for r in rows if pred(r)])


def test_flat_table_columns(spark, folder, want_rows):
    assert rows_of(jobs.flat_search_table(spark, folder)) == expect(want_rows, lambda r: True)


def _like(pattern: str):
    rx = re.compile("".join("." if ch == "_" else ".*" if ch == "%" else re.escape(ch)
                            for ch in pattern.lower()), re.S)
    return lambda v: v is not None and rx.search(v.lower()) is not None


def _has(col: str, term: str):
    return lambda r: r[col] is not None and term.lower() in r[col].lower()


SEARCHES = {
    "title_contains": _has("title", jobs.TITLE_TERM),
    "emails_contains": _has("emails", jobs.EMAIL_TERM),
    "display_name_contains": _has("display_name", jobs.DISPLAY_NAME_TERM),
    "tech_contains": _has("tech_names", jobs.TECH_TERM),
    "population_threshold": lambda r: r["pop_estimate_2022"] is not None
    and r["pop_estimate_2022"] > jobs.POPULATION_VALUE,
    "longitude_below": lambda r: r["long"] is not None and r["long"] < jobs.LONGITUDE_VALUE,
    "combined_filter": lambda r: _has("emails", jobs.EMAIL_TERM)(r)
    and _has("tech_names", jobs.TECH_TERM)(r)
    and r["pop_estimate_2022"] is not None and r["pop_estimate_2022"] > jobs.POPULATION_VALUE,
    "crm_a_members": lambda r: r["sfdc_id"] is not None,
    "crm_b_members": lambda r: r["hubspot_id"] is not None,
    "crm_any_members": lambda r: r["sfdc_id"] is not None or r["hubspot_id"] is not None,
    "pattern_email_search": lambda r: _like(jobs.EMAIL_PATTERN)(r["emails"]),
}


@pytest.mark.parametrize("name", sorted(SEARCHES))
def test_search(spark, folder, want_rows, name):
    assert rows_of(getattr(jobs, name)(spark, folder)) == expect(want_rows, SEARCHES[name])


def test_crm_id_lookup(spark, folder, want_rows):
    smallest = min(r["sfdc_id"] for r in want_rows if r["sfdc_id"] is not None)
    got = rows_of(jobs.crm_id_lookup(spark, folder))
    assert got and got == expect(want_rows, lambda r: r["sfdc_id"] == smallest)


def test_result_count_preview(spark, folder, want_rows):
    matches = [r for r in want_rows if SEARCHES["combined_filter"](r)]
    ordered = sorted(matches, key=lambda r: (r["contact_id"], r["sfdc_id"] is not None,
                                             r["sfdc_id"] or "", r["hubspot_id"] is not None,
                                             r["hubspot_id"] or ""))[:10]
    got = jobs.result_count_preview(spark, folder).collect()
    if not matches:
        assert len(got) == 1 and got[0]["total"] == 0 and got[0]["contact_id"] is None
        return
    assert {r["total"] for r in got} == {len(matches)}
    assert sorted((r["contact_id"], r["sfdc_id"], r["hubspot_id"]) for r in got) == sorted(
        (r["contact_id"], r["sfdc_id"], r["hubspot_id"]) for r in ordered)
