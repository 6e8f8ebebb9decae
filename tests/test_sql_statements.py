"""Each job with an SQL statement of its result returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from civicsift.plans import jobs, jobs_sql
from tests.conftest import norm_rows

TABLES = ("contacts", "entities", "techstacks", "customera", "customerb")

CASES = {
    "lowercase_headers": jobs_sql.LOWERCASE_HEADERS_SQL,
    "strip_parenthesised": jobs_sql.STRIP_PARENTHESISED_SQL,
    "parse_created_at": jobs_sql.PARSE_CREATED_AT_SQL,
    "trim_strings": jobs_sql.TRIM_STRINGS_SQL,
    "surrogate_ids": jobs_sql.SURROGATE_IDS_SQL,
    "dedupe_rows": jobs_sql.DEDUPE_ROWS_SQL,
    "clean_contacts": jobs_sql.CLEAN_CONTACTS_SQL,
    "clean_contacts_dedupe_first": jobs_sql.CLEAN_CONTACTS_DEDUPE_FIRST_SQL,
    "clean_entities": jobs_sql.CLEAN_ENTITIES_SQL,
    "clean_techstacks": jobs_sql.CLEAN_TECHSTACKS_SQL,
    "clean_customera": jobs_sql.CLEAN_CUSTOMERA_SQL,
    "clean_customerb": jobs_sql.CLEAN_CUSTOMERB_SQL,
    "csv_mapping_roundtrip": jobs_sql.CSV_MAPPING_ROUNDTRIP_SQL,
    "distinct_place_ids": jobs_sql.DISTINCT_PLACE_IDS_SQL,
    "contacts_entities_join": jobs_sql.CONTACTS_ENTITIES_JOIN_SQL,
    "entity_tech_join": jobs_sql.ENTITY_TECH_JOIN_SQL,
    "crm_mapping_join": jobs_sql.CRM_MAPPING_JOIN_SQL,
    "contacts_entities_left_join": jobs_sql.CONTACTS_ENTITIES_LEFT_JOIN_SQL,
    "tech_names_string": jobs_sql.TECH_NAMES_STRING_SQL,
    "tech_names_list": jobs_sql.TECH_NAMES_LIST_SQL,
    "grouped_tech_join": jobs_sql.GROUPED_TECH_JOIN_SQL,
    "wide_contact_table": jobs_sql.WIDE_CONTACT_TABLE_SQL,
    "table_counts": jobs_sql.TABLE_COUNTS_SQL,
    "integrity_checks": jobs_sql.INTEGRITY_CHECKS_SQL,
    "load_and_clean": jobs_sql.LOAD_AND_CLEAN_SQL,
    "seed_crm_mappings": jobs_sql.SEED_CRM_MAPPINGS_SQL,
    "preview_rows": jobs_sql.PREVIEW_ROWS_SQL,
    "schema_report": jobs_sql.SCHEMA_REPORT_SQL,
    "numeric_summary": jobs_sql.NUMERIC_SUMMARY_SQL,
    "text_summary": jobs_sql.TEXT_SUMMARY_SQL,
    "missing_report": jobs_sql.MISSING_REPORT_SQL,
    "top_titles": jobs_sql.TOP_TITLES_SQL,
    "top_departments": jobs_sql.TOP_DEPARTMENTS_SQL,
    "email_domains": jobs_sql.EMAIL_DOMAINS_SQL,
    "top_email_domains": jobs_sql.TOP_EMAIL_DOMAINS_SQL,
    "distinct_states": jobs_sql.DISTINCT_STATES_SQL,
    "population_histogram": jobs_sql.POPULATION_HISTOGRAM_SQL,
    "population_density": jobs_sql.POPULATION_DENSITY_SQL,
    "join_preview": jobs_sql.JOIN_PREVIEW_SQL,
    "crm_coverage_by_state": jobs_sql.CRM_COVERAGE_BY_STATE_SQL,
    "shared_email_addresses": jobs_sql.SHARED_EMAIL_ADDRESSES_SQL,
    "technology_adoption": jobs_sql.TECHNOLOGY_ADOPTION_SQL,
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder).execute(CASES[name]).fetchall()
    assert len(got) == len(want)
    assert norm_rows(got) == norm_rows(want)
