"""Free SQL over the cleaned tables and the flat search table.

The six tables are registered as temporary views (``contacts``, ``entities``,
``techstacks``, ``customera``, ``customerb``, ``flattened_data``) and the text
runs in Spark SQL.  Values should be passed as named parameters
(``:name`` in the text, ``args={"name": value}``), never pasted into the
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicsift.plans.refresh import STORED_TABLES
from civicsift.sources.store import TableStore


def register_views(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    sql: str,
    args: dict[str, object] | None = None,
) -> DataFrame:
    """Register ``tables`` as views and run ``sql`` with named parameters."""
    register_views(tables)
    return spark.sql(sql, args=args or None)


def run_stored_sql(store: TableStore, sql: str, args: dict[str, object] | None = None) -> DataFrame:
    """Run ``sql`` over the tables a refresh stored, each a view under its own name."""
    return run_sql(store.spark, {name: store.read(name) for name in STORED_TABLES}, sql, args)


# Larger entities that neither CRM holds, with their contacts in finance.
FINANCE_PROSPECTS_SQL = """
SELECT place_id, count(*) AS finance_contacts
FROM contacts
WHERE lower(title) LIKE '%finance%'
  AND place_id IN (SELECT place_id FROM entities WHERE pop_estimate_2022 > :min_population)
  AND NOT EXISTS (SELECT 1 FROM customera a WHERE a.place_id = contacts.place_id AND a.sfdc_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM customerb b WHERE b.place_id = contacts.place_id AND b.hubspot_id IS NOT NULL)
GROUP BY place_id
"""

# An example report: contacts and CRM coverage per state, over the flat table
# joined back to the entities.
CONTACTS_PER_STATE_SQL = """
SELECT e.state_abbr,
       count(DISTINCT f.contact_id) AS contacts,
       count(DISTINCT CASE WHEN f.sfdc_id IS NOT NULL THEN f.contact_id END) AS crm_a_contacts,
       count(DISTINCT CASE WHEN f.hubspot_id IS NOT NULL THEN f.contact_id END) AS crm_b_contacts
FROM flattened_data f
JOIN contacts c ON c.id = f.contact_id
JOIN (SELECT DISTINCT place_id, upper(state_abbr) AS state_abbr FROM entities) e ON e.place_id = c.place_id
WHERE f.pop_estimate_2022 >= :min_population
GROUP BY e.state_abbr
"""
