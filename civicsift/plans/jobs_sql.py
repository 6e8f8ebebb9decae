"""SQL statements (DuckDB dialect) of the results of jobs that plain SQL can state.

Each constant computes the same result as the job of the same name in
:mod:`civicsift.plans.jobs`, straight from the raw extracts registered as
views ``contacts``, ``entities``, ``techstacks``, ``customera`` and
``customerb``.  They are independent statements of the semantics: joins are
written join-then-group, ranks with window functions, and input order with
the scan order.  The test suite runs them in DuckDB and compares.  Jobs that
need stemming (the search table's ``document``) have no SQL here.
"""

from __future__ import annotations

from civicsift.functions.datetime import MONTHS
from civicsift.functions.text import MISSING_TOKENS, WHITESPACE


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_TOKENS = "(" + ", ".join(_lit(t) for t in MISSING_TOKENS) + ")"


def _null(c: str) -> str:
    return f"(CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END)"


def _trim(c: str) -> str:
    return f"trim({c}, {_WS})"


def _clean(c: str) -> str:
    return _trim(_null(c))


_JS = (
    "'^[A-Z][a-z]{2} (" + "|".join(MONTHS) + ") [0-9]{2} [0-9]{4} "
    "[0-9]{2}:[0-9]{2}:[0-9]{2} GMT[+-][0-9]{4}$'"
)


def _parse(raw: str) -> str:
    txt = _trim(f"regexp_replace({raw}, '\\([^)]*\\)', '', 'g')")
    return f"""(CASE
    WHEN {raw} IS NULL OR {raw} IN {_TOKENS} THEN NULL
    WHEN regexp_matches({txt}, {_JS})
      THEN CAST(timezone('UTC', try_strptime(substr({txt}, 5), '%b %d %Y %H:%M:%S GMT%z')) AS TIMESTAMP)
    WHEN regexp_matches({txt}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
      THEN CAST(try_strptime({txt}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
    WHEN regexp_matches({txt}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
      THEN CAST(try_strptime({txt}, '%Y-%m-%d') AS TIMESTAMP)
  END)"""


_CONTACT_TEXT = ("first_name", "last_name", "emails", "phone", "url", "title", "department")
_ENTITY_TEXT = ("State_Abbr", "Place_FIPS", "Sum_Lev", "URL", "LSADC", "Display_Name", "Address")

CLEAN_CONTACTS_SQL = f"""
SELECT row_number() OVER () AS id, place_id,
  {", ".join(f"{_clean(c)} AS {c}" for c in _CONTACT_TEXT)},
  {_parse("created_at")} AS created_at
FROM contacts
"""

CLEAN_ENTITIES_SQL = f"""
SELECT DISTINCT "Place_ID" AS place_id, {_clean('"State_Abbr"')} AS state_abbr,
  "Lat" AS lat, "Long" AS long, "Pop_Estimate_2022" AS pop_estimate_2022,
  {_clean('"Place_FIPS"')} AS place_fips, {_clean('"Sum_Lev"')} AS sum_lev,
  {_clean('"URL"')} AS url, {_clean('"LSADC"')} AS lsadc,
  {_clean('"Display_Name"')} AS display_name, "Parent_ID" AS parent_id,
  {_clean('"Address"')} AS address
FROM entities
"""

CLEAN_TECHSTACKS_SQL = f"""
SELECT DISTINCT place_id, {_clean("name")} AS name, {_clean("type")} AS type FROM techstacks
"""

CLEAN_CUSTOMERA_SQL = f"SELECT DISTINCT {_clean('sfdc_id')} AS sfdc_id, place_id FROM customera"
CLEAN_CUSTOMERB_SQL = f"SELECT DISTINCT {_clean('hubspot_id')} AS hubspot_id, place_id FROM customerb"

_CLEAN_CTES = f"""
WITH c AS ({CLEAN_CONTACTS_SQL}),
e AS ({CLEAN_ENTITIES_SQL}),
t AS ({CLEAN_TECHSTACKS_SQL}),
a AS ({CLEAN_CUSTOMERA_SQL}),
b AS ({CLEAN_CUSTOMERB_SQL})
"""

LOWERCASE_HEADERS_SQL = """
SELECT "Place_ID" AS place_id, "State_Abbr" AS state_abbr, "Lat" AS lat, "Long" AS long,
  "Pop_Estimate_2022" AS pop_estimate_2022, "Place_FIPS" AS place_fips, "Sum_Lev" AS sum_lev,
  "URL" AS url, "LSADC" AS lsadc, "Display_Name" AS display_name, "Parent_ID" AS parent_id,
  "Address" AS address
FROM entities
"""

STRIP_PARENTHESISED_SQL = f"""
SELECT created_at, {_trim("regexp_replace(created_at, '\\([^)]*\\)', '', 'g')")} AS created_at_text
FROM contacts
"""

PARSE_CREATED_AT_SQL = f"SELECT created_at, {_parse('created_at')} AS created_ts FROM contacts"

TRIM_STRINGS_SQL = f"""
SELECT place_id, {", ".join(f"{_trim(c)} AS {c}" for c in _CONTACT_TEXT)},
  {_trim("created_at")} AS created_at
FROM contacts
"""

SURROGATE_IDS_SQL = "SELECT row_number() OVER () AS id, * FROM contacts"

DEDUPE_ROWS_SQL = "SELECT DISTINCT place_id, name, type FROM techstacks"

CLEAN_CONTACTS_DEDUPE_FIRST_SQL = f"""
WITH c AS ({CLEAN_CONTACTS_SQL}),
firsts AS (
  SELECT min(id) AS pos, place_id, first_name, last_name, emails, phone, url, title,
         department, created_at
  FROM c
  GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY pos) AS id, place_id, first_name, last_name, emails,
       phone, url, title, department, created_at
FROM firsts
"""

DISTINCT_PLACE_IDS_SQL = _CLEAN_CTES + "SELECT DISTINCT place_id FROM e WHERE place_id IS NOT NULL"

CONTACTS_ENTITIES_JOIN_SQL = _CLEAN_CTES + """
SELECT c.id, c.place_id, c.emails, c.title, e.display_name, e.pop_estimate_2022, e.lat, e.long
FROM c JOIN e ON c.place_id = e.place_id
"""

ENTITY_TECH_JOIN_SQL = _CLEAN_CTES + """
SELECT e.place_id, e.display_name, t.name, t.type
FROM e LEFT JOIN t ON e.place_id = t.place_id
"""

CRM_MAPPING_JOIN_SQL = _CLEAN_CTES + """
SELECT e.place_id, e.display_name, a.sfdc_id, b.hubspot_id
FROM e LEFT JOIN a ON e.place_id = a.place_id LEFT JOIN b ON e.place_id = b.place_id
"""

CONTACTS_ENTITIES_LEFT_JOIN_SQL = _CLEAN_CTES + """
SELECT c.id, c.place_id, c.first_name, c.last_name, c.emails, c.phone, c.url AS url_contact,
  c.title, c.department, c.created_at, e.state_abbr, e.lat, e.long, e.pop_estimate_2022,
  e.place_fips, e.sum_lev, e.url AS url_entity, e.lsadc, e.display_name, e.parent_id, e.address
FROM c LEFT JOIN e ON c.place_id = e.place_id
"""

TECH_NAMES_STRING_SQL = _CLEAN_CTES + """
SELECT place_id,
  coalesce(string_agg(lower(name), ' ' ORDER BY lower(name)) FILTER (WHERE name IS NOT NULL), '')
    AS tech_names
FROM t WHERE place_id IS NOT NULL GROUP BY place_id
"""

TECH_NAMES_LIST_SQL = _CLEAN_CTES + """
SELECT place_id, list(name ORDER BY name ASC NULLS LAST) AS tech_names
FROM t WHERE place_id IS NOT NULL GROUP BY place_id
"""

GROUPED_TECH_JOIN_SQL = _CLEAN_CTES + """
, l AS (SELECT place_id, list(name ORDER BY name ASC NULLS LAST) AS tech_names
        FROM t WHERE place_id IS NOT NULL GROUP BY place_id)
SELECT e.place_id, e.display_name, e.pop_estimate_2022, l.tech_names
FROM e LEFT JOIN l ON e.place_id = l.place_id
"""

WIDE_CONTACT_TABLE_SQL = _CLEAN_CTES + """
, l AS (SELECT place_id, list(name ORDER BY name ASC NULLS LAST) AS tech_names
        FROM t WHERE place_id IS NOT NULL GROUP BY place_id)
SELECT c.id, c.place_id, c.first_name, c.last_name, c.emails, c.phone, c.url AS url_contact,
  c.title, c.department, c.created_at, e.state_abbr, e.lat, e.long, e.pop_estimate_2022,
  e.place_fips, e.sum_lev, e.url AS url_entity, e.lsadc, e.display_name, e.parent_id, e.address,
  l.tech_names, a.sfdc_id, b.hubspot_id
FROM c LEFT JOIN e ON c.place_id = e.place_id
  LEFT JOIN l ON c.place_id = l.place_id
  LEFT JOIN a ON c.place_id = a.place_id
  LEFT JOIN b ON c.place_id = b.place_id
"""

TABLE_COUNTS_SQL = _CLEAN_CTES + """
SELECT 'contacts' AS table_name, count(*) AS row_count, 10 AS column_count FROM c
UNION ALL SELECT 'entities', count(*), 12 FROM e
UNION ALL SELECT 'techstacks', count(*), 3 FROM t
UNION ALL SELECT 'customera', count(*), 2 FROM a
UNION ALL SELECT 'customerb', count(*), 2 FROM b
"""

INTEGRITY_CHECKS_SQL = _CLEAN_CTES + """
, p AS (SELECT DISTINCT place_id FROM e)
SELECT 'contacts_null_place' AS check_name, count(*) AS failing FROM c WHERE place_id IS NULL
UNION ALL SELECT 'contacts_orphan_place', count(*) FROM c
  WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM p)
UNION ALL SELECT 'entities_repeated_place', count(*) FROM
  (SELECT place_id FROM e GROUP BY place_id HAVING count(*) > 1)
UNION ALL SELECT 'entities_orphan_parent', count(*) FROM e
  WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT place_id FROM p)
UNION ALL SELECT 'techstacks_orphan_place', count(*) FROM t
  WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM p)
UNION ALL SELECT 'customera_orphan_place', count(*) FROM a
  WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM p)
UNION ALL SELECT 'customerb_orphan_place', count(*) FROM b
  WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM p)
UNION ALL SELECT 'customera_multi_id', count(*) FROM
  (SELECT place_id FROM a WHERE place_id IS NOT NULL AND sfdc_id IS NOT NULL
   GROUP BY place_id HAVING count(DISTINCT sfdc_id) > 1)
UNION ALL SELECT 'customerb_multi_id', count(*) FROM
  (SELECT place_id FROM b WHERE place_id IS NOT NULL AND hubspot_id IS NOT NULL
   GROUP BY place_id HAVING count(DISTINCT hubspot_id) > 1)
UNION ALL SELECT 'customera_null_id', count(*) FROM a WHERE sfdc_id IS NULL
UNION ALL SELECT 'customerb_null_id', count(*) FROM b WHERE hubspot_id IS NULL
"""

_READ_CONTACTS = f"""
SELECT place_id, {", ".join(f"{_null(c)} AS {c}" for c in _CONTACT_TEXT)},
  {_null("created_at")} AS created_at
FROM contacts
"""

PREVIEW_ROWS_SQL = f"SELECT * FROM ({_READ_CONTACTS}) LIMIT 5"

SCHEMA_REPORT_SQL = f"""
WITH r AS ({_READ_CONTACTS})
SELECT 1 AS position, 'place_id' AS column_name, 'bigint' AS data_type, count(place_id) AS non_null FROM r
""" + "".join(
    f"UNION ALL SELECT {i + 2}, '{c}', 'string', count({c}) FROM r\n"
    for i, c in enumerate(_CONTACT_TEXT + ("created_at",))
)

_NUMERIC = ("Place_ID", "Lat", "Long", "Pop_Estimate_2022", "Parent_ID")

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count("{c}") AS count, avg("{c}") AS mean,
  stddev_samp("{c}") AS std, CAST(min("{c}") AS DOUBLE) AS min,
  quantile_cont("{c}", 0.25) AS q25, quantile_cont("{c}", 0.5) AS q50,
  quantile_cont("{c}", 0.75) AS q75, CAST(max("{c}") AS DOUBLE) AS max
FROM entities"""
    for c in _NUMERIC
)

TEXT_SUMMARY_SQL = f"WITH r AS ({_READ_CONTACTS})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  (SELECT count({c}) FROM r) AS count,
  (SELECT count(DISTINCT {c}) FROM r) AS unique,
  (SELECT {c} FROM r WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM r WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"""
    for c in _CONTACT_TEXT + ("created_at",)
)


def _missing(table: str, columns: list[tuple[str, bool]]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name,
  count(*) FILTER (WHERE "{c}" IS NULL{f' OR "{c}" IN {_TOKENS}' if is_text else ''}) AS missing
FROM {table}"""
        for c, is_text in columns
    )


MISSING_REPORT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join([
    _missing("contacts", [("place_id", False)] + [(c, True) for c in _CONTACT_TEXT + ("created_at",)]),
    _missing("entities", [(c, c in _ENTITY_TEXT) for c in
                          ("Place_ID", "State_Abbr", "Lat", "Long", "Pop_Estimate_2022", "Place_FIPS",
                           "Sum_Lev", "URL", "LSADC", "Display_Name", "Parent_ID", "Address")]),
    _missing("techstacks", [("place_id", False), ("name", True), ("type", True)]),
]) + "\n) WHERE missing > 0"


def _top(column: str, expr: str) -> str:
    return f"""
WITH r AS ({_READ_CONTACTS}),
v AS (SELECT {expr} AS {column} FROM r),
n AS (SELECT {column}, count(*) AS count FROM v WHERE {column} IS NOT NULL GROUP BY {column})
SELECT CAST(row_number() OVER (ORDER BY count DESC, {column}) AS INTEGER) AS rank, {column}, count
FROM n ORDER BY count DESC, {column} LIMIT 10
"""


TOP_TITLES_SQL = _top("title", "title")
TOP_DEPARTMENTS_SQL = _top("department", "department")
TOP_EMAIL_DOMAINS_SQL = _top("email_domain", "string_split(emails, '@')[-1]")

EMAIL_DOMAINS_SQL = f"""
SELECT emails, string_split(emails, '@')[-1] AS email_domain FROM ({_READ_CONTACTS})
"""

DISTINCT_STATES_SQL = f'SELECT DISTINCT {_null(chr(34) + "State_Abbr" + chr(34))} AS state_abbr FROM entities'

POPULATION_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST("Pop_Estimate_2022" AS DOUBLE) AS v FROM entities
           WHERE "Pop_Estimate_2022" IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             count(*) AS n FROM v),
b AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin
      FROM v, r)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + (g.bin - 1) * (r.hi - r.lo) / 30 AS bin_start,
       r.lo + g.bin * (r.hi - r.lo) / 30 AS bin_end,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM range(1, 31) g(bin), r WHERE r.n > 0
"""

POPULATION_DENSITY_SQL = """
WITH v AS (SELECT CAST("Pop_Estimate_2022" AS DOUBLE) AS v FROM entities
           WHERE "Pop_Estimate_2022" IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n,
             stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT j AS point, lo + j * (hi - lo) / 199 AS x FROM range(0, 200) t(j), s
      WHERE n >= 2 AND hi > lo),
d AS (SELECT g.point, g.x, sum(exp(-0.5 * pow((g.x - v.v) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi()))
             AS density
      FROM g, v, s GROUP BY g.point, g.x, s.n, s.h)
SELECT CAST(point AS INTEGER) AS point, x, density, density * s.n * (s.hi - s.lo) / 30 AS scaled
FROM d, s
"""

JOIN_PREVIEW_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS cpos, * FROM ({_READ_CONTACTS})),
e AS (SELECT row_number() OVER () AS epos, "Place_ID" AS place_id,
             {_null('"Display_Name"')} AS display_name, {_null('"URL"')} AS url FROM entities)
SELECT c.place_id, c.emails, c.title, c.url AS url_x, e.display_name, e.url AS url_y
FROM c LEFT JOIN e ON c.place_id = e.place_id
ORDER BY c.cpos, e.epos NULLS FIRST LIMIT 5
"""

LOAD_AND_CLEAN_SQL = _CLEAN_CTES + """
SELECT 'contacts' AS table_name, (SELECT count(*) FROM contacts) AS raw_rows, count(*) AS clean_rows FROM c
UNION ALL SELECT 'entities', (SELECT count(*) FROM entities), count(*) FROM e
UNION ALL SELECT 'techstacks', (SELECT count(*) FROM techstacks), count(*) FROM t
UNION ALL SELECT 'customera', (SELECT count(*) FROM customera), count(*) FROM a
UNION ALL SELECT 'customerb', (SELECT count(*) FROM customerb), count(*) FROM b
"""

SEED_CRM_MAPPINGS_SQL = _CLEAN_CTES + """
SELECT 'a' AS crm, sfdc_id AS external_id, place_id FROM a
UNION ALL SELECT 'b', hubspot_id, place_id FROM b
"""

CSV_MAPPING_ROUNDTRIP_SQL = CLEAN_CUSTOMERA_SQL

CRM_COVERAGE_BY_STATE_SQL = _CLEAN_CTES + """
, places AS (SELECT DISTINCT place_id, upper(state_abbr) AS state_abbr FROM e WHERE place_id IS NOT NULL),
per_place AS (SELECT place_id, count(*) AS n FROM c WHERE place_id IS NOT NULL GROUP BY place_id),
ma AS (SELECT DISTINCT place_id FROM a WHERE sfdc_id IS NOT NULL AND place_id IS NOT NULL),
mb AS (SELECT DISTINCT place_id FROM b WHERE hubspot_id IS NOT NULL AND place_id IS NOT NULL)
SELECT p.state_abbr, count(*) AS entities, sum(coalesce(pp.n, 0)) AS contacts,
  sum(CASE WHEN ma.place_id IS NOT NULL THEN coalesce(pp.n, 0) ELSE 0 END) AS crm_a_contacts,
  sum(CASE WHEN mb.place_id IS NOT NULL THEN coalesce(pp.n, 0) ELSE 0 END) AS crm_b_contacts
FROM places p LEFT JOIN per_place pp ON p.place_id = pp.place_id
  LEFT JOIN ma ON p.place_id = ma.place_id LEFT JOIN mb ON p.place_id = mb.place_id
GROUP BY p.state_abbr
"""

SHARED_EMAIL_ADDRESSES_SQL = _CLEAN_CTES + """
, addr AS (SELECT id, place_id, unnest(regexp_split_to_array(lower(emails), '\\s*[;,]\\s*')) AS email
           FROM c WHERE emails IS NOT NULL),
pairs AS (SELECT email, id, max(place_id) AS place_id FROM addr WHERE email <> '' GROUP BY email, id)
SELECT email, count(*) AS contacts, count(DISTINCT place_id) AS places
FROM pairs GROUP BY email HAVING count(*) > 1
"""

TECHNOLOGY_ADOPTION_SQL = _CLEAN_CTES + """
, uses AS (SELECT DISTINCT lower(t.name) AS technology, t.place_id FROM t
           WHERE t.place_id IS NOT NULL AND t.name IS NOT NULL
             AND t.place_id IN (SELECT place_id FROM e)),
per_place AS (SELECT place_id, count(*) AS n FROM c WHERE place_id IS NOT NULL GROUP BY place_id),
ma AS (SELECT DISTINCT place_id FROM a WHERE sfdc_id IS NOT NULL AND place_id IS NOT NULL),
mb AS (SELECT DISTINCT place_id FROM b WHERE hubspot_id IS NOT NULL AND place_id IS NOT NULL)
SELECT u.technology, count(*) AS entities, sum(coalesce(pp.n, 0)) AS contacts,
  count(ma.place_id) AS crm_a_entities, count(mb.place_id) AS crm_b_entities
FROM uses u LEFT JOIN per_place pp ON u.place_id = pp.place_id
  LEFT JOIN ma ON u.place_id = ma.place_id LEFT JOIN mb ON u.place_id = mb.place_id
GROUP BY u.technology
"""
