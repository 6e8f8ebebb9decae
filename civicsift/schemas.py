"""Declared schemas of the five raw extracts and of the cleaned tables.

Raw extracts keep their source header case (the entity file has mixed-case
headers); cleaning lower-cases every name.  Keys (``place_id``) are BIGINT in
every table so joins never compare strings with numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "contacts": _schema(
        ("place_id", L), ("first_name", S), ("last_name", S), ("emails", S),
        ("phone", S), ("url", S), ("title", S), ("department", S), ("created_at", S),
    ),
    "entities": _schema(
        ("Place_ID", L), ("State_Abbr", S), ("Lat", D), ("Long", D),
        ("Pop_Estimate_2022", L), ("Place_FIPS", S), ("Sum_Lev", S), ("URL", S),
        ("LSADC", S), ("Display_Name", S), ("Parent_ID", L), ("Address", S),
    ),
    "techstacks": _schema(("place_id", L), ("name", S), ("type", S)),
    "customera": _schema(("sfdc_id", S), ("place_id", L)),
    "customerb": _schema(("hubspot_id", S), ("place_id", L)),
}

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "contacts": _schema(
        ("id", L), ("place_id", L), ("first_name", S), ("last_name", S), ("emails", S),
        ("phone", S), ("url", S), ("title", S), ("department", S),
        ("created_at", T.TimestampType()),
    ),
    "entities": _schema(
        *[(f.name.lower(), f.dataType) for f in RAW_SCHEMAS["entities"].fields]
    ),
    "techstacks": RAW_SCHEMAS["techstacks"],
    "customera": RAW_SCHEMAS["customera"],
    "customerb": RAW_SCHEMAS["customerb"],
}

# The five extracts, in the order a refresh loads them.
TABLES = ("contacts", "entities", "techstacks", "customera", "customerb")

# The flat search table.
FLAT_SCHEMA = _schema(
    ("contact_id", L), ("emails", S), ("title", S), ("display_name", S), ("pop_estimate_2022", L), ("lat", D),
    ("long", D), ("tech_names", S), ("sfdc_id", S), ("hubspot_id", S), ("document", T.ArrayType(S)),
)
FLAT_COLUMNS = tuple(FLAT_SCHEMA.names)

# The external-id column of each CRM mapping.
CRM_ID_COLUMNS = {"customera": "sfdc_id", "customerb": "hubspot_id"}
