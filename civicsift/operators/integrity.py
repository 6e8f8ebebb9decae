"""Referential and key checks across the cleaned tables (report only).

Every check is a count; no row is removed.  Orphan checks are anti-joins
against the distinct entity keys, which adaptive execution broadcasts when
their measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failing")).select(
        F.lit(name).alias("check_name"), "failing"
    )


def _orphans(df: DataFrame, key: str, places: DataFrame) -> DataFrame:
    return df.where(F.col(key).isNotNull()).join(
        places, F.col(key) == places["_pk"], "left_anti"
    )


def _multi_id(mapping: DataFrame, id_col: str) -> DataFrame:
    return (
        mapping.where(F.col("place_id").isNotNull() & F.col(id_col).isNotNull())
        .groupBy("place_id")
        .agg(F.count_distinct(id_col).alias("_ids"))
        .where(F.col("_ids") > 1)
    )


def integrity_checks(
    contacts: DataFrame,
    entities: DataFrame,
    techstacks: DataFrame,
    customera: DataFrame,
    customerb: DataFrame,
) -> DataFrame:
    """Eleven named counts of referential and key violations, zeros included."""
    places = entities.select(F.col("place_id").alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    repeated = (
        entities.where(F.col("place_id").isNotNull())
        .groupBy("place_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    checks = [
        _count(contacts.where(F.col("place_id").isNull()), "contacts_null_place"),
        _count(_orphans(contacts.select("place_id"), "place_id", places), "contacts_orphan_place"),
        _count(repeated, "entities_repeated_place"),
        _count(_orphans(entities.select("parent_id"), "parent_id", places), "entities_orphan_parent"),
        _count(_orphans(techstacks.select("place_id"), "place_id", places), "techstacks_orphan_place"),
        _count(_orphans(customera.select("place_id"), "place_id", places), "customera_orphan_place"),
        _count(_orphans(customerb.select("place_id"), "place_id", places), "customerb_orphan_place"),
        _count(_multi_id(customera, "sfdc_id"), "customera_multi_id"),
        _count(_multi_id(customerb, "hubspot_id"), "customerb_multi_id"),
        _count(customera.where(F.col("sfdc_id").isNull()), "customera_null_id"),
        _count(customerb.where(F.col("hubspot_id").isNull()), "customerb_null_id"),
    ]
    return reduce(DataFrame.unionByName, checks)
