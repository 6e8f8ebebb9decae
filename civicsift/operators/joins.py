"""Equi-joins on ``place_id`` between contacts, entities, technologies and CRM mappings.

All joins are declared with the DataFrame API and left to Catalyst and
adaptive execution: a side whose measured size is under the broadcast
threshold is broadcast at run time, otherwise the join shuffles on
``place_id`` and a skewed partition (one entity can hold a large share of
contacts) is split by adaptive skew-join handling.  NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contacts_entities_join(contacts: DataFrame, entities: DataFrame) -> DataFrame:
    """Inner join: each contact with each entity row of its place."""
    c = contacts.select("id", "place_id", "emails", "title")
    e = entities.select("place_id", "display_name", "pop_estimate_2022", "lat", "long")
    return c.join(e, "place_id", "inner").select(
        "id", "place_id", "emails", "title", "display_name", "pop_estimate_2022", "lat", "long"
    )


def entity_tech_join(entities: DataFrame, techstacks: DataFrame) -> DataFrame:
    """Left join: each entity row with every technology row of its place."""
    e = entities.select("place_id", "display_name")
    t = techstacks.where(F.col("place_id").isNotNull()).select("place_id", "name", "type")
    return e.join(t, "place_id", "left").select("place_id", "display_name", "name", "type")


def crm_mapping_join(
    entities: DataFrame, customera: DataFrame, customerb: DataFrame
) -> DataFrame:
    """Left joins of entity rows to both CRM mappings (rows multiply m x n)."""
    e = entities.select("place_id", "display_name")
    a = customera.where(F.col("place_id").isNotNull()).select("place_id", "sfdc_id")
    b = customerb.where(F.col("place_id").isNotNull()).select("place_id", "hubspot_id")
    return (
        e.join(a, "place_id", "left")
        .join(b, "place_id", "left")
        .select("place_id", "display_name", "sfdc_id", "hubspot_id")
    )


def left_join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Left join on ``on``; columns present on both sides get the suffixes.

    The key column appears once (from the left).  NULL keys match nothing,
    as in SQL; ``null_safe=True`` lets NULL match NULL, as data-frame
    libraries do.
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    lcols = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rcols = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    l_df = left.select(*lcols)
    r_df = right.select(*rcols).withColumnRenamed(on, "_rkey")
    cond = l_df[on].eqNullSafe(r_df["_rkey"]) if null_safe else l_df[on] == r_df["_rkey"]
    return l_df.join(r_df, cond, "left").drop("_rkey")


def contacts_entities_left_join(contacts: DataFrame, entities: DataFrame) -> DataFrame:
    """Every contact with all columns of its entity rows; url becomes url_contact/url_entity."""
    return left_join_with_suffixes(contacts, entities, "place_id", ("_contact", "_entity"))
