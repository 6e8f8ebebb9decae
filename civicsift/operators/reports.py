"""Domain reports over the cleaned tables.

* :func:`crm_coverage_by_state` - how much of each state each customer's CRM
  already covers: entities, contacts, and contacts at entities mapped in each
  CRM.
* :func:`shared_email_addresses` - email addresses that appear on more than
  one cleaned contact, a data-quality check before outreach.
* :func:`technology_adoption` - per technology, the entities using it, their
  contacts and how many of those entities each customer's CRM already holds.

Both aggregate before joining: contacts are counted per place (a hot place
collapses on each map task) and only per-place rows meet the small entity and
mapping tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.session import pin

def crm_coverage_by_state(
    contacts: DataFrame, entities: DataFrame, customera: DataFrame, customerb: DataFrame
) -> DataFrame:
    """Per state (NULL included): entities, contacts, contacts at CRM-mapped entities.

    States are compared without case.  A place listed under two states counts in both.
    """
    places = entities.where(F.col("place_id").isNotNull()).select(
        "place_id", F.upper("state_abbr").alias("state_abbr")
    ).distinct()
    per_place = (
        contacts.where(F.col("place_id").isNotNull())
        .groupBy("place_id").agg(F.count(F.lit(1)).alias("_contacts"))
    )
    in_a = customera.where(F.col("sfdc_id").isNotNull() & F.col("place_id").isNotNull()) \
        .select("place_id").distinct().withColumn("_a", F.lit(1))
    in_b = customerb.where(F.col("hubspot_id").isNotNull() & F.col("place_id").isNotNull()) \
        .select("place_id").distinct().withColumn("_b", F.lit(1))
    joined = (
        places.join(per_place, "place_id", "left")
        .join(in_a, "place_id", "left")
        .join(in_b, "place_id", "left")
        .fillna(0, ["_contacts", "_a", "_b"])
    )
    return joined.groupBy("state_abbr").agg(
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        F.sum("_contacts").cast("bigint").alias("contacts"),
        F.sum(F.col("_contacts") * F.col("_a")).cast("bigint").alias("crm_a_contacts"),
        F.sum(F.col("_contacts") * F.col("_b")).cast("bigint").alias("crm_b_contacts"),
    )


def entity_hierarchy_rollup(contacts: DataFrame, entities: DataFrame) -> DataFrame:
    """Per place: its own contacts, and those together with all places within it.

    A place lies within its ``parent_id`` and wherever a chain of such links
    leads; each contact counts once, also where links form a circle.  Every
    round follows the pairs found last by one more link, so there are as many
    rounds as levels.  Contacts are counted per place before any join.
    """
    places = entities.where(F.col("place_id").isNotNull()).groupBy("place_id").agg(
        F.coalesce(F.bool_or(F.col("sum_lev") == "040"), F.lit(False)).alias("is_state")
    )
    counts = contacts.groupBy("place_id").agg(F.count(F.lit(1)).alias("own_contacts"))
    own = pin(places.join(counts, "place_id", "left").fillna(0, ["own_contacts"]))
    links = pin(
        entities.select("place_id", F.col("parent_id").alias("outer")).where("place_id <> outer").distinct()
        .join(own.select(F.col("place_id").alias("outer")), "outer", "left_semi").select("place_id", "outer")
    )
    up = links.toDF("outer", "next")
    within = newest = links
    while not newest.isEmpty():
        further = newest.join(up, "outer").select("place_id", F.col("next").alias("outer"))
        newest = pin(further.where("place_id <> outer").distinct().join(within, ["place_id", "outer"], "left_anti"))
        within = within.unionByName(newest)
    inner = (
        within.join(own, "place_id").groupBy(F.col("outer").alias("place_id"))
        .agg(F.sum("own_contacts").alias("inner_contacts"))
    )
    return own.join(inner, "place_id", "left").select(
        "place_id", "is_state", "own_contacts",
        (F.col("own_contacts") + F.coalesce("inner_contacts", F.lit(0))).alias("total_contacts"),
    )


# Separators between several addresses in one emails value.
EMAIL_SEPARATORS = r"\s*[;,]\s*"


def shared_email_addresses(contacts: DataFrame) -> DataFrame:
    """Lower-cased addresses found on more than one contact, with counts.

    The emails value is split on ``;`` and ``,``; empty pieces are ignored.
    Returns (email, contacts, places) where places counts distinct non-NULL
    place_ids of those contacts.
    """
    addresses = contacts.select(
        "id", "place_id",
        F.explode(F.split(F.lower("emails"), EMAIL_SEPARATORS)).alias("email"),
    ).where(F.col("email") != "")
    pairs = addresses.groupBy("email", "id").agg(F.first("place_id", ignorenulls=True).alias("place_id"))
    return (
        pairs.groupBy("email")
        .agg(F.count(F.lit(1)).cast("bigint").alias("contacts"),
             F.count_distinct("place_id").cast("bigint").alias("places"))
        .where(F.col("contacts") > 1)
    )


def technology_adoption(
    contacts: DataFrame,
    entities: DataFrame,
    techstacks: DataFrame,
    customera: DataFrame,
    customerb: DataFrame,
) -> DataFrame:
    """Per lower-cased technology name: entities, contacts, entities in each CRM.

    Only entities present in the entity table count; a name listed twice for
    one entity (under two types) counts that entity once.  The most common
    product is just one group here, combined partially on each map task.
    """
    known = entities.where(F.col("place_id").isNotNull()).select("place_id").distinct()
    uses = (
        techstacks.where(F.col("place_id").isNotNull() & F.col("name").isNotNull())
        .select(F.lower("name").alias("technology"), "place_id").distinct()
        .join(known, "place_id", "left_semi")
    )
    per_place = (
        contacts.where(F.col("place_id").isNotNull())
        .groupBy("place_id").agg(F.count(F.lit(1)).alias("_contacts"))
    )
    in_a = customera.where(F.col("sfdc_id").isNotNull() & F.col("place_id").isNotNull()) \
        .select("place_id").distinct().withColumn("_a", F.lit(1))
    in_b = customerb.where(F.col("hubspot_id").isNotNull() & F.col("place_id").isNotNull()) \
        .select("place_id").distinct().withColumn("_b", F.lit(1))
    joined = (
        uses.join(per_place, "place_id", "left")
        .join(in_a, "place_id", "left")
        .join(in_b, "place_id", "left")
        .fillna(0, ["_contacts", "_a", "_b"])
    )
    return joined.groupBy("technology").agg(
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        F.sum("_contacts").cast("bigint").alias("contacts"),
        F.sum("_a").cast("bigint").alias("crm_a_entities"),
        F.sum("_b").cast("bigint").alias("crm_b_entities"),
    )
