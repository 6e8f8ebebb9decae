"""Employers of contacts whose place is missing or unknown, found by their email domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.operators.persons import addresses
from civicsift.session import stored


def domains(emails: str) -> Column:
    """Distinct domains of the addresses in a text: what follows the last ``@``, in lower case."""
    return F.array_distinct(F.transform(addresses(emails), lambda a: F.substring_index(a, "@", -1)))


def domain_owners(placed: DataFrame) -> DataFrame:
    """``domain`` and ``owner``: the place at which more than half of a domain's contacts work.

    A contact counts once per domain.  The domain of a public mail service is shared by many
    places and so has no owner.
    """
    return (
        placed.select("place_id", F.explode(domains("emails")).alias("domain"))
        .groupBy("domain", "place_id").agg(F.count("*").alias("n"))
        .groupBy("domain").agg(F.sum("n").alias("all"), F.max(F.struct("n", "place_id")).alias("most"))
        .where(2 * F.col("most.n") > F.col("all"))
        .select("domain", F.col("most.place_id").alias("owner"))
    )


def find_places(contacts: DataFrame, entities: DataFrame) -> DataFrame:
    """``contact_id`` and ``found_place_id`` of every contact whose place_id is NULL or not in ``entities``.

    The place found is the one that owns the contact's email domains.  It is NULL if no domain has
    an owner or if they have different ones; domains without an owner don't matter.
    """
    places = entities.where("place_id IS NOT NULL").select("place_id").distinct()
    lost = contacts.join(places, "place_id", "left_anti")
    # Stored, so that the join with it can be broadcast by size, or split where one domain has very many contacts.
    owners = stored(domain_owners(contacts.join(places, "place_id", "left_semi")), "domain-owners")
    found = (
        lost.select("id", F.explode(domains("emails")).alias("domain")).join(owners, "domain")
        .groupBy("id").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
        .where("first = last")
    )
    return lost.join(found, "id", "left").select(F.col("id").alias("contact_id"), F.col("first").alias("found_place_id"))


def with_found_places(contacts: DataFrame, found: DataFrame) -> DataFrame:
    """``contacts`` with the places of :func:`find_places` filled in."""
    known = found.where("found_place_id IS NOT NULL").withColumnRenamed("contact_id", "id")
    place = F.coalesce("found_place_id", "place_id").alias("place_id")
    return contacts.join(known, "id", "left").select(*[place if c == "place_id" else contacts[c] for c in contacts.columns])
