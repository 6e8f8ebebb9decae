"""Contacts that are the same person, merged into one record each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.functions.text import trim_ws
from civicsift.operators.graph import connected_components


def addresses(emails: str) -> Column:
    """Distinct lower-cased addresses of a text that may hold several; none for NULL."""
    parts = F.transform(F.split(emails, "[;,]"), lambda x: F.lower(trim_ws(x)))
    found = F.array_distinct(F.filter(parts, lambda x: x.contains("@")))
    return F.coalesce(found, F.array().cast("array<string>"))


def resolve_contacts(contacts: DataFrame) -> DataFrame:
    """One row per person: person_id, contact_ids, emails, latest_contact_id.

    Contacts with the same first and last name (without case) and an address in
    common are one person, also through others.  A contact without a first or last
    name matches no other.  ``latest_contact_id`` has the latest ``created_at``;
    NULL counts as earliest, and of equal times the largest id wins.

    Each contact is linked with the first one of its name and address only, so
    links grow with the contacts and not with the pairs of a large group.
    """
    rows = contacts.select("id", "created_at", "first_name", "last_name", addresses("emails").alias("addresses"))
    key = ["first", "last", "address"]
    keyed = rows.where("first_name <> '' AND last_name <> ''").select(
        "id", F.lower("first_name").alias("first"), F.lower("last_name").alias("last"),
        F.explode("addresses").alias("address"),
    )
    shared = keyed.groupBy(*key).agg(F.min("id").alias("b"), F.max("id").alias("last_id")).where("b < last_id")
    persons = connected_components(keyed.join(shared, key).select(F.col("id").alias("a"), "b"))
    return (
        rows.join(persons, rows["id"] == persons["item"], "left")
        .groupBy(F.coalesce("root", "id").alias("person_id"))
        .agg(
            F.sort_array(F.collect_list("id")).alias("contact_ids"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("addresses")))).alias("emails"),
            F.max(F.struct("created_at", "id"))["id"].alias("latest_contact_id"),
        )
    )
