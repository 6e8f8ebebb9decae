"""The flat search table and the wide contact table.

Flat search table
-----------------
One row per contact and CRM-id combination, keyed as if contacts were
inner-joined to entities, left-joined to technologies and both CRM mappings,
and grouped by (contact id, emails, title, display_name, population, lat,
long, sfdc_id, hubspot_id) with the technology names of the group gathered.

Instead of joining every technology row to every contact and grouping the
fan-out, the plan aggregates first, per entity:

* entity key rows ``(place_id, display_name, population, lat, long)`` with
  their multiplicity ``k`` (entity rows differing only in other columns merge);
* technology names per place;
* CRM ids per place, with multiplicities.

These *place facts* are small (one row per entity and id combination) and are
joined once to the contacts, which are the large side.  Each joined row is
already one output group when contact ids are unique, as they are when
numbered by :func:`civicsift.operators.clean.clean_contacts`, so no grouping
of the full table is needed; ``unique_contact_ids=False`` adds it for tables
whose ids may repeat.  Contacts that bring their own ids are only freed of
repeated rows first.  The full-text document is assembled from the lexemes
of each contact's emails and title, worked out after the join so that they
aren't shuffled, and those of its place's technologies.

Wide contact table
------------------
Every contact with all entity columns (url split into url_contact and
url_entity), its place's technology list and CRM ids, by left joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.operators.aggregates import tech_names_list
from civicsift.operators.fulltext import lexemes
from civicsift.operators.ids import UNIQUE
from civicsift.operators.joins import contacts_entities_left_join

ENTITY_KEYS = ["display_name", "pop_estimate_2022", "lat", "long"]


def _mapping_counts(mapping: DataFrame, id_col: str) -> DataFrame:
    return (
        mapping.where(F.col("place_id").isNotNull())
        .groupBy("place_id", id_col)
        .agg(F.count(F.lit(1)).alias(f"_m_{id_col}"))
    )


def place_facts(
    entities: DataFrame,
    techstacks: DataFrame,
    customera: DataFrame,
    customerb: DataFrame,
) -> DataFrame:
    """Per place and (entity key, sfdc_id, hubspot_id): the gathered tech names.

    ``_tech`` is the sorted list of lower-cased technology names, repeated
    as often as the join fan-out would repeat them.
    """
    keys = (
        entities.where(F.col("place_id").isNotNull())
        .groupBy("place_id", *ENTITY_KEYS)
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    names = (
        techstacks.where(F.col("place_id").isNotNull() & F.col("name").isNotNull())
        .groupBy("place_id")
        .agg(F.collect_list(F.lower("name")).alias("_names"))
    )
    facts = (
        keys.join(names, "place_id", "left")
        .join(_mapping_counts(customera, "sfdc_id"), "place_id", "left")
        .join(_mapping_counts(customerb, "hubspot_id"), "place_id", "left")
    )
    reps = (
        F.col("_k")
        * F.coalesce(F.col("_m_sfdc_id"), F.lit(1))
        * F.coalesce(F.col("_m_hubspot_id"), F.lit(1))
    ).cast("int")
    tech = F.array_sort(F.flatten(F.array_repeat(F.coalesce("_names", F.array().cast("array<string>")), reps)))
    return facts.select("place_id", *ENTITY_KEYS, "sfdc_id", "hubspot_id", tech.alias("_tech"))


def flat_search_table(
    contacts: DataFrame,
    entities: DataFrame,
    techstacks: DataFrame,
    customera: DataFrame,
    customerb: DataFrame,
    *,
    unique_contact_ids: bool = True,
    with_document: bool = True,
    mark_gone: bool = False,
) -> DataFrame:
    """Build the denormalised search table from the five cleaned tables.

    With ``mark_gone``, for unique ids, a column ``gone`` is added, and contacts whose place has
    no entity get a row of NULLs in which it is true.
    """
    facts = place_facts(entities, techstacks, customera, customerb).withColumn(
        "tech_names", F.array_join("_tech", " ")
    )
    people = contacts.where(F.col("place_id").isNotNull()).select(
        "id", "place_id", "emails", "title"
    )
    contact_text = F.concat_ws(
        " ", F.coalesce(F.lower("emails"), F.lit("")), F.coalesce(F.lower("title"), F.lit(""))
    )
    if with_document:
        # Lexemes of technology names on the small per-place side, before the join with contacts.
        facts = facts.withColumn("_t_doc", lexemes("tech_names"))
        if unique_contact_ids and contacts.schema["id"].metadata != UNIQUE:
            people = people.distinct()
    if mark_gone:
        facts = facts.withColumn("_known", F.lit(True))
    joined = people.join(facts, "place_id", "left" if mark_gone else "inner")
    if not unique_contact_ids:
        joined = joined.groupBy("id", "emails", "title", *ENTITY_KEYS, "sfdc_id", "hubspot_id").agg(
            F.array_sort(F.flatten(F.collect_list("_tech"))).alias("_tech"),
            *([F.array_distinct(F.flatten(F.collect_list("_t_doc"))).alias("_t_doc")]
              if with_document else []),
        ).withColumn("tech_names", F.array_join("_tech", " "))
    if with_document:
        joined = joined.withColumn("_c_doc", lexemes(contact_text))
    cols = [
        F.col("id").alias("contact_id"),
        F.lower("emails").alias("emails"),
        F.lower("title").alias("title"),
        F.lower("display_name").alias("display_name"),
        "pop_estimate_2022",
        "lat",
        "long",
        "tech_names",
        "sfdc_id",
        "hubspot_id",
    ]
    if with_document:
        cols.append(F.sort_array(F.array_union("_c_doc", "_t_doc")).alias("document"))
    if not mark_gone:
        return joined.select(*cols)
    flat = joined.select(*cols, F.col("_known").isNull().alias("gone"))
    return flat.select("contact_id", *[F.when(~F.col("gone"), F.col(c)).alias(c) for c in flat.columns[1:-1]], "gone")


def wide_contact_table(
    contacts: DataFrame,
    entities: DataFrame,
    techstacks: DataFrame,
    customera: DataFrame,
    customerb: DataFrame,
) -> DataFrame:
    """Every contact with entity columns, technology list and CRM ids (left joins).

    What is known of a place is gathered first, so contacts are joined only once
    and adaptive execution can split a place that holds a large share of them.
    Without any contacts or entities the table is empty.
    """
    if entities.isEmpty():
        contacts = contacts.limit(0)
    place = F.col("place_id").isNotNull()
    places = (
        entities.where(place)
        .join(tech_names_list(techstacks).where(place), "place_id", "full")
        .join(customera.where(place).select("place_id", "sfdc_id"), "place_id", "full")
        .join(customerb.where(place).select("place_id", "hubspot_id"), "place_id", "full")
    )
    return contacts_entities_left_join(contacts, places)
