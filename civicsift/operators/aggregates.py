"""Per-entity aggregates of technology names.

Both aggregates group the technology table by ``place_id``.  The lists are
bounded by the number of technologies one entity uses, never by the number of
contacts, and Spark combines them partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tech_names_string(techstacks: DataFrame) -> DataFrame:
    """Per place: lower-cased names, NULLs skipped, repeats kept, sorted, space-joined."""
    return (
        techstacks.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(F.array_join(F.array_sort(F.collect_list(F.lower("name"))), " ").alias("tech_names"))
    )


def tech_names_list(techstacks: DataFrame) -> DataFrame:
    """Per place: every name as stored (case, repeats and NULLs kept), NULLs last.

    ``collect_list`` skips NULLs, so each name is wrapped in a struct first.
    """
    wrapped = F.collect_list(F.struct(F.col("name").alias("n")))
    names = F.transform(F.array_sort(wrapped, _nulls_last_by_name), lambda s: s["n"])
    return (
        techstacks.where(F.col("place_id").isNotNull())
        .groupBy("place_id")
        .agg(names.alias("tech_names"))
    )


def _nulls_last_by_name(a, b):
    an, bn = a["n"], b["n"]
    return (
        F.when(an.isNull() & bn.isNull(), 0)
        .when(an.isNull(), 1)
        .when(bn.isNull(), -1)
        .when(an < bn, -1)
        .when(an > bn, 1)
        .otherwise(0)
    )


def grouped_tech_join(entities: DataFrame, techstacks: DataFrame) -> DataFrame:
    """Each entity row with its technology list, NULL when it has none."""
    e = entities.select("place_id", "display_name", "pop_estimate_2022")
    return e.join(tech_names_list(techstacks), "place_id", "left")
