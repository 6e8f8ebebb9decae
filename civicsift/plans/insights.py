"""Jobs that find things out from a folder of raw extracts: ranked and typo-tolerant searches,
nearest accounts, dependencies between columns, technologies used together, profiles by period.

Every job takes a SparkSession and the folder and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.operators import bundles, dependencies, names, nearest, ranking, summaries
from civicsift.plans.flatten import wide_contact_table
from civicsift.plans.jobs import cleaned, raw
from civicsift.schemas import TABLES
from civicsift.session import work_folder


def ranked_document_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each text of the benchmark table."""
    documents, searches = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranking.ranked_matches(documents, searches, "item_id")


def misspelled_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """For every contact name, how many contacts have it and how many a name within two edits."""
    found, pairs = names.search_names(cleaned(spark, folder)["contacts"])
    similar = pairs.join(found, "name").groupBy("search").agg(F.sum("contacts").alias("similar"))
    return found.withColumnRenamed("name", "search").join(similar, "search", "left").select(
        "search", F.col("contacts").alias("exact_contacts"), F.coalesce("similar", F.lit(0)).alias("similar_contacts")
    )


def nearest_crm_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest Customer A accounts of every entity that isn't one."""
    t = cleaned(spark, folder)
    return nearest.nearest_accounts(t["entities"], t["customera"], "sfdc_id")


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of contacts, entities and technologies determine others or identify a row."""
    parts = [
        dependencies.column_dependencies(raw(spark, folder, name)).select(F.lit(name).alias("table_name"), "*")
        for name in ("contacts", "entities", "techstacks")
    ]
    return reduce(DataFrame.unionByName, parts)


def joinable_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the five extracts have values in common, and how many."""
    return dependencies.shared_values({name: raw(spark, folder, name) for name in TABLES})


def technologies_used_together(spark: SparkSession, folder: str) -> DataFrame:
    """Rules between technologies that entities use together."""
    t = cleaned(spark, folder)
    return bundles.technologies_used_together(t["entities"], t["techstacks"])


def profile_from_monthly_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the wide table by year and in all, from stored profiles of its months."""
    path = work_folder(spark, "month-profiles")
    summaries.store_month_profiles(summaries.month_profiles(wide_contact_table(**cleaned(spark, folder)), "created_at"), path)
    return summaries.period_profiles(spark, path)
