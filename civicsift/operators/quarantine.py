"""Row checks of the cleaned tables: every row gets the first reason against it, or 'accepted'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
ID_FORMATS = {"sfdc_id": "^00[A-Z0-9]{10}\\z", "hubspot_id": "^[A-Za-z0-9]{8}\\z"}


def _mark(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: whether the value of ``column`` is among the distinct values of ``keys``."""
    keys = keys.select(F.col(column).alias("_key"), F.lit(True).alias(flag))
    return df.join(keys, df[column] == keys["_key"], "left").drop("_key").fillna(False, [flag])


def _repeated(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n")).where("n > 1")


def _reason(*checks: tuple[str, Column]) -> Column:
    found = [F.when(failed, F.lit(name)) for name, failed in checks]
    return F.coalesce(*found, F.lit(ACCEPTED)).alias("reason")


def check_entities(entities: DataFrame) -> DataFrame:
    """Add ``reason``: 'repeated_key' for all rows of a place_id that has several."""
    marked = _mark(entities, _repeated(entities, "place_id"), "place_id", "_repeated")
    return marked.select(*entities.columns, _reason(("repeated_key", F.col("_repeated"))))


def check_mapping(mapping: DataFrame, id_column: str, places: DataFrame) -> DataFrame:
    """Add ``reason``: 'bad_id', 'repeated_key' (id or place_id on several rows) or 'unknown_place'.

    ``places`` holds the distinct place_id of accepted entities.
    """
    marked = _mark(mapping, _repeated(mapping, id_column), id_column, "_same_id")
    marked = _mark(marked, _repeated(mapping, "place_id"), "place_id", "_same_place")
    marked = _mark(marked, places, "place_id", "_known")
    return marked.select(*mapping.columns, _reason(
        ("bad_id", ~F.coalesce(F.col(id_column).rlike(ID_FORMATS[id_column]), F.lit(False))),
        ("repeated_key", F.col("_same_id") | F.col("_same_place")),
        ("unknown_place", F.col("place_id").isNotNull() & ~F.col("_known")),
    ))


def check_places(df: DataFrame, places: DataFrame, *more: tuple[str, Column]) -> DataFrame:
    """Add ``reason``: 'unknown_place', or the first of ``more`` (name, failed) that holds."""
    marked = _mark(df, places, "place_id", "_known")
    return marked.select(*df.columns, _reason(
        ("unknown_place", F.col("place_id").isNotNull() & ~F.col("_known")), *more,
    ))
