"""CRM mapping tables: key pools, seeded samples, mock external ids, seeding.

A customer's CRM mapping pairs its account ids with entity keys.  When a
mapping is missing or empty, a small mapping is seeded from a repeatable,
seeded sample of entity keys with ids in that CRM's format; a populated
mapping is never touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Alphabets of the two id formats: Customer A ids are "00" + 10 characters of
# [A-Z0-9]; Customer B ids are 8 characters of [A-Za-z0-9].
UPPER_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIXED_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Seeds of the two CRMs, so their samples are drawn separately.
DEFAULT_SEEDS = {"a": 1, "b": 2}


def distinct_place_ids(entities: DataFrame) -> DataFrame:
    """Every distinct non-NULL entity key."""
    return entities.select("place_id").where(F.col("place_id").isNotNull()).distinct()


def _seeded_hash(seed: int, key: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))


def sample_place_ids(entities: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """``min(k, n)`` distinct keys, the same for the same seed and input.

    Keys are ranked by a seeded hash and the first ``k`` taken: a top-k, so
    each task keeps only ``k`` candidates.
    """
    keys = distinct_place_ids(entities)
    h = _seeded_hash(seed, F.col("place_id"))
    return keys.orderBy(h, "place_id").limit(k).select("place_id")


def _digits(number: Column, alphabet: str, width: int) -> Column:
    """``number`` written in base len(alphabet) with ``width`` digits."""
    base = len(alphabet)
    digits = [
        F.substring(
            F.lit(alphabet),
            (F.floor(number / F.lit(float(base ** i))) % base + 1).cast("int"),
            1,
        )
        for i in range(width - 1, -1, -1)
    ]
    return F.concat(*digits)


def assign_external_ids(sample: DataFrame, seed: int = 1) -> DataFrame:
    """Mock Customer A and Customer B ids for each sampled key.

    Each id encodes ``rank - 1 + size * (hash mod m)`` where rank numbers the
    sample; distinct ranks give distinct ids within each column.
    """
    h = _seeded_hash(seed, F.col("place_id"))
    size = sample.agg(F.count(F.lit(1)).alias("c")).scalar()
    # The sample is a top-k of a few rows; numbering it needs no partitioning.
    ranked = sample.withColumn(
        "_rank", F.row_number().over(Window.orderBy(h, F.col("place_id")))
    )
    hnum = F.conv(F.substring(h, 1, 12), 16, 10).cast("bigint")
    a_space, b_space = 36 ** 10, 62 ** 8
    a_num = (F.col("_rank") - 1) + size * (hnum % F.floor(F.lit(a_space) / size))
    b_num = (F.col("_rank") - 1) + size * (hnum % F.floor(F.lit(b_space) / size))
    return ranked.select(
        "place_id",
        F.concat(F.lit("00"), _digits(a_num, UPPER_DIGITS, 10)).alias("sfdc_id"),
        _digits(b_num, MIXED_DIGITS, 8).alias("hubspot_id"),
    )


def seeded_mapping(entities: DataFrame, crm: str, k: int = 5, seed: int | None = None) -> DataFrame:
    """A new mapping for ``crm`` ('a' or 'b') from a seeded sample of entity keys."""
    seed = DEFAULT_SEEDS[crm] if seed is None else seed
    ids = assign_external_ids(sample_place_ids(entities, k, seed), seed)
    id_col = "sfdc_id" if crm == "a" else "hubspot_id"
    return ids.select(id_col, "place_id")


def tag_mappings(customera: DataFrame, customerb: DataFrame) -> DataFrame:
    """Both mappings as (crm, external_id, place_id)."""
    parts = [
        customera.select(F.lit("a").alias("crm"), F.col("sfdc_id").alias("external_id"), "place_id"),
        customerb.select(F.lit("b").alias("crm"), F.col("hubspot_id").alias("external_id"), "place_id"),
    ]
    return reduce(DataFrame.unionByName, parts)
