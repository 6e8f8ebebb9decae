"""Technologies that entities use together: frequent sets and the rules that follow from them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.session import stored

LEAST_ENTITIES = 2
LEAST_PERCENT = 1  # of the entities that use any technology


def technologies_used_together(entities: DataFrame, techstacks: DataFrame) -> DataFrame:
    """Rules ``technologies`` -> ``also_used``, with entities_with_all, confidence and lift.

    An entity's technologies are its distinct lower-cased names; entities without any don't count.  A set
    is frequent if LEAST_ENTITIES and LEAST_PERCENT of the entities use all of it.  Each frequent set of two
    or more gives one rule for every member, which the others speak for.
    """
    places = entities.where("place_id IS NOT NULL").select("place_id").distinct()
    baskets = stored(
        techstacks.where("name <> ''").join(places, "place_id", "left_semi")
        .groupBy("place_id").agg(F.collect_set(F.lower("name")).alias("items")),
        "technologies-by-entity",
    )
    n = baskets.count()
    least = max(LEAST_ENTITIES, -(-n * LEAST_PERCENT // 100))
    # Half an entity less, so that rounding can't raise the number that is asked for.
    model = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(n, 1), 1.0)).fit(baskets)
    sets = stored(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").where(F.col("freq") >= least), "frequent-sets")
    rest = sets.select(F.col("items").alias("technologies"), F.col("freq").alias("with_rest"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("also_used"), F.col("freq").alias("with_it"))
    confidence = F.col("freq") / F.col("with_rest")
    return (
        sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("also_used"))
        .withColumn("technologies", F.array_remove("items", F.col("also_used")))
        .join(rest, "technologies").join(single, "also_used")
        .select("technologies", "also_used", F.col("freq").alias("entities_with_all"), confidence.alias("confidence"),
                (confidence / (F.col("with_it") / n)).alias("lift"))
    )
