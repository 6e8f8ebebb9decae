"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.session import stored


def _links(df: DataFrame) -> DataFrame:
    """Distinct links, the larger end first; a link of an item with itself says nothing."""
    high, low = F.greatest("a", "b"), F.least("a", "b")
    return df.where("a <> b").select(high.alias("a"), low.alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked item with the smallest item of its component.

    ``links`` has two bigint columns ``a`` and ``b``.  Returns ``item`` and
    ``root``, one row per item that has a link; an empty table gives none.

    Each round hangs the larger neighbours of every item under its smallest
    neighbour, then the smaller ones, until only stars are left.  Rounds grow
    with the logarithm of the longest chain.  An item with very many links costs
    one aggregate and a join whose large side Spark can split.
    """
    now = stored(_links(links), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        now = _links(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        under = now.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(_links(under.unionByName(least.select("a", F.col("m").alias("b")))), "links")
    return now.select(F.col("a").alias("item"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("item"), F.col("b").alias("root")).distinct()
    )
