"""The nearest CRM accounts of every other entity, on the sphere.

Locations are points on a unit sphere in a cube, which is halved along each side again and
again.  So there is no seam at the 180th meridian or the poles.  For each location the smallest
cell with enough accounts tells how far away they can be at most, and only cells within that
reach are searched.  Places at the same location are looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsift.session import stored

EARTH_RADIUS_KM = 6371.0
LEVELS = 16  # of halving; the smallest cells are about 200 m wide


def _cells(levels: Column) -> Column:
    """For each level the cell of a row's ``point``."""
    return F.transform(levels, lambda level: F.struct(
        level.alias("level"),
        *[F.least(F.floor(F.col(f"point.{c}") * F.pow(F.lit(2.0), level)), F.pow(F.lit(2.0), level) - 1).cast("int").alias(c) for c in "xyz"],
    ))


def _with_points(places: DataFrame) -> DataFrame:
    lat, long = F.radians("lat"), F.radians("long")
    axes = {"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)}
    return places.withColumn("point", F.struct(*[((v + 1) / 2).alias(k) for k, v in axes.items()]))


def _distance_km(lat: str, long: str, other_lat: str, other_long: str) -> Column:
    """Great-circle distance, rounded to metres."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(long) - F.radians(other_long)) / 2), 2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0))), 3)


def nearest_accounts(entities: DataFrame, mapping: DataFrame, id_column: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest accounts of each entity that isn't one: place_id, position, account_place_id, distance_km.

    An account is a place_id with an id in ``mapping``.  A place may have several locations; the nearest pair
    counts.  Rows without a valid latitude and longitude give no location.  Of accounts equally far away the
    smaller place_id comes first.
    """
    def first(rows: DataFrame, *keys: str, n: int = k) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("distance_km", "account_place_id")
        return rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)

    located = stored(
        entities.where("lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180 AND place_id IS NOT NULL")
        .select("place_id", (F.col("lat") + 0.0).alias("lat"), (F.col("long") + 0.0).alias("long")).distinct(),
        "locations",
    )
    known = mapping.where(F.col(id_column).isNotNull()).select("place_id").distinct()
    here = Window.partitionBy("lat", "long").orderBy("place_id")
    accounts = (  # of the accounts at one location only the first k can be among the nearest
        _with_points(located.join(known, "place_id", "left_semi").withColumn("n", F.row_number().over(here)).where(F.col("n") <= k))
        .select(F.col("place_id").alias("account_place_id"), F.col("lat").alias("a_lat"), F.col("long").alias("a_long"),
                F.explode(_cells(F.sequence(F.lit(0), F.lit(LEVELS)))).alias("cell"))
    )
    prospects = located.join(known, "place_id", "left_anti")
    full = accounts.groupBy("cell").agg(F.count_distinct("account_place_id").alias("n")).where(F.col("n") >= k).select("cell")
    spots = _with_points(prospects.select("lat", "long").distinct())
    smallest = (
        spots.select("lat", "long", F.explode(_cells(F.sequence(F.lit(0), F.lit(LEVELS)))).alias("cell")).join(full, "cell")
        .groupBy("lat", "long").agg(F.max("cell.level").alias("level"))
    )
    # Two points of a cell are less than twice its width apart, so the cells around one of twice the width hold all.
    around = spots.join(smallest, ["lat", "long"], "left").select(
        "lat", "long", _cells(F.array(F.greatest(F.coalesce("level", F.lit(0)) - 1, F.lit(0))))[0].alias("own")
    )
    for axis in "xyz":
        around = around.select("*", F.explode(F.array(*[F.col(f"own.{axis}") + i for i in (-1, 0, 1)])).alias(axis))
    # Both sides are small, but their pairs are many, so they are given to all tasks.
    n = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searched = around.select("lat", "long", F.struct("own.level", "x", "y", "z").alias("cell")).repartition(n, "cell")
    near = searched.join(accounts.repartition(n, "cell").hint("merge"), "cell").select(
        "lat", "long", "account_place_id", _distance_km("lat", "long", "a_lat", "a_long").alias("distance_km"))
    # Each task first drops what can't be among the nearest, even if all that is nearer are other locations of a few accounts.
    most = located.join(known, "place_id", "left_semi").groupBy("place_id").count().agg(F.max("count")).first()[0] or 1
    near = first(near, "lat", "long", n=k * most).groupBy("lat", "long", "account_place_id").agg(F.min("distance_km").alias("distance_km"))

    joined = prospects.join(first(near, "lat", "long").drop("position"), ["lat", "long"])
    nearest = joined.groupBy("place_id", "account_place_id").agg(F.min("distance_km").alias("distance_km"))
    return first(nearest, "place_id").select(
        "place_id", F.col("position").cast("bigint").alias("position"), "account_place_id", "distance_km"
    )
