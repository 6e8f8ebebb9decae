"""Profiling reports over any table: counts, schema, summaries, top values, histograms.

Each report is one or two aggregations that return a small DataFrame; the
table itself never leaves the executors.  Column names are arguments.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift.functions.text import email_domain, is_missing
from civicsift.operators.ids import dense_index
from civicsift.sources.tables import SRC_FILE, SRC_ROW

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table (one aggregate per table)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (default: input order columns)."""
    order = order or [SRC_FILE, SRC_ROW]
    cols = [c for c in df.columns if c not in (SRC_FILE, SRC_ROW)]
    return df.orderBy(*order).limit(n).select(*cols)


def schema_report(df: DataFrame) -> DataFrame:
    """Per column: position, name, type name and non-NULL count (one aggregate)."""
    cols = [c for c in df.columns if c not in (SRC_FILE, SRC_ROW)]
    types = dict(df.dtypes)
    counts = df.agg(*[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"), F.col(f"c{i}").cast("bigint").alias("non_null"),
        )
        for i, c in enumerate(cols)
    ]))
    return counts.select(stack.alias("r")).select("r.*")


def missing_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: the number of NULL or missing-token values, if any."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in (SRC_FILE, SRC_ROW)]
        types = dict(df.dtypes)
        aggs = [
            F.count_if(is_missing(_q(c)) if types[c] == "string" else _q(c).isNull())
            .cast("bigint").alias(f"m{i}")
            for i, c in enumerate(cols)
        ]
        counts = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"m{i}").alias("missing"))
            for i, c in enumerate(cols)
        ]))
        parts.append(counts.select(stack.alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts).where(F.col("missing") > 0)


def _numeric_stats(df: DataFrame, cols: list[str], quartiles) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        aggs += [
            F.count(x).cast("bigint").alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"), quartiles(x).alias(f"q{i}"),
        ]
    stats = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
            F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("q25"),
            F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]))
    return stats.select(stack.alias("r")).select("r.*")


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: tuple[float, ...] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """Exact quantiles by linear interpolation at position p(n-1), 0-based.

    Returns (column_name, p, value).  The values of all columns are unpivoted
    and numbered in ascending order with a range-partitioned index (a random
    tie-breaker spreads a very frequent value over several partitions), so no
    task holds more than one partition of values; then only the rows at the
    neighbouring ranks of each position are picked.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_ci"), _q(c).cast("double").alias("v"))
        for i, c in enumerate(columns)
    ])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    ranked = dense_index(pairs.withColumn("_tie", F.rand(17)), ["_ci", "v", "_tie"],
                         id_col="_g", start=0)
    starts = ranked.groupBy("_ci").agg(F.min("_g").alias("_start"),
                                       F.count(F.lit(1)).alias("_n"))
    pos = [(p, F.lit(p) * (F.col("_n") - 1)) for p in probs]
    targets = starts.select("_ci", F.explode(F.array(*[
        F.struct(F.lit(p).alias("p"), F.lit(side).alias("side"),
                 (F.col("_start") + fn(x)).cast("bigint").alias("_g"),
                 (x - F.floor(x)).alias("frac"))
        for p, x in pos for side, fn in (("lo", F.floor), ("hi", F.ceil))
    ])).alias("t")).select("_ci", "t.*")
    # At most (columns x probs x 2) target rows: a bounded broadcast.
    picked = ranked.join(F.broadcast(targets), ["_ci", "_g"])
    per_p = picked.groupBy("_ci", "p").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("v_hi"),
        F.max("frac").alias("frac"),
    )
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "_ci int, column_name string")
    return per_p.join(F.broadcast(names), "_ci").select(
        "column_name", "p",
        F.when(F.col("frac") == 0, F.col("v_lo"))
        .otherwise((1 - F.col("frac")) * F.col("v_lo") + F.col("frac") * F.col("v_hi"))
        .alias("value"),
    )


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per numeric column.

    Quartiles are exact (:func:`exact_quantiles`, one range shuffle of the
    values); :func:`numeric_summary_approx` trades exactness for a single pass.
    """
    cols = columns or numeric_columns(df)
    moments = _numeric_stats(df, cols, lambda x: F.array(*[F.lit(None).cast("double")] * 3))
    quart = exact_quantiles(df, cols).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
          for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    return moments.drop("q25", "q50", "q75").join(quart, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def numeric_summary_approx(
    df: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """As :func:`numeric_summary` with approximate quartiles (bounded memory).

    ``percentile_approx`` returns values of the column whose rank is within
    n/accuracy of the exact rank.
    """
    cols = columns or numeric_columns(df)
    return _numeric_stats(
        df, cols,
        lambda x: F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).cast("array<double>"),
    )


def text_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest) and its frequency.

    The table is unpivoted to (column, value) pairs and counted per pair with
    partial aggregation; a hot value is pre-aggregated on each map task before
    the shuffle, so no single value can overload one task.
    """
    cols = columns or text_columns(df)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _q(c).alias("value")) for c in cols
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    freq = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    per_col = freq.groupBy("column_name").agg(
        F.sum("freq").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min(F.struct((-F.col("freq")).alias("nf"), F.col("value").alias("v"))).alias("best"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        F.col("best.v").alias("top"),
        (-F.col("best.nf")).cast("bigint").alias("freq"),
    )


def top_values(df: DataFrame, column: str, k: int = 10, *, name: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-NULL values with rank 1..k (ties by value)."""
    name = name or column
    counts = (
        df.where(_q(column).isNotNull())
        .groupBy(_q(column).alias(name))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )
    top = counts.orderBy(F.desc("count"), F.asc(name)).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc(name))).cast("int")
    return top.select(rank.alias("rank"), name, "count")


def email_domains(df: DataFrame, column: str = "emails") -> DataFrame:
    """Each row's email column and the domain after its last ``@``."""
    return df.select(_q(column).alias("emails"), email_domain(_q(column)).alias("email_domain"))


def top_email_domains(df: DataFrame, column: str = "emails", k: int = 10) -> DataFrame:
    return top_values(email_domains(df, column), "email_domain", k)


def distinct_values(df: DataFrame, column: str, *, name: str | None = None) -> DataFrame:
    """Distinct values of a column, NULL included as one value."""
    return df.select(_q(column).alias(name or column)).distinct()


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram over the observed range; the maximum goes to the last bin.

    A constant column is widened by 0.5 on each side.  Empty bins appear with
    count 0; no rows when the column has no values.  The range is computed
    once as scalar subqueries, then each value is binned in a projection and
    counted with partial aggregation.
    """
    vals = df.select(_q(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    lo0, hi0 = stats.select("lo0").scalar(), stats.select("hi0").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / bins
    binned = vals.select(
        F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.where(lo0.isNotNull())
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def kernel_density(df: DataFrame, column: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth ``h = s * n^(-1/5)`` (s the sample standard deviation).
    ``scaled`` multiplies the density by ``n * w``, w the width of one of
    ``bins`` histogram bins, so the curve overlays the histogram.  No rows
    when n < 2 or the column is constant.

    Equal values are grouped first; each distinct value then adds its kernel
    to all grid points (a fixed-size sequence, exploded) and the sums are
    combined per point with partial aggregation, so the work spreads over all
    tasks and only ``points`` rows are shuffled per task.
    """
    vals = df.select(_q(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.count("v").cast("double").alias("n"), F.stddev_samp("v").alias("s"),
    )
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    n, s = stats.select("n").scalar(), stats.select("s").scalar()
    h = s * F.pow(n, F.lit(-0.2))
    step = (hi - lo) / (points - 1)
    distinct = vals.groupBy("v").agg(F.count(F.lit(1)).alias("m"))
    usable = distinct.where((n >= 2) & (hi > lo))
    point = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    pairs = usable.select("v", "m", point)
    z = (lo + F.col("point") * step - F.col("v")) / h
    contrib = pairs.select("point", (F.col("m") * F.exp(-0.5 * z * z)).alias("k"))
    sums = contrib.groupBy("point").agg(F.sum("k").alias("ksum"))
    density = F.col("ksum") / (n * h * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(
        F.col("point").cast("int").alias("point"),
        (lo + F.col("point") * step).alias("x"),
        density.alias("density"),
        (density * n * (hi - lo) / bins).alias("scaled"),
    )


def join_preview(
    contacts: DataFrame,
    entities: DataFrame,
    key: str = "place_id",
    n: int = 5,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """First ``n`` rows of contacts left-joined to entities, in input order.

    Both inputs carry input-order columns; the result follows contact order,
    then entity order.  Returns nothing when either side lacks the key.
    """
    if key not in contacts.columns or key not in entities.columns:
        return contacts.limit(0)
    c = contacts.withColumnsRenamed({SRC_FILE: "_cf", SRC_ROW: "_cr"})
    e = entities.withColumnsRenamed({SRC_FILE: "_ef", SRC_ROW: "_er"})
    clash = (set(c.columns) & set(e.columns)) - {key}
    c = c.select(*[_q(x).alias(x + suffixes[0]) if x in clash else _q(x) for x in c.columns])
    e = e.select(*[_q(x).alias(x + suffixes[1]) if x in clash else _q(x) for x in e.columns])
    e = e.withColumnRenamed(key, "_ekey")
    c = c.orderBy("_cf", "_cr").limit(n)  # each contact gives at least one row
    joined = c.join(e, c[key] == e["_ekey"], "left").drop("_ekey")
    ordered = joined.orderBy("_cf", "_cr", F.asc_nulls_first("_ef"), F.asc_nulls_first("_er")).limit(n)
    return ordered.drop("_cf", "_cr", "_ef", "_er")
