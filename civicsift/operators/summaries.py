"""Column profiles that are stored per month and add up to any period.

A month's profile holds for each column an exact count, a sketch of its distinct values and,
for numbers, a sketch of their order.  Sketches of several months merge into that of all their
rows, in any order, so a period is profiled without reading its rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDATED = "undated"
DISTINCT_BITS = 14  # size of the sketch of distinct values: an error of 0.7 % is usual, 5 % next to impossible
ORDER_SIZE = 1000  # size of the sketch of their order: the median is off by a third of a percent of the rows

_STORED = "column_name string, number boolean, filled bigint, distinct_sketch binary, order_sketch binary, month string"


def month_profiles(table: DataFrame, time: str) -> DataFrame:
    """One row per month of ``time`` and text or number column, with its count and sketches."""
    fields = [f for f in table.schema.fields if isinstance(f.dataType, (T.StringType, T.NumericType))]
    measures = []
    for i, f in enumerate(fields):
        number = isinstance(f.dataType, T.NumericType)
        value = F.col(f"`{f.name}`").cast("double") + 0.0 if number else F.col(f"`{f.name}`")
        measures += [
            F.count(value).alias(f"n{i}"),
            F.hll_sketch_agg(value.cast("string"), DISTINCT_BITS).alias(f"d{i}"),
            (F.kll_sketch_agg_double(value, ORDER_SIZE) if number else F.lit(None).cast("binary")).alias(f"o{i}"),
        ]
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, T.NumericType)).alias("number"),
                 F.col(f"n{i}").alias("filled"), F.col(f"d{i}").alias("distinct_sketch"), F.col(f"o{i}").alias("order_sketch"))
        for i, f in enumerate(fields)
    ]
    month = F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(UNDATED)).alias("month")
    return table.groupBy(month).agg(*measures).select(F.inline(F.array(*rows)), "month")


def store_month_profiles(profiles: DataFrame, path: str) -> None:
    """Store the profiles of some months; those of a month stored before are replaced, others stay."""
    profiles.write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def period_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profiles of each year and of ``all`` rows, from the stored months alone.

    Returns period, column_name, filled (exact), distinct_values (estimated) and median (a value near the
    middle; NULL for text and for columns without values).
    """
    months = spark.read.schema(_STORED).parquet(path)
    periods = F.when(F.col("month") == UNDATED, F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.left("month", F.lit(4))))
    merged = (
        months.select("*", F.explode(periods).alias("period")).groupBy("period", "column_name")
        .agg(F.sum("filled").alias("filled"), F.hll_union_agg("distinct_sketch").alias("values"),
             F.kll_merge_agg_double(F.when(F.col("filled") > 0, F.col("order_sketch")), ORDER_SIZE).alias("order"), F.first("number").alias("number"))
    )
    return merged.select(
        "period", "column_name", "filled", F.hll_sketch_estimate("values").alias("distinct_values"),
        F.when(F.col("number") & (F.col("filled") > 0), F.kll_sketch_get_quantile_double("order", F.lit(0.5))).alias("median"),
    )
