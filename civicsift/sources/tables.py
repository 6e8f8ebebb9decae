"""Reading raw extracts by name, with declared schemas and missing-value tokens.

An extract ``name`` lives at ``<folder>/<name>.parquet`` (one file or a folder
of part files) or, for CSV sources, at ``<folder>/<name>.csv``.  Columns are
bound by header name and typed by the declared schema of
:mod:`civicsift.schemas`.  A source that does not exist yields an empty table
with the declared columns and a warning; any other error propagates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift.functions.text import MISSING_TOKENS, null_if_missing
from civicsift.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)

# Marks a quoted empty field while reading CSV, so it can be told apart from
# an empty (NULL) field and turned back into the empty string.
_EMPTY_MARK = "\ue000"

# File names under which CSV extracts are delivered, where they differ from the table's.
DELIVERED_NAMES = {
    "entities": "places", "customera": "customerA_mapping", "customerb": "customerB_mapping",
}

# Hidden columns that carry input order: source file path and row position in it.
SRC_FILE = "_src_file"
SRC_ROW = "_src_row"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def extract_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def find_extract(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Path and format of extract ``name``: Parquet if it is there, else CSV, also as delivered."""
    for file, fmt in ((name, "parquet"), (name, "csv"), (DELIVERED_NAMES.get(name, name), "csv")):
        path = extract_path(folder, file, fmt)
        if path_exists(spark, path):
            return path, fmt
    return extract_path(folder, name), "parquet"


def _with_undeclared(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """The declared schema and, after it, the columns that only the Parquet files have."""
    declared = {f.name.lower() for f in schema.fields}
    found = spark.read.parquet(path).schema.fields
    return T.StructType(schema.fields + [f for f in found if f.name.lower() not in declared])


def _csv_order(df: DataFrame) -> DataFrame:
    """Add the input-order columns to a CSV scan, whose tasks may each read only a block of a file."""
    block = [SRC_FILE, "_block"]
    placed = df.select("*", F.col("_metadata.file_path").alias(SRC_FILE), F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_at"))
    before = Window.partitionBy(SRC_FILE).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*block).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        *block, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return placed.join(blocks, block).select(*df.columns, SRC_FILE, (F.col("_at") + F.col("_shift")).alias(SRC_ROW))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def nullify_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn string values equal to a missing-value token into NULL."""
    cols = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    ]
    return df.withColumns({c: null_if_missing(c) for c in cols}) if cols else df


def read_extract(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    schema: T.StructType | None = None,
    tokens_as_null: bool = True,
    with_order: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read extract ``name`` from ``folder``.

    Columns that no schema declares are kept, after the declared ones.
    ``tokens_as_null`` maps missing-value tokens to NULL in string columns, as
    a loader does.  ``with_order`` adds :data:`SRC_FILE` and :data:`SRC_ROW`,
    the input position of each row, which define "input order" independently
    of how the scan is split.  ``multiline`` is for CSV files, see :func:`read_csv`.
    """
    schema = schema or RAW_SCHEMAS.get(name)
    path, fmt = find_extract(spark, folder, name)
    if not path_exists(spark, path):
        log.warning("extract %s not found at %s; using an empty table", name, path)
        if schema is None:
            raise FileNotFoundError(path)
        df = empty_table(spark, schema)
        if with_order:
            df = df.withColumns({SRC_FILE: F.lit(None).cast("string"),
                                 SRC_ROW: F.lit(None).cast("bigint")})
        return df
    if fmt == "csv":
        df = read_csv(spark, path, schema, multiline=multiline)
    elif schema is None:
        df = spark.read.parquet(path)
    else:
        df = spark.read.schema(_with_undeclared(spark, path, schema)).parquet(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if with_order and fmt == "csv":
        df = _csv_order(df)
    elif with_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(SRC_FILE),
            F.col("_metadata.row_index").alias(SRC_ROW),
        )
    return nullify_tokens(df, text) if tokens_as_null else df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read a headed CSV file set, binding columns by header name.

    Every column is read as text and then cast to the declared type, so a bad
    number becomes NULL instead of failing the job and leading zeros of codes
    survive.  Integer columns are cast through DECIMAL so ``'12.0'`` reads as
    12.  ``multiline`` allows line breaks inside quoted fields; it keeps each
    file in one task, so turn it off for very large files without them.
    Missing-value tokens are mapped to NULL by the caller (see
    :func:`read_extract`); an empty field reads as NULL and a quoted empty
    field (``""``) as the empty string.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    raw = raw.select(*[
        F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
        for c in raw.columns
    ])
    if schema is None:
        return raw
    header = {c.lower(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        src = header.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f"`{src}`").alias(f.name))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            cols.append(F.col(f"`{src}`").try_cast("decimal(38,6)").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
    extra = [F.col(f"`{c}`") for c in raw.columns if c.lower() not in
             {f.name.lower() for f in schema.fields}]
    return raw.select(*cols, *extra)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV file set at a new path.

    Fields containing the separator, quotes or line breaks are quoted; NULL is
    written as an empty field and the empty string as ``""`` so the two stay
    apart on the way back.  Leading and trailing white space is kept.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


__all__ = [
    "MISSING_TOKENS", "SRC_FILE", "SRC_ROW", "empty_table", "extract_path",
    "nullify_tokens", "path_exists", "read_csv", "read_extract", "write_csv",
]
