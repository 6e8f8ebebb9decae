"""Streaming ingest of contact extracts into the stored cleaned contacts.

Contact files are read as a Structured Streaming file source with the declared
schema.  Each micro-batch is cleaned like the batch job (tokens to NULL, parsed
creation time, trimmed text), numbered in input order from the last stored id on,
and stored in a folder of its own (see :mod:`civicsift.streaming.batches`).

The job can be stopped and restarted at any point: Spark's checkpoint replays an
unfinished batch, which takes the same ids again, as they follow from earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicsift.operators import clean
from civicsift.operators.ids import number_in_file_order
from civicsift.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from civicsift.sources.tables import SRC_FILE, SRC_ROW
from civicsift.streaming.batches import create_table, read_table, write_batch


def clean_batch(batch: DataFrame, start: int) -> DataFrame:
    """Clean one batch of raw contacts and number it from ``start`` in input order."""
    df = clean.lowercase_headers(batch)
    df = clean.nullify_tokens(df, clean.string_columns(df, (SRC_FILE.lower(),)))
    df = clean.parse_created(df)
    df = clean.trim_strings(df, clean.string_columns(df, (SRC_FILE.lower(),)))
    return number_in_file_order(df, start=start)


def _table(root: str) -> str:
    return f"{root.rstrip('/')}/contacts"


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The stored cleaned contacts."""
    return read_table(spark, _table(root), CLEAN_SCHEMAS["contacts"]).drop("batch")


def start_contacts_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    *,
    file_filter: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start streaming contact files from ``source`` into the table under ``root``.

    ``file_filter`` is a file-name glob (for a folder shared with other extracts).
    With ``available_now`` the query processes what is there and stops; otherwise it
    keeps watching for new files.  A batch takes all files that have arrived and
    numbers them in path order, after all contacts of earlier batches.
    """
    table = _table(root)
    create_table(spark, table, CLEAN_SCHEMAS["contacts"])
    reader = spark.readStream.schema(RAW_SCHEMAS["contacts"])
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    stream = reader.parquet(source).select(
        "*",
        F.col("_metadata.file_path").alias(SRC_FILE),
        F.col("_metadata.row_index").alias(SRC_ROW),
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_table(spark, table, CLEAN_SCHEMAS["contacts"]).where(F.col("batch") < batch_id)
        last = earlier.agg(F.max("id")).first()[0] or 0
        write_batch(clean_batch(batch, last + 1), table, batch_id)

    writer = stream.writeStream.foreachBatch(store_batch).option(
        "checkpointLocation", f"{root.rstrip('/')}/_checkpoint"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_contacts(spark: SparkSession, source: str, root: str, **kw) -> DataFrame:
    """Run the ingest until the available files are stored; return the stored table."""
    query = start_contacts_ingest(spark, source, root, available_now=True, **kw)
    query.awaitTermination()
    return read_ingested(spark, root)
