"""Row numbering that follows input order without sending all rows to one task.

* :func:`number_in_file_order` numbers rows 1..N in input order (files in
  lexicographic path order, rows in stored order).  It needs only the
  per-file row counts, a table with one row per file, so the rows themselves
  are never shuffled and the result does not depend on how the scan is split.
* :func:`dense_index` numbers rows 1..N by any unique sort key.  Rows are
  range-partitioned on the key, each partition is numbered locally, and a
  per-partition offset (one row per partition) is added.
* :func:`rank_in_groups` numbers the rows of each group, and :func:`keep_ids` uses
  it to give the rows of a new extract the ids of the stored rows they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsift.session import pin
from civicsift.sources.tables import SRC_FILE, SRC_ROW

# Marks an id column without repeats, also in tables that are stored and read back.
UNIQUE = {"unique": True}

RANK_BLOCK = 1_000_000  # rows of one group that share a join key while they are ranked

# Files whose offsets are broadcast to every task; beyond this the offsets
# table is joined with a shuffle instead.
MAX_BROADCAST_FILES = 200_000


def number_in_file_order(
    df: DataFrame,
    *,
    id_col: str = "id",
    file_col: str = SRC_FILE,
    row_col: str = SRC_ROW,
    start: int = 1,
) -> DataFrame:
    """Add ``id_col`` = start.. in input order as the first column.

    ``file_col`` and ``row_col`` give each row's source file and its position
    in that file (see :func:`civicsift.sources.read_extract` with
    ``with_order=True``); both are dropped from the result.
    The new column is marked as :data:`UNIQUE`.
    """
    counts = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        file_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    if len(df.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    number = (F.col("_offset") + F.col(row_col) + F.lit(start)).cast("bigint")
    rest = [c for c in df.columns if c not in (file_col, row_col, id_col)]
    return df.join(offsets, on=file_col, how="left").select(number.alias(id_col, metadata=UNIQUE), *rest)


def dense_index(
    df: DataFrame,
    order_cols: list[str],
    *,
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start.. in ascending order of the unique key ``order_cols``.

    The numbered rows are pinned with a checkpoint so that later reads of the
    same rows (the offsets and the rows themselves) see identical numbers,
    even if tasks are re-run.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = pin(ordered.withColumn("_mono", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mono"), 33)
    local = F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off")
    )
    # One row per partition: a bounded broadcast.
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn(
        id_col, (F.col("_off") + local + F.lit(start)).cast("bigint")
    )
    rest = [c for c in df.columns if c != id_col]
    return numbered.select(id_col, *rest)


def rank_in_groups(df: DataFrame, group: str, order: str, *, rank: str = "rank") -> DataFrame:
    """Add ``rank`` = 1.. to the rows of each ``group``, in ascending order of the unique column ``order``.

    All rows are numbered first, group by group, and the number at which a group begins is taken
    off.  No task holds a whole group, however many rows it has: those of a large group are
    looked up in blocks of :data:`RANK_BLOCK`.
    """
    numbered = dense_index(df, [group, order], id_col="_n").withColumn("_block", F.floor(F.col("_n") / RANK_BLOCK))
    blocks = numbered.groupBy(group, "_block").agg(F.min("_n").alias("_first"))
    begin = blocks.select(group, "_block", F.min("_first").over(Window.partitionBy(group)).alias("_begin"))
    return numbered.join(begin, [group, "_block"]).select(*df.columns, (F.col("_n") - F.col("_begin") + 1).alias(rank))


def keep_ids(extract: DataFrame, stored: DataFrame, same: list[str], position: str) -> DataFrame:
    """Give the rows of a new extract the ids of the stored rows that they stand for.

    New and stored rows belong together if the columns ``same`` are equal; NULL equals NULL.  In
    each such group the k-th new row, in order of the unique column ``position``, takes the k-th
    smallest stored id.  Rows left over are new: their ids count on from the largest stored id, in
    order of position and without gaps.  Returns ``id`` and the columns of ``extract`` but ``position``.
    """
    group = F.struct(*same).alias("_group")
    new = rank_in_groups(extract.select("*", group), "_group", position, rank="_rank")
    old = rank_in_groups(stored.select(F.col("id").alias("_stored_id"), group), "_group", "_stored_id", rank="_rank")
    matched = pin(new.join(old, ["_group", "_rank"], "left").drop("_group", "_rank"))
    columns = [c for c in extract.columns if c != position]
    last = stored.agg(F.max("id")).first()[0] or 0
    added = dense_index(matched.where("_stored_id IS NULL"), [position], start=last + 1)
    known = matched.where("_stored_id IS NOT NULL").select(F.col("_stored_id").alias("id"), *columns)
    return known.unionByName(added.select("id", *columns))
