"""What the columns of raw tables say about each other: near-dependencies, keys and shared values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift.session import stored

ROW = "*"  # stands for the whole row, which a key determines
PERCENT_LEFT_OUT = 1
BLOCK_ROWS = 1 << 16  # about so many rows are compared in one piece
FIRST_LOOK = 16  # one in so many blocks is looked at first

Pair = tuple[frozenset[str], str]


def _blocks(rows: DataFrame, names: list[str], keys: tuple[str, ...]) -> tuple[DataFrame, DataFrame | None]:
    """The rows dealt into blocks, those with the same values of ``keys`` together: block, split, codes, n.

    ``codes`` has a number for the value of each of ``names`` in each row, which holds within the block; ``n`` how often
    each row occurs.  Values that fill half a block or more are spread over several, marked as ``split``; all rows with
    such values are returned, too, if there are any.
    """
    blocks = rows.count() // BLOCK_ROWS + 1
    key = F.xxhash64(*keys)
    counts = rows.groupBy(key.alias("frequent")).agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK_ROWS // 2)
    placed = rows.join(F.broadcast(counts.select("frequent")), key == F.col("frequent"), "left")  # at most two for each block
    split = F.col("frequent").isNotNull()
    block = F.when(split, blocks + F.pmod("whole", F.lit(blocks))).otherwise(F.pmod(key, F.lit(blocks)))

    def pack(block: pa.Table) -> pa.Table:
        codes = np.array([np.unique(block.column(c).to_numpy(), return_inverse=True)[1] for c in names], dtype=np.int32)
        return pa.table({
            "block": block.column("block")[:1], "split": block.column("split")[:1],
            "codes": pa.array([codes.tobytes()], pa.binary()), "n": pa.array([block.column("n").to_numpy().tobytes()], pa.binary()),
        })

    dealt = placed.select(block.alias("block"), split.alias("split"), *names, "n").groupBy("block")
    dealt = stored(dealt.applyInArrow(pack, "block bigint, split boolean, codes binary, n binary"), "blocks")
    whole = dealt.where("split").select("block").isEmpty()
    return dealt, None if whole else stored(placed.where(split).select(*names, "n"), "frequent-rows")


def _in_blocks(blocks: DataFrame, names: list[str], pairs: list[Pair]) -> dict[Pair, tuple[int, int]]:
    """Rows to leave out of each block so that each set of columns determines its column: of whole blocks, of split ones."""
    sets: dict[frozenset[str], list[tuple[int, int]]] = {}
    for i, (given, dependent) in enumerate(pairs):
        sets.setdefault(given, []).append((i, names.index(dependent)))
    factors = np.random.default_rng(0).integers(1 << 62, size=len(names)) * 2 + 1  # sums of products tell sets of values apart

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, len(pairs)), dtype=np.int64)
        for batch in batches:
            for split, packed, times in zip(batch.column("split").to_pylist(), batch.column("codes"), batch.column("n"), strict=True):
                n = np.frombuffer(times.as_buffer(), dtype=np.int64)
                codes = np.frombuffer(packed.as_buffer(), dtype=np.int32).reshape(len(names), len(n)).astype(np.int64)
                for given, dependents in sets.items():
                    key = np.zeros(len(n), dtype=np.int64)
                    for c in given:
                        key += codes[names.index(c)] * factors[names.index(c)]
                    order = np.argsort(key)
                    new = np.append(True, np.diff(key[order]) != 0)
                    shared = ~(new & np.append(new[1:], True))  # a row alone in its group is no exception
                    rows, group = order[shared], np.cumsum(new[shared])
                    for i, dependent in dependents if len(rows) else ():
                        value = group * len(n) + codes[dependent][rows]
                        by = np.argsort(value)
                        first = np.flatnonzero(np.diff(value[by], prepend=-1))
                        same, owner = np.add.reduceat(n[rows[by]], first), group[by[first]]
                        most = np.maximum.reduceat(same, np.flatnonzero(np.diff(owner, prepend=-1)))
                        found[int(split), i] += same.sum() - most.sum()
        yield pa.record_batch({"pair": np.arange(len(pairs), dtype=np.int32), "whole": found[0], "split": found[1]})

    sums = blocks.mapInArrow(count, "pair int, whole bigint, split bigint").groupBy("pair").agg(F.sum("whole"), F.sum("split"))
    return dict.fromkeys(pairs, (0, 0)) | {pairs[pair]: (whole, split) for pair, whole, split in sums.collect()}  # one row for each pair


def _in_all(rows: DataFrame, given: frozenset[str], dependent: str) -> int:
    """Rows to leave out so that a set of columns determines a column, however many rows have the same values."""
    counts = rows.groupBy(*given, F.col(dependent).alias("value")).agg(F.sum("n").alias("n"))
    return counts.groupBy(*given).agg((F.sum("n") - F.max("n")).alias("n")).agg(F.sum("n")).first()[0] or 0


def column_dependencies(table: DataFrame) -> DataFrame:
    """Minimal near-dependencies between the columns: determinant, dependent, exceptions.

    A set of columns determines another column, or with ``*`` the whole row, if at most PERCENT_LEFT_OUT of the
    rows have to be left out so that equal values in the set go with equal values there.  NULL equals NULL.
    No subset of a determinant determines the same.

    Sets are tried by size, each only if none of its subsets was enough.  Rows are dealt into blocks by the
    value of one column; sets with that column are then counted block by block, and no row is moved again.
    Where equal values are in several blocks, the exceptions of the blocks are at most those of the table, so a
    look at a few blocks already rules out most sets for certain.
    """
    spark = table.sparkSession
    columns = {f"code{i}": c for i, c in enumerate(table.columns)}
    names = [*columns, "whole"]
    rows = table.select(*[F.xxhash64(F.lit(i), F.col(f"`{c}`").isNull(), f"`{c}`").alias(f"code{i}") for i, c in enumerate(table.columns)])
    rows = rows.withColumn("whole", F.xxhash64(*columns))
    rows = stored(rows.groupBy(*names).agg(F.count("*").alias("n")), "coded-rows")
    every, *distinct = rows.agg(F.sum("n"), *[F.approx_count_distinct(c) for c in columns]).first()
    limit = (every or 0) * PERCENT_LEFT_OUT // 100
    by_values = [c for _, c in sorted(zip(distinct, columns, strict=True), reverse=True)]  # that with most values first
    dealt: dict[tuple[str, ...], tuple[DataFrame, DataFrame | None]] = {}

    def exceptions(rows: DataFrame, pairs: list[Pair], keys: tuple[str, ...] = ()) -> dict[Pair, int]:
        """The pairs within the limit, with their exceptions; all have ``keys``, of whose values ``rows`` has all rows."""
        found = {}
        for column in by_values:
            if column in keys or not pairs:
                continue
            first = not keys and column == by_values[0]  # also rules out sets without this column
            here = [pair for pair in pairs if first or column in pair[0]]
            pairs = [pair for pair in pairs if not first and column not in pair[0]]
            if not here:
                continue
            at = (*keys, column)
            if at not in dealt:
                dealt[at] = _blocks(rows, names, at)
            blocks, frequent = dealt[at]
            if first:
                few = _in_blocks(blocks.where(F.col("block") % FIRST_LOOK == 0), names, here)
                here = [pair for pair, n in few.items() if sum(n) <= limit]
            counts = {pair: whole for pair, (whole, split) in _in_blocks(blocks, names, here).items() if whole + split <= limit}
            pairs += [pair for pair in counts if column not in pair[0]]
            exact = {pair: n for pair, n in counts.items() if column in pair[0]}
            if frequent is not None and exact:
                exact = {pair: exact[pair] + n for pair, n in exceptions(frequent, [*exact], at).items()}
            found |= exact
        found |= {pair: _in_all(rows, *pair) for pair in pairs}  # those of the keys alone
        return {pair: n for pair, n in found.items() if n <= limit}

    out: list[tuple[list[str], str, int]] = []
    level: list[Pair] = [(frozenset(), c) for c in names]
    while level:
        exact = exceptions(rows, level)
        out += [(sorted(columns[c] for c in given), columns.get(dependent, ROW), n) for (given, dependent), n in exact.items()]
        open_sets = {pair for pair in level if pair not in exact}
        longer = {(given | {c}, dependent) for given, dependent in open_sets for c in columns if c != dependent and c not in given}
        level = sorted(
            (pair for pair in longer if all((pair[0] - {c}, pair[1]) in open_sets for c in pair[0])),
            key=lambda pair: (pair[1], sorted(pair[0])),
        )
    return spark.createDataFrame(out, "determinant array<string>, dependent string, exceptions bigint")


def shared_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns with values in common: from_table, from_column, to_table, to_column, distinct_values, found_values.

    Every column is compared with every other of the same type, in both directions.  ``distinct_values`` counts
    the values of the first, ``found_values`` those that the second has too.  NULL and NaN are no values.

    All values are gone through once: each is reduced to the set of columns that have it, and
    only the different sets, of which there are few, are taken apart into pairs.
    """
    columns = [(name, f) for name, table in tables.items() for f in table.schema.fields]
    kinds = {kind: i for i, kind in enumerate(sorted({f.dataType.simpleString() for _, f in columns}))}

    def values(table: DataFrame, fields: Iterable[tuple[int, T.StructField]]) -> DataFrame:
        entries = []
        for i, f in fields:
            value = F.col(f"`{f.name}`")
            if isinstance(f.dataType, T.FractionalType):
                value = F.nanvl(value + 0, F.lit(None))  # 0.0 and -0.0 are the same value
            entries.append(F.struct(F.lit(i).alias("column"), F.lit(kinds[f.dataType.simpleString()]).alias("kind"),
                                    value.cast("string").alias("value")))
        return table.select(F.inline(F.array(*entries))).where("value IS NOT NULL")

    found = None
    for name, table in tables.items():
        part = values(table, [(i, f) for i, (owner, f) in enumerate(columns) if owner == name])
        found = part if found is None else found.unionByName(part)
    sets = stored(
        found.groupBy("kind", "value").agg(F.sort_array(F.collect_set("column")).alias("columns"))
        .groupBy("columns").agg(F.count("*").alias("n")),
        "column-sets",
    )
    distinct = sets.select(F.explode("columns").alias("a"), "n").groupBy("a").agg(F.sum("n").alias("distinct_values"))
    pairs = (
        sets.select("n", "columns", F.explode("columns").alias("a")).select("n", "a", F.explode("columns").alias("b"))
        .where("a <> b").groupBy("a", "b").agg(F.sum("n").alias("found_values"))
    )
    names = sets.sparkSession.createDataFrame([(i, t, f.name) for i, (t, f) in enumerate(columns)], "i int, t string, c string")
    first = names.toDF("a", "from_table", "from_column")
    second = names.toDF("b", "to_table", "to_column")
    return pairs.join(distinct, "a").join(first, "a").join(second, "b").select(
        "from_table", "from_column", "to_table", "to_column", "distinct_values", "found_values"
    )
