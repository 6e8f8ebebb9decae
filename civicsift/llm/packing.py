"""Sequence packing: put tokenized documents into as few fixed-size sequences as possible.

Documents of the same length are interchangeable, so the packing is planned on
counts per length, a table no longer than a sequence, whatever the corpus size.
**Best-two-fit**: fill a sequence greedily with the longest documents that fit;
then see whether two others fill the gap more tightly in place of its smallest.
Each such pattern is used as often as the counts allow.  Spark then numbers the
documents of each length and gives every one its place in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift.llm.tokenizer import load
from civicsift.llm.tokens import slices
from civicsift.session import stored

CAPACITY = 2048
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize documents and cut those longer than a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  Every
    document ends with ``end_id``; a NULL or empty text is that id alone.
    ``tokenizer`` is the path of a tokenizer file on every machine.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load(tokenizer).encode_all
        for batch in slices(batches):
            row, start, ids = [], [], []
            for i, found in enumerate(encode(batch.column("text").to_pylist())):
                found += end
                for at in range(0, len(found), 4 * capacity):
                    row.append(i)
                    start.append(at // 4)
                    ids.append(found[at : at + 4 * capacity])
            start = np.array(start, dtype=np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())),
                "piece": (start // capacity).astype(np.int32), "start": start,
                "length": np.array([len(x) // 4 for x in ids], dtype=np.int64), "ids": pa.array(ids, pa.binary()),
            })

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fit a sequence, and how often to use each.

    ``counts[n]`` is the number of pieces of length n.  Together the patterns use
    every piece exactly once.
    """
    counts, out = counts.copy(), []
    lengths = np.arange(capacity + 1)

    def longest() -> np.ndarray:
        """For each size, the longest length still to be had that isn't larger."""
        return np.maximum.accumulate(np.where(counts > 0, lengths, 0))

    while counts.any():
        pattern, gap, fits = [], capacity, longest()
        while fits[gap]:
            n = int(fits[gap])
            pattern.append(n)
            gap -= n
            counts[n] -= 1
            if not counts[n]:
                fits = longest()
        if gap and len(pattern) > 1:
            smallest = pattern[-1]
            room = gap + smallest
            first = lengths[1:room][counts[1:room] > 0]
            second = fits[room - first]
            ok = (second > 0) & ((second != first) | (counts[first] > 1))
            both = np.where(ok, first + second, 0)
            if len(both) and both.max() > smallest:
                a = int(first[both.argmax()])
                b = int(second[both.argmax()])
                counts[smallest] += 1
                counts[a] -= 1
                counts[b] -= 1
                pattern[-1:] = [a, b]
        uses = Counter(pattern)
        more = min(int(counts[n]) // k for n, k in uses.items())
        for n, k in uses.items():
            counts[n] -= more * k
        out.append((pattern, more + 1))
    return out


def _places(patterns: list[tuple[list[int], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """Runs of places in order of length and rank: length, first rank, first sequence, offset."""
    used, rows, sequence = np.zeros(capacity + 1, dtype=np.int64), [], 0
    for pattern, times in patterns:
        offset = 0
        for n in pattern:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its sequence and its place there.

    ``pieces`` needs ``length``, from 1 to ``capacity``; all its columns are
    returned, with ``sequence_id`` and ``offset`` (pieces of a sequence follow
    each other from 0 without gaps).  An empty table gives an empty one.
    """
    columns = pieces.columns
    numbered = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    numbered = numbered.withColumn("_part", F.shiftright("_row", 33))
    per_part = numbered.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["n"]
    length, rank, sequence, offset = _places(plan_patterns(counts, capacity), capacity)
    runs = length << 44 | rank

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        n, r = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        run = np.searchsorted(runs, n << 44 | r, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[run] + r - rank[run]), pa.array(offset[run])], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_part.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", "length").orderBy("_row")
    ranked = (
        numbered.withColumn("_rank", F.row_number().over(within) - 1)
        .join(earlier, ["_part", "length"])
        .select(*columns, (F.col("_before") + F.col("_rank")).alias("_rank"))
    )
    added = T.StructType([T.StructField(c, T.LongType()) for c in ("sequence_id", "offset")])
    placed = ranked.withColumn("_place", F.arrow_udf(place, added)(F.col("length").cast("bigint"), "_rank"))  # ids needn't leave Spark
    return placed.select(*columns, "_place.sequence_id", "_place.offset")
