"""Compressed token files: Re-Pair grammars per shard, with random access to documents.

Each shard holds the ids of neighbouring documents.  Frequent pairs of ids are
replaced by new symbols, round after round, so that pairs of pairs become symbols
too, until no pair is frequent.  A shard stores its rules, the number of ids each symbol stands for, and the
remaining symbols, as columns of a Parquet row.  No rule crosses the end of a
document, so any document can be decoded alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicsift.llm.tokenizer import load
from civicsift.llm.tokens import slices

END_ID = 2
SHARD_IDS = 1 << 20  # ids in a shard, about; a longer document has its own
MIN_COUNT = 16  # a pair must occur so often to become a symbol
SYMBOLS = 1 << 16  # ids and new symbols together, so that each takes two bytes
_CELL_BITS = 18

SCHEMA = (
    "part int, shard int, ids_before bigint, n_ids bigint, first_rule int, doc_ids array<bigint>, "
    "doc_symbols binary, rules binary, lengths binary, symbols binary"
)


class Grammar(NamedTuple):
    """Rules of a shard: symbol ``first + i`` stands for the two symbols ``rules[i]``."""

    first: int
    rules: np.ndarray  # uint16, two columns
    lengths: np.ndarray  # uint32, ids that each rule's symbol stands for


def _frequent_pairs(pairs: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs that occur MIN_COUNT times, ``room`` at most, in order.

    Also returns where they occur, and which of them each occurrence is.
    """
    cell = (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _CELL_BITS)
    often = np.flatnonzero((np.bincount(cell, minlength=1 << _CELL_BITS) >= MIN_COUNT)[cell])  # no other can be frequent
    maybe = np.sort(pairs[often])
    begin = np.flatnonzero(np.append(True, maybe[1:] != maybe[:-1])) if len(maybe) else np.zeros(0, dtype=np.int64)
    counts = np.diff(begin, append=len(maybe))
    top = np.flatnonzero(counts >= MIN_COUNT)
    if len(top) > room:
        top = np.sort(top[np.argpartition(counts[top], -room)[-room:]])
    chosen = maybe[begin[top]]
    has_chosen = np.zeros(1 << _CELL_BITS, dtype=bool)
    has_chosen[(chosen * np.uint32(0x9E3779B1)) >> np.uint32(32 - _CELL_BITS)] = True
    often = often[has_chosen[cell[often]]]
    rank = np.searchsorted(chosen, pairs[often])
    hit = np.append(chosen, np.uint32(0))[rank] == pairs[often]
    hit &= rank < len(chosen)
    return chosen, often[hit], rank[hit]


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Replace frequent pairs until there are none or no symbol is free.

    Returns the grammar, the symbols and where documents end among them.  ``ends``
    marks the last id of each document.  Ids of 65,536 and more are refused.
    """
    first = int(ids.max(initial=0)) + 1
    if first > SYMBOLS:
        raise ValueError("token ids must be below 65,536")
    symbols, last, rules = ids.astype(np.uint32), ends.copy(), [np.zeros((0, 2), dtype=np.uint16)]
    lengths, following = np.ones(SYMBOLS, dtype=np.uint32), first
    while following < SYMBOLS and len(symbols) > 1:
        pair, inside = symbols[:-1] << np.uint32(16) | symbols[1:], np.flatnonzero(~last[:-1])
        chosen, found, rank = _frequent_pairs(pair[inside], min(SYMBOLS - following, SYMBOLS // 8))
        if len(chosen) == 0:
            break
        at, symbol = inside[found], following + rank
        run = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # of overlapping pairs take every other one
        taken = (np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0
        at, symbol = at[taken], symbol[taken]
        new = np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1)
        lengths[following : following + len(new)] = lengths[new].sum(axis=1)
        rules.append(new.astype(np.uint16))
        symbols[at] = symbol
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last, following = symbols[keep], last[keep], following + len(new)
    return Grammar(first, np.concatenate(rules), lengths[first:following]), symbols.astype(np.uint16), np.flatnonzero(last) + 1


class Expansion:
    """Decodes symbols of one shard."""

    def __init__(self, grammar: Grammar):
        first, count = grammar.first, len(grammar.rules)
        self.lengths = np.concatenate([np.ones(first, dtype=np.int64), grammar.lengths.astype(np.int64)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.zeros(int(self.lengths.sum()), dtype=np.uint32)
        self.flat[:first] = np.arange(first)
        done = first
        while done < first + count:  # rules only use earlier symbols; expand as many at once as are known
            new = grammar.rules[done - first :].astype(np.int64)
            unknown = np.flatnonzero((new >= done).any(axis=1))
            new = new[: unknown[0]] if len(unknown) else new
            ids = self.expand(new.ravel())
            self.flat[self.starts[done] : self.starts[done] + len(ids)] = ids
            done += len(new)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        n = self.lengths[symbols]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.starts[symbols] - ends + n, n) + np.arange(total)]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` and write them to ``path`` in ascending order of doc_id (NULL first).

    Every document ends with ``end_id``; a NULL or empty text is that id alone.
    ``part`` and ``shard`` give the order of the rows in the files.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def shard_row(part: int, shard: int, before: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        ends = np.zeros(len(ids), dtype=bool)
        ends[np.cumsum([len(t) // 4 for t in texts]) - 1] = True
        grammar, symbols, doc_symbols = compress(ids, ends)
        row = {
            "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
            "ids_before": [before], "n_ids": [len(ids)], "first_rule": pa.array([grammar.first], pa.int32()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        }
        arrays = {"doc_symbols": doc_symbols.astype("<u4"), "rules": grammar.rules, "lengths": grammar.lengths, "symbols": symbols}
        return pa.record_batch(row | {k: pa.array([v.tobytes()], pa.binary()) for k, v in arrays.items()})

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = load(tokenizer).encode_all, TaskContext.get().partitionId()
        shard = before = size = 0
        doc_ids, texts = [], []
        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist()), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= SHARD_IDS:
                    yield shard_row(part, shard, before, doc_ids, texts)
                    shard, before, size, doc_ids, texts = shard + 1, before + size, 0, [], []
        if texts:
            yield shard_row(part, shard, before, doc_ids, texts)

    (
        docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(shards, SCHEMA)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, with the end id.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    # One row for each part that was written, so the order needs no more than a task.
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                load_array = lambda name, kind, row=row: np.frombuffer(row[name], dtype=kind)
                grammar = Grammar(row["first_rule"], load_array("rules", np.uint16).reshape(-1, 2), load_array("lengths", np.uint32))
                expansion, symbols = Expansion(grammar), load_array("symbols", np.uint16)
                cuts = np.concatenate([[0], load_array("doc_symbols", "<u4")]).astype(np.int64)
                ids = [expansion.expand(symbols[a:b]).astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["part_start"] + row["ids_before"] + np.cumsum(sizes) - sizes,
                    "ids": pa.array(ids, pa.binary()),
                })

    return files.join(F.broadcast(totals), "part").drop("part", "shard", "n_ids").mapInArrow(
        documents, "doc_id bigint, start bigint, ids binary"
    )
