"""Shared steps of the exact set-similarity joins.

A join first finds *index keys*: hashes that two sets of sufficient similarity
must have in common.  Only sets with such a common key are read again.  The first
set of each key is its *head*, and every other set of the key is compared with it
exactly.  That settles most pairs of a large group of near copies: sets known to
belong together needn't be compared with each other.  Only keys with sets that are
still apart go on.  Sets of one key whose parity sketches differ in more bits than
similar sets can differ in elements are told apart at once.  The rest form groups,
which are cut into tiles of bounded size and compared exactly.  A set is known by
a hash of its elements, so equal sets count once.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.llm.common import key_filter, may_contain, maybe_among
from civicsift.llm.tokens import mix, signed
from civicsift.operators.graph import connected_components
from civicsift.session import free_shuffles, stored

TILE_ELEMENTS = 1 << 20  # elements compared in one task at a time
TILE_SETS = 2048
KEYS_AT_ONCE = 1 << 21  # index keys that a task sorts at a time


def may_differ(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """In how many elements two sets of sizes ``a`` and ``b`` differ at most if their Jaccard similarity is enough."""
    return (a + b) * (100 - percent) // (100 + percent)


class Sets(NamedTuple):
    """The sets of a batch, with their index keys."""

    items: np.ndarray  # uint64, the id of each set
    elements: np.ndarray  # uint64, the distinct elements of all sets, set by set
    first: np.ndarray  # int64, index of each set's first element; one more at the end
    keys: np.ndarray  # uint64, index keys
    owner: np.ndarray  # int64, index of the set that each key belongs to


def parity_sketch(elements: np.ndarray) -> bytes:
    """Bits that tell for each cell whether an odd number of elements falls into it.

    Two sketches differ in no more bits than their sets differ in elements.
    There are about two to four cells for each element, a power of two.
    """
    bits = 64
    while bits < 2 * len(elements):
        bits *= 2
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _fold(sketch: bytes, size: int) -> np.ndarray:
    """A sketch with fewer cells: those that fall together keep their parity."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, dtype="<u8").reshape(-1, size // 8), axis=0)


def _near(sizes: np.ndarray, sketches: list[bytes], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of different labels that may be similar, by size and sketch."""
    shortest = min(map(len, sketches))
    folded = np.stack([_fold(x, shortest) for x in sketches])
    part, links = np.arange(len(sizes)), []
    for i in range(len(sizes)):
        other = np.flatnonzero((part != part[i]) & (labels != labels[i]))
        if len(other) == 0:
            continue
        apart = np.bitwise_count(folded[other] ^ folded[i]).sum(axis=1)
        for j in other[apart <= may_differ(sizes[i], sizes[other], percent)]:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                links.append((i, int(j)))
    return links


def _links_by_cell(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between sets of a cell, a bounded part of a key's sets, from rows sorted by cell."""
    held = None  # rows of the last cell, which may go on in the next batch
    for batch in itertools.chain(batches, [None]):
        table = pa.Table.from_batches([x for x in (held, batch) if x is not None]).combine_chunks()
        if table.num_rows == 0:
            return
        cell = table.column("cell").to_numpy()
        cuts = np.append(np.flatnonzero(np.diff(cell, prepend=cell[0] - 1)), len(cell))
        last = cuts[-2] if batch is not None else len(cell)
        item, size, label = (table.column(c).to_numpy() for c in ("item", "size", "label"))
        sketch, found = table.column("sketch").to_pylist(), []
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b - a > 1 and a < last:
                found += [(item[a + i], item[a + j]) for i, j in _near(size[a:b], sketch[a:b], label[a:b], percent)]
        yield pa.record_batch({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})
        held = table.slice(last).combine_chunks().to_batches()[0] if last < len(cell) else None


def _maybe_similar(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows with the sizes and sketches of two sets, those whose sets may be similar."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, dtype=bool)
        most = may_differ(batch.column("size").to_numpy(), batch.column("head_size").to_numpy(), percent)
        lengths = [pc.binary_length(batch.column(c)).to_numpy() for c in ("sketch", "head_sketch")]
        for pair in np.unique(np.stack(lengths), axis=1).T:  # sketches of the same lengths at once
            at = np.flatnonzero((lengths[0] == pair[0]) & (lengths[1] == pair[1]))
            folded = []
            for column, size in zip(("sketch", "head_sketch"), pair, strict=True):
                cells = np.frombuffer(b"".join(batch.column(column).take(pa.array(at)).to_pylist()), dtype="<u8")
                folded.append(np.bitwise_xor.reduce(cells.reshape(len(at), size // min(pair), min(pair) // 8), axis=1))
            keep[at] = np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1) <= most[at]
        yield batch.select(["item", "head"]).filter(pa.array(keep))


def _similar_pairs(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows with two sets, those whose sets are similar."""
    for batch in batches:
        size = pc.add(pc.binary_length(batch.column("elements")), pc.binary_length(batch.column("head_elements")))
        total = size.to_numpy().astype(np.int64) // 8
        part = np.cumsum(total) // TILE_ELEMENTS
        for begin, end in itertools.pairwise([*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]):
            rows = batch.slice(begin, end - begin)
            both = [x for c in ("elements", "head_elements") for x in rows.column(c).to_pylist()]
            elements = np.frombuffer(b"".join(both), dtype=np.uint64)
            row = np.repeat(np.tile(np.arange(end - begin), 2), [len(x) // 8 for x in both])
            order = np.lexsort((elements, row))
            elements, row = elements[order], row[order]
            twice = (elements[1:] == elements[:-1]) & (row[1:] == row[:-1])
            common = np.bincount(row[1:][twice], minlength=end - begin)
            similar = pa.array((100 + percent) * common >= percent * total[begin:end])
            yield rows.select(["item", "head"]).filter(similar)


def _distinct_by_part(keys: np.ndarray, items: np.ndarray, part_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Distinct pairs of key and set for each range of keys.

    A pair is 32 bits of the key, those after the bits that name its range, and 32 bits of the set.
    """
    part = (keys >> np.uint64(64 - part_bits)).astype(np.uint16)
    pairs = (keys << np.uint64(part_bits) >> np.uint64(32) << np.uint64(32)) | items >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    part, pairs = part[order], pairs[order]
    begin = np.flatnonzero(np.diff(part.astype(np.int32), prepend=-1))
    for a, b in itertools.pairwise([*begin.tolist(), len(part)]):
        yield int(part[a]), np.unique(pairs[a:b])


def _short_keys(keys: np.ndarray, part_bits: int) -> np.ndarray:
    """Keys as far as :func:`_distinct_by_part` tells them apart, with their bits spread."""
    return mix(keys >> np.uint64(32 - part_bits))


def _common_keys(source: DataFrame, read_sets: Callable[[pa.RecordBatch], Iterator[Sets]], part_bits: int) -> DataFrame:
    """``key``, shortened, of all index keys that different sets have.

    Keys are shuffled as packed arrays of eight bytes each, and copies of a set in a task count once.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for sets in itertools.chain((s for batch in batches for s in read_sets(batch)), [None]):
            if sets is not None:
                held.append((sets.keys, sets.items[sets.owner]))
                n += len(sets.keys)
            if held and (sets is None or n >= KEYS_AT_ONCE):
                parts = list(_distinct_by_part(*map(np.concatenate, zip(*held, strict=True)), part_bits))
                yield pa.record_batch({"part": pa.array([p for p, _ in parts], pa.int32()),
                                       "pairs": pa.array([x.tobytes() for _, x in parts], pa.binary())})
                held, n = [], 0

    def common(key: tuple, table: pa.Table) -> pa.Table:
        pairs = np.unique(np.frombuffer(b"".join(table.column("pairs").to_pylist()), dtype=np.uint64))
        short = pairs >> np.uint64(32)
        again = np.unique(short[1:][short[1:] == short[:-1]])
        return pa.table({"key": signed(mix(np.uint64(key[0].as_py()) << np.uint64(32) | again))})

    return source.mapInArrow(pack, "part int, pairs binary").groupBy("part").applyInArrow(common, "key bigint")


class SharedKeys(NamedTuple):
    """Sets that share an index key with another set."""

    sets: DataFrame  # item (the set's id), size, sketch
    members: DataFrame  # key, item, head: each set of a key but the first, and the first
    found: DataFrame  # item, elements (as bytes, in the order given), once or more for each set

    def elements(self, items: DataFrame) -> DataFrame:
        """``item`` and ``elements`` of the sets in ``items``, and perhaps of a few others."""
        return self.found.where(maybe_among(items, "item")).dropDuplicates(["item"])


def shared_keys(
    source: DataFrame, read_sets: Callable[[pa.RecordBatch], Iterator[Sets]], places: DataFrame | None = None
) -> SharedKeys:
    """Find the sets that share an index key.

    ``places`` has an ``item`` and its place ``at`` in the order of sets; without it
    they are in order of item.  Runs over ``source`` twice: once for the keys, once
    for the sets that have a key in common.
    """
    partitions = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_bits = min(max(4 * partitions - 1, 63).bit_length(), 16)
    wanted = key_filter(stored(_common_keys(source, read_sets, part_bits), "common-keys"))
    free_shuffles(source.sparkSession)

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in read_sets(batch):
                hit = may_contain(wanted, _short_keys(sets.keys, part_bits))
                keys, owner = signed(sets.keys[hit]), sets.owner[hit]
                chosen, begin = np.unique(owner, return_index=True)
                _, once = np.unique(sets.items[chosen], return_index=True)
                own_keys = np.split(keys, begin[1:])
                spans = zip(sets.first[chosen[once]], sets.first[chosen[once] + 1], strict=True)
                elements = [sets.elements[a:b].tobytes() for a, b in spans]
                yield pa.record_batch({
                    "item": signed(sets.items[chosen[once]]),
                    "size": pa.array([len(e) // 8 for e in elements], pa.int64()),
                    "sketch": pa.array([parity_sketch(np.frombuffer(e, np.uint64)) for e in elements], pa.binary()),
                    "keys": pa.array([own_keys[i] for i in once], pa.list_(pa.int64())),
                    "elements": pa.array(elements, pa.binary()),
                })

    found = stored(
        source.mapInArrow(members, "item bigint, size bigint, sketch binary, keys array<bigint>, elements binary"), "found-sets"
    )
    sets = stored(found.drop("elements").dropDuplicates(["item"]), "candidate-sets")
    placed = sets.select("item", "keys")
    if places is None:
        placed = placed.withColumn("at", F.col("item"))
    else:
        placed = placed.join(places.where(maybe_among(sets, "item")), "item")
    by_key = placed.select(F.explode("keys").alias("key"), "item", "at")
    heads = (
        by_key.groupBy("key").agg(F.min(F.struct("at", "item")).alias("head"), F.count("*").alias("n"))
        .where("n > 1").select("key", F.col("head.item").alias("head"))
    )
    members = stored(by_key.join(heads, "key").where("item <> head").select("key", "item", "head"), "key-members")
    free_shuffles(source.sparkSession)
    return SharedKeys(sets.drop("keys"), members, found.select("item", "elements"))


def similar_heads(shared: SharedKeys, percent: int, pairs: DataFrame | None = None) -> DataFrame:
    """``item`` and ``head`` of all sets that are similar to the head of one of their keys.

    With ``pairs``, only these pairs of set and head are compared.  Sizes and sketches rule out most that
    aren't similar, so that the elements of few others are moved.
    """
    if pairs is None:
        pairs = shared.members.select("item", "head").distinct()
    known = shared.sets.select("item", "size", "sketch")
    likely = stored(
        pairs.join(known, "item").join(known.toDF("head", "head_size", "head_sketch"), "head")
        .where(F.abs(F.col("size") - F.col("head_size")) * (100 + percent) <= (F.col("size") + F.col("head_size")) * (100 - percent))
        .select("item", "size", "sketch", "head", "head_size", "head_sketch")
        .mapInArrow(lambda batches: _maybe_similar(batches, percent), "item bigint, head bigint"),
        "likely-pairs",
    )
    heads = shared.elements(likely.select(F.col("head").alias("item"))).toDF("head", "head_elements")
    return stored(
        likely.join(shared.elements(likely), "item").join(heads, "head")
        .select("item", "head", "elements", "head_elements")
        .mapInArrow(lambda batches: _similar_pairs(batches, percent), "item bigint, head bigint"),
        "similar-heads",
    )


def _tiled(members: DataFrame, group: str) -> DataFrame:
    """Deal the sets of each group over tiles of bounded size, in which all sets of different labels meet.

    ``members`` has the group, ``item``, ``size`` and ``label``.  The sets of a
    group's most frequent label needn't meet each other, so they are copied only as
    often as the others need.
    """

    def blocks(n: Column, size: Column) -> Column:
        return F.greatest(F.ceil(n / TILE_SETS), F.ceil(size / TILE_ELEMENTS)).cast("int")

    n, size, main = F.col("n"), F.col("all_size"), F.col("main")
    small = (n <= TILE_SETS) & (size <= TILE_ELEMENTS)
    cut = (
        members.groupBy(group, "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        .groupBy(group).agg(F.max(F.struct("n", "size", "label")).alias("main"), F.sum("n").alias("n"),
                            F.sum("size").alias("all_size"))
        .where(n > main["n"])
        .select(group, F.when(~small, main["label"]).alias("main"),
                F.when(small, 1).otherwise(blocks(n - main["n"], size - main["size"])).alias("open"),
                F.when(small, 0).otherwise(blocks(main["n"], main["size"])).alias("settled"))
    )
    settled = F.coalesce(F.col("label") == F.col("main"), F.lit(False))
    place = F.xxhash64("item")
    own = F.when(settled, F.col("open") + F.pmod(place, F.greatest("settled", F.lit(1)))).otherwise(F.pmod(place, F.col("open")))
    last = F.when(settled, F.col("open")).otherwise(F.col("open") + F.col("settled")) - 1
    return (
        members.join(cut, group)
        .select(*members.columns, own.cast("int").alias("own"), (F.col("open") + F.col("settled")).alias("blocks"),
                F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .where("own <> other OR blocks = 1")  # sets of one block meet in its tiles with others
        .select(*members.columns, F.least("own", "other").alias("tile_a"), F.greatest("own", "other").alias("tile_b"))
    )


def open_tiles(shared: SharedKeys, labels: DataFrame, percent: int) -> DataFrame:
    """The sets that have yet to be compared with others than the heads of their keys, tile by tile.

    ``labels`` has ``item`` and ``label``; sets with the same label needn't be
    compared, and a set without one has its own.  Returns ``tile_group``,
    ``tile_a``, ``tile_b``, ``item`` and ``elements``.  Any two sets of different
    labels with a common key, neither of them its head, and a Jaccard similarity of
    ``percent`` meet in at least one tile.
    """
    labelled = (
        shared.members.select("key", "item").join(labels, "item", "left")
        .select("key", "item", F.coalesce("label", "item").alias("label"))
    )
    apart = labelled.groupBy("key").agg(F.min("label").alias("first"), F.max("label").alias("last")).where("first < last")
    left = stored(
        labelled.join(apart.select("key"), "key").join(shared.sets.select("item", "size"), "item"), "open-members"
    )
    links = (
        _tiled(left, "key").select(F.xxhash64("key", "tile_a", "tile_b").alias("cell"), "item", "size", "label")
        .join(shared.sets.select("item", "sketch"), "item")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(lambda batches: _links_by_cell(batches, percent), "a bigint, b bigint")
    )
    groups = connected_components(links).withColumnRenamed("root", "tile_group")
    members = stored(left.select("item", "size", "label").distinct().join(groups, "item"), "tile-members")
    return (
        _tiled(members, "tile_group").join(shared.elements(members), "item")
        .select("tile_group", "tile_a", "tile_b", "item", "elements")
    )


class Tile:
    """The sets of one tile, with a quick count of common elements."""

    def __init__(self, raw: list[bytes]):
        sets = [np.frombuffer(b, dtype=np.uint64) for b in raw]
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        distinct, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marks = np.zeros(len(distinct), dtype=np.int32)

    def common(self, i: int, others: np.ndarray | None = None) -> np.ndarray:
        """How many elements set ``i`` has in common with each of ``others``, or with every set."""
        own = self.codes[self.first[i] : self.first[i + 1]]
        self.marks[own] = 1
        if others is None:
            found = np.add.reduceat(self.marks[self.codes], self.first[:-1])
        else:
            found = np.array(
                [self.marks[self.codes[self.first[j] : self.first[j + 1]]].sum() for j in others], dtype=np.int64
            )
        self.marks[own] = 0
        return found
