"""Exact near-duplicate documents: a similarity join of shingle sets.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The join skips work by what is known of related sets:

* **Index skipping.**  A set's hashes, in order, are cut into more blocks than
  two linked sets may differ in elements.  So two linked sets agree on a whole
  block.  An index list holds the sets with the same block in the same
  position; everything else is skipped without being looked at.
* **Answer skipping.**  Once a set's distances to its group are known, those of
  a very similar set follow within narrow bounds.  Only sets between the bounds,
  and not yet in the same component, are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.common import ROW_KEY, with_row_keys
from civicsift.llm.setjoin import Sets, Tile, may_differ, open_tiles, shared_keys, similar_heads
from civicsift.llm.tokens import mix, shingles, slices, words
from civicsift.operators.graph import connected_components
from civicsift.session import free_shuffles, intermediates, stored

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Smallest size of each class; linked sets are of the same class or neighbours."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first, dtype=np.int64)


@lru_cache(maxsize=1024)
def block_count(smallest: int, largest: int, percent: int) -> tuple[int, int]:
    """Number of blocks for sets of such sizes, and how many of them a set may leave empty.

    Linked sets of sizes a and b differ in at most (a + b) * (100 - p) / (100 + p)
    elements.  With more blocks than that and the empty ones together, a block
    that isn't empty is the same in both.
    """
    most = may_differ(largest, largest, percent)
    if most == 0:
        return 0, 0  # only equal sets can link, and those are one already
    empty = 0
    while True:
        blocks = most + 1 + empty
        usual = blocks * np.exp(-smallest / blocks)
        if empty >= usual + 4 * usual**0.5 or empty > most:
            return blocks, empty
        empty += 1


def block_keys(elements: np.ndarray, percent: int, classes: np.ndarray) -> np.ndarray:
    """Index keys of a set of sorted hashes: a hash of each block, for both classes it can match.

    The rare set with more empty blocks than foreseen has keys for these too.
    """
    own = int(np.searchsorted(classes, len(elements), side="right"))
    keys = []
    for c in (own, own + 1):
        blocks, empty = block_count(int(classes[max(c - 2, 0)]), int(classes[c]) - 1, percent)
        if blocks == 0:
            continue
        block = ((elements >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))
        sums, place = np.add.reduceat(mix(elements), starts), block[starts]
        if blocks - len(starts) > empty:
            left = np.setdiff1d(np.arange(blocks, dtype=np.uint64), place)
            sums, place = np.append(sums, np.zeros(len(left), dtype=np.uint64)), np.append(place, left)
        keys.append(mix(sums + mix(place + np.uint64((c << 40) + 1))))
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def document_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; a text of fewer words is one shingle, without words none."""
    found, first = shingles(words(texts), size, whole=True)
    for a, b in zip(first, first[1:], strict=False):
        yield np.unique(found[a:b])


def set_id(elements: np.ndarray) -> np.uint64:
    """A hash of a set, from its distinct elements in any order."""
    return mix(np.atleast_1d(mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))))[0]


def _spanning_links(tile: Tile, percent: int) -> list[tuple[int, int]]:
    """Links between sets of a tile that connect all that is linked, without listing every pair."""
    n, sizes = len(tile.sizes), tile.sizes
    label, done, links = np.arange(n), np.zeros(n, dtype=bool), []

    def join(i: int, others: np.ndarray) -> None:
        for j in others:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                links.append((i, int(j)))

    for i in range(n):
        if done[i]:
            continue
        done[i] = True
        apart = sizes[i] + sizes - 2 * tile.common(i)
        near = np.flatnonzero(apart <= may_differ(sizes[i], sizes, percent))
        join(i, near)
        for j in near[~done[near]]:
            # |apart(i, k) - apart(i, j)| <= apart(j, k): skip what is certainly too far from j
            maybe = np.flatnonzero((np.abs(apart - apart[j]) <= may_differ(sizes[j], sizes, percent)) & (label != label[j]))
            if len(maybe):
                difference = sizes[j] + sizes[maybe] - 2 * tile.common(j, maybe)
                join(int(j), maybe[difference <= may_differ(sizes[j], sizes[maybe], percent)])
            done[j] = True
    return links


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold_percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Group documents linked by near-equal texts.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest doc_id reachable by links.

    Words end at ASCII white space and are compared without case of A-Z.  A text
    with fewer words than a shingle is one shingle.  A NULL or empty text, or one
    without words, has an empty set and links with nothing: its component is its
    own id.  Rows with the same text link, whatever their ids; a NULL doc_id is
    passed over when a component is named unless there is no other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    classes = size_classes(threshold_percent, 1 << 40)

    def sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [(set_id(s).view(np.int64) if len(s) else None, len(s))
                    for s in document_sets(batch.column("text"), shingle_words)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "item": pa.array([s[0] for s in sets], pa.int64()),
                "n_shingles": pa.array([s[1] for s in sets], pa.int64()),
            })

    def read_sets(batch: pa.RecordBatch) -> Iterator[Sets]:
        for part in slices([batch]):
            sets = [s for s in document_sets(part.column("text"), shingle_words) if len(s)]
            keys = [block_keys(s, threshold_percent, classes) for s in sets]
            if sets:
                yield Sets(
                    np.array([set_id(s) for s in sets], dtype=np.uint64),
                    np.concatenate(sets), np.cumsum([0, *map(len, sets)]),
                    np.concatenate(keys), np.repeat(np.arange(len(sets)), [len(k) for k in keys]),
                )

    def links(key: tuple, table: pa.Table) -> pa.Table:
        items = table.column("item").to_pylist()
        found = _spanning_links(Tile(table.column("elements").to_pylist()), threshold_percent)
        return pa.table({"a": pa.array([items[i] for i, _ in found], pa.int64()),
                         "b": pa.array([items[j] for _, j in found], pa.int64())})

    with intermediates(docs.sparkSession):
        return stored(_grouped(docs, sizes, read_sets, links, threshold_percent), "near-duplicate-groups", keep=True)


def _grouped(docs: DataFrame, sizes: Callable, read_sets: Callable, links: Callable, threshold_percent: int) -> DataFrame:
    """The steps of :func:`near_duplicates` in Spark, with its functions on batches and groups."""
    rows = stored(docs.mapInArrow(sizes, "doc_id bigint, item bigint, n_shingles bigint"), "document-sets")
    shared = shared_keys(docs.select("text"), read_sets)
    # Most sets are settled by the head they share most keys with; other heads only matter between groups.
    pairs = stored(shared.members.groupBy("item", "head").agg(F.count("*").alias("keys")), "set-heads")
    closest = pairs.groupBy("item").agg(F.max(F.struct("keys", "head"))["head"].alias("head"))
    first = similar_heads(shared, threshold_percent, closest)
    free_shuffles(docs.sparkSession)
    group = connected_components(first.toDF("a", "b"))
    apart = (
        pairs.join(group.toDF("item", "own"), "item", "left").join(group.toDF("head", "other"), "head", "left")
        .where(F.coalesce("own", "item") != F.coalesce("other", "head")).select("item", "head")
    )
    near_heads = first.unionByName(similar_heads(shared, threshold_percent, apart)).toDF("a", "b")
    labels = connected_components(near_heads).withColumnRenamed("root", "label")
    tiles = open_tiles(shared, labels, threshold_percent)
    linked = connected_components(
        tiles.groupBy("tile_group", "tile_a", "tile_b").applyInArrow(links, "a bigint, b bigint").unionByName(near_heads)
    )
    per_set = (
        rows.where("item IS NOT NULL").groupBy("item").agg(F.min("doc_id").alias("first_id"))
        .join(linked, "item", "left").withColumn("root", F.coalesce("root", "item"))
    )
    per_root = per_set.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = per_set.join(per_root, "root").select("item", "component_id")
    return rows.join(named, "item", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold_percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest doc_id.

    Every row is a document of its own, whether or not its doc_id is NULL or found in other rows; of those
    with the same id the first stays, and one without an id only if no other has one.
    """
    numbered = with_row_keys(docs)
    found = near_duplicates(numbered.select(F.col(ROW_KEY).alias("doc_id"), "text"), shingle_words, threshold_percent)
    groups = found.select(F.col("doc_id").alias(ROW_KEY), F.col("component_id").alias("_group"))
    several = groups.groupBy("_group").agg(F.count("*").alias("_n")).where("_n > 1").select("_group")
    members = groups.join(several, "_group").join(numbered.select(ROW_KEY, F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY).alias("_at")), ROW_KEY)
    first = members.groupBy("_group").agg(F.min("_at").alias("_first"))
    extra = members.join(first, "_group").where("_at > _first").select(ROW_KEY)
    return numbered.join(extra, ROW_KEY, "left_anti").select(*docs.columns)
