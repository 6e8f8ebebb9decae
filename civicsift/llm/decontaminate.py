"""Benchmark decontamination: find short test items inside long documents.

A document is far longer than a test item, so their Jaccard similarity says
little; what counts is *containment*, the share of an item's word shingles that
the document holds.  Items are partitioned by size.  The MinHash sketch of an
item is its k smallest shingle hashes, and k is chosen for its partition such
that a document with enough of the item must hold at least one hash of the
sketch: with n shingles and a containment of t, at most n - ceil(t * n) are
missing, so k is one more.  That holds for any k shingles, so those that few
other items have come first: a phrase that many items share leads from a document
to none of them unless they consist of little else.  Documents that hold a sketch
hash are candidates, and the exact containment over all shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsift.llm.common import ROW_KEY, key_filter, may_contain, with_row_keys
from civicsift.llm.tokens import PUNCTUATION, shingles, signed, slices, words
from civicsift.session import stored

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80


def size_partition(size: np.ndarray) -> np.ndarray:
    """Partition of an item with ``size`` shingles: its number of binary digits."""
    return np.frexp(size)[1]


def sketch_length(size: int, percent: int) -> int:
    """Hashes in the sketch of an item of a partition: enough for its largest size."""
    largest = (1 << int(size_partition(np.float64(size)))) - 1
    return min(size, largest - (largest * percent + 99) // 100 + 1)


def _item_sets(texts: pa.Array, widths: range) -> list[np.ndarray]:
    """Distinct shingles of each text; one with fewer words than the widest shingle is a shingle itself."""
    found = words(texts, PUNCTUATION)
    width = np.minimum(np.diff(found.first), widths[-1])
    sets = [np.zeros(0, dtype=np.uint64)] * len(texts)
    for size in widths:
        hashes, first = shingles(found, size)
        for i in np.flatnonzero(width == size):
            sets[i] = np.unique(hashes[first[i] : first[i + 1]])
    return sets


def item_shingles(items: DataFrame, widths: range, percent: int) -> DataFrame:
    """Distinct shingles of each distinct item: ``item``, ``item_id``, ``size``, ``key``, ``in_sketch``.

    ``item`` is a hash of all shingles.  Items with the same shingles count as one, under the smallest item_id.
    """

    def sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _item_sets(batch.column("text"), widths)
            yield pa.record_batch({
                "item_id": batch.column("item_id"),
                "keys": pa.array([signed(s) for s in sets], pa.list_(pa.int64())),
                "sketch": pa.array([sketch_length(len(s), percent) if len(s) else 0 for s in sets], pa.int32()),
            })

    by_key = (
        items.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
        .mapInArrow(sketches, "item_id bigint, keys array<bigint>, sketch int")
        .where(F.size("keys") > 0)
        .groupBy("keys", "sketch").agg(F.min("item_id").alias("item_id"))
        .select(F.xxhash64("keys").alias("item"), "item_id", F.size("keys").alias("size"), "sketch", F.explode("keys").alias("key"))
    )
    rarest_first = Window.partitionBy("item").orderBy("items", "key")  # no more rows than an item has words
    return (
        by_key.join(by_key.groupBy("key").agg(F.count("*").alias("items")), "key")
        .select("item", "item_id", "size", "key", (F.row_number().over(rarest_first) <= F.col("sketch")).alias("in_sketch"))
    )


def contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
    containment_percent: int = CONTAINMENT_PERCENT, short_items: bool = False,
) -> DataFrame:
    """Test items found inside documents.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per document and item:
    ``doc_id``, ``item_id``, ``shared`` and ``size`` (shingles in common, and of
    the item) and ``containment``, their ratio.

    Words are runs of letters and digits, without case of A-Z.  An item with
    fewer words than a shingle says too little, as many clean documents have its
    words; with ``short_items`` it is found wherever its words stand one after the
    other.  A NULL or empty item is never found.  Of items with the same shingles the smallest item_id stands
    for all.  Every row is a document of its own, whatever its doc_id.
    """
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias(ROW_KEY))
    return _contaminated_rows(numbered, items, _widths(shingle_words, short_items), containment_percent).drop(ROW_KEY)


def _widths(shingle_words: int, short_items: bool) -> range:
    return range(1 if short_items else shingle_words, shingle_words + 1)


def _contaminated_rows(docs: DataFrame, items: DataFrame, widths: range, containment_percent: int) -> DataFrame:
    """As :func:`contaminated`, for shingles of ``widths``, from rows with keys and with the key of each row."""
    wanted = stored(item_shingles(items, widths, containment_percent), "item-shingles")
    in_sketch, in_items = key_filter(wanted.where("in_sketch")), key_filter(wanted)

    def hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text_words = words(batch.column("text"), PUNCTUATION)
            parts = [shingles(text_words, size) for size in widths]
            found = np.concatenate([hashes for hashes, _ in parts])
            doc = np.concatenate([np.repeat(np.arange(batch.num_rows), np.diff(first)) for _, first in parts])
            candidate = np.zeros(batch.num_rows, dtype=bool)
            candidate[doc[may_contain(in_sketch, found)]] = True
            keep = np.flatnonzero(candidate[doc])
            keep = keep[may_contain(in_items, found[keep])]
            keep = keep[np.lexsort((found[keep], doc[keep]))]
            new = np.ones(len(keep), dtype=bool)  # a shingle counts once per document
            new[1:] = (np.diff(found[keep]) != 0) | (np.diff(doc[keep]) != 0)
            keep = keep[new]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc[keep])),
                ROW_KEY: batch.column(ROW_KEY).take(pa.array(doc[keep])), "key": signed(found[keep]),
            })

    hit = stored(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), ROW_KEY, "text")
        .mapInArrow(hits, f"doc_id bigint, {ROW_KEY} bigint, key bigint"),
        "item-hits",
    )
    candidates = hit.join(wanted.where("in_sketch").select("key", "item"), "key").select(ROW_KEY, "item").distinct()
    return (
        candidates.join(wanted.select("item", "item_id", "size", "key"), "item").join(hit, [ROW_KEY, "key"])
        .groupBy(ROW_KEY, "doc_id", "item", "item_id", "size").agg(F.count("*").alias("shared"))
        .where(100 * F.col("shared") >= containment_percent * F.col("size"))
        .select(ROW_KEY, "doc_id", "item_id", "shared", F.col("size").cast("bigint").alias("size"),
                (F.col("shared") / F.col("size")).alias("containment"))
    )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
    containment_percent: int = CONTAINMENT_PERCENT, short_items: bool = False,
) -> DataFrame:
    """``docs`` without the documents that hold a test item; every row is judged by its own text."""
    numbered = with_row_keys(docs)
    found = _contaminated_rows(numbered, items, _widths(shingle_words, short_items), containment_percent)
    return numbered.join(found, ROW_KEY, "left_anti").select(*docs.columns)
