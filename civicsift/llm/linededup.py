"""Line deduplication: an exact set-similarity join of lines that keeps the earliest.

A line's tokens are its word shingles, rarest first.  Two lines can only be
similar enough if they share one of their few rarest tokens (prefix filter), if
their lengths are close (length filter), and if enough tokens follow the first
common one (positional filter).  What passes is verified by its exact Jaccard
similarity, and a line goes if an earlier one matches it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift.llm.common import ROW_KEY, maybe_among, with_row_keys
from civicsift.llm.setjoin import Sets, Tile, open_tiles, shared_keys, similar_heads
from civicsift.llm.tokens import NEW_LINE, Words, mix, ranks, shingles, signed, slices, words
from civicsift.session import intermediates, stored

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
RARITY_CELLS = 1 << 18  # counters of token frequencies, whatever the number of tokens


def line_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words by line: texts are cut at new lines.

    Returns the words with ``first`` counted by line that has a word, and for each
    such line the index of its text and its number within it (from 0, all lines counted).
    """
    w = words(texts)
    breaks = np.flatnonzero(NEW_LINE[w.data])
    text_of = np.searchsorted(w.bounds, w.starts, side="right") - 1
    line_of = np.searchsorted(breaks, w.starts) + text_of  # also new at each text
    begin = np.flatnonzero(np.diff(line_of, prepend=-1))
    text = text_of[begin]
    number = line_of[begin] - text - np.searchsorted(breaks, w.bounds[text])
    return w._replace(first=np.append(begin, len(w.hashes))), text, number


def line_ids(w: Words) -> np.ndarray:
    """A hash of each line's sequence of words."""
    n = np.diff(w.first)
    if len(n) == 0:
        return np.zeros(0, dtype=np.uint64)
    return mix(np.add.reduceat(mix(w.hashes + mix(ranks(n).astype(np.uint64))), w.first[:-1]) + n.astype(np.uint64))


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """Of how many rarest tokens a line must share one with any line similar to it."""
    return size + size * -percent // 100 + 1


def token_rarity(counts: DataFrame) -> np.ndarray:
    """How frequent tokens are over all lines, on a logarithmic scale, in a table of fixed size.

    ``counts`` has ``cell`` and ``n``, the tokens in it.  The table only orders tokens; those
    that share a cell are as good as equally rare.
    """
    out = np.zeros(RARITY_CELLS, dtype=np.uint64)
    found = counts.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out[found["cell"].to_numpy()] = np.log2(found["n"].to_numpy() + 1) * 4
    return np.minimum(out, np.uint64(255))


def _earliest_matches(tile: Tile, percent: int) -> list[tuple[int, int]]:
    """For sets in order of first appearance: (set, earliest earlier set that matches it)."""
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    found = []
    for y, size in enumerate(tile.sizes.tolist()):
        tokens = tile.codes[tile.first[y] : tile.first[y] + int(prefix_length(np.int64(size), percent))].tolist()
        maybe = set()
        for i, token in enumerate(tokens):
            for x, j in index[token]:
                other = int(tile.sizes[x])
                close = 100 * min(size, other) >= percent * max(size, other)
                most = min(size - i, other - j)  # common tokens from here on, and none before
                if close and x not in maybe and (100 + percent) * most >= percent * (size + other):
                    maybe.add(x)
            index[token].append((y, i))
        ordered = np.array(sorted(maybe), dtype=np.int64)
        for part in np.split(ordered, range(4, len(ordered), 256)):  # the earliest mostly match at once
            common = tile.common(y, part)
            match = np.flatnonzero((100 + percent) * common >= percent * (size + tile.sizes[part]))
            if len(match):
                found.append((y, int(part[match[0]])))
                break
    return found


def repeated_lines(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold_percent: int = THRESHOLD_PERCENT, short_lines: bool = False
) -> DataFrame:
    """Lines that an earlier line matches: the row's key and ``lines``, their sorted numbers from 0.

    ``docs`` has row keys.  Lines are in order of doc_id (NULL first), row key and place.  See :func:`dedup_lines`.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(ROW_KEY).alias("row"), "text")

    found_lines = T.StructType.fromDDL("doc_id bigint, row bigint, line bigint, item bigint, cell int, n bigint")

    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lines, and after them how many tokens fall into each cell."""

        def rows(**columns: pa.Array) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            kinds = {f.name: pa.int32() if f.name == "cell" else pa.int64() for f in found_lines}
            return pa.record_batch({c: columns.get(c, pa.nulls(n, kind)) for c, kind in kinds.items()})

        total = np.zeros(RARITY_CELLS, dtype=np.int64)
        for batch in slices(batches):
            w, text, number = line_words(batch.column("text"))
            tokens, _ = shingles(w, shingle_words)
            total += np.bincount((tokens % np.uint64(RARITY_CELLS)).astype(np.int64), minlength=RARITY_CELLS)
            long = np.diff(w.first) >= (1 if short_lines else shingle_words)
            at = pa.array(text[long])
            yield rows(doc_id=batch.column("doc_id").take(at), row=batch.column("row").take(at),
                       line=pa.array(number[long]), item=pa.array(signed(line_ids(w)[long])))
        cell = np.flatnonzero(total)
        yield rows(cell=pa.array(cell.astype(np.int32)), n=pa.array(total[cell]))

    found = stored(docs.mapInArrow(occurrences, found_lines), "lines")
    lines = found.where("cell IS NULL").select("doc_id", "row", "line", "item")
    rarity = token_rarity(found.where("cell IS NOT NULL").select("cell", "n"))

    def read_sets(batch: pa.RecordBatch) -> Iterator[Sets]:
        for part in slices([batch]):
            w, _, _ = line_words(part.column("text"))
            tokens, first = shingles(w, shingle_words)
            line = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
            place = rarity[(tokens % np.uint64(RARITY_CELLS)).astype(np.int64)] << np.uint64(32) | tokens >> np.uint64(32)
            order = np.argsort(line << np.uint64(40) | place)
            tokens, line = tokens[order], line[order].astype(np.int64)
            new = np.ones(len(tokens), dtype=bool)
            new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
            tokens, sizes = tokens[new], np.bincount(line[new], minlength=len(first) - 1)
            begin = np.concatenate([[0], np.cumsum(sizes)])
            prefix = np.where(sizes > 0, prefix_length(sizes, threshold_percent), 0)
            owner = np.repeat(np.arange(len(sizes)), prefix)
            yield Sets(line_ids(w), tokens, begin, tokens[begin[owner] + ranks(prefix)], owner)

    firsts = stored(
        lines.groupBy("item").agg(F.min(F.struct("doc_id", "row", "line")).alias("at"), F.count("*").alias("n")), "first-lines"
    )
    places = firsts.select("item", "at")
    shared = shared_keys(docs.select("text"), read_sets, places)
    near_heads = similar_heads(shared, threshold_percent)  # a head is the earliest line of its key
    settled = near_heads.select("item").distinct().withColumn("label", F.lit(0).cast("bigint"))
    places = places.where(maybe_among(shared.sets, "item"))
    tiles = open_tiles(shared, settled, threshold_percent).join(places, "item")

    def matches(key: tuple, table: pa.Table) -> pa.Table:
        doc, row, line = table.column("at").combine_chunks().flatten()
        order = np.lexsort((line.to_numpy(), row.to_numpy(), pc.fill_null(doc, np.iinfo(np.int64).min).to_numpy()))
        items, elements = table.column("item"), table.column("elements").take(pa.array(order))
        found = _earliest_matches(Tile(elements.to_pylist()), threshold_percent)
        later = pa.array([order[y] for y, _ in found], pa.int64())
        earlier = pa.array([order[x] for _, x in found], pa.int64())
        return pa.table({"item": items.take(later), "doc_id": doc.take(earlier), "row": row.take(earlier),
                         "line": line.take(earlier)})

    near = (
        tiles.groupBy("tile_group", "tile_a", "tile_b")
        .applyInArrow(matches, "item bigint, doc_id bigint, row bigint, line bigint")
        .unionByName(near_heads.join(places.withColumnRenamed("item", "head"), "head").select("item", "at.*"))
        .select("item", F.struct("doc_id", "row", "line").alias("at"))
    )
    again = stored(
        near.unionByName(firsts.where("n > 1").select("item", "at")).groupBy("item").agg(F.min("at").alias("kept")), "kept-lines"
    )
    return (
        lines.where(maybe_among(again, "item")).join(again, "item").where(F.struct("doc_id", "row", "line") > F.col("kept"))
        .groupBy(F.col("row").alias(ROW_KEY)).agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def dedup_lines(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold_percent: int = THRESHOLD_PERCENT, short_lines: bool = False
) -> DataFrame:
    """Take lines that repeat an earlier line, exactly or nearly, out of all texts.

    Returns every row and column of ``docs`` with ``text`` shortened, and a last
    column ``removed_lines``, the number of lines taken out.  Lines are split at
    new lines; they match if the Jaccard similarity of their word shingles
    reaches the threshold.  A line with fewer words than a shingle is often the end of
    wrapped prose and stays; with ``short_lines`` it goes if an earlier line has the same words.
    NULL and empty texts stay as they are.  Every row is a document of its own,
    whether or not its doc_id is NULL or found in other rows.
    """

    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), lines.to_pylist(), strict=True):
            if gone:
                gone = set(gone)
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        return pa.array(out, pa.string())

    cut = F.arrow_udf(without, T.StringType())
    numbered = with_row_keys(docs)
    with intermediates(docs.sparkSession):
        gone = stored(repeated_lines(numbered, shingle_words, threshold_percent, short_lines), "repeated-lines", keep=True)
    gone = gone.withColumnRenamed("lines", "_gone_lines")
    shortened = F.when(F.col("_gone_lines").isNull(), F.col("text")).otherwise(cut("text", "_gone_lines"))
    changed = maybe_among(gone, ROW_KEY)
    whole = numbered.where(~changed).select(*docs.columns, F.lit(0).cast("bigint").alias("removed_lines"))
    return whole.unionByName(numbered.where(changed).join(gone, ROW_KEY, "left").select(
        *[shortened.alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size("_gone_lines"), F.lit(0)).cast("bigint").alias("removed_lines"),
    ))
