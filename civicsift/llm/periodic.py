"""Periodic runs: passages that say the same few words over and over.

A run is a stretch of words that repeats with a smallest period, long enough to
hold several periods, and that no neighbouring word extends.  Runs are found by
seed and extension on *diagonals*, pairs of places a fixed lag apart:

* Periods are taken in classes of one to two times a power of two.  For each class
  the k-grams of a text are indexed, where k is the number of words in which any run
  of the class is certain to agree with itself one period on.
* Each k-gram is paired with its next occurrence in the same text.  As k is no less
  than the period, inside a run that occurrence lies exactly one smallest period on.
* A pair is extended along its diagonal until the words differ.  A table with the
  furthest word covered for each lag passes over pairs that lie in an extended stretch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.tokens import Words, mix, slices, words

MIN_WORDS = 6
MIN_PERIODS = 4  # three at least, or the next occurrence of a k-gram may not be one period on

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring grams, from their hashes at each place."""
    return mix(left[: len(right)] * _SPREAD + right)


def _gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    out = hashes
    for bit in bin(size)[3:]:
        done = len(hashes) - len(out) + 1
        out = _joined(out, out[done:])
        if bit == "1":
            done = len(hashes) - len(out) + 1
            out = _joined(out, hashes[done:])
    return out


def _agreement(hashes: np.ndarray, at: int, lag: int, end: int) -> int:
    """First place from ``at`` on whose word differs from the one ``lag`` later, or is the last with one before ``end``."""
    step = 64
    while at + lag < end:
        stop = min(at + step, end - lag)
        differ = hashes[at:stop] != hashes[at + lag : stop + lag]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = stop, step * 2
    return at


def find_runs(w: Words, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Runs of all texts as rows (text, first word in the batch, length, period), by text, start and period."""
    n = np.diff(w.first)
    text = np.repeat(np.arange(len(n)), n)
    end = w.first[text + 1] if len(text) else text
    own = mix(w.hashes + text.astype(np.uint64) * _SPREAD)  # grams of different texts never meet
    at, lag, found = np.arange(len(own)), 1, []
    while len(at):
        size = max(min_words, min_periods * lag) - lag
        at = at[at + size <= end[at]]
        if len(at) == 0:
            break
        grams = _gram_hashes(own, size)[at]
        order = np.argsort(grams, kind="stable")
        place, again = at[order], np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        lags = place[again + 1] - place[again]
        near = (lags >= lag) & (lags < 2 * lag)
        seeds = np.stack([lags[near], place[again[near]]])
        seeds = seeds[:, np.lexsort((seeds[1], seeds[0]))]
        follows = np.all(np.diff(seeds, prepend=-2) == [[0], [1]], axis=0)  # the pair before covers it
        covered: dict[int, int] = {}
        for step, begin in seeds[:, ~follows].T.tolist():
            if begin < covered.get(step, 0):
                continue
            covered[step] = stop = _agreement(w.hashes, begin + size, step, int(end[begin]))
            length = stop - begin + step
            if length >= max(min_words, min_periods * step):
                found.append((text[begin], begin, length, step))
        at = np.unique(np.concatenate([place[again], place[again + 1]]))  # longer grams only repeat here
        lag *= 2
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 4)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Find periodic runs and shorten each to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row:
    ``doc_id``; ``runs``, structs of ``start`` (word number from 0), ``length`` (words) and ``period``, by
    start and period; and ``text``, the words that are in no run or in the first period of all their runs,
    joined by one space.

    Words end at ASCII white space and are compared exactly.  A run has at least ``min_words`` words and
    ``min_periods`` periods.  A NULL or empty text has no runs and becomes the empty text.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(batch.column("text"), keep_case=True)
            runs = find_runs(w, min_words, min_periods)
            begin, length, period = runs[:, 1], runs[:, 2], runs[:, 3]
            edges = np.zeros(len(w.hashes) + 1, dtype=np.int64)
            np.add.at(edges, begin + period, 1)
            np.add.at(edges, begin + length, -1)
            keep, repeats = np.cumsum(edges) == 0, set(runs[:, 0].tolist())
            texts, data = [], w.data.tobytes()
            for i, (a, b) in enumerate(zip(w.bounds, w.bounds[1:], strict=False)):
                parts = data[a:b].split()
                texts.append(b" ".join(compress(parts, keep[w.first[i] : w.first[i + 1]].tolist()) if i in repeats else parts))
            columns = [pa.array(c) for c in (begin - w.first[runs[:, 0]], length, period)]
            offsets = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "runs": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
            })

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        shorten, "doc_id bigint, runs array<struct<start bigint, length bigint, period bigint>>, text string"
    )
