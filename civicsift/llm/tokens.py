"""Words and shingles of whole texts as 64-bit hashes, computed in numpy on Arrow batches.

The operators of this package compare texts by their words.  Hashing a batch of
texts at once keeps the cost near the cost of reading them, and the hashes of a
word are the same in every task, so Spark can group and join on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # bytes of text handed to an operator at a time

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# For a word with k bytes left, the bytes of an 8-byte load that belong to it.
_LOAD_MASK = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)

#: Bytes that end a word: ASCII white space.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that end a word: every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Bytes that end a line.
NEW_LINE = np.zeros(256, dtype=bool)
NEW_LINE[10] = True


class Words(NamedTuple):
    """Words of a batch of texts, in order."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # int64, index of each text's first word; one more at the end
    starts: np.ndarray  # int64, byte at which each word starts in ``data``
    ends: np.ndarray  # int64, byte after each word
    data: np.ndarray  # uint8, the bytes of all texts
    bounds: np.ndarray  # int64, first byte of each text; one more at the end


def words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE, keep_case: bool = False) -> Words:
    """Hash the words of ``texts``; a NULL text has none.

    A word is a maximal run of bytes outside ``breaks``.  ASCII letters are
    compared without case unless ``keep_case`` is set.
    """
    data, bounds = text_bytes(texts)
    n = len(data)
    inside = ~breaks[data]
    begins = np.zeros(n + 1, dtype=bool)
    begins[bounds] = True
    begins[n] = True
    before = np.empty(n + 1, dtype=bool)  # the byte before is no part of the same word
    before[0], before[1:] = True, ~inside
    before |= begins
    starts = np.flatnonzero(inside & before[:-1])
    after = np.empty(n, dtype=bool)
    after[:-1], after[-1:] = ~inside[1:], True
    after |= begins[1:]
    ends = np.flatnonzero(inside & after) + 1
    hashes = _hash_spans(data if keep_case else _LOWER[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span, eight at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    loads = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    h = (loads[starts] & _LOAD_MASK[np.minimum(left, 8)]) + left.astype(np.uint64) * _MIX
    longer = np.flatnonzero(left > 8)
    at = starts
    while len(longer):
        h[longer] = mix(h[longer])
        at, left = at + 8, left - 8
        h[longer] += loads[at[longer]] & _LOAD_MASK[np.minimum(left[longer], 8)]
        longer = longer[left[longer] > 8]
    return mix(h)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) else b"")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def shingles(w: Words, size: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's run hashes start.

    With ``whole``, a text of fewer words (but at least one) gets one hash of
    its whole sequence; otherwise it has none.
    """
    h, first = w.hashes, w.first
    n = np.diff(first)
    counts = np.maximum(n - size + 1, 0)
    rolled = np.zeros(max(len(h) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        rolled = rolled * _MIX + h[k : k + len(rolled)]
    keep = np.repeat(first[:-1], counts) + ranks(counts)
    out = mix(rolled[keep])
    if whole:
        short = np.flatnonzero((n > 0) & (n < size))
        if len(short):
            extra = np.zeros(len(short), dtype=np.uint64)
            for k in range(size - 1):
                has = n[short] > k
                extra[has] = extra[has] * _MIX + h[first[short[has]] + k]
            at = np.concatenate([[0], np.cumsum(counts)])[short]
            out = np.insert(out, at, mix(extra + n[short].astype(np.uint64)))
            counts[short] = 1
    return out, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def ranks(counts: np.ndarray) -> np.ndarray:
    """0..c-1 for each c of ``counts``, one after the other."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about SLICE_BYTES of text, or one text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def signed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's bigint."""
    return h.view(np.int64)
