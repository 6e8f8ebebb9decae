"""Quality rules: keep documents whose text compresses neither too well nor too badly.

Repetitive text compresses far better than prose, and noise (keys, encoded data,
random characters) far worse.  The ratio of raw to zstandard size is taken over
the whole document and over fixed chunks, so that a bad passage inside a long
document shows too.  Short texts compress less than long ones of the same kind:
each length has its own band of accepted ratios.  A few counted rules
(repetition, length) come first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from civicsift.llm.tokens import NEW_LINE, shingles, slices, words

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 1024
LEVEL = 3

#: Share of chunks that may lie outside their band, for texts of at least so many bytes.
MAX_BAD_CHUNKS = ((0, 0.0), (8192, 0.125), (65536, 0.05))

#: Accepted compression ratios (lowest, highest) for texts of at least so many bytes.
BANDS = ((0, 0.0, 3.0), (256, 1.1, 3.2), (1024, 1.4, 3.5), (4096, 1.5, 3.8), (16384, 1.6, 4.2), (65536, 1.6, 4.6))

_LIMITS = np.array(BANDS)
_MAX_BAD = np.array(MAX_BAD_CHUNKS)


def in_band(size: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Whether texts of ``size`` bytes have an accepted compression ratio."""
    band = _LIMITS[np.searchsorted(_LIMITS[:, 0], size, side="right") - 1]
    return (ratio >= band[:, 1]) & (ratio <= band[:, 2])


def few_bad_chunks(size: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Whether texts of ``size`` bytes may have a share ``bad`` of chunks outside their band."""
    return bad <= _MAX_BAD[np.searchsorted(_MAX_BAD[:, 0], size, side="right") - 1, 1]


def _ratios(data: memoryview, compress: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Compression ratio of a text, and the share of its chunks outside their band.

    The last chunk ends with the text and may overlap the one before; a text
    shorter than a chunk is one itself.
    """
    size = len(data)
    if size == 0:
        return 0.0, 0.0
    ratio = size / len(compress.compress(data))
    length = min(size, CHUNK_BYTES)
    starts = [*range(0, size - length, CHUNK_BYTES), size - length]
    chunks = np.array([length / len(compress.compress(data[i : i + length])) for i in starts])
    return ratio, float((~in_band(np.full(len(chunks), length), chunks)).mean())


def _repeated_words(w, size: int) -> np.ndarray:
    """Per text, the words that lie in a window of ``size`` words found more than once in it."""
    windows, first = shingles(w, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((windows, text))
    same = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    begin = (w.first[text] + np.arange(len(windows)) - first[text])[again]
    depth = np.zeros(len(w.hashes) + 1, dtype=np.int64)
    np.add.at(depth, begin, 1)
    np.add.at(depth, begin + size, -1)
    return _per_text(np.cumsum(depth)[:-1] > 0, w.first)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts, compression ratio and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in a window of eight that occurs more than once),
    ``base_failed`` (under 20 words, or over 30 % of them repeated), ``ratio``,
    ``bad_chunks`` (share of chunks outside their band) and ``kept``.

    Words end at ASCII white space.  A NULL or empty text has zero counts, ratio
    0 and isn't kept.
    """
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True

    def rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=LEVEL)
        for batch in slices(batches):
            w = words(batch.column("text"), keep_case=True)
            n_words = np.diff(w.first)
            lines = words(batch.column("text"), NEW_LINE, keep_case=True)
            with_word = np.searchsorted(w.starts, lines.ends) > np.searchsorted(w.starts, lines.starts)
            text = np.repeat(np.arange(batch.num_rows), np.diff(lines.first))[with_word]
            distinct = np.unique(np.stack([text.astype(np.uint64), lines.hashes[with_word]]), axis=1)[0]
            dup_lines = np.bincount(text, minlength=batch.num_rows) - np.bincount(
                distinct.astype(np.int64), minlength=batch.num_rows)
            starts_char = (w.data & 0xC0) != 0x80  # no continuation byte of UTF-8
            blank = np.isin(w.data, np.array([9, 10, 11, 12, 13, 32], dtype=np.uint8))
            repeated = _repeated_words(w, WINDOW_WORDS)
            view = memoryview(np.ascontiguousarray(w.data))
            found = [_ratios(view[a:b], compress) for a, b in zip(w.bounds, w.bounds[1:], strict=False)]
            ratio, bad = np.array(found).reshape(-1, 2).T
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": n_words, "word_chars": _per_text(starts_char & ~blank, w.bounds),
                "n_symbols": _per_text(symbol[w.data], w.bounds), "n_dup_lines": dup_lines,
                "n_repeat_words": repeated, "base_failed": failed, "ratio": ratio, "bad_chunks": bad,
                "kept": ~failed & in_band(np.diff(w.bounds), ratio) & few_bad_chunks(np.diff(w.bounds), bad),
            })

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        rules,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, ratio double, bad_chunks double, kept boolean",
    )
