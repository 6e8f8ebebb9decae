"""Collocations: phrases whose words occur together far more often than by chance.

Phrases are counted in the manner of a HAT-trie.  A phrase's key starts with a few
bits of its first word's id, then of its second word's, and goes on with a hash of
the whole phrase, so the order of keys is that of a shallow trie of word ids.  Each
task counts in containers under that trie.  A container that grows too large bursts
into smaller ones a level down.  When a task holds too much, its largest subtrees
are spilled as sorted runs, and the runs of each prefix are merged in Spark.

Longer phrases follow level by level: a phrase can only be frequent if the phrases
without its last and without its first word are.  With each phrase goes a mark of one
text that has it, so that its words are later read from there and not once per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsift.llm.common import key_filter, may_contain
from civicsift.llm.tokens import Words, mix, signed, slices, words
from civicsift.session import stored

MIN_COUNT = 100
MAX_WORDS = 5
PER_LANG = 2000

#: Bytes that end a piece of text, across which no phrase goes, and those that end a word.
PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
WORD_END = PIECE_END.copy()
WORD_END[list(b" \t")] = True

CELL_BITS = 6  # bits of a word's id on each level of the trie
BURST = 1 << 16  # phrases in a container
HELD = 1 << 22  # phrases that a task holds at a time
RUN_ENTRIES = 1 << 21  # phrases merged at a time, about

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


Run = tuple[np.ndarray, np.ndarray, np.ndarray]  # keys, counts and texts


def _summed(keys: np.ndarray, counts: np.ndarray, texts: np.ndarray) -> Run:
    """Distinct keys in order, with the sums of their counts and one of their texts."""
    if len(keys) == 0:
        return keys, counts, texts
    order = np.argsort(keys, kind="stable")  # quick on runs that are sorted already
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first), texts[order[first]]


def _marks(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """A hash of a phrase and a text together."""
    return mix(keys ^ mix(texts.astype(np.uint64)))


class PhraseTrie:
    """Counts by key, in containers under the leading bits of the keys."""

    def __init__(self, burst: int = BURST, held: int = HELD):
        self.burst, self.limit, self.held = burst, held, 0
        self.begins, self.depths = [0], [0]  # first key and number of leading bits of each container
        self.parts: list[list[Run]] = [[]]

    def _pack(self, i: int) -> int:
        """Sum up the additions to container ``i``; returns how many keys it has."""
        if len(self.parts[i]) > 1:
            before = sum(len(run[0]) for run in self.parts[i])
            self.parts[i] = [_summed(*map(np.concatenate, zip(*self.parts[i], strict=True)))]
            self.held -= before - len(self.parts[i][0][0])
        return sum(len(run[0]) for run in self.parts[i])

    def _split(self, i: int) -> None:
        """Burst container ``i`` into those of the next level."""
        run, depth = self.parts[i][0], self.depths[i] + CELL_BITS
        begins = [self.begins[i] + (cell << 64 - depth) for cell in range(1 << CELL_BITS)]
        cuts = np.searchsorted(run[0], np.array(begins[1:], dtype=np.uint64))
        self.parts[i : i + 1] = [[x] for x in zip(*(np.split(column, cuts) for column in run), strict=True)]
        self.begins[i : i + 1], self.depths[i : i + 1] = begins, [depth] * len(begins)

    def add(self, keys: np.ndarray, texts: np.ndarray) -> None:
        """Count one more occurrence of each key; ``texts`` are the marks of the texts they are from."""
        keys, counts, texts = _summed(keys, np.ones(len(keys), dtype=np.int64), texts)
        self.held += len(keys)
        cuts = np.searchsorted(keys, np.array(self.begins + [(1 << 64) - 1], dtype=np.uint64))
        cuts[-1] = len(keys)
        for i in reversed(range(len(self.parts))):  # a burst only moves later containers
            if cuts[i] < cuts[i + 1]:
                part = slice(cuts[i], cuts[i + 1])
                self.parts[i].append((keys[part], counts[part], texts[part]))
                added = sum(len(run[0]) for run in self.parts[i][1:])
                if added > max(self.burst // 4, len(self.parts[i][0][0])) and self._pack(i) > self.burst:
                    if self.depths[i] < 2 * CELL_BITS:
                        self._split(i)

    def spill(self, everything: bool = False) -> Iterator[Run]:
        """Take out the largest subtrees as sorted runs, until half of what may be held is free."""
        if not everything and self.held <= self.limit:
            return
        size = [self._pack(i) for i in range(len(self.parts))]
        for i in sorted(range(len(size)), key=size.__getitem__, reverse=True):
            if size[i] == 0 or not everything and self.held <= self.limit // 2:
                return
            yield self.parts[i][0]
            self.parts[i], self.held = [], self.held - size[i]


class Phrases:
    """The words of a batch of texts, and keys of their phrases of any length."""

    def __init__(self, batch: pa.RecordBatch):
        self.words: Words = words(batch.column("text"), WORD_END)
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        ids = np.array([zlib.crc32(x.encode()) for x in self.langs], dtype=np.uint64)
        self.lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(self.words.first))
        self.ids = mix(self.words.hashes + mix(ids)[self.lang] if len(self.lang) else self.words.hashes)
        ends = np.cumsum(PIECE_END[self.words.data])
        text = np.repeat(np.arange(batch.num_rows), np.diff(self.words.first))
        self.piece = ends[self.words.starts] + text if len(text) else text
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.words.hashes)])[self.words.first]
        self.text = (mix(np.diff(sums)) >> np.uint64(48)).astype(np.uint16)[text]  # for each word a mark of its text

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Key of the ``size`` words from each word on, and whether they are in one piece."""
        n = max(len(self.ids) - size + 1, 0)
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            rolled = mix(rolled * _SPREAD + self.ids[k : k + n])
        bits, rest = np.uint64(64 - CELL_BITS), np.uint64(2 * CELL_BITS)
        second = self.ids[1 : n + 1] if size > 1 else self.ids[:n] << np.uint64(CELL_BITS)
        cells = (self.ids[:n] >> bits) << bits | (second >> bits) << np.uint64(64 - 2 * CELL_BITS)
        return cells | rolled >> rest, self.piece[:n] == self.piece[size - 1 :][:n]


def _frequent(docs: DataFrame, size: int, shorter: np.ndarray | None, min_count: int, parts: int) -> DataFrame:
    """``key``, ``f`` and ``mark`` (with a text that has it) of all phrases of ``size`` words that occur ``min_count`` times.

    ``shorter`` is a filter with the frequent phrases of one word less.  The trie's order
    is cut into ``parts`` ranges, a power of two, each of which is merged on its own.
    """
    shift = np.uint64(64 - (parts.bit_length() - 1))

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def spilled(everything: bool) -> Iterator[pa.RecordBatch]:
            for keys, counts, texts in trie.spill(everything):
                part = (keys >> shift).astype(np.int64) if parts > 1 else np.zeros(len(keys), dtype=np.int64)
                begin = np.flatnonzero(np.diff(part, prepend=-1))
                columns = {"keys": keys, "counts": counts.astype(np.uint32), "texts": texts}
                cut = {k: pa.array([x.tobytes() for x in np.split(v, begin[1:])], pa.binary()) for k, v in columns.items()}
                yield pa.record_batch({"part": part[begin]} | cut)

        for batch in slices(batches):
            phrases = Phrases(batch)
            keys, whole = phrases.keys(size)
            if shorter is not None:
                known = may_contain(shorter, phrases.keys(size - 1)[0])
                whole &= known[:-1] & known[1:] if len(known) else whole
            trie.add(keys[whole], phrases.text[: len(keys)][whole])
            yield from spilled(False)
        yield from spilled(True)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        kinds = {"keys": np.uint64, "counts": np.uint32, "texts": np.uint16}
        keys, counts, texts = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in kinds.items())
        keys, counts, texts = _summed(keys, counts.astype(np.int64), texts)
        often = counts >= min_count
        keys = keys[often]
        return pa.table({"key": signed(keys), "f": counts[often], "mark": signed(_marks(keys, texts[often]))})

    return stored(
        docs.mapInArrow(runs, "part bigint, keys binary, counts binary, texts binary")
        .groupBy("part").applyInArrow(merge, "key bigint, f bigint, mark bigint"),
        "frequent-phrases",
    )


def _named(docs: DataFrame, wanted: np.ndarray, max_words: int) -> DataFrame:
    """Language, words and parts of phrases, read where a key filter has the phrase and the text together.

    ``cuts`` are the keys of the first k words and of the rest, for each k.
    """

    def names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            phrases = Phrases(batch)
            w, data = phrases.words, phrases.words.data.tobytes().lower()
            keys = {size: phrases.keys(size) for size in range(1, max_words + 1)}
            rows = []
            for size in range(2, max_words + 1):
                own, whole = keys[size]
                at = np.flatnonzero(whole & may_contain(wanted, _marks(own, phrases.text[: len(own)])))
                _, once = np.unique(own[at], return_index=True)
                for i in at[once].tolist():
                    if (key := int(own[i])) not in seen:
                        seen.add(key)
                        text = b" ".join(data[w.starts[j] : w.ends[j]] for j in range(i, i + size)).decode()
                        cuts = [(keys[k][0][i], keys[size - k][0][i + k]) for k in range(1, size)]
                        left, right = np.array(cuts, dtype=np.uint64).view(np.int64).T.tolist()
                        rows.append((np.uint64(key).astype(np.int64), phrases.langs[phrases.lang[i]], text, left, right))
            if rows:
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                      names=["key", "lang", "phrase", "lefts", "rights"])

    return docs.mapInArrow(names, "key bigint, lang string, phrase string, lefts array<bigint>, rights array<bigint>")


def _word_totals(docs: DataFrame) -> DataFrame:
    """``lang`` and ``n``, the number of all words of the language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"lang": batch.column("lang"), "n": np.diff(words(batch.column("text"), WORD_END).first)})

    return docs.mapInArrow(count, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, per_lang: int = PER_LANG
) -> DataFrame:
    """The strongest collocations of each language.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored.  A NULL language counts as ``und``, a
    NULL text as empty.  Texts are compared without case of A-Z and cut at line ends and ``.,;:!?``; words
    end at blanks and tabs.  Phrases of two to ``max_words`` words that occur ``min_count`` times, overlaps
    included, are candidates.

    Cut after its first k words, a phrase has the score ``floor(1000 * a * n / (l * r))``, with ``a``, ``l``
    and ``r`` the counts of the phrase and its two parts and ``n`` all words of the language.  The cut with
    the lowest score counts, the first of equals.  A phrase that only occurs inside one longer candidate is
    dropped.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``: the first
    ``per_lang`` of each language by score, count and phrase.  An empty table gives none.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    totals = stored(_word_totals(docs), "word-totals")
    total = totals.agg(F.sum("n")).first()[0] or 0
    parts = 1 << max(total // RUN_ENTRIES, 63).bit_length()
    levels = [_frequent(docs, 1, None, min_count, parts)]
    while len(levels) < max_words and not levels[-1].isEmpty():
        levels.append(_frequent(docs, len(levels) + 1, key_filter(levels[-1]), min_count, parts))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    found = stored(
        _named(docs, key_filter(counts, "mark"), max_words).dropDuplicates(["key"])
        .join(counts.select("key", F.col("f").alias("a")), "key"),
        "candidates",
    )
    inside = (  # phrases one word shorter, with the count of the most frequent that holds them
        found.where(F.size("lefts") > 1)
        .select(F.explode(F.array(F.element_at("lefts", -1), F.element_at("rights", 1))).alias("key"), "a")
        .groupBy("key").agg(F.max("a").alias("around"))
    )
    whole = found.join(inside, "key", "left").where("around IS NULL OR around < a")
    cuts = (
        whole.select("key", "lang", "phrase", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("k", "cut"))
        .join(counts.select(F.col("key").alias("left"), F.col("f").alias("l")), F.col("cut.lefts") == F.col("left"))
        .join(counts.select(F.col("key").alias("right"), F.col("f").alias("r")), F.col("cut.rights") == F.col("right"))
        .join(totals, "lang")
    )
    exact = [f"CAST({c} AS DECIMAL(19, 0))" for c in "anlr"]
    score = F.expr(f"(1000 * {exact[0]} * {exact[1]}) DIV ({exact[2]} * {exact[3]})")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("key", "lang", "phrase", "a", "n").agg(best.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_lang)
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
