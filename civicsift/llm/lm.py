"""Language-model scores by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word
before it, how often it occurs at all, and a floor for unseen words.  How much
each counts depends on how often the word before was seen: contexts fall into
buckets by frequency, and each bucket has its own weights.  Expectation-
maximisation finds them on held-out texts, whose own counts are taken out of the
tables first.

The tables grow with the corpus, so they are never gathered in one place.  Texts
are cut into blocks.  A block asks for the counts of its distinct words and word
pairs once, split over shards by key; a shard adds up what all blocks have and
answers each block in the order it asked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.session import stored
from civicsift.llm.tokens import mix, signed, slices, words

BLOCK_WORDS = 1 << 20  # words in a block, about; a longer text has its own
SHARD_WORDS = 1 << 22  # words of the corpus for each shard of the tables
HELD_OUT_EVERY = 10  # one training text of so many finds the weights
BUCKETS = 24  # context frequencies by powers of two
EM_ROUNDS = 30
_STEPS = 8  # probabilities are told apart by an eighth of a power of two to find the weights
_NEVER = 255

#: The token after each text, which is also the context of the next text's first word.
END = np.uint64(0x1D8AF066F8F6C5AD)
_PAIR = np.uint64(0x9E3779B97F4A7C15)

_BLOCKS = "block bigint, tuning boolean, doc_ids array<bigint>, training array<boolean>, sizes binary, vocabulary binary, codes binary"


class Keys(NamedTuple):
    """What a block asks for."""

    keys: np.ndarray  # uint64, sorted; even for words, odd for pairs
    word: np.ndarray  # for each token, the place of its word among the keys
    context: np.ndarray  # of the word before it
    pair: np.ndarray  # and of both


def _block_keys(vocabulary: np.ndarray, codes: np.ndarray) -> Keys:
    before = np.concatenate([codes[-1:], codes[:-1]])  # the last code is the end's
    pairs, pair_of = np.unique(before.astype(np.uint64) << np.uint64(32) | codes, return_inverse=True)
    left, right = vocabulary[(pairs >> np.uint64(32)).astype(np.int64)], vocabulary[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    keys = np.concatenate([mix(vocabulary) & ~np.uint64(1), mix(left * _PAIR + mix(right)) | np.uint64(1)])
    order = np.argsort(keys, kind="stable")
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.arange(len(keys))
    return Keys(keys[order], place[codes], place[before], place[len(vocabulary) + pair_of])


def _numbers(value: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(value, dtype=kind)


def _read_block(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _numbers(row["vocabulary"], "<u8"), _numbers(row["codes"], "<u4"), _numbers(row["sizes"], "<i8")


def text_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """Texts as word codes, many to a row; held-out training texts have rows of their own."""

    def block(number: int, tuning: bool, ids: list, train: list, hashes: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        return pa.record_batch({
            "block": [TaskContext.get().partitionId() << 32 | number], "tuning": [tuning],
            "doc_ids": pa.array([ids], pa.list_(pa.int64())), "training": pa.array([train], pa.list_(pa.bool_())),
            "sizes": pa.array([np.array([len(h) for h in hashes], dtype="<i8").tobytes()], pa.binary()),
            "vocabulary": pa.array([vocabulary.astype("<u8").tobytes()], pa.binary()),
            "codes": pa.array([codes.astype("<u4").tobytes()], pa.binary()),
        })

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks = {False: ([], [], []), True: ([], [], [])}
        size, number = {False: 0, True: 0}, 0
        for batch in slices(batches):
            w = words(batch.column("text"))
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("training").to_pylist(),
                       batch.column("tuning").to_pylist(), w.first, w.first[1:], strict=False)
            for doc_id, train, tuning, a, b in rows:
                for values, value in zip(open_blocks[tuning], (doc_id, train, np.append(w.hashes[a:b], END)), strict=True):
                    values.append(value)
                size[tuning] += b - a + 1
                if size[tuning] >= BLOCK_WORDS:
                    yield block(number, tuning, *open_blocks[tuning])
                    open_blocks[tuning], size[tuning], number = ([], [], []), 0, number + 1
        for tuning, values in open_blocks.items():
            if size[tuning]:
                yield block(number, tuning, *values)
                number += 1

    train = F.coalesce(training, F.lit(False))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT_EVERY)) == 0
    return stored(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", train.alias("training"),
                    (train & held_out).alias("tuning")).mapInArrow(blocks, _BLOCKS),
        "text-blocks",
    )


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Add up the counts of a shard; sums over the corpus take eight bytes."""
    sets = [_numbers(k, "<u8") for k in table.column("keys").to_pylist()]
    counts = np.concatenate([_numbers(c, "<u4") for c in table.column("counts").to_pylist()])
    tuning, sizes = table.column("tuning").to_pylist(), [len(k) for k in sets]
    distinct, of = np.unique(np.concatenate(sets), return_inverse=True)
    total = np.bincount(of, weights=counts)
    others = total - np.bincount(of, weights=counts * np.repeat(tuning, sizes))
    cuts = np.cumsum([0, *sizes])
    a_word = (distinct & np.uint64(1)) == 0
    as_bytes = lambda values, a, b: values[of[a:b]].astype("<u8").tobytes()
    spans = list(zip(tuning, cuts, cuts[1:], strict=False))
    return pa.table({
        "shard": table.column("shard"), "block": table.column("block"), "tuning": table.column("tuning"),
        "counts": pa.array([as_bytes(total, a, b) for _, a, b in spans], pa.binary()),
        "others": pa.array([as_bytes(others, a, b) if t else None for t, a, b in spans], pa.binary()),
        "n_tokens": np.full(len(spans), int(total[a_word].sum())),
        "n_other_tokens": np.full(len(spans), int(others[a_word].sum())),
        "n_distinct": np.full(len(spans), int((total[a_word] > 0).sum())),
    })


def count_answers(blocks: DataFrame, shards: int) -> DataFrame:
    """Counts of every block's keys over all training texts.

    ``counts`` has them in the order of the block's keys within the shard,
    ``others`` without the held-out texts (for their blocks only).
    """

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary, codes, sizes = _read_block(row)
                asked = _block_keys(vocabulary, codes)
                learned = np.repeat(np.array(row["training"]), sizes)
                counts = np.bincount(asked.word[learned], minlength=len(asked.keys))
                counts += np.bincount(asked.pair[learned], minlength=len(asked.keys))
                cuts = np.searchsorted((asked.keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
                spans = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                yield pa.record_batch({
                    "shard": pa.array([s for s, _, _ in spans], pa.int32()),
                    "block": [row["block"]] * len(spans), "tuning": [row["tuning"]] * len(spans),
                    "keys": pa.array([asked.keys[a:b].astype("<u8").tobytes() for _, a, b in spans], pa.binary()),
                    "counts": pa.array([counts[a:b].astype("<u4").tobytes() for _, a, b in spans], pa.binary()),
                })

    return stored(
        blocks.mapInArrow(ask, "shard int, block bigint, tuning boolean, keys binary, counts binary")
        .groupBy("shard")
        .applyInArrow(_answer, "shard int, block bigint, tuning boolean, counts binary, others binary, "
                               "n_tokens bigint, n_other_tokens bigint, n_distinct bigint"),
        "counts",
    )


def _estimates(asked: Keys, counts: np.ndarray, n_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: bucket of its context, share after its context, share of all tokens."""
    context = counts[asked.context].astype(np.float64)
    pair = np.divide(counts[asked.pair], context, out=np.zeros(len(context)), where=context > 0)
    bucket = np.minimum(np.frexp(context)[1], BUCKETS - 1)
    return bucket, pair, counts[asked.word] / max(n_tokens, 1)


def _in_order(table: pa.Table, column: str) -> np.ndarray:
    table = table.sort_by("shard")
    return np.concatenate([_numbers(c, "<u8") for c in table.column(column).to_pylist()])


def mixture_weights(blocks: DataFrame, answers: DataFrame, n_tokens: int, n_distinct: int) -> np.ndarray:
    """Weights of pair, word and floor estimates for each bucket, found on the held-out texts.

    The driver receives counts of rounded estimates, a table of bounded size.
    """

    def tally(key: tuple, block: pa.Table, counts: pa.Table) -> pa.Table:
        vocabulary, codes, _ = _read_block(block.to_pylist()[0])
        estimates = _estimates(_block_keys(vocabulary, codes), _in_order(counts, "others"), n_tokens)
        rounded = [np.minimum(-_STEPS * np.log2(np.maximum(p, 1e-12)), _NEVER).round().astype(np.int64) for p in estimates[1:]]
        code, n = np.unique(estimates[0].astype(np.int64) << 16 | rounded[0] << 8 | rounded[1], return_counts=True)
        return pa.table({"code": code, "n": n})

    found = (
        blocks.where("tuning").groupBy("block").cogroup(answers.where("tuning").groupBy("block"))
        .applyInArrow(tally, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    )
    weights = np.full((BUCKETS, 3), 1 / 3)
    code, n = found["code"].to_numpy(dtype=np.int64), found["n"].to_numpy(dtype=np.float64)
    rounded = np.stack([code >> 8 & 255, code & 255], axis=1)
    p = np.column_stack([np.where(rounded == _NEVER, 0, 2.0 ** (-rounded / _STEPS)), np.full(len(code), 1 / (n_distinct + 1))])
    for _ in range(EM_ROUNDS):
        share = weights[code >> 16] * p
        share *= (n / share.sum(axis=1))[:, None]
        for k in range(3):
            weights[:, k] = np.bincount(code >> 16, weights=share[:, k], minlength=BUCKETS) + 1e-3
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def text_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Log probability of every text under a model learned from the ``training`` rows.

    ``docs`` needs ``doc_id`` and ``text``; ``training`` is a condition on its
    columns (NULL counts as false).  Returns one row per row of ``docs``:
    ``doc_id``, ``n_tokens`` (words, and one end of text), ``n_known`` (those seen
    in training), ``train_tokens``, ``base_score`` (log10 probability by word
    counts with one added to each) and ``score`` (log10 probability by the model).

    Words end at ASCII white space and are compared without case of A-Z.  A NULL
    or empty text is its end alone.  Without training rows all words are unseen.
    """
    blocks = text_blocks(docs, training)
    size = blocks.agg(F.sum(F.octet_length("codes").cast("bigint")).alias("n")).first()["n"] or 0
    answers = count_answers(blocks, int(size // 4 // SHARD_WORDS + 1))
    per_shard = answers.select("shard", "n_tokens", "n_other_tokens", "n_distinct").distinct()
    totals = per_shard.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per_shard.columns[1:]]).first()
    n_tokens, n_distinct = totals["n_tokens"], totals["n_distinct"]
    weights = mixture_weights(blocks, answers, totals["n_other_tokens"], n_distinct)

    def score(key: tuple, block: pa.Table, counts: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        vocabulary, codes, sizes = _read_block(row)
        asked, found = _block_keys(vocabulary, codes), _in_order(counts, "counts")
        bucket, pair, word = _estimates(asked, found, n_tokens)
        mixed = weights[bucket, 0] * pair + weights[bucket, 1] * word + weights[bucket, 2] / (n_distinct + 1)
        c = found[asked.word].astype(np.float64)
        first = np.cumsum(sizes) - sizes
        per_text = lambda values: np.add.reduceat(values, first)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": sizes,
            "n_known": per_text((c > 0).astype(np.int64)), "train_tokens": np.full(len(sizes), n_tokens),
            "base_score": per_text(np.log10((c + 1) / (n_tokens + n_distinct + 1))), "score": per_text(np.log10(mixed)),
        })

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
