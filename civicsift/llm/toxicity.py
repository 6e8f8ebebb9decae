"""Toxicity scores: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Features are a text's distinct words, word pairs and pairs with one word skipped,
hashed into a table of fixed size.  FTRL-Proximal gives each weight its own
learning rate, so rare words learn fast, and its L1 penalty keeps most weights at
exactly zero.  What is left is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.tokens import PUNCTUATION, mix, slices, words

FEATURE_BITS = 22
TRAINING_ROWS = 16_000  # labelled documents used for training, about; all if there are fewer
EPOCHS = 5
ALPHA, BETA, L1, L2 = 10.0, 1.0, 8.0, 1.0
TOXIC_WEIGHT = 3.0  # toxic examples are the rarer kind, so each counts more


def features(texts: pa.Array) -> list[np.ndarray]:
    """Distinct feature numbers of each text; feature 0 is the intercept."""
    w = words(texts, PUNCTUATION)
    h, text = w.hashes, np.repeat(np.arange(len(texts)), np.diff(w.first))
    found, owner = [h], [text]
    for gap in (1, 2):
        pair = mix(h[:-gap] * np.uint64(2 * gap + 1) + mix(h[gap:]))
        same = text[gap:] == text[:-gap]
        found.append(pair[same])
        owner.append(text[gap:][same])
    number = np.concatenate(found) >> np.uint64(64 - FEATURE_BITS) | np.uint64(1)
    both = np.unique(np.concatenate(owner).astype(np.uint64) << np.uint64(FEATURE_BITS) | number)
    cuts = np.searchsorted(both, np.arange(1, len(texts), dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return np.split((both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), cuts)


def _probability(z: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


class FtrlProximal:
    """Logistic regression on sets of features, one example at a time."""

    def __init__(self) -> None:
        self.z = np.zeros(1 << FEATURE_BITS)
        self.n = np.zeros(1 << FEATURE_BITS)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * L1 - z
        return np.where(np.abs(z) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = (float(_probability(w.sum())) - label) * (TOXIC_WEIGHT if label else 1.0)
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / ALPHA * w
        self.n[at] = n + error * error


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Learn from labelled documents; returns the numbers and values of the weights that aren't zero.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; rows with NULLs are passed
    over).  About ``training_rows`` of them are used, chosen by a hash of doc_id,
    so one task can hold their features.
    """
    labels = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    share = min(1.0, training_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"),
                                   "features": pa.array(features(batch.column("text")), pa.list_(pa.int32()))})

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        model, rows = FtrlProximal(), table.column("features").combine_chunks()
        toxic, at = table.column("toxic").to_numpy(), rows.offsets.to_numpy()
        found, intercept = rows.values.to_numpy(), np.zeros(1, dtype=np.int32)
        for epoch in range(EPOCHS):
            for i in np.random.default_rng(epoch).permutation(np.argsort(table.column("doc_id").to_numpy(), kind="stable")):
                model.learn(np.concatenate([intercept, found[at[i] : at[i + 1]]]), int(toxic[i]))
        used = np.flatnonzero(np.abs(model.z) > L1)
        return pa.table({"feature": used.astype(np.int32), "weight": model.weights(used)})

    # ``chosen`` is bounded by training_rows, so it can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id")
    fitted = (
        rows.mapInArrow(read, "doc_id bigint, toxic int, features array<int>")
        .groupBy().applyInArrow(fit, "feature int, weight double").toPandas()
    )
    return fitted["feature"].to_numpy(dtype=np.int64), fitted["weight"].to_numpy(dtype=np.float64)


def scorer(used: np.ndarray, values: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    """A function that scores texts with the given weights."""

    def score(texts: pa.Array) -> np.ndarray:
        weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        weights[used] = values
        sums = np.array([weights[0] + weights[f].sum() for f in features(texts)], dtype=np.float64)
        return _probability(sums) if len(used) else np.zeros(len(sums))

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document by a model learned from ``labels``.

    ``docs`` needs ``doc_id`` and ``text``; nothing else of it is used.  Returns
    one row per row of ``docs``: ``doc_id`` and ``score``, the probability from 0
    to 1 that its text is toxic.  A NULL or empty text gets the score of the
    intercept alone.  Without any labels every score is 0.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    score = scorer(*train(docs, labels, training_rows))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": score(batch.column("text"))})

    return docs.mapInArrow(scores, "doc_id bigint, score double")


def remove_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores under ``threshold``."""
    score = scorer(*train(docs, labels, training_rows))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(score(batch.column("text")) < threshold))

    return docs.mapInArrow(keep, docs.schema)
