"""The corpus operators applied to a folder of tables, one function each.

``folder`` holds ``documents.parquet`` and, where needed, ``labels.parquet``,
``benchmark.parquet`` and ``pages.parquet``.  Every function reads all rows and returns one row per
document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.llm import (
    collocations, decontaminate, licenses, linededup, lm, neardups, packing, periodic, pii, quality, tokenfiles, toxicity, wrappers,
)
from civicsift.session import work_folder

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _share(parts: int) -> Column:
    """A fixed part, from 0, of all documents by their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License labels and the places of common license phrases."""
    return licenses.license_scan(_table(spark, folder, "documents")).drop("detections")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities under a model learned from six sevenths of the documents."""
    docs = _table(spark, folder, "documents")
    scores = lm.text_scores(docs, _share(7) != 2)
    return scores.select("doc_id", (_share(7) == 2).alias("held_out"), *scores.columns[1:])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of personal data."""
    found = pii.personal_data(_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Places of all documents in sequences of 2,048 tokens, one row per piece."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer(tokenizer))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line."""
    return linededup.dedup_lines(_table(spark, folder, "documents")).select("doc_id", "removed_lines", "text")


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write compressed token files and read every document back from them."""
    path = work_folder(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, folder, "documents"), path, _tokenizer(tokenizer))
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of a model learned from four fifths of the labelled documents."""
    labels = _table(spark, folder, "labels").where(_share(5) != 0)
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_share(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression ratios and the verdict of the quality rules."""
    return quality.quality_rules(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return neardups.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, threshold_percent=90)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of ``docs``: their number, the longest one, and digests of all runs and of the shortened text."""
    found = periodic.periodic_runs(docs)
    longest = F.array_max(F.transform(
        "runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))
    ))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.finer")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.expr('1000 * longest.length DIV -longest.finer').alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
