"""Ranked full-text search: the best documents for many searches at once, by BM25.

A document scores for each distinct lexeme of a search that it holds: more for a rare
lexeme, more if it is repeated (with falling returns), less in a long document.  Only
words that some search asks for are counted per document; everything else about the
corpus goes into three statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsift.functions.tokenize import STOP_WORDS, is_alpha, tokens
from civicsift.operators.fulltext import lexemes_by_key, stem_vocabulary
from civicsift.session import stored

SATURATION = 1.2  # how soon repeats of a lexeme stop to add
LENGTH_WEIGHT = 0.75  # how much a document's length counts
DECIMALS = 6


def lexeme_counts(documents: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each document holds each ``wanted`` lexeme, and the number of lexemes of all documents.

    Returns (doc_id, lexeme, f, length) for what occurs, and (doc_id, length) for every document.
    """
    words = F.filter(tokens("text"), lambda w: ~w.isin(*STOP_WORDS))
    texts = stored(documents.select("doc_id", words.alias("words")), "document-words")
    distinct = texts.select(F.explode("words").alias("word")).distinct()
    stems = stem_vocabulary(distinct.where(is_alpha(F.col("word"))))
    vocabulary = stems.unionByName(distinct.where(~is_alpha(F.col("word"))).withColumn("lexeme", F.col("word")))
    asked = stored(vocabulary.join(wanted.select("lexeme").distinct(), "lexeme"), "searched-words")
    length = F.size("words").alias("length")
    counts = (
        texts.select("doc_id", length, F.explode("words").alias("word")).join(asked, "word")
        .groupBy("doc_id", "lexeme").agg(F.count("*").alias("f"), F.first("length").alias("length"))
    )
    return stored(counts, "lexeme-counts"), texts.select("doc_id", length)


def ranked_matches(documents: DataFrame, searches: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each search: ``key``, ``position`` (from 1), ``doc_id``, ``score``.

    ``documents`` has a unique ``doc_id`` and ``text``; ``searches`` has ``key`` and ``text``, and rows with the
    same key are one search.  Of equal scores, rounded to six decimals, the smaller doc_id comes first.  A search
    without lexemes, or whose lexemes no document holds, has no rows.
    """
    terms = stored(
        lexemes_by_key(searches.select(key, "text"), [key], "text", out="lexemes").select(key, F.explode("lexemes").alias("lexeme")),
        "search-terms",
    )
    counts, lengths = lexeme_counts(documents, terms)
    corpus = lengths.agg(F.count("*").alias("documents"), F.avg("length").alias("usual_length"))  # one row
    rarity = counts.groupBy("lexeme").agg(F.count("*").alias("n")).crossJoin(F.broadcast(corpus)).select(
        "lexeme", "usual_length", F.log1p((F.col("documents") - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity")
    )
    f, length = F.col("f"), F.col("length") / F.col("usual_length")
    weight = F.col("rarity") * (SATURATION + 1) * f / (f + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length))
    scores = (
        counts.join(rarity, "lexeme").select("lexeme", "doc_id", weight.alias("weight")).join(terms, "lexeme")
        .groupBy(key, "doc_id").agg(F.round(F.sum("weight"), DECIMALS).alias("score")).where("score > 0")
    )
    best = Window.partitionBy(key).orderBy(F.desc("score"), "doc_id")
    return (
        scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
        .select(key, F.col("position").cast("bigint").alias("position"), "doc_id", "score")
    )
