"""Full-text search: search text, lexemes, stemming vocabulary, matching, postings.

A *document* is the sorted set of lexemes of a text: its tokens (see
:mod:`civicsift.functions.tokenize`) minus English stop words, with tokens
made only of letters replaced by their Porter2 stem.

Short texts get their documents in place (:func:`lexemes`).  For a corpus of long texts
stemming runs once per distinct word, not once per occurrence:

1. tokenize every text with built-in expressions (JVM, code-generated);
2. explode the letters-only tokens and take their distinct values;
3. stem each distinct word in a pandas UDF (Arrow batches) - the vocabulary;
4. join the exploded tokens to the vocabulary (adaptive execution broadcasts
   it when its measured size allows, otherwise it is a shuffle join); other
   tokens stand for themselves;
5. regroup the lexemes by the text's key.

A query goes through the same steps, so query words need not occur in the
corpus.  Matching is all-words, unranked; a query without lexemes matches
nothing.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from civicsift.functions import porter2
from civicsift.functions.porter2 import stem
from civicsift.functions.tokenize import STOP_WORDS, content_tokens, is_alpha, tokens
from civicsift.session import stored

_STOP = frozenset(STOP_WORDS)
POSTINGS_BLOCK = 200_000  # rows of the search table whose postings are sorted by one task
HEAD = 4  # words of a search that a document must have before the two are compared

# Ship the stemmer with the UDF itself, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(porter2)


@pandas_udf(T.StringType())
def stem_words(words: pd.Series) -> pd.Series:
    """Porter2 stem of each (lower-case) word."""
    stem_one = porter2.stem
    return words.map(lambda w: None if w is None else stem_one(w))


def search_text(flat: DataFrame) -> DataFrame:
    """The text indexed for each flat-table row: emails, title, technology names.

    NULL parts become ``''`` before joining with single spaces.
    """
    text = F.concat_ws(
        " ",
        F.coalesce(F.lower("emails"), F.lit("")),
        F.coalesce(F.lower("title"), F.lit("")),
        F.coalesce(F.col("tech_names"), F.lit("")),
    )
    return flat.select("contact_id", "sfdc_id", "hubspot_id", text.alias("search_text"))


def alpha_words(df: DataFrame, text: str) -> DataFrame:
    """Distinct letters-only tokens (after stop-word removal) of ``df[text]``."""
    words = df.select(F.explode(content_tokens(F.col(text))).alias("word"))
    return words.where(is_alpha(F.col("word"))).distinct()


def stem_vocabulary(words: DataFrame) -> DataFrame:
    """``(word, lexeme)`` for each distinct word of a one-column ``word`` table."""
    distinct = words.select("word").where(F.col("word").isNotNull()).distinct()
    return distinct.select("word", stem_words("word").alias("lexeme"))


def lexemes_by_key(
    df: DataFrame,
    keys: list[str],
    text: str | Column,
    *,
    vocabulary: DataFrame | None = None,
    out: str = "document",
) -> DataFrame:
    """One row per distinct ``keys`` with the document of its text.

    ``df`` should hold one text per key (rows sharing a key are merged).
    Without a ``vocabulary`` one is built from the words of ``df``.

    Each content token becomes one ``(key, token)`` row - nothing else is
    carried per token, so long texts stay linear - and is joined to the
    vocabulary; tokens the vocabulary does not hold (emails, hosts, tokens
    with digits) stand for themselves.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    exploded = df.select(*keys, F.explode_outer(content_tokens(text_col)).alias("word"))
    if vocabulary is None:
        vocabulary = stem_vocabulary(exploded.select("word").where(is_alpha(F.col("word"))))
    stemmed = exploded.join(vocabulary, "word", "left")
    lexeme = F.coalesce(F.col("lexeme"), F.col("word"))
    return stemmed.groupBy(*keys).agg(F.array_sort(F.collect_set(lexeme)).alias(out))


@pandas_udf(T.StringType())
def _stem_tokens(texts: pd.Series) -> pd.Series:
    """Each text with its letters-only tokens stemmed and without stop words; single spaces separate the tokens."""
    words = " \n ".join(texts).split(" ")  # all texts of the batch in one list, as no token has a line break
    lexeme = {w: "" if w in _STOP else porter2.stem(w) if w.isalpha() else w for w in set(words)}
    return pd.Series(" ".join(map(lexeme.__getitem__, words)).split(" \n ") if len(texts) else [], dtype=object)


def lexemes(text: str | Column) -> Column:
    """The document of each row's own text, worked out in place: no row is moved or grouped.

    For texts of a few words.  A word is stemmed once for each batch of rows.
    """
    stemmed = _stem_tokens(F.array_join(tokens(text), " "))
    return F.sort_array(F.array_distinct(F.array_remove(F.split(stemmed, " "), "")))


def add_document(df: DataFrame, text: str, *, out: str = "document") -> DataFrame:
    """Add the document of ``df[text]`` to every row (rows need no unique key)."""
    return df.withColumn(out, lexemes(text))


def tokenize_search_text(search: DataFrame) -> DataFrame:
    """Search-text rows with their documents: contact_id, sfdc_id, hubspot_id, document."""
    return add_document(search, "search_text").select(
        "contact_id", "sfdc_id", "hubspot_id", "document"
    )


def search_vocabulary(search: DataFrame) -> DataFrame:
    """Stemming vocabulary of all search texts."""
    return stem_vocabulary(alpha_words(search, "search_text"))


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Document of every long text of a corpus, keyed by ``doc_id``."""
    docs = lexemes_by_key(documents.select("doc_id", "text"), ["doc_id"], "text")
    return docs.select(
        "doc_id", "document", F.size("document").cast("bigint").alias("n_lexemes")
    )


def query_lexemes(spark: SparkSession, query: str) -> list[str]:
    """The lexeme set of a query string, through the same pipeline as documents."""
    q = spark.createDataFrame([(0, query)], "k int, q string")
    row = lexemes_by_key(q, ["k"], "q").first()
    return sorted(row["document"]) if row is not None else []


def contains_all(document: str | Column, lexemes: list[str]) -> Column:
    """True when the document holds every lexeme (False for an empty list)."""
    if not lexemes:
        return F.lit(False)
    doc = F.col(document) if isinstance(document, str) else document
    wanted = F.array(*[F.lit(x) for x in lexemes])
    return F.size(F.array_except(wanted, doc)) == 0


def fulltext_match(flat: DataFrame, query: str, *, document: str = "document") -> DataFrame:
    """Rows whose document contains every lexeme of ``query`` (repeats kept)."""
    q = query_lexemes(flat.sparkSession, query)
    return flat.where(contains_all(document, q))


def build_postings(flat: DataFrame, *, num_partitions: int | None = None) -> DataFrame:
    """Distinct ``(lexeme, contact_id)`` pairs, range-partitioned and sorted by lexeme.

    Range partitioning on ``(lexeme, contact_id)`` spreads a very common
    lexeme over several partitions, and the sorted layout lets a lookup skip
    Parquet row groups by their lexeme statistics.  Repeated pairs are dropped
    in sorted order, so they need no hash table.  ``flat`` is read more than once
    and should be a stored table; larger tables get more partitions.
    """
    spark = flat.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), flat.count() // POSTINGS_BLOCK)
    pairs = flat.select(F.explode("document").alias("lexeme"), "contact_id")
    same = Window.partitionBy("lexeme", "contact_id").orderBy("contact_id")
    return (
        pairs.repartitionByRange(n, "lexeme", "contact_id")
        .withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")
        .sortWithinPartitions("lexeme", "contact_id")
    )


def postings_lookup(postings: DataFrame, flat: DataFrame, query: str) -> DataFrame:
    """Answer a full-text query through the postings instead of scanning documents.

    Contacts with a posting for every query lexeme are candidates; their flat
    rows are returned when their own document holds every lexeme.
    """
    q = query_lexemes(flat.sparkSession, query)
    if not q:
        return flat.where(F.lit(False))
    # Postings hold each (lexeme, contact) once, so counting rows counts
    # distinct lexemes with a single partial aggregation.
    candidates = (
        postings.where(F.col("lexeme").isin(q))
        .groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .where(F.col("_hits") == len(q))
        .select("contact_id")
    )
    return flat.join(candidates, "contact_id", "left_semi").where(contains_all("document", q))


def _candidates(sets: DataFrame, searches: DataFrame) -> DataFrame:
    """Pairs of a search and a set of words that may have all of its ``lexemes``: also ``search_id`` and ``words``.

    Both tables have the words with the rarest first in ``rare_first``.  A set follows the beginnings of
    searches word by word, so it only meets searches whose HEAD rarest words it has.
    """
    heads = stored(searches.select("search_id", F.col("rare_first").alias("lexemes"), F.slice("rare_first", 1, HEAD).alias("head")), "heads")
    reached = sets.select("words", "rare_first", F.lit(0).alias("at"), F.array().cast("array<string>").alias("head"))
    pairs = []
    for size in range(1, HEAD + 1):
        known = heads.where(F.size("head") >= size).select(F.slice("head", 1, size).alias("head")).distinct()
        steps = reached.select("*", F.posexplode("rare_first").alias("place", "word")).where("place >= at").select(
            "words", "rare_first", (F.col("place") + 1).alias("at"), F.concat("head", F.array("word")).alias("head")
        )
        reached = stored(steps.join(known.hint("merge"), "head"), "reached-searches")
        pairs.append(reached.join(heads.where(F.size("head") == size).hint("merge"), "head"))
    return reduce(DataFrame.unionByName, pairs).select("search_id", "lexemes", "words")


def match_searches(flat: DataFrame, searches: DataFrame) -> DataFrame:
    """Answer many full-text searches at once: distinct (search, contact_id).

    ``searches`` has one text column ``search``.  Documents are cut down to the words that any search has;
    those then alike are looked up once, and so are searches with the same lexemes.  A search
    without lexemes matches nothing.
    """
    terms = stored(searches.distinct().select("search", lexemes("search").alias("lexemes")), "searches")
    searched = terms.select(F.explode("lexemes").alias("lexeme")).distinct()
    searched = stored(terms.select(F.explode("lexemes").alias("lexeme")).distinct(), "searched-words")
    rows = flat.select("contact_id", "document", F.monotonically_increasing_id().alias("row"))
    words = rows.select("contact_id", "row", F.explode("document").alias("lexeme")).join(searched, "lexeme")
    documents = stored(
        words.groupBy("row", "contact_id").agg(F.array_sort(F.collect_list("lexeme")).alias("words")).select("contact_id", "words"),
        "searched-documents",
    )
    sets = stored(documents.select("words").distinct(), "searched-sets")
    frequency = stored(sets.select(F.explode("words").alias("lexeme")).groupBy("lexeme").agg(F.count("*").alias("n")), "frequency")

    def rare_first(table: DataFrame, key: str, column: str) -> DataFrame:
        entries = table.select(key, F.explode(column).alias("lexeme")).join(frequency, "lexeme", "left")
        return entries.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("n", "lexeme")))["lexeme"].alias("rare_first"))

    numbered = stored(terms.select("lexemes").distinct().withColumn("search_id", F.monotonically_increasing_id()), "numbered-searches")
    found = _candidates(rare_first(sets, "words", "words"), rare_first(numbered, "search_id", "lexemes"))
    found = stored(found.where(F.size(F.array_except("lexemes", "words")) == 0).select("search_id", "words"), "found-sets")
    matches = documents.join(found, "words").select("search_id", "contact_id").distinct()
    return matches.join(terms.join(numbered, "lexemes"), "search_id").select("search", "contact_id")
