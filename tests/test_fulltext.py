"""Full-text jobs against a plain-Python statement of the same rules.

The check here tokenizes with the ``regex`` module, drops the stop words
and stems with the Porter2 function, row by row on the driver - a brute-force
version of the distributed jobs, feasible on the small test folders.
"""

from __future__ import annotations

import pandas as pd
import pytest
import regex

from civicsift.functions.porter2 import stem
from civicsift.functions.tokenize import STOP_WORDS, TOKEN_PATTERN
from civicsift.operators import fulltext
from civicsift.plans import jobs

_TOKEN = regex.compile(TOKEN_PATTERN)
_ALPHA = regex.compile(r"^\p{L}+$")
_STOP = set(STOP_WORDS)


def brute_document(text: str | None) -> list[str]:
    toks = _TOKEN.findall((text or "").lower())
    lex = {stem(t) if _ALPHA.match(t) else t for t in toks if t not in _STOP}
    return sorted(lex)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_tokenizer_examples():
    # Made-up contact text for the test.
    text = "Bob.Smith@Alder.example, Finance-Director of IT; v2.5.1 www.alder.example Permits"
    assert brute_document(text) == sorted(
        ["bob.smith@alder.example", "financ", "director", "5.1", "www.alder.example", "permit", "v2"]
    )


def test_query_lexemes_follow_the_rules(spark):
    assert fulltext.query_lexemes(spark, "Finances Permitly") == brute_document("Finances Permitly")
    assert fulltext.query_lexemes(spark, "the it of") == []
    assert fulltext.query_lexemes(spark, "") == []


def test_tokenize_documents_matches_brute_force(spark, folder):
    got = {r["doc_id"]: (list(r["document"]), r["n_lexemes"])
           for r in jobs.tokenize_documents(spark, folder).collect()}
    docs = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    assert len(got) == len(docs)
    for doc_id, text in zip(docs.doc_id, docs.text):
        want = brute_document(text)
        assert got[doc_id] == (want, len(want)), doc_id


def test_documents_fulltext_match_matches_brute_force(spark, folder):
    docs = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    q = set(brute_document(jobs.DOCUMENTS_QUERY))
    want = sorted(int(d) for d, t in zip(docs.doc_id, docs.text) if q and q <= set(brute_document(t)))
    got = sorted(r["doc_id"] for r in jobs.documents_fulltext_match(spark, folder).collect())
    assert got == want


@pytest.fixture(scope="module")
def flat_rows(spark, folder):
    return jobs.flat_search_table(spark, folder).collect()


def test_flat_documents_match_brute_force(flat_rows):
    for r in flat_rows:
        text = " ".join([r["emails"] or "", r["title"] or "", r["tech_names"]])
        assert list(r["document"]) == brute_document(text), r["contact_id"]


def test_stem_vocabulary(spark, folder):
    rows = jobs.stem_vocabulary(spark, folder).collect()
    words = [r["word"] for r in rows]
    assert len(words) == len(set(words))
    for r in rows:
        assert _ALPHA.match(r["word"]) and r["word"] not in _STOP
        assert r["lexeme"] == stem(r["word"])


def test_fulltext_match_and_postings_agree(spark, folder, flat_rows):
    q = set(brute_document(jobs.FULLTEXT_QUERY))
    want = sorted(
        (r["contact_id"], r["sfdc_id"] or "", r["hubspot_id"] or "")
        for r in flat_rows if q and q <= set(r["document"])
    )

    def key(r):
        return (r["contact_id"], r["sfdc_id"] or "", r["hubspot_id"] or "")

    got = sorted(key(r) for r in jobs.fulltext_match(spark, folder).collect())
    via_postings = sorted(key(r) for r in jobs.postings_lookup(spark, folder).collect())
    assert got == want
    assert via_postings == want


def test_postings_are_distinct_and_complete(spark, folder, flat_rows):
    want = sorted({(lex, r["contact_id"]) for r in flat_rows for lex in r["document"]})
    got = sorted((r["lexeme"], r["contact_id"]) for r in jobs.build_postings(spark, folder).collect())
    assert got == want


def test_email_query_is_one_token(spark, folder, flat_rows):
    rows = jobs.fulltext_email_match(spark, folder).collect()
    assert rows
    email = rows[0]["emails"]
    assert all(email in r["emails"] for r in rows)
    assert fulltext.query_lexemes(spark, email.split("@")[0]) != [email]


def test_short_texts_get_documents_in_place(spark):
    texts = [None, "", "the of", "Finances, finances n/a bob@x.example", "Ó'Darton Élus 12 3.4 running ran_x"]
    found = fulltext.add_document(spark.createDataFrame([(t,) for t in texts], "text string"), "text")
    assert [(r["text"], sorted(r["document"])) for r in found.collect()] == [(t, brute_document(t)) for t in texts]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_searches_with_common_words_meet_few_documents(spark):
    """Each of the made-up searches has words of its own; the eight that all share don't bring them together."""
    shared = [f"s{i}" for i in range(8)]
    rows = [(i, [f"a{i % 6}", f"b{i // 6}", *shared]) for i in range(36)]
    sets = spark.createDataFrame([(words, words) for _, words in rows], "words array<string>, rare_first array<string>")
    searches = spark.createDataFrame(rows, "search_id bigint, rare_first array<string>")
    assert fulltext._candidates(sets, searches).count() == 36

    flat = spark.createDataFrame(rows, "contact_id bigint, document array<string>")
    texts = spark.createDataFrame([(" ".join(words),) for _, words in rows] + [("a1 s3",), ("the",), ("a1 zz",)], "search string")
    found = sorted(map(tuple, fulltext.match_searches(flat, texts).collect()))
    assert found == sorted([(" ".join(words), i) for i, words in rows] + [("a1 s3", i) for i in range(1, 36, 6)])


def test_postings_of_larger_tables_have_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(fulltext, "POSTINGS_BLOCK", 10)
    flat = spark.range(400).selectExpr("id % 200 AS contact_id", "array('all', concat('w', id % 50)) AS document")
    postings = fulltext.build_postings(flat)
    assert postings.rdd.getNumPartitions() > 30
    assert postings.count() == postings.distinct().count() == 400
