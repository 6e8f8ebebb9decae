"""The corpus operators on small made-up texts, against brute force, round trips and held-out accuracy.

All texts, addresses and numbers here are invented for the tests.
"""

from __future__ import annotations

import base64
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicsift.llm import (
    decontaminate, licenses, linededup, lm, neardups, packing, pii, quality, setjoin, tokenfiles, toxicity,
)

SCHEMA = "doc_id bigint, text string, item bigint, key string, sketch string"
WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("nar", "tes", "vul", "dor") for c in ("a", "e", "o", "i", "u")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [prose(rng, rng.randint(8, 120)) for _ in range(60)]
    out = [*base, *base[:8], None, "", "   \n ", "one", "one", "two words", prose(rng, 6000)]
    for text in base[8:30]:  # near copies with one to four words changed
        words = text.split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
        out.append(" ".join(words))
    out += [f"{base[i]}\n{base[30]}\n{base[i + 1]}" for i in range(40, 44)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "k", None) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def grams(text, n, whole=False):
    words = (text or "").lower().split()
    found = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    return found or ({tuple(words)} if whole and words else set())


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, size, percent):
    sets, root = {i: grams(t, size, whole=True) for i, t in texts.items()}, {i: i for i in texts}

    def top(i):
        return i if root[i] == i else top(root[i])

    for i in texts:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardups.near_duplicates(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), top(i)) for i in texts}


def test_line_dedup_equals_all_pairs(docs, texts):
    seen, want = [], {}
    for i, text in texts.items():
        kept = []
        for line in (text or "").split("\n"):
            tokens = grams(line, 5)
            if not any(tokens and 100 * len(tokens & s) >= 80 * len(tokens | s) for s in seen):
                kept.append(line)
            if tokens:
                seen.append(tokens)
        want[i] = None if text is None else "\n".join(kept)
    result = linededup.dedup_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in result.collect()} == want


def test_joins_equal_all_pairs_over_many_tiles(docs, texts, monkeypatch):
    monkeypatch.setattr(setjoin, "TILE_SETS", 2)
    test_near_duplicates_equal_all_pairs(docs, texts, 3, 60)
    test_line_dedup_equals_all_pairs(docs, texts)


def test_near_copies_are_not_copied_over_tiles(spark, monkeypatch):
    """A large group of near copies is settled by a few of its sets, whatever the size of a tile."""
    rng, dealt = random.Random(7), []
    base = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(300):
        words = list(base)
        words[rng.randrange(200)] = f"changed{i}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(setjoin, "TILE_SETS", 8)
    tiles = neardups.open_tiles

    def counted(*args):
        found = tiles(*args)
        dealt.append(found.count())
        return found

    monkeypatch.setattr(neardups, "open_tiles", counted)
    got = neardups.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert dealt[0] < len(rows)


def test_decontamination_equals_exact_containment(spark, docs, texts):
    long = texts[74].split()
    items = {0: " ".join(long[100:130]), 1: " ".join(long[5:40]).upper(), 2: "too short", 3: None, 4: texts[3], 5: texts[3],
             6: " ".join(long[200:226]) + " other words altogether at the very end of it all"}
    got = decontaminate.contaminated(docs, spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    want = {(d, i) for i, t in items.items() if i != 5 and (q := grams(t, 5)) for d, x in texts.items()
            if 100 * len(q & grams((x or "").replace("\n", " "), 5)) >= 80 * len(q)}
    assert want and {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_short_items_and_lines_on_request(spark):
    rows = [(1, "Red fox\na b\nred fox"), (2, "the red, FOX ran"), (3, "red\n\nred fox x"), (4, "Red fox"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "red fox"), (2, "fox ran"), (3, ""), (4, "fox red")], "item_id bigint, text string")
    assert decontaminate.contaminated(docs, items).collect() == []
    found = decontaminate.contaminated(docs, items, short_items=True).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (2, 2), (3, 1), (4, 1)}
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, items, short_items=True).collect()} == {5}
    assert {r.doc_id: r.text for r in linededup.dedup_lines(docs).collect()} == dict(rows)
    shorter = {r.doc_id: r.text for r in linededup.dedup_lines(docs, short_lines=True).collect()}
    assert shorter == dict(rows) | {1: "Red fox\na b", 4: ""}


def test_phrase_of_many_items_leads_to_none(spark):
    """Documents with only the phrase that all items share are no candidates of any."""
    rng = random.Random(5)
    phrase = prose(rng, 12)
    items = spark.createDataFrame([(i, f"{phrase} {prose(rng, 60)}") for i in range(50)], "item_id bigint, text string")
    sketch = decontaminate.item_shingles(items, range(5, 6), 80).where("in_sketch")
    assert sketch.count() >= 50 and sketch.groupBy("key").count().where("count > 1").count() == 0
    docs = items.selectExpr("item_id AS doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, f"{phrase} {i}") for i in range(50)], "doc_id bigint, text string"))
    found = decontaminate.contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(50)}


def test_rows_with_missing_or_repeated_ids_are_told_apart(spark):
    rng = random.Random(11)
    first, second, third, leak = (prose(rng, 30) for _ in range(4))
    for doc_id in (None, 7):
        rows = [(doc_id, f"{first}\n{first}"), (doc_id, f"{second}\n{third}"), (doc_id, leak)]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        assert {r.text for r in linededup.dedup_lines(docs).collect()} == {first, f"{second}\n{third}", leak}
        items = spark.createDataFrame([(1, leak)], "item_id bigint, text string")
        left = decontaminate.remove_contaminated(docs, items)
        assert left.columns == docs.columns
        assert {r.text for r in left.collect()} == {text for _, text in rows[:2]}


def test_language_model_counts_and_probabilities(docs, texts):
    got = {r.doc_id: r for r in lm.text_scores(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total = sum(counts.values())
    assert set(got) == set(texts)
    for i, ws in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), rel_tol=1e-9)
        assert -math.inf < r.score <= 0
    held_out = [i for i in texts if i % 4 == 0]
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


def test_language_model_adds_up_large_counts():
    """Two blocks that each have a word three billion times."""
    keys, counts = np.array([2], dtype="<u8").tobytes(), np.array([3_000_000_000], dtype="<u4").tobytes()
    asked = pa.table({"shard": [0, 0], "block": [0, 1], "tuning": [False, True], "keys": [keys] * 2, "counts": [counts] * 2})
    answers = lm._answer((0,), asked)
    assert lm._in_order(answers, "counts").tolist() == [6_000_000_000] * 2
    assert lm._in_order(answers.slice(1), "others").tolist() == [3_000_000_000]


def test_packing_uses_every_piece_once(docs, tokenizer, texts):
    rows = packing.pack(packing.token_pieces(docs, tokenizer, capacity=256), capacity=256).collect()
    assert {r.doc_id for r in rows} == set(texts)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= math.ceil(sum(r.length for r in rows) / 256) + 2


def test_token_files_round_trip(spark, docs, tokenizer, texts, tmp_path):
    from tokenizers import Tokenizer

    plain, path, start = Tokenizer.from_file(tokenizer), str(tmp_path / "tokens"), 0
    tokenfiles.write_token_files(docs, path, tokenizer)
    got = {r.doc_id: r for r in tokenfiles.read_token_files(spark, path).collect()}
    for i, text in texts.items():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].start == start
        start += len(ids)


def test_repair_replaces_pairs_within_documents():
    ids = np.tile(np.array([5, 6, 7, 5, 6, 2], dtype=np.uint32), 500)
    grammar, symbols, ends = tokenfiles.compress(ids, ids == 2)
    assert len(symbols) < len(ids) / 2 and len(ends) == 500
    assert tokenfiles.Expansion(grammar).expand(symbols).tolist() == ids.tolist()


def test_toxicity_finds_held_out_texts(spark):
    rng, rows = random.Random(5), []
    for i in range(1200):
        words = prose(rng, 30).split()
        if i % 6 == 0:
            words[rng.randrange(30)] = rng.choice(["grumblewort", "snarkle"])  # stand-ins for toxic words
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    table = spark.createDataFrame([*rows, (5000, None, None), (5001, "", 0)], "doc_id bigint, text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, table.where("doc_id % 5 <> 1")).collect()}
    held_out = [(got[i], toxic) for i, _, toxic in rows if i % 5 == 1]
    assert np.mean([(score >= 0.5) == toxic for score, toxic in held_out]) > 0.95
    assert 0 <= got[5000] == got[5001] <= 1


@pytest.mark.parametrize(("text", "want"), [
    ("mail ann.b@mail.example.com, now", [("email", "ann.b@mail.example.com")]),
    ("mail ann (at) mail [dot] example now", [("email", "ann (at) mail [dot] example")]),
    ("ann at web dot example", [("email", "ann at web dot example")]),
    ("jo@exаmple.com", [("email", "jo@exаmple.com")]),
    ("look at the dot on it", []),
    ("ip 10.20.30.255 and 10.20.30.256", [("ip", "10.20.30.255")]),
    ("card 4111 1111 1111 1111!", [("card", "4111 1111 1111 1111")]),
    ("four" + " one" * 15, [("card", "four" + " one" * 15)]),
    ("+1 (555) 010-9999", [("phone", "+1 (555) 010-9999")]),
    ("", []), (None, []),
])
def test_personal_data_spans(text, want):
    assert [(kind, text[a:b]) for kind, a, b in pii.find_spans(text)[1]] == want


def test_license_scan(spark):
    rows = [(1, "# Licensed under the Apache\n# License, Version 2.0. All Rights reserved."), (2, None), (3, "..."),
            (4, "cc by-nc 4.0 CC BY"), (5, "GNU General Public License, version 3")]
    got = {r.doc_id: r for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i].labels for i in range(1, 6)] == ["Apache-2.0,reserved", "", "", "CC-BY-NC-4.0,cc-by,creative-commons", "GPL-3.0,gpl"]
    assert (got[4].n_words, got[4].n_base, got[4].first_word, got[4].last_word) == (7, 2, 0, 5)
    assert (got[2].n_words, got[2].first_word, got[2].score) == (0, None, 0.0)
    assert all(re.compile(pattern) for _, _, _, pattern in licenses.rules())


def examples(parsed):
    """Texts for all alternatives of a parsed regular expression; what may repeat is there once or as seldom as it may."""
    found = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                more = [chr(value)]
            case "IN":
                more = [chr(x if str(k) == "LITERAL" else x[0]) for k, x in value]
            case "BRANCH":
                more = [x for branch in value[1] for x in examples(branch)]
            case "SUBPATTERN":
                more = examples(value[3])
            case "MAX_REPEAT":
                more = [*([""] if value[0] == 0 else []), *(x * max(value[0], 1) for x in examples(value[2]))]
        found = [a + b for a in found for b in more]
    return found


def test_license_rules_pass_their_gate_and_keyword():
    missed = {(label, text) for label, _, keyword, pattern in licenses.rules() for text in examples(re._parser.parse(pattern))
              if keyword not in f" {text} " or not any(gate in f" {text} " for gate in licenses.GATES)}
    assert not missed


def test_quality_rules(spark, docs, texts):
    got = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    for i, text in texts.items():
        words = (text or "").split()
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
        assert not got[i].kept or len(words) >= 20
    rng = random.Random(1)
    varied = " ".join("".join(rng.choice("aeiounrstlm") for _ in range(rng.randint(2, 9))) for _ in range(400))
    rows = spark.createDataFrame([(1, varied), (2, "again and " * 200)], "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in quality.quality_rules(rows).collect()} == {1: True, 2: False}


def test_quality_rules_find_junk_inside_prose(spark):
    """The junk is random data made up for the test; clean texts of the same lengths stay."""
    rng, rows = random.Random(2), []
    varied = lambda n: " ".join("".join(rng.choice("aeiounrstlm") for _ in range(rng.randint(2, 9))) for _ in range(n // 6))[:n]
    junk = lambda n: base64.b64encode(rng.randbytes(n)).decode()[:n]
    for size in (3000, 6000, 12000, 82459):
        rows += [(len(rows), varied(size)), (len(rows) + 1, varied(size // 2) + " " + junk(size // 2))]
    rows += [(len(rows), varied(8192)), (len(rows) + 1, varied(6000) + " " + junk(2000))]
    got = quality.quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.kept for r in got} == {i: i % 2 == 0 for i in range(len(rows))}


def test_empty_table(spark, docs, tokenizer):
    none, items = docs.limit(0), docs.limit(0).selectExpr("doc_id AS item_id", "text")
    labels = docs.limit(0).selectExpr("doc_id", "1 AS toxic")
    results = [
        neardups.near_duplicates(none), linededup.dedup_lines(none), decontaminate.contaminated(none, items),
        lm.text_scores(none, F.lit(True)), packing.pack(packing.token_pieces(none, tokenizer)), licenses.license_scan(none),
        pii.personal_data(none), quality.quality_rules(none), toxicity.toxicity_scores(none, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_near_duplicates_are_removed_by_row(spark):
    rng = random.Random(12)
    a, unique = prose(rng, 60), prose(rng, 60)
    rows = [(3, a), (7, a + " more"), (7, unique), (None, a), (None, None), (None, ""), (1, unique + " x"), (9, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, item int")
    got = neardups.remove_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=str) == sorted([(3, a, 1), (None, None, 1), (None, "", 1), (1, unique + " x", 1), (9, None, 1)], key=str)


def test_long_texts_take_linear_time(spark):
    """Runs of blanks, brackets and words that open a license notice or an address, as long as they may come."""
    began = time.time()
    blanks = " " * 200_000
    for text in (blanks + "[", ("( " * 50_000) + blanks, "a@b.example " * 20_000 + "x [at] y.example " * 20_000, "a" + blanks + "dot" + blanks):
        pii.find_spans(text)
    notices = ["the " * 100_000 + "general public license version 3", "gnu " * 100_000, "cc by" + " nc" * 100_000, "version " * 100_000]
    found = licenses.license_scan(spark.createDataFrame(list(enumerate(notices)), "doc_id bigint, text string")).collect()
    assert "GPL-3.0" in found[0].labels and time.time() - began < 60


def test_disguises_in_a_row_are_found():
    text = "joe ( at ) ( at ) mail (dot) example, ann  (at)  mail  (dot)  example"
    assert [(k, text[a:b]) for k, a, b in pii.find_spans(text)[1]] == [("email", "ann  (at)  mail  (dot)  example")]


def test_toxicity_with_a_clashing_column(spark, docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    assert toxicity.remove_toxic(docs.withColumn("toxic", F.lit("x")).withColumn("_id", F.lit(1)), labels).columns[-2:] == ["toxic", "_id"]


def test_lines_are_cut_without_moving_unchanged_texts(spark):
    kept = [(i, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(300)]
    docs = spark.createDataFrame([*kept, (300, kept[0][1])], "doc_id bigint, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shorter = linededup.dedup_lines(docs)
        assert {r.doc_id: r.text for r in shorter.collect()} == {**dict(kept), 300: ""}
        whole = shorter._jdf.queryExecution().optimizedPlan().children().apply(0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join" not in whole.toString()
    assert spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, whole).count() > 290
