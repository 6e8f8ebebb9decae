"""Periodic runs, collocations and the main text of web pages, against brute force and stated results.

All texts and pages here are invented for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from civicsift.llm import collocations, periodic, queries, wrappers
from civicsift.llm.htmltext import article_blocks
from civicsift.llm.tokens import words


def runs_of(t):
    """All periodic runs of a list of words, by trying every period."""
    n, out = len(t), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and t[j] == t[j + q]:
                j += 1
            length = j - i + q
            finer = any(all(t[x] == t[x + p] for x in range(i, i + length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not finer:
                out.append((i, length, q))
            i = j + 1
    return sorted(out)


def shortened(t, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(t) if i not in gone)


def test_periodic_runs(spark):
    rng, texts = random.Random(1), [None, "", " \n ", "a", "x " * 5, "x " * 6, "Da da " * 3000, "é é " * 9]
    for _ in range(300):
        t = [rng.choice("abcde"[: rng.choice([1, 2, 3, 5])]) for _ in range(rng.choice([0, 1, 6, 30, 90]))]
        part = t[-rng.randint(1, 20) :]
        texts.append(rng.choice([" ", "\n", "\t  "]).join(t + part * rng.randint(0, 6) + part[: rng.randint(0, len(part))] + ["x", "y"]))
    docs = spark.createDataFrame([(i % 200, t, 1, "k") for i, t in enumerate(texts)], "doc_id bigint, text string, runs int, start string")
    want = Counter()
    for i, text in enumerate(texts):
        t = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(t) if len(t) < 3000 else [(0, 6000, 2)]
        want[i % 200, tuple(runs), shortened(t, runs)] += 1
    got = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in periodic.periodic_runs(docs).collect())
    assert got == want
    assert periodic.periodic_runs(docs.limit(0)).collect() == []


def test_digests_of_runs(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, "none")], "doc_id bigint, text string")
    first, second = queries.repeated_passages(docs).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 6, 8, 2, 4000)
    assert first.runs_sha256 == spark.sql("SELECT sha2('0,6,1\\n6,8,2\\n', 256)").first()[0]
    assert first.collapsed_sha256 == spark.sql("SELECT sha2('a b c', 256)").first()[0]
    assert second[1:6] == (0, None, None, None, None)


def strongest(rows, min_count, per_lang, max_words=5):
    count, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            count[lang].update(tuple(w[i : i + m]) for m in range(1, max_words + 1) for i in range(len(w) - m + 1))
    out = []
    for lang, c in count.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= c[p[i:j]]}
        ranked = []
        for p in often.keys() - inside:
            score, k = min((1000 * c[p] * n[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:per_lang], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def chatter():
    rng = random.Random(5)
    common = ["new york", "New York City", "of the", "of the house", "é à", "once upon a time there was", "ha ha ha ha"]
    rows = [(None, None), ("en", ""), ("und", "new york"), ("en", " \t\n.,")]
    for _ in range(400):
        parts = [rng.choice(common) if rng.random() < 0.4 else rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "\t", ", ", "\n"]) for p in parts)))
    return rows


@pytest.mark.parametrize("min_count, per_lang", [(8, 1000), (30, 7)])
def test_collocations(spark, chatter, min_count, per_lang):
    docs = spark.createDataFrame([(*r, 1, "k") for r in chatter], "lang string, text string, n int, key string")
    got = collocations.collocations(docs, min_count, per_lang=per_lang)
    assert sorted(map(tuple, got.collect())) == strongest(chatter, min_count, per_lang)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_trie_bursts_and_spills():
    """Counts stay whole however often containers burst and subtrees are spilled."""
    rng = np.random.default_rng(2)
    trie, want, got = collocations.PhraseTrie(burst=50, held=2000), Counter(), Counter()
    spills = 0
    for _ in range(60):
        keys = rng.choice(rng.integers(0, 1 << 63, 40, dtype=np.uint64) * np.uint64(2), 30)
        keys = np.concatenate([keys, (np.uint64(7) << np.uint64(58)) + rng.integers(0, 900, 300, dtype=np.uint64)])
        want.update(keys.tolist())
        trie.add(keys, keys.astype(np.uint16))
        for run, counts, texts in trie.spill():
            spills += 1
            assert (run[1:] > run[:-1]).all() and (texts == run.astype(np.uint16)).all()
            got.update(dict(zip(run.tolist(), counts.tolist(), strict=True)))
    assert len(trie.parts) > 64 and trie.held <= 2000
    for run, counts, _ in trie.spill(everything=True):
        got.update(dict(zip(run.tolist(), counts.tolist(), strict=True)))
    assert got == want and trie.held == 0 and spills > 0


def test_phrases_stay_in_their_piece():
    batch = pa.record_batch({"lang": ["en", "en"], "text": ["a b. c", "d"]})
    keys, whole = collocations.Phrases(batch).keys(2)
    assert len(keys) == 3 and whole.tolist() == [True, False, False]
    assert len(words(batch.column("text"), collocations.WORD_END).hashes) == 4


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="no-sidebar">
<header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="Cookie-Notice">We use cookies</div>
<form action="/"><main><article><header><h1>A &amp; B</h1></header><p>One<b> two</b>
 three<br>four<p>Five &#233;&nbsp;six<ul><li>x<li>y</ul><aside>More</aside><div id="comments"><p>Nice!</div>
<p>a &lt; b < c</p><select><option>o</select></article><div>Outside</div></main></form><!-- <p>no --><footer>&copy; me</footer>"""


def test_article_blocks():
    assert [b.text for b in article_blocks(PAGE)] == ["A & B", "One two three four", "Five é six", "x", "y", "a < b < c"]
    assert article_blocks("") == []
    assert [b.text for b in article_blocks("<p>only <i>this</p><p><a href=x>a link</a></p>")] == ["only this"]
    assert [b.text for b in article_blocks("<div>" * 30_000 + "deep")] == ["deep"]
    assert len(article_blocks("<a b='" * 20_000)) <= 1 and len(article_blocks("<" * 100_000)) == 1


def test_simple_tree_matching():
    a = [(-1, "body"), (0, "div menu"), (0, "div x"), (2, "p"), (0, "ul")]
    b = [(-1, "body"), (0, "div x"), (1, "p"), (0, "table"), (0, "ul"), (4, "li")]
    assert wrappers.match_trees(a, b) == [0, -1, 1, 2, 4]
    assert wrappers.match_trees([], b) == [] and wrappers.match_trees(a, []) == [-1] * 5


def test_template_is_learned_from_pages_of_a_host(spark):
    """Without telling names, what all pages of a host say is dropped, and what copies say isn't."""

    def page(i):
        extra = "<div class=b>Optional</div>" if i % 3 == 0 else ""
        return (f"<body>{extra}<div class=k1>Write to us</div><div id=post-{i}><h1>Title</h1><p>A passage all share<p>Text {i}</div>"
                "<div class=z>All rights reserved</div>")

    rows = [(i, f"http://Big.example:80/{i}", page(i)) for i in range(9)]
    rows += [(20 + i, "https://copies.example/", page(1)) for i in range(9)]
    rows += [(40, None, page(2)), (41, "http://big.example:80/0", None), (42, "no host", ""), (None, None, None), (0, *rows[0][1:])]
    pages = spark.createDataFrame([(*r, 1, "x") for r in rows], "page_id bigint, url string, html string, page int, host string")
    got = {r.page_id: r.text for r in wrappers.main_text(pages).collect()}
    assert all(got[i].endswith(f"Title\nA passage all share\nText {i}") and "Write" not in got[i] for i in range(9))
    assert all(got[i] == "Write to us\nTitle\nA passage all share\nText 1\nAll rights reserved" for i in range(20, 29))
    assert got[40].startswith("Write to us") and got[41] == got[42] == got[None] == ""
    assert wrappers.main_text(pages).count() == len(rows)
    assert wrappers.main_text(pages.limit(0)).collect() == []
