"""Ranked and typo-tolerant search, nearest accounts, dependencies, bundles and monthly profiles, by brute force.

All names, places and texts here are invented for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest

from civicsift.operators import bundles, dependencies, names, nearest, ranking, summaries
from tests.conftest import norm_rows


def test_ranked_matches(spark):
    rng = random.Random(4)
    vocabulary = ["permits", "permit", "the", "zebra", "tax", "taxes", "a1b2", "mail@city.example", "the", "of", "road", "été"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(80)] + [None, "", "the of", "Zebra"]
    stem = {"permits": "permit", "taxes": "tax"}

    def lexemes(text):
        return [stem.get(w, w) for w in (text or "").lower().split() if w not in ("the", "of")]

    searches = [(1, "ZEBRA permit permits"), (2, "the"), (3, None), (4, "taxes mail@city.example unknown"), (4, "road"), (5, "tax road zebra été a1b2")]
    held = [Counter(lexemes(t)) for t in texts]
    usual = sum(sum(c.values()) for c in held) / len(held)
    wanted = defaultdict(set)
    for key, text in searches:
        wanted[key] |= set(lexemes(text))
    want = []
    for key, asked in wanted.items():
        scored = []
        for doc, c in enumerate(held):
            score = 0.0
            for x in asked & c.keys():
                n = sum(x in other for other in held)
                score += math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * c[x] / (c[x] + 1.2 * (0.25 + 0.75 * sum(c.values()) / usual))
            if score:
                scored.append((-round(score, 6), doc))
        want += [(key, i, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:10], 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = ranking.ranked_matches(docs, spark.createDataFrame(searches, "item bigint, text string"), "item")
    assert norm_rows(got.collect()) == norm_rows(want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names(spark):
    rng, found = random.Random(6), {"a b", "c d", "ab", "é ü", "x" * 31, "x" * 33, "x" * 28}
    for size in (3, 6, 12, 28, 29, 30, 31, 32, 33, 60):
        for _ in range(5):
            name = "".join(rng.choices("abé ", k=size))
            found.add(name)
            for _ in range(4):
                i, part = rng.randrange(len(name)), rng.choice(["", "z", "ab"])
                found.add(name[:i] + part + name[i + rng.randint(0, 2) :])
    found = sorted(found)
    got = names.similar_names(spark.createDataFrame([(x,) for x in found], "name string")).collect()
    assert sorted(map(tuple, got)) == [(a, b) for a in found for b in found if a != b and edits(a, b) <= 2]


def test_name_keys_are_not_broadcast(spark):
    """However few the names are, their keys are many."""
    few = spark.createDataFrame([("ann lee",), ("ann leo",)], "name string")
    plan = names.similar_names(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_contact_names(spark):
    rows = [("Ann", "Lee"), ("ANN", "lee"), ("Ann", None), ("", "Lee"), ("Bo", "Li")]
    got = names.contact_names(spark.createDataFrame(rows, "first_name string, last_name string"))
    assert sorted(map(tuple, got.collect())) == [("ann lee", 2), ("bo li", 1)]


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


def check_nearest(spark, places, accounts):
    entities = spark.createDataFrame(places, "place_id bigint, lat double, long double")
    mapping = spark.createDataFrame([("x", a) for a in accounts] + [(None, places[-1][0])], "sfdc_id string, place_id bigint")
    spots = defaultdict(set)
    for place, lat, long in places:
        if place is not None and lat is not None and long is not None and -90 <= lat <= 90 and -180 <= long <= 180:
            spots[place].add((lat, long))
    want = []
    for place in spots.keys() - set(accounts):
        ranked = sorted((min(km(p, q) for p in spots[place] for q in spots[a]), a) for a in spots.keys() & set(accounts))
        want += [(place, i, a, d) for i, (d, a) in enumerate(ranked[:5], 1)]
    assert norm_rows(nearest.nearest_accounts(entities, mapping, "sfdc_id").collect()) == norm_rows(want)


def test_nearest_accounts(spark):
    rng = random.Random(8)
    places = [(i, rng.gauss(40, 3), rng.gauss(-90, 5)) for i in range(150)]
    places += [(200 + i, rng.uniform(-90, 90), rng.choice([-1, 1]) * rng.uniform(179, 180)) for i in range(60)]
    places += [(300 + i, 0.0, 0.0) for i in range(20)] + [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(0, 150, 9)]
    places += [(400, None, 1.0), (401, float("nan"), 1.0), (402, 91.0, 0.0), (None, 1.0, 1.0), (403, 90.0, 5.0), (404, -90.0, 180.0)]
    check_nearest(spark, places, [i for i in range(0, 500, 3)])
    check_nearest(spark, places, [4, 7, 404])


def test_nearest_accounts_beside_one_with_many_locations(spark):
    places = [(1, 40.0, -90.0)] + [(2, 40.0 + i / 1000, -90.0) for i in range(1, 30)] + [(i, 41.0, -90.0 - i / 10) for i in range(3, 12)]
    check_nearest(spark, places, list(range(2, 12)))


@pytest.mark.parametrize("block_rows", [dependencies.BLOCK_ROWS, 50])
def test_column_dependencies(spark, monkeypatch, block_rows):
    monkeypatch.setattr(dependencies, "BLOCK_ROWS", block_rows)  # with small blocks, frequent values are in several
    rng, rows = random.Random(9), []
    for i in range(400):
        a, b = rng.randrange(12), rng.choice([None, "x", "y", ""])
        rows.append((a, b, f"{a % 5}{b}", None if a < 3 or i == 7 else a * 2, 1 if i > 3 else 2, i if i > 5 else 0))
    rows += rows[:30]
    columns = ["a", "B", "c", "d", "e", "f"]
    table = spark.createDataFrame(rows, "a int, B string, c string, d int, e int, f int")
    want, done = [], defaultdict(list)
    for size in range(len(columns) + 1):
        for given in combinations(range(len(columns)), size):
            for j, name in enumerate([*columns, "*"]):
                if j in given or any(set(s) <= set(given) for s in done[name]):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[k] for k in given)][row if name == "*" else row[j]] += 1
                n = sum(sum(c.values()) - max(c.values()) for c in groups.values())
                if 100 * n <= len(rows):
                    done[name].append(given)
                    want.append((sorted(columns[k] for k in given), name, n))
    assert norm_rows(dependencies.column_dependencies(table).collect()) == norm_rows(want)
    assert len(want) > 5


def test_shared_values(spark):
    tables = {
        "t": spark.createDataFrame([(1, "x", 0.0, 1), (2, "X ", float("nan"), 3), (2, None, 1.5, None)], "k bigint, s string, d double, m bigint"),
        "u": spark.createDataFrame([(2, "x", -0.0), (9, "y", float("nan"))], "k bigint, `s.t` string, e double"),
    }
    got = dependencies.shared_values(tables)
    assert norm_rows(got.collect()) == norm_rows([
        ("t", "k", "t", "m", 2, 1), ("t", "m", "t", "k", 2, 1), ("t", "k", "u", "k", 2, 1), ("u", "k", "t", "k", 2, 1),
        ("t", "s", "u", "s.t", 2, 1), ("u", "s.t", "t", "s", 2, 1), ("t", "d", "u", "e", 2, 1), ("u", "e", "t", "d", 1, 1),
    ])


def test_technologies_used_together(spark):
    rng, used, rows = random.Random(10), defaultdict(set), [(None, "A", None), (999, "A", None), (1, None, None), (2, "", None)]
    for place in range(150):
        for name in rng.sample(["A", "b", "c", "D", "e", "f"], rng.randint(0, 4)):
            used[place].add(name.lower())
            rows += [(place, name, None), (place, name.upper(), "x")][: rng.randint(1, 2)]
    entities = spark.createDataFrame([(i,) for i in [*range(150), 3, None]], "place_id bigint")
    n, count = len([v for v in used.values() if v]), Counter(s for v in used.values() for k in range(1, 5) for s in combinations(sorted(v), k))
    want = []
    for items, all_of_it in count.items():
        if len(items) > 1 and all_of_it >= 2 and 100 * all_of_it >= n:
            for x in items:
                rest = tuple(i for i in items if i != x)
                want.append((rest, x, all_of_it, all_of_it / count[rest], all_of_it / count[rest] / (count[x,] / n)))
    got = bundles.technologies_used_together(entities, spark.createDataFrame(rows, "place_id bigint, name string, type string"))
    assert norm_rows(got.collect()) == norm_rows(want) and len(want) > 20


def test_profiles_add_up_and_months_are_replaced(spark, tmp_path):
    rng, path = random.Random(11), str(tmp_path / "profiles")

    def table(months):
        rows = [(rng.randrange(3000), rng.choice(["p", "q", None]), None, m and datetime(2000 + m // 12, m % 12 + 1, 5)) for m in months for _ in range(500)]
        return rows, spark.createDataFrame(rows, "n bigint, s string, empty double, at timestamp")

    old, frame = table([230, 231, 240, None])
    summaries.store_month_profiles(summaries.month_profiles(frame, "at"), path)
    new, frame = table([231, 241])
    summaries.store_month_profiles(summaries.month_profiles(frame, "at"), path)
    rows = [r for r in old if r[3] is None or (r[3].year, r[3].month) != (2019, 4)] + new
    got = {(r.period, r.column_name): r for r in summaries.period_profiles(spark, path).collect()}
    assert {p for p, _ in got} == {"2019", "2020", "all"}
    for (period, column), r in got.items():
        values = sorted(x[["n", "s", "empty"].index(column)] for x in rows
                        if (period == "all" or x[3] and str(x[3].year) == period) and x[["n", "s", "empty"].index(column)] is not None)
        assert r.filled == len(values) and abs(r.distinct_values - len(set(values))) <= 0.05 * len(set(values))
        if column == "n":
            assert sum(v <= r.median for v in values) >= 0.49 * len(values) <= sum(v >= r.median for v in values)
        else:
            assert r.median is None
