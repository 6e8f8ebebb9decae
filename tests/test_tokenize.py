"""The tokenizer on odd texts: equal to a plain statement of its rules, and fast on long runs."""

from __future__ import annotations

import random
import re
import time

from civicsift.functions.tokenize import tokens

RULES = re.compile(
    r"[a-z0-9._-]+@[a-z0-9-]+(?:\.[a-z0-9-]+)+|[a-z0-9-]+(?:\.[a-z0-9-]+)*\.[a-z]{2,}"
    r"|[0-9]+(?:\.[0-9]+)+|[^\W_]+"
)


def test_random_texts_follow_the_rules(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(["a", "b", "com", "5", ".", ".", "-", "_", "@", " ", "é"]) for _ in range(rng.randint(1, 14)))
             for _ in range(20000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    wrong = [(r.text, r.found, RULES.findall(r.text)) for r in df.select("text", tokens("text").alias("found")).collect()
             if r.found != RULES.findall(r.text)]
    assert not wrong, (len(wrong), wrong[:5])


def test_long_runs_take_linear_time(spark):
    texts = ["-" * 1_000_000, ".".join(["a1"] * 100_000), ".".join(["label"] * 100_000), "a_" * 100_000, "1." * 100_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    began = time.time()
    counts = [len(r.found) for r in df.select(tokens("text").alias("found")).collect()]
    assert counts == [0, 100_000, 1, 100_000, 1]
    assert time.time() - began < 30
