"""Periodic runs of words on made-up texts, compared with trying every period."""

import random

import numpy as np

from tidemark.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words):
    """Every run as start, end and period, by comparing the words one period apart."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng):
    """Words of a small or large vocabulary, with nested repetitions."""
    words, vocabulary = [], rng.choice([1, 2, 3, 50])
    for _ in range(rng.randrange(8)):
        words += [rng.randrange(vocabulary) for _ in range(rng.randrange(1, 30))] * rng.randrange(1, 12)
        if words and rng.random() < 0.3:
            words += words[-rng.randrange(1, len(words) + 1):] * rng.randrange(1, 4)
    return words[:1200]


def test_runs_equal_trying_every_period():
    rng, runs = random.Random(5), 0
    for _ in range(60):
        texts = [made_up(rng) for _ in range(rng.randrange(1, 5))]
        ends = np.cumsum([len(t) for t in texts])
        want = [(s + end - len(t), e + end - len(t), p)
                for t, end in zip(texts, ends.tolist()) for s, e, p in plain_runs(t)]
        assert [tuple(r) for r in find_runs(np.array(sum(texts, []), np.int64), ends).tolist()] == want
        runs += len(want)
    assert runs > 300


def test_odd_texts_and_columns(spark):
    rows = [("a", None, 1), ("b", "", 1), ("c", " \n", 1), ("d", "x " * 23, 1), ("e", "x\t" * 24 + "y", 1),
            ("e", "x\t" * 24 + "y", 1), ("f", "start " + "one two three\n" * 9, 1), ("g", "é ü " * 30000, 1)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, runs int")
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect())
    assert got == [("a", [], ""), ("b", [], ""), ("c", [], ""), ("d", [], " ".join(["x"] * 23)),
                   ("e", [(0, 24, 1)], "x y"), ("e", [(0, 24, 1)], "x y"),
                   ("f", [(1, 27, 3)], "start one two three"), ("g", [(0, 30000, 1)], "é ü")]
    assert periodic_runs(docs.limit(0)).count() == 0
    top = {r["doc_id"]: r["exponent_milli"] for r in run_digests(docs).collect()}
    assert (top["a"], top["f"], top["g"]) == (None, 9000, 30_000_000)
