"""Hard negatives among small made-up vectors, compared with scoring every row."""

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as module
from tidemark.llm.hard_negatives import MultiIndex, fit_codebook, hard_negatives

SCHEMA = "vec_id long, label string, embedding array<float>, score int"


def plain_negatives(rows, anchors):
    """Score every row against every anchor."""
    rows = [(i, label, [*map(lambda x: int(np.floor(np.float64(np.float32(x)) * 256)), v)] + [0] * (4 - len(v)))
            for i, label, v, _ in rows if label is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, own, query in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(query, v)), i, label) for i, label, v in rows if i != a)
        for positive, p, _ in [s for s in scored if s[2] == own][:5]:
            fit = [s for s in scored if s[2] != own and -50 * positive <= -100 * s[0] <= -95 * positive]
            out += [(a, p, k, i, -positive, -score) for k, (score, i, _) in enumerate(fit[:3], 1)]
    return sorted(out)


def test_negatives_equal_scoring_every_row(spark, monkeypatch):
    # Few distinct values give many ties; some rows are unusable and some vectors short.
    rng = np.random.default_rng(2)
    rows = [(i, "abc"[i % 3], rng.choice([-0.5, 0.25, 0.5, 1.0], 4).tolist(), 1) for i in range(400)]
    rows += [(400, None, [1.0] * 4, 1), (401, "a", None, 1), (402, "a", [1.0, None, 1.0, 1.0], 1),
             (403, "b", [float("nan"), 1.0, 1.0, 1.0], 1), (404, "b", [float("inf"), 1.0, 1.0, 1.0], 1),
             (405, "c", [1.0, 0.5], 1), (406, "alone", [1.0] * 4, 1), (407, "a", [0.0] * 4, 1), (408, "a", [], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    anchors = [i for i in range(409) if i % 9 == 0 or i > 399]
    monkeypatch.setattr(module, "BLOCK_ROWS", 150)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 30)
    got = hard_negatives(vectors, F.col("vec_id").isin(anchors))
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, anchors) != []
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_cells_come_by_falling_bounds_and_far_ones_stay_unseen():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * 100
    vectors = np.rint(centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16)))
    books = [fit_codebook(half) for half in np.split(vectors[:1000], [8], axis=1)]
    index, query = MultiIndex(vectors, books), vectors[0]
    seen, unseen = 0, np.ones(len(vectors), bool)
    for rows, scores, bound in index.visit(query):
        assert (scores == vectors[rows] @ query).all() and unseen[rows].all()
        unseen[rows] = False
        assert not unseen.any() or (vectors[unseen] @ query).max() <= bound + 1e-6
    assert not unseen.any()
    every, visit = np.ones(len(vectors), bool), index.visit

    def counted(q):
        nonlocal seen
        for found in visit(q):
            seen += len(found[0])
            yield found

    index.visit = counted
    (best,) = index.best(query, np.arange(len(vectors)), every, 5, [(-1 << 62, 1 << 62)])
    scores = vectors @ query
    assert best[:, 0].tolist() == np.lexsort((np.arange(len(vectors)), -scores))[:5].tolist()
    assert seen < len(vectors) / 2
