"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Every block of rows has an inverted multi-index.  Each half of a vector belongs to
the nearest centre of its codebook, and a pair of centres is a cell.  The score of
a cell's rows can't exceed the sum of what its two halves allow.  So cells are visited
by falling bounds, from a heap, until no other cell can change the answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

SCALE = 256  # a component x counts as floor(SCALE * x)
POSITIVES, NEGATIVES = 5, 3
# A negative scores between these percentages of the positive.
LOWEST_PCT, HIGHEST_PCT = 50, 95
# Rows from which the codebooks are fitted, and centres in each.
SAMPLE_ROWS, CENTRES = 20_000, 16
BLOCK_ROWS, BLOCK_ANCHORS = 8_192, 8_192


def fit_codebook(points: np.ndarray, centres: int = CENTRES) -> np.ndarray:
    """Centres of the points by k-means, from evenly spaced ones."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    found = np.unique(points[np.linspace(0, len(points) - 1, min(centres, len(points))).astype(int)], axis=0)
    for _ in range(8):
        own = _nearest(points, found)
        count = np.bincount(own, minlength=len(found))
        total = np.zeros_like(found)
        np.add.at(total, own, points)
        found = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], found)
    return found


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


class MultiIndex:
    """The cells of one block of rows."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        self.cut, self.books = books[0].shape[1], books
        halves = vectors[:, :self.cut], vectors[:, self.cut:]
        codes = [_nearest(half, book) for half, book in zip(halves, books)]
        self.radii = []
        for half, book, code in zip(halves, books, codes):
            radius = np.full(len(book), -np.inf)  # of a centre without rows
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.vectors = vectors[self.order]
        self.start = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows, their scores, and the highest score that any row not yet seen could have."""
        ranked, bounds = [], []
        for half, book, radius in zip((query[:self.cut], query[self.cut:]), self.books, self.radii):
            most = np.where(radius >= 0, book @ half + np.sqrt(half @ half) * np.maximum(radius, 0), -np.inf)
            order = np.argsort(-most)[:int((radius >= 0).sum())]
            ranked.append(order.tolist())
            bounds.append(most[order].tolist())
        (first, second), (high, low), wanted = ranked, bounds, 256
        waiting = [(-high[0] - low[0], 0, 0)] if first else []
        while waiting:
            found, held = [], 0
            while waiting and held < wanted:
                _, i, j = heapq.heappop(waiting)
                cell = first[i] * len(self.books[1]) + second[j]
                a, b = self.start[cell], self.start[cell + 1]
                if a < b:
                    found.append(np.arange(a, b))
                    held += b - a
                # Every cell is reached once: along its row, whose first cell follows that of the row before.
                if j + 1 < len(second):
                    heapq.heappush(waiting, (-high[i] - low[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(first):
                    heapq.heappush(waiting, (-high[i + 1] - low[0], i + 1, 0))
            if found:
                rows = np.concatenate(found)
                scores = np.rint(self.vectors[rows] @ query).astype(np.int64)
                yield self.order[rows], scores, -waiting[0][0] if waiting else -np.inf
            wanted *= 2

    def best(self, query: np.ndarray, ids: np.ndarray, allowed: np.ndarray, most: int,
             windows: list[tuple[int, int]]) -> list[np.ndarray]:
        """For each window of scores, rows of (id, score) of the first `most` allowed ones in it.

        A window is in hundredths.  It is certain once no unseen row can enter it or beat
        the last of its rows.
        """
        kept = [np.zeros((0, 2), np.int64) for _ in windows]
        for rows, scores, bound in self.visit(query):
            fit = allowed[rows]
            rows, scores, certain = rows[fit], scores[fit], True
            for w, (lowest, highest) in enumerate(windows):
                inside = (scores * 100 >= lowest) & (scores * 100 <= highest)
                if inside.any():
                    both = np.concatenate([kept[w], np.stack([ids[rows[inside]], scores[inside]], 1)])
                    kept[w] = both[np.lexsort((both[:, 0], -both[:, 1]))[:most]]
                # Scores are whole numbers: half a point covers all rounding of bounds.
                full = len(kept[w]) == most and bound < kept[w][-1, 1] - 0.5
                certain &= full or bound * 100 < lowest - 50
            if certain:
                break
        return kept


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int32).reshape(len(vectors), -1).astype(np.float64)


def _search(rows: DataFrame, anchors: DataFrame, books: list[np.ndarray], blocks: int, parts: int,
            most: int, same_label: bool) -> DataFrame:
    """The first rows in every window of each anchor: ``anchor_id``, ``window``, ``vec_id``, ``score``.

    Each block of rows meets each part of the anchors in one task.
    """

    def run(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(part):
            index, ids, labels = MultiIndex(_matrix(block["vector"]), books), block["vec_id"].to_numpy(), block["label"]
            by_label = {label: (labels == label).to_numpy() for label in part["label"].unique()}
            for anchor, label, query, windows in zip(part["vec_id"].tolist(), part["label"], _matrix(part["vector"]),
                                                     part["windows"]):
                allowed = by_label[label] & (ids != anchor) if same_label else ~by_label[label]
                found = index.best(query, ids, allowed, most, [(w["lowest"], w["highest"]) for w in windows])
                out += [(anchor, w, *row) for w, some in enumerate(found) for row in some.tolist()]
        return pd.DataFrame(out, columns=["anchor_id", "window", "vec_id", "score"], dtype="int64")

    spread = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    dealt = lambda name, n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    left = rows.select("vec_id", "label", "vector", dealt("block", blocks), spread("part", parts))
    # Anchors are rows as well: as columns of their own, the two sides can't be mixed up.
    right = anchors.select(*(F.col(c).alias(c) for c in ("vec_id", "label", "vector", "windows")),
                           dealt("part", parts), spread("block", blocks))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        run, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """For each anchor and each of its positives, the first rows of other labels in the positive's window.

    `vectors` has ``vec_id`` (long, unique), ``label`` and ``embedding``; `anchors` is a
    condition on its rows.  A score is the inner product of the vectors in whole numbers;
    higher ones come first, ties by smaller ``vec_id``.  Positives are an anchor's first
    `POSITIVES` rows of the same label, and negatives the first `NEGATIVES` rows of other
    labels that score 50 to 95 percent of the positive.  Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null label or vector, or a component that is null or not finite, take no
    part.  Shorter vectors count as filled up with zeros.  Anchors without positives, and
    positives without negatives, give no row; so does an empty table.  Scaled components
    must fit 32 bits.  Codebooks are fitted on about `SAMPLE_ROWS` rows; the index holds all.
    """
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = vectors.where(usable).select("vec_id", "label", whole.alias("numbers"), F.coalesce(anchors, F.lit(False))
                                        .alias("is_anchor"))
    count, width = kept.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("numbers")), F.lit(0))).first()
    width = max(2, width)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [np.pad(v, (0, width - len(v))).astype(np.int32).tobytes() for v in frame["numbers"]]
            yield frame.drop(columns="numbers").assign(vector=rows)

    kind = vectors.schema["label"].dataType.simpleString()
    rows = stored(kept.mapInPandas(pack, f"vec_id long, label {kind}, is_anchor boolean, vector binary"), "negatives")
    share = min(1.0, SAMPLE_ROWS / max(1, count))
    some = rows.where(F.pmod(F.xxhash64(F.lit("fit"), "vec_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = some.select("vec_id", "vector").toPandas().sort_values("vec_id")["vector"]
    points = _matrix(sample) if len(sample) else np.zeros((0, width))
    books = [fit_codebook(half) for half in np.split(points, [width // 2], axis=1)]

    asking = rows.where("is_anchor")
    blocks, parts = -(-max(1, count) // BLOCK_ROWS), -(-max(1, asking.count()) // BLOCK_ANCHORS)
    anything = F.array(F.struct(F.lit(-1 << 62).alias("lowest"), F.lit(1 << 62).alias("highest")))
    positives = stored(_search(rows, asking.withColumn("windows", anything), books, blocks, parts, POSITIVES, True)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                               (F.col("rank") - 1).cast("long").alias("window")), "negatives")
    score = F.col("positive_score")
    wanted = positives.groupBy("anchor_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("window", (score * LOWEST_PCT).alias("lowest"),
                                             (score * HIGHEST_PCT).alias("highest")))),
        lambda w: F.struct(w["lowest"].alias("lowest"), w["highest"].alias("highest"))).alias("windows"))
    negatives = _search(rows, asking.join(wanted.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), books, blocks, parts,
                        NEGATIVES, False)
    return negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        positives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
