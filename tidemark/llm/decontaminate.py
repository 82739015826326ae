"""Find passages of benchmark items in documents, also where they were reworded.

A randomised singular value decomposition of the TF-IDF matrix of the documents'
passages gives a latent space.  Windows about as long as an item are candidates
if they are near it there.  A candidate is a leak if it has enough of the item's
words in order and, where it is reworded and the item's answer is known, the
answer as well.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

STEP = 16  # words from one passage to the next; passages are twice as long
TERMS, TOPICS = 1 << 13, 192  # places for hashed words, and dimensions of the latent space
# Low enough to pass windows that keep half of an item's words, short items included.
LEAST_COSINE = 0.3
# Share of an item's words that a leak has in order; below COPIED it needs the answer, if there is one.
COPIED, REWORDED = 0.8, 0.5
WIDTHS = np.array([k << i for i in range(24) for k in (4, 6)])  # of windows, in words
PIECE = 256  # words of a document that are compared at a time, at least
HELD_AT_ONCE = 1 << 21  # pairs of a word and an item that are looked at together
MIXTURES = 256  # random sums of passages from which the latent space is learned
MIXED_AT_ONCE = 100  # documents
ITEMS_AT_ONCE = 20_000
PARTS = 64  # of the term matrix, and of the tasks whose sums are added first


def terms(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) & (TERMS - 1)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def latent_space(docs: DataFrame) -> np.ndarray:
    """A row for each term: its direction in the latent space.

    All rows have one length.  Otherwise a few rare words would decide where a short
    item lies, and it would be lost where just these are replaced.

    With C the term counts of all passages and S a random matrix that adds or subtracts
    each passage to one of MIXTURES rows, a single pass over all texts adds up SC.
    Weighted by how rare each term is, its leading right singular vectors span nearly
    the same space as those of the passages' TF-IDF matrix.  The sums have a fixed
    size, whatever the corpus.
    """

    def mix(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(MIXTURES * TERMS, np.float32), np.zeros(TERMS, np.int64)
        random = np.random.default_rng(TaskContext.get().partitionId())  # a repeated task draws the same
        for frame in frames:
            for start in range(0, len(frame), MIXED_AT_ONCE):
                found = [terms(x) for text in frame["text"].iloc[start:start + MIXED_AT_ONCE] if (x := words_of(text))]
                for ids in found:
                    steps = -(-len(ids) // STEP)
                    drawn = random.integers(0, 2 * MIXTURES, max(1, steps - 1))
                    row, sign = drawn >> 1, (drawn & 1) * 2 - 1
                    # A word counts in both passages that hold it.
                    step = np.arange(len(ids)) // STEP
                    for passage in (step, step - 1) if steps > 2 else (np.zeros_like(step),):
                        inside = (passage >= 0) & (passage < len(drawn))
                        at = passage[inside]
                        np.add.at(total, row[at] * TERMS + ids[inside], sign[at].astype(np.float32))
                if found:
                    n += np.bincount(np.concatenate(found), minlength=TERMS)
        salt = int(n.sum()) % PARTS
        for part, (rows, count) in enumerate(zip(np.split(total, PARTS), np.split(n, PARTS))):
            yield pd.DataFrame({"part": [part], "salt": [salt], "sums": [rows.tobytes()], "n": [count.tobytes()]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        sums, n = (reduce(np.add, (np.frombuffer(x, kind) for x in frame[column]))
                   for column, kind in (("sums", np.float32), ("n", np.int64)))
        return frame.iloc[:1].assign(sums=[sums.tobytes()], n=[n.tobytes()])

    schema = "part int, salt int, sums binary, n binary"
    parts = (docs.select("text").mapInPandas(mix, schema)
             .groupBy("part", "salt").applyInPandas(add, schema).groupBy("part").applyInPandas(add, schema))
    rows = parts.orderBy("part").collect()
    if not rows:
        return np.zeros((TERMS, TOPICS), np.float32)
    n = np.concatenate([np.frombuffer(row["n"], np.int64) for row in rows])
    sums = np.concatenate([np.frombuffer(row["sums"], np.float32) for row in rows]).reshape(MIXTURES, TERMS)
    weight = np.log((n.sum() + 1) / (n + 1))
    vectors, scale, _ = np.linalg.svd((sums * weight).T, full_matrices=False)
    # Not scaled by singular values, or the most common words would make all passages alike.
    useful = scale[:TOPICS] > max(scale[0], 1e-9) * 1e-3
    return _unit(vectors[:, :TOPICS] * useful / np.maximum(scale[:TOPICS], 1e-9)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def in_order(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence of two word lists."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    # One bit for each word of `a`; a cleared bit is a matched word.
    row = full = (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def is_leak(item: list[bytes], answer: list[bytes], passage: list[bytes], around: list[bytes]) -> float:
    """The share of the item's words that the passage has in order; 0 if it is no leak.

    The answer, if there is one, may stand anywhere in the words `around`.
    """
    share = in_order(item, passage) / len(item)
    if share >= COPIED:
        return share
    return share if share >= REWORDED and not Counter(answer) - Counter(around) else 0.0


class Items:
    """Benchmark items by the width of the windows that they are compared with."""

    def __init__(self, texts: list[list[bytes]], space: np.ndarray):
        self.space = space
        self.sizes = np.array([len(words) for words in texts])
        ids = [terms(words) for words in texts]
        self.near = _unit(np.stack([space[x].sum(0) for x in ids]))
        self.widths = WIDTHS[np.abs(np.log(self.sizes[:, None] / WIDTHS)).argmin(1)]
        # A bit for each term and item; the last row stands for places outside the text.
        self.has = np.zeros((TERMS + 1, len(texts) // 8 + 1), np.uint8)
        for item, x in enumerate(ids):
            self.has[np.unique(x), item >> 3] |= 1 << (item & 7)
        # The items that each term is in, once for each time that it is there.
        term = np.concatenate(ids)
        self.users = np.repeat(np.arange(len(texts)), self.sizes)[np.argsort(term, kind="stable")]
        self.first = np.searchsorted(np.sort(term), np.arange(TERMS + 1))

    def possible(self, ids: np.ndarray) -> np.ndarray:
        """For each item, whether enough of its words are among `ids` for a leak."""
        seen = np.zeros(TERMS, bool)
        seen[ids] = True
        found = np.flatnonzero(seen)
        low, size = self.first[found], self.first[found + 1] - self.first[found]
        users = self.users[np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)]
        return np.bincount(users, minlength=len(self.sizes)) >= REWORDED * self.sizes

    def candidates(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """An item, and the start and width of a window that may hold it.

        A leak has at least REWORDED of the item's words, so windows with fewer, a
        quarter of their width on either side included, are left out without loss.
        So are items that have too few words in common with all of a piece.
        """
        ids, longest = terms(words), int(self.widths.max())
        piece, margin = max(PIECE, longest), longest // 4
        padded = np.concatenate([np.full(margin, TERMS), ids, np.full(longest + margin, TERMS)])
        for begin in range(0, len(ids), piece):
            possible = np.flatnonzero(self.possible(ids[max(0, begin - margin):begin + piece + longest + margin]))
            if not len(possible):
                continue
            part = ids[begin:begin + piece + longest]
            around = padded[begin:begin + piece + longest + 2 * margin]
            at_once = max(1, HELD_AT_ONCE // len(around))
            sums = None
            for items in (possible[i:i + at_once] for i in range(0, len(possible), at_once)):
                held = self.has[around[:, None], items >> 3] >> (items & 7).astype(np.uint8) & 1
                n = np.zeros((len(around) + 1, len(items)), np.int32)
                np.cumsum(held, axis=0, out=n[1:])
                widths = self.widths[items]
                for width in set(widths.tolist()):
                    chosen = np.flatnonzero(widths == width)
                    some, side, size = items[chosen], width // 4, min(width, len(part))
                    starts = np.arange(0, min(piece, len(part) - size + 1), max(1, width // 24) * 2)
                    low = starts + margin - side
                    high = np.minimum(low + width + 2 * side, len(around))
                    enough = n[high[:, None], chosen] - n[low[:, None], chosen] >= REWORDED * self.sizes[some]
                    rows = np.flatnonzero(enough.any(axis=1))
                    if not len(rows):
                        continue
                    if sums is None:
                        sums = np.zeros((len(part) + 1, TOPICS), np.float32)
                        np.cumsum(self.space[part], axis=0, out=sums[1:])
                    windows = sums[starts[rows] + size] - sums[starts[rows]]
                    least = LEAST_COSINE * np.linalg.norm(windows, axis=1, keepdims=True)
                    at, column = np.nonzero((windows @ self.near[some].T >= least) & enough[rows])
                    for start, found in zip(starts[rows[at]].tolist(), some[column].tolist()):
                        yield found, begin + start, width


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``word`` and ``share`` for each item found in a document.

    ``word`` is where the best matching window begins.  `benchmark` has
    ``item_id`` and ``text``, and may have ``answer``; without one, the words in
    order decide alone.  Null and empty texts and
    items match nothing.  Repeated rows give repeated results.
    """
    space = latent_space(docs)
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text", F.col("answer") if "answer" in benchmark.columns
                             else F.lit(None).cast("string").alias("answer"))
    found, some = [], []

    def search(rows: list) -> DataFrame:
        texts = [words_of(row["text"]) for row in rows]
        answers = [words_of(row["answer"]) for row in rows]
        shared = spark.sparkContext.broadcast((Items(texts, space), [row["item_id"] for row in rows], texts, answers))

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items, ids, texts, answers = shared.value
            for frame in frames:
                out = []
                for doc, text in zip(frame["doc_id"], frame["text"]):
                    words = words_of(text)
                    best: dict[int, tuple[float, int]] = {}
                    for item, at, width in items.candidates(words):
                        if best.get(item, (0.0, 0))[0] >= COPIED:
                            continue
                        side, reach = width // 4, len(texts[item]) + len(answers[item])
                        share = is_leak(texts[item], answers[item], words[max(0, at - side):at + width + side],
                                        words[max(0, at - reach):at + width + reach])
                        if share > best.get(item, (0.0, 0))[0]:
                            best[item] = share, at
                    out += [(doc, ids[item], at, share) for item, (share, at) in best.items()]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "word", "share"])

        return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, item_id long, word long, share double")

    for row in items.where("trim(text) <> ''").toLocalIterator():
        if not words_of(row["text"]):
            continue
        some.append(row)
        if len(some) == ITEMS_AT_ONCE:
            found.append(search(some))
            some = []
    if some or not found:
        found.append(search(some) if some else spark.createDataFrame(
            [], "doc_id long, item_id long, word long, share double"))
    return reduce(DataFrame.unionAll, found)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark items found in documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
