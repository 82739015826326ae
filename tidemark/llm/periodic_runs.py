"""Find periodic runs of words, such as a phrase pasted many times, and collapse them.

The word numbers of several texts are compressed together into one grammar by
Re-Pair: frequent neighbours become a new symbol, again and again.  A run of
words always crosses the border between the two halves of exactly one symbol that
holds it whole.  So the runs across each symbol's border are computed once, then
moved to all places where that symbol was written, and of equal periods the
longest stretches are kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_TIMES = 24, 3
# Words that one grammar covers; a longer text gets a grammar of its own.
GRAMMAR_WORDS = 400_000
# Periods that are tried at once, to bound memory.
TRIED = 2_000_000

RUNS = "array<struct<start: long, length: long, period: long>>"


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number distinct pairs of symbols."""
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]


def _equal_stretch(x: np.ndarray, at: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The run of `period` within [low, high) that holds words `at` and ``at + period``."""

    def agreeing(i: int, step: int, most: int) -> int:
        done, size = 0, 64
        while done < most:
            n = min(size, most - done)
            a = i + done if step > 0 else i - done - n + 1
            differ = np.flatnonzero(x[a:a + n] != x[a + period:a + period + n])
            if len(differ):
                return done + int(differ[0] if step > 0 else n - 1 - differ[-1])
            done, size = done + n, size * 4
        return done

    right = agreeing(at, 1, high - period - at)
    left = agreeing(at - 1, -1, at - low)
    return at - left, at + right + period


def crossing_runs(x: np.ndarray, fours: np.ndarray, low: np.ndarray, border: np.ndarray,
                  high: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Runs that cross the border of symbols written at [low, high) of the words `x`.

    `fours` numbers the four words from each position on.  Returns the index of
    the symbol, first word (from `low`), length and period.  At least half of a run
    lies on one side of the border.  The words next to the border therefore
    return one period away, which rules out nearly all periods.
    """
    found: dict[tuple[int, int, int], int] = {}
    for right in (True, False):
        side = high - border if right else border - low
        most = np.where(side * 2 >= LEAST_WORDS, np.minimum((high - low) // LEAST_TIMES, side * 2 // LEAST_TIMES), 0)
        some = np.flatnonzero((most > 0) & (high - low >= LEAST_WORDS))
        parts = np.searchsorted(np.cumsum(most[some]), np.arange(TRIED, most[some].sum(), TRIED))
        for part in np.split(some, np.unique(parts)):
            symbol = np.repeat(part, most[part])
            if not len(symbol):
                continue
            first = np.cumsum(most[part]) - most[part]
            period = np.arange(1, len(symbol) + 1) - np.repeat(first, most[part])
            at = border[symbol]
            # Of a run's larger side, how many words have an equal one period further out.
            again = np.maximum((LEAST_WORDS + 1) // 2, (period * LEAST_TIMES + 1) // 2) - period
            skip = np.zeros_like(again)
            while len(symbol):
                where = at + skip if right else at - 4 - skip
                same = fours[where] == fours[where + period if right else where - period]
                symbol, period, at, again, skip = (v[same] for v in (symbol, period, at, again, skip))
                if (skip >= again - 4).all():
                    break
                skip = np.minimum(skip * 2 + 4, again - 4)
            _extend(x, low, high, right, symbol, period, at, again, found)
    return [(symbol, start, length, period) for (symbol, start, length), period in found.items()]


def _extend(x, low, high, right, symbols, periods, borders, agains, found) -> None:
    """Measure the likely runs, shortest period of each border first."""
    last, known = -1, []
    for symbol, period, at, again in zip(*(v.tolist() for v in (symbols, periods, borders, agains))):
        if symbol != last:
            last, known = symbol, []
        # Two periods that share as many words as their sum belong to one run.
        if any(p <= again and reach >= p + period for p, reach in known):
            continue
        start, end = _equal_stretch(x, at if right else at - period - 1, period, int(low[symbol]), int(high[symbol]))
        if end - start < max(LEAST_WORDS, LEAST_TIMES * period):
            continue
        known.append((period, end - at if right else at - start))
        key = (symbol, start - int(low[symbol]), end - start)
        found[key] = min(period, found.get(key, period))


def _chosen(counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which neighbours to join: where pairs overlap, the most frequent; of equal symbols, every other."""
    # Ties go to a pair at random, or a long row of ties would be joined one by one.
    weight = counts.astype(np.int64) << 32 | (pairs * 0x9E3779B1 & 0xFFFFFFFF)
    weight[counts < 2] = -1
    around = np.concatenate([[-1], weight, [-1]])
    begins = np.flatnonzero(np.concatenate([[True], weight[1:] != weight[:-1]]))
    sizes = np.diff(np.append(begins, len(weight)))
    best = (weight[begins] > around[begins]) & (weight[begins] > around[begins + sizes + 1]) & (weight[begins] >= 0)
    offset = np.arange(len(weight)) - np.repeat(begins, sizes)
    return np.flatnonzero(np.repeat(best, sizes) & (offset % 2 == 0))


def find_runs(x: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs in texts that lie one after another in `x`, as rows of start, end and period.

    `ends` tells where each text ends.  Rows are in order of start, then period.
    """
    n = len(x)
    if n < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    twos = _pairs(x[:-1], x[1:])
    fours = np.concatenate([_pairs(twos[:-2], twos[2:]), [-1, -2, -3]])
    text = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
    symbols, start, size, next_symbol = x.astype(np.int64), np.arange(n), np.ones(n, np.int64), int(x.max()) + 1
    placed, repeats = [], True
    while len(symbols) > 1:
        inside = text[start[:-1]] == text[start[1:]]
        if not inside.any():
            break
        if repeats:
            pairs = _pairs(symbols[:-1], symbols[1:])
            counts = np.bincount(pairs[inside], minlength=int(pairs.max()) + 1)[pairs]
            at = _chosen(np.where(inside, counts, 0), pairs)
            # Once no pair recurs, the rest is joined evenly into one symbol for each text.
            repeats = len(at) > 0
        if not repeats:
            first = np.flatnonzero(np.concatenate([[True], ~inside]))
            order = np.arange(len(symbols)) - np.repeat(first, np.diff(np.append(first, len(symbols))))
            at = np.flatnonzero(inside & (order[:-1] % 2 == 0))
        rule = _pairs(symbols[at], symbols[at + 1])
        made = np.flatnonzero(rule > np.append(-1, np.maximum.accumulate(rule)[:-1]))  # first place of each
        low, border, high = start[at[made]], start[at[made] + 1], start[at[made] + 1] + size[at[made] + 1]
        runs = np.array(crossing_runs(x, fours, low, border, high), np.int64).reshape(-1, 4)
        if len(runs):
            # Move the runs of each symbol to all places where it is written.
            runs = runs[np.argsort(runs[:, 0], kind="stable")]
            begin, end = (np.searchsorted(runs[:, 0], rule, side) for side in ("left", "right"))
            times = end - begin
            which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - begin, times)
            begins = np.repeat(start[at], times) + runs[which, 1]
            placed.append(np.stack([begins, begins + runs[which, 2], runs[which, 3]], 1))
        symbols[at], size[at] = rule + next_symbol, size[at] + size[at + 1]
        next_symbol += len(made)
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, start, size = symbols[left], start[left], size[left]
    return _longest(np.concatenate(placed)) if placed else np.zeros((0, 3), np.int64)


def _longest(runs: np.ndarray) -> np.ndarray:
    """Drop stretches inside others of the same period, and multiples of a period."""
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 1] + runs[:, 2] * (runs[:, 1].max() + 1)
    runs = runs[reach > np.append(-1, np.maximum.accumulate(reach)[:-1])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """Join the words, keeping only the first period of each run."""
    if not len(runs):
        return b" ".join(words)
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)])


def _grammar(texts: list[list[bytes]]) -> Iterator[tuple[list, str]]:
    """Runs and collapsed text for each of several texts."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    sizes = [len(words) for words in texts]
    ends = np.cumsum(sizes)
    x = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sum(sizes))
    runs = find_runs(x, ends)
    for words, some, end in zip(texts, np.split(runs, np.searchsorted(runs[:, 0], ends[:-1])), ends):
        own = some - [end - len(words), end - len(words), 0]
        yield ([{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()],
               _collapse(words, own).decode())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: ``doc_id``, ``runs`` and ``collapsed``.

    Words are what stands between ASCII white space.  A run is a stretch of at
    least 24 words that repeats its shortest period three times or more and that
    no neighbouring word continues.  Its start counts words from 0.  ``runs`` are in
    order of start, then period.  ``collapsed`` holds the words joined by one space,
    without those that repeat: of each run, all words after its first period.

    Null and empty texts have no runs and an empty ``collapsed``.  Repeated rows
    each get their own result; other columns are ignored.  A text is worked on as a
    whole by one task, in memory that grows with its length.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            begin, held, texts = 0, 0, []
            for i, text in enumerate(frame["text"], 1):
                texts.append((text or "").encode().split())
                held += len(texts[-1])
                if held >= GRAMMAR_WORDS or i == len(frame):
                    runs, collapsed = zip(*_grammar(texts))
                    yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[begin:i].to_numpy(),
                                        "runs": runs, "collapsed": collapsed})
                    begin, held, texts = i, 0, []

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, runs {RUNS}, collapsed string")


def most_repeated(runs: Column) -> Column:
    """Of an array of runs, the one that repeats its period most often; the first of equals."""
    more = lambda a, b: F.when(a["length"] * b["period"] >= b["length"] * a["period"], a).otherwise(b)
    return F.aggregate(runs, F.get(runs, F.lit(0)), more)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return periodic_runs(docs).withColumn("top", most_repeated(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.expr("1000 * top.length div top.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
