"""Identify the language of whole texts by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language in order.  A
text gets the language whose profile is nearest to the text's own: the sum of
how far each n-gram is out of place, with a fixed penalty if it is missing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tables import read_table

# N-grams of 1 to LONGEST characters are counted in BINS places by their hash.
LONGEST, BINS = 4, 1 << 15
PROFILE_SIZE = 400
UNKNOWN = "und"
# Characters of a long text that are hashed at a time.
BLOCK = 1 << 20


def _letters() -> np.ndarray:
    """For each character: its lower case, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for i in range(len(table)):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


_TABLE: list[np.ndarray] = []


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of the text's n-grams in BINS places; None if it has no letter.

    Runs of anything but letters count as one space, and so do both ends.
    """
    if not _TABLE:
        _TABLE.append(_letters())
    counts, places = None, []
    for start in range(0, len(text), BLOCK):
        # Blocks overlap, so that no n-gram is lost between them.
        raw = np.frombuffer(text[max(0, start - LONGEST):start + BLOCK].encode("utf-32-le", "replace"), np.uint32)
        chars = np.concatenate(([0], _TABLE[0][raw], [0])).astype(np.uint32)
        chars = chars[np.concatenate(([True], (chars[1:] != 0) | (chars[:-1] != 0)))]
        if len(chars) < 3:
            continue
        code = np.zeros(len(chars), np.uint32)
        for n in range(1, LONGEST + 1):
            code = code[:len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1:] + np.uint32(n)
            if not len(code):
                break
            # A space inside an n-gram joins two words: only those at its ends count.
            inner = np.ones(len(code), bool) if n > 1 else chars != 0
            for k in range(1, n - 1):
                inner &= chars[k:k + len(code)] != 0
            mixed = (code[inner] * np.uint32(0x9E3779B1)) >> np.uint32(17)
            places.append(mixed.astype(np.uint16))
        found = np.bincount(np.concatenate(places), minlength=BINS)
        counts, places = found if counts is None else counts + found, []
    return counts


def ranked(counts: np.ndarray) -> np.ndarray:
    """Places of the most frequent n-grams, most frequent first, ties by place."""
    places = np.flatnonzero(counts)
    if len(places) > PROFILE_SIZE:
        least = np.partition(counts[places], -PROFILE_SIZE)[-PROFILE_SIZE]
        places = places[counts[places] >= least]
    return places[np.argsort(-counts[places], kind="stable")][:PROFILE_SIZE]


def learn_profiles(texts: DataFrame) -> DataFrame:
    """Profiles of every ``lang`` in `texts`: ``lang``, ``place`` and ``rank`` from 0.

    All texts are counted.  Each task adds up its texts' counts before they are
    shuffled.  Rows without language or text teach nothing.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                counts = ngram_counts(text)
                if counts is not None:
                    total[lang] = total[lang] + counts if lang in total else counts
        for lang, counts in total.items():
            places = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "place": places, "n": counts[places]})

    known = texts.select("lang", "text").where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "place")
    return (known.mapInPandas(count, "lang string, place int, n long")
            .groupBy("lang", "place").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order) - 1)
            .where(F.col("rank") < PROFILE_SIZE).select("lang", "place", "rank"))


class Profiles:
    """Profiles as a matrix: the rank of each place, PROFILE_SIZE where it is missing."""

    def __init__(self, rows: list):
        self.langs = sorted({row["lang"] for row in rows})
        self.ranks = np.full((len(self.langs), BINS), PROFILE_SIZE, np.int16)
        for row in rows:
            self.ranks[self.langs.index(row["lang"]), row["place"]] = row["rank"]

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing shared) to 1."""
        counts = ngram_counts(text) if text and self.langs else None
        if counts is None:
            return UNKNOWN, 0.0
        places = ranked(counts)
        ranks = self.ranks[:, places].astype(np.int64)
        apart = np.where(ranks == PROFILE_SIZE, PROFILE_SIZE,
                         np.abs(ranks - np.arange(len(places)))).sum(axis=1)
        best = int(apart.argmin())
        return self.langs[best], 1 - float(apart[best]) / (PROFILE_SIZE * len(places))


def identify(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the ``doc_id`` of every row of `docs`.

    Only the text counts.  Texts that are null or have no letter, and all texts
    if there is no profile, get ``und`` with score 0.  Ties go to the language
    that comes first by name.  Repeated rows stay.
    """
    # PROFILE_SIZE rows per language, however large the corpus is.
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(profiles.collect()))

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shared.value.nearest(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        predict, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    ``held_out`` marks the rest, on which accuracy can be measured.
    """
    docs = read_table(spark, root, "documents")
    out = held_out(F.col("doc_id"), 5, 0)
    found = identify(docs, learn_profiles(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")
