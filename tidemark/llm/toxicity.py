"""Score texts for toxicity by weak supervision.

Many voters look for words, stems and patterns in a text.  A generative label
model learns from all votes, with and without known labels, how often each
voter is right and which voters repeat each other.  Its posterior labels train
a linear classifier, which scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language_id import held_out
from tidemark.llm.tables import read_table, stored

# Stems of common insults; each list is one voter.  A stem matches at the start of a word.
LEXICONS = {
    "stupidity": ["idiot", "imbecile", "moron", "stupid", "dumbass"],
    "contempt": ["clown", "loser", "pathetic", "worthless"],
    "disgust": ["disgusting", "filth", "scum", "trash", "vermin"],
    "hostility": ["go to hell", "i hate you", "kill yourself", "shut up"],
    "german": ["abschaum", "arschloch", "dummkopf", "hurensohn", "missgeburt", "trottel"],
    "french": ["connard", "crétin", "imbécile", "ordure", "salaud", "salope"],
    "spanish": ["cabrón", "estúpid", "gilipollas", "imbécil", "mierda", "pendejo"],
}
# Swear words with letters masked by asterisks: one more voter.
MASKED = re.compile(r"\b[a-z]\*+[a-z]+")
# Voters made of stems that labelled texts show; with the others 16, so that
# their votes form at most 65,536 patterns.
LEARNED_VOTERS = 15 - len(LEXICONS)
STEM_LENGTHS = range(4, 9)
MAX_STEMS = 250
# Labelled texts that stems are learned from, and texts the classifier is fitted on.
MAX_EXAMPLES = 20_000
TOXIC_FROM = 0.7
_WORD = re.compile(r"[^\W\d_]+")


def learn_stems(examples: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts, from rows of ``text`` and ``toxic``.

    A stem counts if hardly any clean text has it and if it is in too many
    toxic texts for chance.  Of stems that begin alike, the shortest stays, made
    as long as that costs hardly any text.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = set(_WORD.findall(text.lower()))
                found[int(toxic)].update({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)})
        for toxic, stems in found.items():
            yield pd.DataFrame({"stem": pd.Series(list(stems), dtype=object), "toxic": toxic,
                                "n": pd.Series(list(stems.values()), dtype="int64")})

    share = examples.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return []
    least = max(4, round(20 / -np.log(share)))
    clean = F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0))
    rows = (examples.select("text", "toxic").mapInPandas(count, "stem string, toxic int, n long")
            .groupBy("stem").agg(F.sum(F.col("n") * F.col("toxic")).alias("hits"), clean.alias("clean"))
            .where((F.col("hits") >= least) & (F.col("clean") * 9 <= F.col("hits")))
            .orderBy(F.desc("hits"), "stem").limit(20 * MAX_STEMS).collect())
    hits = {row["stem"]: row["hits"] for row in rows}
    chosen = []
    for stem in hits:
        if len(chosen) < MAX_STEMS and not any(stem[:n] in hits for n in range(1, len(stem))):
            longer = [s for s, n in hits.items() if s.startswith(stem) and n >= 0.95 * hits[stem]]
            chosen.append(max(longer, key=len))
    return chosen


class Voters:
    """All stems, each with its number, and the voter that each one belongs to."""

    def __init__(self, learned: list[str]):
        self.stems, self.voter = [], []
        for i, stems in enumerate(LEXICONS.values()):
            self.stems += stems
            self.voter += [i] * len(stems)
        new = [s for s in learned if not any(s.startswith(k) or k.startswith(s) for k in self.stems)]
        self.stems += new
        self.voter += [len(LEXICONS) + i % LEARNED_VOTERS for i in range(len(new))]
        self.masked = len(self.stems)
        self.voter.append(15)
        self._search = None

    def found(self, text: str) -> list[int]:
        """Numbers of all stems and patterns in the text, in order."""
        if self._search is None:
            self._search = ahocorasick.Automaton()
            for i, stem in enumerate(self.stems):
                self._search.add_word(stem, i)
            self._search.make_automaton()
        low = text.lower()
        hits = set()
        for end, i in self._search.iter(low):
            start = end - len(self.stems[i])
            if start < 0 or not low[start].isalpha():
                hits.add(i)
        if "*" in low and MASKED.search(low):
            hits.add(self.masked)
        return sorted(hits)


def find_evidence(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``found``, the numbers of the stems in each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "found": [shared.value.found(text or "") for text in frame["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, found array<int>")


class LabelModel:
    """How voters behave on toxic and on clean texts, fitted by expectation maximisation.

    Takes counts of vote patterns (one row of 0 and 1 for each pattern) and the
    known label of each pattern's texts, NaN where there is none.  Voters that
    agree more often than their class explains share their weight.
    """

    def __init__(self, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 50):
        known, total = ~np.isnan(labels), counts.sum()
        share = (counts * np.nan_to_num(labels)).sum() / max(1, counts[known].sum())
        self.prior = min(max(share, 0.01), 0.5)
        self.weight = np.ones(votes.shape[1])
        self.rates = np.tile([[0.001], [0.3]], (1, votes.shape[1]))
        for _ in range(rounds):
            toxic = np.where(known, np.nan_to_num(labels), self.posterior(votes))
            for label, share in ((0, 1 - toxic), (1, toxic)):
                n = counts * share
                self.rates[label] = (n @ votes + (0.0005, 0.1)[label]) / (n.sum() + 1)
            self.prior = min(max((counts * toxic).sum() / max(total, 1), 0.001), 0.5)
        # Correlation within the toxic class: what two voters share beyond chance.
        n = counts * toxic
        apart = votes - self.rates[1]
        shared = (apart * n[:, None]).T @ apart / (n.sum() + 1)
        spread = np.sqrt(np.diag(shared) + 1e-6)
        self.correlation = shared / np.outer(spread, spread)
        np.fill_diagonal(self.correlation, 0)
        self.weight = 1 / (1 + np.clip(self.correlation, 0, 1).sum(axis=1))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The chance that a text with these votes is toxic.

        A voter that finds nothing abstains: most insults are of one language,
        so that its silence says little.
        """
        odds = (np.log(self.prior / (1 - self.prior))
                + votes @ (np.log(self.rates[1] / self.rates[0]) * self.weight))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_classifier(features: np.ndarray, labels: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Logistic regression on labels from 0 to 1, by Newton's method; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sample(rows: DataFrame, most: int) -> DataFrame:
    """About `most` rows at random by doc_id, all of them if there are no more."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * most / n))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row of `docs`.

    `labels` has ``doc_id`` and ``toxic`` (0, 1 or null).  Everything is learned
    from rows for which the condition `learn_from` on ``doc_id`` holds.  Only
    texts are scored; null counts as empty.  Repeated rows stay, and of
    contradicting labels the higher one counts.  Without labels, the fixed
    lexicons vote alone.
    """
    known = (labels.where(learn_from & F.col("toxic").isin(0, 1))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    # Of equal texts one counts, or its words would look like signs of its label.
    examples = (docs.select("doc_id", "text").where("text is not null")
                .join(_sample(known, MAX_EXAMPLES), "doc_id").dropDuplicates(["text"]))
    voters = Voters(learn_stems(stored(examples, "toxicity")))
    evidence = stored(find_evidence(docs, voters), "toxicity")

    # One bit for each voter with a stem in the text: at most 65,536 patterns.
    voter_of = F.array(*[F.lit(v) for v in voters.voter])
    pattern = F.aggregate("found", F.lit(0), lambda bits, i: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1), F.get(voter_of, i))))
    learning = evidence.where(learn_from).join(known, "doc_id", "left").withColumn("pattern", pattern)
    patterns = learning.groupBy("pattern", "toxic").count().toPandas()
    model = LabelModel(_bits(patterns["pattern"]), patterns["count"].to_numpy(float),
                       patterns["toxic"].to_numpy(float))

    fitted = _sample(learning.select("doc_id", "found", "pattern", "toxic"), MAX_EXAMPLES).toPandas()
    weights = fit_classifier(
        _presence(fitted["found"], len(voters.voter)),
        fitted["toxic"].astype(float).fillna(pd.Series(model.posterior(_bits(fitted["pattern"])))).to_numpy())

    weight = F.array(*[F.lit(float(w)) for w in weights[:-1]])
    odds = F.aggregate("found", F.lit(float(weights[-1])), lambda sum_, i: sum_ + F.get(weight, i))
    score = 1 / (1 + F.exp(-odds))
    return evidence.select("doc_id", score.alias("score"),
                           (score >= TOXIC_FROM).cast("int").alias("predicted"))


def _bits(patterns: pd.Series) -> np.ndarray:
    return ((patterns.to_numpy(np.int64)[:, None] >> np.arange(16)) & 1).astype(float)


def _presence(found: pd.Series, stems: int) -> np.ndarray:
    out = np.zeros((len(found), stems))
    for row, numbers in enumerate(found):
        out[row, list(numbers)] = 1
    return out


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of them.

    ``held_out`` marks the rest, on which the score can be judged.
    """
    out = held_out(F.col("doc_id"), 3, 1)
    scored = score_toxicity(read_table(spark, root, "documents"),
                            read_table(spark, root, "labels"), ~out)
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")
