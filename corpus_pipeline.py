"""Clean a corpus in stages: each takes what the one before has kept.

A stage takes ``(spark, docs, root)`` and returns documents with the same
columns; the last returns their tokens.  Null and empty texts pass all stages and
have no tokens.  Rows that repeat another row stay once, also when their whole group
of copies is equal; empty tables give empty results.  `run` stores each result as Parquet
and reads it back, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import default_vocabulary, encode_texts
from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.near_copies import near_copies
from tidemark.llm.repeated_text import without_repeats
from tidemark.llm.tables import read_table, stored
from tidemark.llm.toxicity import score_toxicity


def without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Rows of `docs` whose ``doc_id`` is not listed.

    The list is stored first: Spark then knows its size, and shuffles the texts only
    where the list is too large to broadcast.
    """
    return docs.join(stored(doc_ids.select("doc_id"), "dropped"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity score rejects."""
    scored = score_toxicity(docs, read_table(spark, root, "labels"), F.lit(True))
    return without(docs, scored.where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each repeated row."""
    copies = near_copies(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    left = without(docs, copies.where("not kept"))
    twice = stored(copies.where("kept and n > 1").select("doc_id"), "repeated-rows")
    repeated = left.join(twice, "doc_id", "left_semi").select(*[f"`{c}`" for c in docs.columns])
    once = left.join(twice, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
    return once.unionAll(repeated.dropDuplicates(["doc_id", "text"]))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur elsewhere; drop documents of which nothing is left."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(
        *[f"`{c}`" for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return without(docs, find_leaks(docs, read_table(spark, root, "benchmark")).distinct())


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the remaining documents: ``doc_id`` and ``token_ids``."""
    return encode_texts(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_text", cut_repeats),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
