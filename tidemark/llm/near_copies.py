"""Find near copies among whole texts with b-bit MinHash.

Texts are compared by their sets of word shingles.  Minima of random hash
functions put similar texts into common buckets; of each minimum one bit is
kept, and counting equal bits estimates similarity, corrected for bits that
agree by chance.  Likely pairs are then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import keeps_only_result, read_table, stored

SHINGLE_WORDS = 5
SIMILARITY_PCT = 80
# Two texts of similarity 0.8 share none of the BANDS buckets once in 20 million cases.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
# Estimated similarity below which a pair is not looked at: six standard
# deviations under 0.8 for 128 bits.
LEAST_ESTIMATE = 0.48
# Members of a bucket that one task compares with as many others.
BLOCK_MEMBERS = 500

_random = np.random.default_rng(7)
_TIMES = _random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _random.integers(0, 1 << 32, HASHES, np.uint32)
_MIX = _random.integers(0, 1 << 63, max(ROWS, 64), np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are what stands between ASCII white space, with A-Z in lower case.  A
    text with fewer words than a shingle has one shingle, an empty one none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < words_each:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(h) - words_each + 1
    return np.unique(_mixed(sum(h[k:k + n] * _MIX[k] for k in range(words_each))))


def minima(found: np.ndarray) -> np.ndarray:
    """For each hash function, its least value over a set."""
    short = (found >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(HASHES, (1 << 32) - 1, np.uint32)
    for start in range(0, len(short), 512):
        np.minimum(least, (short[start:start + 512] * _TIMES + _PLUS).min(axis=0), out=least)
    return least


def _sign(docs: DataFrame, words_each: int) -> DataFrame:
    """Per text: size and digest of its set, buckets, and one bit of each minimum."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, digests, buckets, bits = [], [], [], []
            for text in frame["text"]:
                found = shingles(text, words_each)
                sizes.append(len(found))
                if not len(found):
                    digests.append(None)
                    buckets.append(None)
                    bits.append(None)
                    continue
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                least = _mixed(minima(found).astype(np.uint64) * _MIX[0])
                keys = (least.reshape(BANDS, ROWS) * _MIX[:ROWS]).sum(axis=1, dtype=np.uint64)
                buckets.append(_mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                bits.append(np.packbits((least >> np.uint64(40)).astype(np.uint8) & 1).view(np.int64))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": sizes, "digest": digests,
                                "buckets": buckets, "bits": bits})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, digest binary, buckets array<long>, bits array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity by the share of equal bits, of which half would agree by chance."""
    apart = F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))
    return 1 - 2 * apart / HASHES


def _likely(pairs: DataFrame) -> DataFrame:
    """Of pairs with sizes and bits of both sides, those that may be similar enough."""
    return pairs.where(
        (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILARITY_PCT)
        & (estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= LEAST_ESTIMATE)
    ).select("a", "b").distinct()


def _sets(docs: DataFrame, nodes: DataFrame, words_each: int) -> DataFrame:
    """The full shingle sets of some documents: ``node`` and ``set``, packed hashes."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"node": frame["doc_id"],
                                "set": [shingles(t, words_each).tobytes() for t in frame["text"]]})

    return docs.select("doc_id", "text").join(nodes, docs["doc_id"] == nodes["node"], "left_semi").mapInPandas(
        run, "node long, set binary")


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= SIMILARITY_PCT * (len(x) + len(y) - common)


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.loc[[_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                             for x, y in zip(frame["set_a"], frame["set_b"])], ["a", "b"]]

    side = lambda x: sets.select(F.col("node").alias(x), F.col("set").alias(f"set_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(compare, "a long, b long")


@keeps_only_result
def near_copies(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of `docs`: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets have a similarity of 0.8 or
    more.  ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks that document.  Null and empty texts are linked with nothing.
    Rows that repeat a ``doc_id`` all get its result.

    Equal sets form one class, of which one member stands for all.  In a bucket
    every member is compared with the smallest one.  Only where that leaves a
    bucket in several components are members of different components compared.
    """
    signed = stored(_sign(docs, words_each), "near-copies")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min_by(
        F.struct("doc_id", "n_shingles", "buckets", "bits"), "doc_id").alias("first")).select("digest", "first.*")
    classes = stored(classes.withColumnRenamed("doc_id", "node"), "near-copies")
    members = classes.select("node", "n_shingles", "bits", F.explode("buckets").alias("bucket"))

    shared = (members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first < last").select("bucket", "first"))
    in_shared = stored(members.join(shared, "bucket"), "near-copies")
    sets = stored(_sets(docs, in_shared.select("node").distinct(), words_each)
                  .dropDuplicates(["node"]), "near-copies")

    firsts = classes.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("bits").alias("bits_a"))
    stars = in_shared.where("node > first").select(
        F.col("first").alias("a"), F.col("node").alias("b"), F.col("n_shingles").alias("n_b"),
        F.col("bits").alias("bits_b")).dropDuplicates(["a", "b"])
    links = stored(_confirm(_likely(stars.join(firsts, "a")), sets), "near-copies")
    components = stored(connected_components(links), "near-copies")
    more = stored(_links_across(in_shared, components, sets), "near-copies")
    if not more.isEmpty():
        components = stored(connected_components(links.unionAll(more)), "near-copies")

    nodes = classes.select("digest", "node").join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "digest").join(nodes, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))


def _links_across(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of one bucket that are in different components.

    Buckets with the same members count once.  The members of a large bucket
    are dealt to blocks, and each pair of blocks is compared by one task, which
    returns only links that join components: fewer than it has members.
    """
    placed = members.join(components, "node", "left").select(
        "bucket", "node", "n_shingles", "bits", F.coalesce("component", "node").alias("component"))
    apart = (placed.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("members"),
        F.bit_xor(F.xxhash64("node")).alias("who")).where("least < most")
        .groupBy("members", "who").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    dealt = placed.join(apart.select("bucket", blocks.alias("blocks")), "bucket").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "node", "n_shingles", "bits", "component")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(x, np.uint64) for x in frame["set"]]
        bits = np.array(frame["bits"].tolist(), np.int64).view(np.uint64)
        size, component = frame["n_shingles"].to_numpy(), frame["component"].to_numpy().copy()
        node, out = frame["node"].to_numpy(), []
        for i in range(len(frame) - 1):
            agree = 1 - 2 * np.bitwise_count(bits[i + 1:] ^ bits[i]).sum(axis=1, dtype=np.int64) / HASHES
            ratio = np.minimum(size[i + 1:], size[i]) * 100 >= np.maximum(size[i + 1:], size[i]) * SIMILARITY_PCT
            for j in np.flatnonzero((agree >= LEAST_ESTIMATE) & ratio) + i + 1:
                if component[i] != component[j] and _similar(found[i], found[j]):
                    out.append((node[i], node[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return dealt.join(sets, "node").groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents by sets of four-word shingles."""
    return near_copies(read_table(spark, root, "documents"), words_each=4)
