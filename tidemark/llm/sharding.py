"""Shard a table by extendible hashing, in DataFrame operations only.

Every row has a place in a binary tree of hash prefixes.  A shard is the
shallowest node whose rows fit the byte limit, so only oversized buckets split,
each on one more bit, while small ones stay whole.  The tree is measured
``STEP_BITS`` levels at a time from byte counts per prefix; rows in nodes that
are still too large go on to the next levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

STEP_BITS = 16
HASH_BITS = 128


def assign_shards(rows: DataFrame, key: str, content: str, max_bytes: int) -> DataFrame:
    """One row per input row: the key, ``n_bytes``, ``shard`` and ``shard_bytes``.

    ``shard`` is the hash prefix in binary digits; it is empty if all rows fit
    one shard.  The size of a row is that of `content` in bytes; null counts as
    empty.  The first 64 bits hash the key and the next 64 the row's position,
    so equal (or null) keys stay together as long as they fit and are split
    otherwise.  A single row above the limit gets a shard of its own.
    """
    size = F.coalesce(F.octet_length(F.col(content)), F.lit(0)).cast("long")
    # Stored once, so that every level sees the same positions.
    waiting = stored(rows.select(
        F.col(key), size.alias("n_bytes"), F.xxhash64(F.col(key)).alias("high"),
        F.xxhash64(F.monotonically_increasing_id()).alias("low"), F.lit("").alias("prefix")), "shards")

    done = []
    for level in range(0, HASH_BITS, STEP_BITS):
        word = F.col("high") if level < 64 else F.col("low")
        bits = F.shiftrightunsigned(word, 64 - STEP_BITS - level % 64).bitwiseAND((1 << STEP_BITS) - 1)
        waiting = waiting.withColumn("bits", bits)
        leaves = stored(_leaves(waiting, max_bytes), "shards")
        placed = waiting.join(leaves, ["prefix", "bits"])
        done.append(placed.select(key, "n_bytes", "shard", "shard_bytes"))
        too_large = leaves.where("shard is null")
        if too_large.isEmpty():
            break
        done[-1] = done[-1].where("shard is not null")
        waiting = placed.where("shard is null").select(
            key, "n_bytes", "high", "low",
            F.concat("prefix", F.lpad(F.bin("bits"), STEP_BITS, "0")).alias("prefix"))
    return reduce(DataFrame.unionAll, done)


def _leaves(waiting: DataFrame, max_bytes: int) -> DataFrame:
    """The shard of each (prefix, bits) found, null where the deepest node is too large."""
    found = waiting.groupBy("prefix", "bits").agg(
        F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    levels = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(STEP_BITS))).alias("depth"))
    node = F.expr(f"shiftright(bits, {STEP_BITS} - depth)").alias("node")
    fitting = (levels.groupBy("prefix", "depth", node)
               .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
               .where((F.col("shard_bytes") <= max_bytes) | (F.col("rows") == 1))
               .select("prefix", "depth", "node", "shard_bytes"))
    # Of the nodes above a prefix that fit, the shallowest is its shard.
    return (levels.select("prefix", "bits", "depth", node)
            .join(fitting, ["prefix", "depth", "node"], "left")
            .groupBy("prefix", "bits")
            .agg(F.min(F.when(F.col("shard_bytes").isNotNull(),
                              F.struct("depth", "node", "shard_bytes"))).alias("leaf"))
            .select("prefix", "bits",
                    F.when(F.col("leaf").isNotNull(), F.concat("prefix", F.when(
                        F.col("leaf.depth") == 0, "").otherwise(
                        F.lpad(F.bin("leaf.node"), F.col("leaf.depth"), F.lit("0"))))).alias("shard"),
                    F.col("leaf.shard_bytes").alias("shard_bytes")))


def document_shards(spark: SparkSession, root: str, max_bytes: int = 64 << 20) -> DataFrame:
    """The shard of every document, with at most `max_bytes` of text in each shard."""
    return assign_shards(read_table(spark, root, "documents"), "doc_id", "text", max_bytes)
