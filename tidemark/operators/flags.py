"""Per-record exception flags.

Rows sharing an ID share flags: the flags of an ID are the codes of all its
log rows in (rule, row) order joined by ';', repeats kept, '' if none.  The
log is reduced to one row per ID before the join, so the join adds one
column; a hot ID is a skewed join partition that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lookup import stored_lookup

# Slots of the filter that tells which IDs may have flags: 2 MB of bits at most.
FILTER_SLOTS = 1 << 24


def flags_by_record(log: DataFrame) -> DataFrame:
    """``Record_ID, Exception_Flags`` from log rows carrying rule_ord/row_no/sub."""
    ordered = F.array_sort(F.collect_list(F.struct("rule_ord", "row_no", "sub", "Code")))
    return log.groupBy("Record_ID").agg(
        F.array_join(F.transform(ordered, lambda s: s["Code"]), ";").alias("Exception_Flags"))


def attach_flags(df: DataFrame, id_col: str, log: DataFrame) -> DataFrame:
    """Add ``Exception_Flags`` to ``df`` by its ID column ('' when clean)."""
    flags = flags_by_record(log).withColumnRenamed("Record_ID", "_flag_id")
    joined = df.join(flags, df[id_col].cast("string") == flags["_flag_id"], "left")
    return (joined.withColumn("Exception_Flags", F.coalesce(F.col("Exception_Flags"), F.lit("")))
            .drop("_flag_id"))


def attach_flags_in_place(df: DataFrame, id_col: str, log: DataFrame) -> DataFrame:
    """``attach_flags`` for stored rows, which are cheap to read twice.

    A filter of fixed size, one bit for each slot that IDs are hashed to, is sent to all
    tasks.  Rows whose slot has no issue surely have no flags and stay where they are;
    only the others are shuffled to the flags of their IDs."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_SLOTS))
    slots = log.select(place(F.col("Record_ID")).alias("_slot"))
    words = stored_lookup(slots.groupBy(F.expr("_slot div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits")), "flag-filter")
    slotted = df.withColumn("_slot", place(F.col(id_col).cast("string"))).withColumn("_word", F.expr("_slot div 64"))
    marked = slotted.join(words, "_word", "left")
    may_have = F.expr("_bits is not null and getbit(_bits, cast(_slot % 64 as int)) = 1")
    without = marked.where(~may_have).select(*df.columns, F.lit("").alias("Exception_Flags"))
    return without.unionByName(attach_flags(marked.where(may_have).select(*df.columns), id_col, log))
