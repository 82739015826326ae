"""Exact-duplicate detection.

Rows are copies when every listed column is equal, nulls counting as equal.
The first copy in ``row_no`` order is kept; every later copy is removed and
remembers the ``row_no`` of the kept one.

Plan: rows are compared by a digest of all their values.  A hash aggregate over
digests and row numbers finds the groups of copies (partial aggregation
collapses a huge group on the map side), and a second look at the digests lists
the later copies by ``row_no``.  Only this short list of numbers is joined to the
log, so whole rows are never grouped, and they are not shuffled while the list is
short enough to be sent to all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.lookup import stored_lookup


def later_copies(df: DataFrame, cols: list[str], order_col: str = "row_no") -> DataFrame:
    """``order_col`` of every row that repeats an earlier one, with ``first_row_no``."""
    # Half of the SHA-256 tells rows apart as surely, and less is shuffled.
    key = F.unhex(F.substring(row_key(cols, df.schema), 1, 32)).alias("_copy_key")
    keyed = df.select(key, order_col)
    groups = (keyed.groupBy("_copy_key")
              .agg(F.min(order_col).alias("first_row_no"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))
    return (keyed.join(stored_lookup(groups, "copy-groups"), "_copy_key")
            .where(F.col(order_col) != F.col("first_row_no"))
            .groupBy(order_col).agg(F.min("first_row_no").alias("first_row_no")))


def mark_duplicates(df: DataFrame, cols: list[str], order_col: str = "row_no") -> DataFrame:
    """Add ``first_row_no`` and ``kept`` to every row of ``df``; ``order_col`` numbers its rows."""
    copies = stored_lookup(later_copies(df, cols, order_col), "copies")
    return (df.join(copies, order_col, "left").select(*df.columns, "first_row_no")
            .withColumn("first_row_no", F.coalesce("first_row_no", order_col))
            .withColumn("kept", F.col(order_col) == F.col("first_row_no")))


def split_duplicates(df: DataFrame, cols: list[str], order_col: str = "row_no"):
    """Return (marked, kept, removed) views of ``df``."""
    marked = mark_duplicates(df, cols, order_col)
    kept = marked.where(F.col("kept")).drop("kept")
    removed = marked.where(~F.col("kept")).drop("kept")
    return marked, kept, removed


# Every value in full: nulls are kept, and times to the microsecond.
KEY_FORMAT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def row_key(cols: list[str], schema: T.StructType) -> Column:
    """SHA-256 of a row's values, nulls included: a compact stand-in for the
    whole row when copies must be found against stored history.  Doubles
    get +0.0 so that -0.0 and 0.0 (equal values) share a key."""
    types = {f.name: f.dataType for f in schema.fields}
    parts = []
    for c in cols:
        v = F.col(c)
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            v = v + F.lit(0.0)
        parts.append(v.alias(c))
    return F.sha2(F.to_json(F.struct(*parts), KEY_FORMAT), 256)
