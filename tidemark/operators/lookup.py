"""Lookup tables: few, narrow rows that are joined to whole logs.

What a cross-row check finds out concerns few rows: removed copies, events out of
order, one row per name.  Joined as a plan, its size is only guessed, and a guess
that is too high moves every row of the log through a shuffle.  So it is stored
first, and then sent to all tasks while it is short, so that the log stays in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_folder, shuffles_freed

# Longest lookup sent to all tasks, about 100 MB there; a longer one is joined by a shuffle.
BROADCAST_ROWS = 1_500_000


def stored_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored and read back, marked for a broadcast join where it is short enough."""
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    with shuffles_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
