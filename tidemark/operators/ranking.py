"""Top-k reports over clean delay records.

Supporting IDs per asset come from ``row_number() <= k`` over a window;
Catalyst inserts a partial per-group limit before the shuffle (window group
limit), so even a hot asset sends at most k candidate rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _top_ids(df: DataFrame, group: str, value: str, ident: str, k: int, out: str) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc(value), F.asc(ident))
    ranked = df.select(group, value, ident, F.row_number().over(w).alias("_rk")).where(
        F.col("_rk") <= k)
    ordered = F.array_sort(F.collect_list(F.struct("_rk", ident)))
    return ranked.groupBy(group).agg(F.transform(ordered, lambda s: s[ident]).alias(out))


def rank_by_lost_time(delays: DataFrame, asset: str, minutes: str, ident: str,
                      flags: str, k: int = 10, evidence: int = 5) -> DataFrame:
    """Assets with the most total minutes lost, with flagged counts and the
    IDs of each asset's longest delays."""
    totals = delays.groupBy(asset).agg(
        F.sum(minutes).alias("total_minutes"),
        F.count(F.lit(1)).alias("n_delays"),
        F.count_if(F.col(flags) != "").alias("n_flagged"))
    w = Window.orderBy(F.desc("total_minutes"), F.asc(asset))
    # A global top-k: Catalyst plans this as TakeOrderedAndProject-style limit.
    top = (totals.orderBy(F.desc("total_minutes"), F.asc(asset)).limit(k)
           .withColumn("rank", F.row_number().over(w).cast("int")))
    ids = _top_ids(delays.join(top.select(asset), asset, "left_semi"),
                   asset, minutes, ident, evidence, "top_ids")
    return (top.join(ids, asset, "left")
            .select("rank", F.col(asset).alias("asset"), "total_minutes",
                    F.col("n_delays").cast("bigint"), F.col("n_flagged").cast("bigint"),
                    "top_ids")
            .orderBy("rank"))


def high_downtime_assets(delays: DataFrame, asset: str, minutes: str, ident: str,
                         bound: float = 480.0, evidence: int = 10) -> DataFrame:
    """Assets with delays longer than ``bound`` minutes and their longest IDs."""
    long = delays.where(F.col(minutes) > bound)
    agg = long.groupBy(asset).agg(
        F.count(F.lit(1)).alias("n_long"), F.max(minutes).alias("max_minutes"),
        F.sum(minutes).alias("total_long_minutes"))
    ids = _top_ids(long, asset, minutes, ident, evidence, "record_ids")
    return agg.join(ids, asset).select(
        F.col(asset).alias("asset"), F.col("n_long").cast("bigint"), "max_minutes",
        "total_long_minutes", "record_ids")
