"""Maintenance stops held against the delay log of the same asset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.intervals import covered_time, epoch_seconds
from tidemark.plans.run import MineAudit


def _lasting(df: DataFrame, start: str, seconds: Column, *kept: str) -> DataFrame:
    """Rows of recognised assets as intervals from `start`, rounded to whole seconds."""
    length = F.round(seconds).cast("long")
    return (df.where(F.col("_Equipment_Name_known") & F.col(start).isNotNull() & (seconds > 0) & (length > 0))
            .select(F.col("Equipment_Name_Canonical").alias("asset"), *kept, epoch_seconds(F.col(start)).alias("begin"),
                    (epoch_seconds(F.col(start)) + length).alias("end")))


def reconcile_downtime(spark: SparkSession, root: str) -> DataFrame:
    """How much of each maintenance stop the recorded delays of its asset account for.

    A stop lasts `Downtime_Hours` from its actual start, a delay its duration from its
    start; recorded end times play no part.  Rows without a known asset, a parsed start
    or a positive length take no part.  One row per stop, also for those that no delay
    explains.
    """
    run = MineAudit.for_root(spark, root)
    stops = _lasting(run.audit("maintenance_notifications").annotated, "Actual_Start_Parsed",
                     F.col("Downtime_Hours") * 3600, "Notification_ID", "row_no")
    delays = _lasting(run.audit("delays_downtime").annotated, "Start_Time_Parsed", F.col("Duration_Minutes") * 60)
    return stops.join(covered_time(stops, delays, "asset", "row_no"), "row_no").select(
        "Notification_ID", "row_no", "asset", ((F.col("end") - F.col("begin")) / 60).alias("stop_minutes"),
        F.col("n_covers").cast("long").alias("n_delays"), (F.col("covered_seconds") / 60).alias("covered_minutes"),
        (F.col("n_covers") == 0).alias("unexplained"))

