"""Issues followed through the stored audits of each input folder.

Stored audits are stacked in one table: rows of part ``info``, ``count`` and
``exception``, each with ``input_root``, ``run_at`` and ``run_id``.  Only finished runs count,
those with an ``info`` row.  Runs are few next to their issues, so they are numbered
first and joined to the issues, whose counts are combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = ("input_root", "run_at", "run_id")
ISSUE = ("input_root", "Sheet", "Record_ID", "rule")


def finished_runs(history: DataFrame) -> DataFrame:
    """Runs of each root, numbered from 1 in ``run_no``, with the number of the last in ``last_no``."""
    runs = history.where("part = 'info'").groupBy(*RUN).agg(F.max("cleaning_version").alias("cleaning_version"))
    root = Window.partitionBy("input_root")
    return runs.select("*", F.row_number().over(root.orderBy("run_at", "run_id")).alias("run_no"),
                       F.count(F.lit(1)).over(root).cast("int").alias("last_no"))


def issue_lifecycle(history: DataFrame) -> DataFrame:
    """One row per issue of any finished run: when it was found, how often it came back, and whether it is open.

    An issue returns when a run finds it again after one or more runs of its root without it.
    """
    found = (history.where("part = 'exception'").select(*ISSUE, "run_at", "run_id")
             .join(finished_runs(history), list(RUN))
             .groupBy(*ISSUE).agg(F.array_sort(F.collect_set("run_no")).alias("runs"), F.min("run_at").alias("first_run_at"),
                                  F.max("run_at").alias("last_run_at"), F.first("last_no").alias("last_no")))
    return found.select(
        *ISSUE, "first_run_at", "last_run_at", F.size("runs").cast("long").alias("n_runs"),
        F.expr("size(filter(runs, (run, i) -> i > 0 and run - runs[i - 1] > 1))").cast("long").alias("n_returns"),
        (F.element_at("runs", -1) == F.col("last_no")).alias("is_open"))


def quality_trend(history: DataFrame) -> DataFrame:
    """Issues and their share of records for every run and every (log, code) pair that its root ever had.

    Runs without issues of a pair count as 0.  The rate is null without a record count;
    ``rate_change`` compares with the run before.
    """
    runs = finished_runs(history)
    counted = (history.where("part = 'exception'").join(runs.select(*RUN, "run_no"), list(RUN))
               .groupBy("input_root", "run_no", "Sheet", "Code").agg(F.count(F.lit(1)).alias("n_issues")))
    records = (history.where("part = 'count'").groupBy(*RUN, "Sheet").agg(F.max("Record_Count").alias("records")))
    grid = runs.join(counted.select("input_root", "Sheet", "Code").distinct(), "input_root")
    rate = F.when(F.col("records") > 0, F.col("n_issues") / F.col("records"))
    pair = Window.partitionBy("input_root", "Sheet", "Code").orderBy("run_no")
    return (grid.join(counted, ["input_root", "run_no", "Sheet", "Code"], "left").join(records, [*RUN, "Sheet"], "left")
            .withColumn("n_issues", F.coalesce("n_issues", F.lit(0))).withColumn("rate", rate)
            .select("input_root", "run_no", "run_id", "run_at", "cleaning_version", "Sheet", "Code", "n_issues", "rate",
                    (F.col("rate") - F.lag("rate").over(pair)).alias("rate_change")))
