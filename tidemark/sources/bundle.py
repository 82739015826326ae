"""The audit bundle: every output of one audit run, committed as a whole.

Layout under an output folder::

    runs/<run_id>/raw/<table>            untouched rows as stored, plus row_no
    runs/<run_id>/clean/<table>          kept rows, raw columns, derived, flags
    runs/<run_id>/exception_log          ordered log, partitioned by nothing
    runs/<run_id>/duplicates_removed     removed copies of every log
    runs/<run_id>/run_info               Field, Value text rows
    runs/<run_id>/record_counts          Sheet, Record_Count
    runs/<run_id>/fingerprint            table, file_name, n_bytes, sha256
    commits/<run_id>                     written last: marks the run complete

A run writes only into its own new folder, then writes its commit marker.
Readers take the latest committed run, so a rerun replaces the bundle as a
whole and a failed run leaves the previous bundle readable.  Nothing is ever
deleted by the writer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

# Version of the bundle layout; a reader never reuses a run of another layout.
LAYOUT = "3"

# Rows are mostly in source order, so that IDs, row numbers and times are best stored as differences.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}

OUTPUTS = ("exception_log", "duplicates_removed", "run_info", "record_counts", "fingerprint")


def new_run_id(spark: SparkSession, out_root: str, now: datetime) -> str:
    """An id that sorts after those of all committed runs, also when clocks stand still."""
    last = latest_run(spark, out_root)
    number = int(last[1:9]) + 1 if last and last[0] == "r" else 1
    return f"r{number:08d}-{now:%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"


@dataclass
class BundleWriter:
    spark: SparkSession
    out_root: str
    run_id: str

    @property
    def run_dir(self) -> str:
        return f"{self.out_root.rstrip('/')}/runs/{self.run_id}"

    def write(self, df: DataFrame, *parts: str) -> str:
        path = "/".join([self.run_dir, *parts])
        df.write.mode("errorifexists").options(**COMPACT).parquet(path)
        return path

    def commit(self, committed_at: str) -> None:
        marker = self.spark.createDataFrame(
            [(self.run_id, committed_at, LAYOUT)], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self.out_root.rstrip('/')}/commits/{self.run_id}")


MARKER_SCHEMA = "run_id string, committed_at string, layout string"


def latest_run(spark: SparkSession, out_root: str, current_layout: bool = False) -> str | None:
    """The newest committed run id, or None when nothing was committed.
    With ``current_layout`` only runs of this layout count."""
    try:
        commits = (spark.read.schema(MARKER_SCHEMA)
                   .option("recursiveFileLookup", "true")
                   .json(f"{out_root.rstrip('/')}/commits"))
    except Exception:  # no commit folder yet
        return None
    if current_layout:
        commits = commits.where(F.col("layout") == LAYOUT)
    row = commits.agg(F.max("run_id").alias("r")).first()
    return row.r if row else None


@dataclass
class AuditBundle:
    spark: SparkSession
    run_dir: str

    def read(self, *parts: str) -> DataFrame:
        return self.spark.read.parquet("/".join([self.run_dir, *parts]))

    def exception_log(self) -> DataFrame:
        return self.read("exception_log")

    def find(self, *parts: str) -> DataFrame | None:
        """An output that readers can do without, or None when it is missing."""
        try:
            return self.read(*parts)
        except AnalysisException:
            return None

    def run_info(self) -> DataFrame | None:
        """Field/Value rows, or None when the run info is missing."""
        return self.find("run_info")


def read_audit_bundle(spark: SparkSession, out_root: str) -> AuditBundle:
    run = latest_run(spark, out_root)
    if run is None:
        raise FileNotFoundError(f"no committed audit bundle under {out_root}")
    return AuditBundle(spark, f"{out_root.rstrip('/')}/runs/{run}")
