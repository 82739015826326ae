"""Triage of an uploaded CSV file that no preset knows.

The file is read once from disk and numbered by its rows, then profiled like any
table.  Each issue carries the review state of that upload alone: reviews name
the upload as their dataset, the row number as record and the code as rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.profile import labelled, profile_report
from tidemark.operators.reviews import apply_reviews
from tidemark.session import new_run_folder
from tidemark.sources.csv import csv_text_columns, read_csv_text, write_csv


@dataclass
class UploadTriage:
    issues: DataFrame      # with Suggested_Fix and review columns
    scorecard: DataFrame
    exported_to: str       # folder with both as headered CSV


def read_upload(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or a folder of them as text, its data rows numbered from 1 in ``row_no``.

    Line breaks inside quotes start no row.  Such a file can't be split, so each file
    is read by one task and stored as Parquet for the passes that follow.  Files of a
    folder follow one another by path.  Empty cells are null; all other text, white
    space included, stays as it is.  Header names are kept as column labels.
    """
    text = read_csv_text(spark, path)
    cols = [f"`{c.replace('`', '``')}`" for c in text.columns]
    placed = text.select(*[F.nullif(F.col(c), F.lit("")).alias(f"_c{i}") for i, c in enumerate(cols)],
                         F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_place"))
    folder = new_run_folder(spark, "uploads")
    placed.write.parquet(folder)
    stored = spark.read.schema(placed.schema).parquet(folder)
    # One row per file: where its rows begin, and how many rows the files before it have.
    files = stored.groupBy("_file").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "_file", (F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = stored.join(files, "_file").select(
        *[f"_c{i}" for i in range(len(cols))], (F.col("_place") + F.col("_shift")).alias("row_no"))
    return labelled(numbered, text.columns)


def triage_upload(spark: SparkSession, path: str, sheet: str, dataset: str, reviews: DataFrame,
                  export_to: str | None = None) -> UploadTriage:
    """Profile an uploaded CSV file and show each issue with its latest review.

    `reviews` may hold decisions on many datasets; only those on `dataset` and `sheet`
    apply, and none is changed.  Issues without a review are 'Open'.  Issues and
    scorecard are written as CSV below `export_to`, or in a new folder of this run.
    """
    report = profile_report(read_upload(spark, path))
    log = report.issues.select(F.lit(sheet).alias("Sheet"), F.col("row_no").cast("string").alias("Record_ID"),
                               "row_no", F.col("Code").alias("rule"), "Code", "column_name", "Detail", "Suggested_Fix")
    reviewed = apply_reviews(log, reviews, dataset).select(
        "row_no", "Code", "column_name", "Detail", "Suggested_Fix", "Status", "Reviewer", "Note")
    target = export_to or new_run_folder(spark, "triage")
    write_csv(csv_text_columns(reviewed.orderBy("row_no", "Code", "column_name")), f"{target}/issues")
    write_csv(csv_text_columns(report.scorecard), f"{target}/scorecard")
    return UploadTriage(reviewed, report.scorecard, target)
