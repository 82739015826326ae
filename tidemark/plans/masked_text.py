"""Free text of the mine for sharing, without the people that any log knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import union_all
from tidemark.functions.text import strip
from tidemark.operators.masking import mask_identifiers
from tidemark.plans.run import MineAudit
from tidemark.sources.tables import table_path

# Columns whose values identify a person, by log.
IDENTIFYING = {
    "operator_activities": ("Operator_ID", "Operator_Name", "Email", "Mobile_Number"),
    "training_records": ("Operator_Name", "Certificate_Number"),
    "access_control": ("Employee_ID", "Employee_Name", "Badge_ID"),
    "safety_observations": ("Observed_Person_ID", "Reporter_ID"),
}


def mask_free_text(spark: SparkSession, root: str) -> DataFrame:
    """Safety reports and triage notes with every known identifier masked.

    One row per text: ``source``, ``text_id`` (row number of the report, or review_id),
    ``masked_text`` and ``n_masked``.  Removed copies of reports and repeated reviews
    give no second row.
    """
    run = MineAudit.for_root(spark, root)
    people = union_all([run.loaded(table).select(F.explode(F.array(*[strip(F.col(c)) for c in columns])).alias("name"))
                        for table, columns in IDENTIFYING.items()])
    marked = run.audit("safety_observations").marked
    reports = marked.where("kept").select(F.lit("safety_observations").alias("source"), F.col("row_no").alias("text_id"),
                                          F.col("Description").alias("text"))
    notes = spark.read.parquet(table_path(root, "review_log")).groupBy("review_id").agg(F.max("Note").alias("text")).select(
        F.lit("review_log").alias("source"), F.col("review_id").alias("text_id"), "text")
    return mask_identifiers(reports.unionAll(notes).where("text is not null"), people)
