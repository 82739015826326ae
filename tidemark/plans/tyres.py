"""Tyre inspections: a log outside the mine preset, described for `tidemark.plans.custom`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import detail, fold, strip
from tidemark.operators.profile import is_numeric_text
from tidemark.plans.custom import audit_log, store_audit
from tidemark.plans.mining import MASTER_SCHEMA, MASTER_TABLE
from tidemark.plans.spec import Rule, TableSpec
from tidemark.sources.tables import TableSource, check_schema, table_path

COLUMNS = ("Inspection_Ref", "Inspection_Date", "Next_Due", "Equipment_Name", "Wheel", "Tread_Depth_mm",
           "Pressure_kPa")
MOST_TREAD_MM, LEAST_PRESSURE_KPA = 100, 100


def number(col: str) -> Column:
    """The value of numeric text, else null."""
    return F.when(is_numeric_text(F.col(col)), strip(F.col(col)).cast("double"))


def tyre_rules() -> list[Rule]:
    tread, pressure = number("Tread_Depth_mm"), number("Pressure_kPa")
    return [
        Rule("T1", "BAD_CATEGORY", "fold(Wheel) = 'rl outter'", lambda: fold(F.col("Wheel")) == "rl outter",
             lambda: detail("Wheel '", F.col("Wheel"), "' is misspelt")),
        Rule("T2", "MISSING", "Pressure_kPa is null", lambda: F.col("Pressure_kPa").isNull(),
             lambda: detail("Pressure_kPa is missing")),
        Rule("T3", "OUTLIER", f"Tread_Depth_mm < 0 or > {MOST_TREAD_MM}", lambda: (tread < 0) | (tread > MOST_TREAD_MM),
             lambda: detail("Tread_Depth_mm ", F.col("Tread_Depth_mm"), f" is outside 0 to {MOST_TREAD_MM}")),
        Rule("T4", "UNIT_MISMATCH", f"Pressure_kPa < {LEAST_PRESSURE_KPA}", lambda: pressure < LEAST_PRESSURE_KPA,
             lambda: detail("Pressure_kPa ", F.col("Pressure_kPa"), " looks like another unit")),
        Rule("T5", "SEQ_CONTRADICTION", "Next_Due < Inspection_Date",
             lambda: F.col("Next_Due_Parsed") < F.col("Inspection_Date_Parsed"),
             lambda: detail("Next_Due ", F.col("Next_Due"), " is before Inspection_Date ", F.col("Inspection_Date"))),
    ]


TYRE_LOG = TableSpec(
    TableSource("tyre_inspections", "Tyre_Inspections", T.StructType([T.StructField(c, T.StringType()) for c in COLUMNS])),
    date_cols=("Inspection_Date", "Next_Due"), entity_col="Equipment_Name", rules=tyre_rules)


def audit_tyres(spark: SparkSession, root: str) -> DataFrame:
    """Issues of the tyre inspections; clean rows and removed copies are stored beside them."""
    master = spark.read.parquet(table_path(root, MASTER_TABLE))
    check_schema(master, MASTER_SCHEMA, MASTER_TABLE)
    return store_audit(spark, audit_log(spark, root, TYRE_LOG, master)).issues
