"""Hold activities against the gate log: was the operator on site when the work began?

An activity whose operator had left, or was never seen at the gate, may be booked
under the wrong person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import last_event_before
from tidemark.plans.jobs import clean_table


def _time_of_day(column: str) -> Column:
    """The parsed time; null where the text names a date alone, which says nothing about the hour."""
    return F.when(F.contains(column, F.lit(":")), F.col(f"{column}_Parsed"))


def site_presence(activities: DataFrame, gate: DataFrame) -> DataFrame:
    """Each activity with what the gate last saw of its operator by the time it began.

    Takes the clean tables of both logs with their raw columns.  Only granted entries and
    exits count, in the order of their times, however late they were recorded.  ``on_site``
    is true after an entry and false after an exit.  Operators whom the gate had not seen by
    then have null there.  Activities without an operator or an hour are left out.
    """
    seen = gate.where("Access_Result_Clean = 'Granted' and Direction_Clean in ('Entry', 'Exit')").select(
        F.col("Employee_ID").alias("entity"), _time_of_day("Event_Time").alias("at"), "row_no",
        "Access_Event_ID", "Direction_Clean")
    begun = activities.select(F.col("Operator_ID_Recovered").alias("entity"),
                              _time_of_day("Activity_Start").alias("at"), "row_no", "Activity_ID")
    event = F.col("event")
    return last_event_before(begun, seen).select(
        "Activity_ID", "row_no", F.col("entity").alias("Operator_ID_Recovered"), F.col("at").alias("started_at"),
        event["Access_Event_ID"].alias("gate_event_id"), event["at"].alias("gate_time"),
        (event["Direction_Clean"] == "Entry").alias("on_site"))


def reconcile_site_presence(spark: SparkSession, root: str) -> DataFrame:
    """Every activity held against the gate log."""
    return site_presence(*(clean_table(spark, root, name, with_raw=True)
                           for name in ("operator_activities", "access_control")))
