"""Triage, citations, rates, rankings and extracts on small made-up rows with known results."""

import pytest

from tidemark.operators import ranking
from tidemark.plans import mining

LOG = "Sheet string, Record_ID string, row_no long, rule string, Code string, Detail string"
REVIEWS = ("dataset string, review_id string, review_seq long, reviewed_at string, Sheet string, "
           "Record_ID string, rule string, Status string, Reviewer string, Note string")


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([
        ("Delays", "D1", 0, "R05", "BAD_CATEGORY", "a"), ("Delays", "D1", 3, "R05", "BAD_CATEGORY", "b"),
        ("Delays", "D2", 1, "R06", "MISSING", "c"), ("Shifts", "D1", 0, "R06", "MISSING", "d"),
        ("Shifts", None, 5, "R06", "MISSING", "e")], LOG)


@pytest.fixture(scope="module")
def decided(spark):
    return spark.createDataFrame([
        ("mine", "a", 1, "2024-01-09", "Delays", "D1", "R05", "Fixed", "Ann", None),
        ("mine", "b", 2, "2024-01-01", "Delays", "D1", "R05", "Accepted", "Bo", "50% sure"),
        ("mine", "b", 2, "2024-01-01", "Delays", "D1", "R05", "Accepted", "Bo", "50% sure"),
        ("mine", "c", 1, "2024-01-01", "Shifts", "D1", "R06", "Fixed", None, None),
        ("other", "d", 9, "2024-02-01", "Delays", "D2", "R06", "Fixed", "Cy", None),
        ("mine", "e", 1, "2024-01-01", "Delays", "gone", "R06", "Open", "Ann", None)], REVIEWS)


def details(df):
    return sorted(r["Detail"] for r in df.collect())


def test_assets_by_lost_time(spark):
    delays = spark.createDataFrame([
        ("T1", 500.0, "d1", "MISSING"), ("T1", 500.0, "d0", ""), ("T1", None, "d2", ""), ("T2", 1000.0, "d3", ""),
        ("T3", 480.0, "d4", ""), ("T4", None, "d5", "")], "asset string, minutes double, id string, flags string")
    top = ranking.rank_by_lost_time(delays, "asset", "minutes", "id", "flags", k=3, evidence=2)
    assert [tuple(r) for r in top.collect()] == [
        (1, "T1", 1000.0, 3, 1, ["d0", "d1"]), (2, "T2", 1000.0, 1, 0, ["d3"]), (3, "T3", 480.0, 1, 0, ["d4"])]
    assert sorted(tuple(r) for r in ranking.high_downtime_assets(delays, "asset", "minutes", "id").collect()) == [
        ("T1", 2, 500.0, 1000.0, ["d0", "d1"]), ("T2", 1, 1000.0, 1000.0, ["d3"])]


def test_meter_is_kept_as_recorded(spark):
    events = spark.createDataFrame([(999999.0, "mins"), (None, "hours"), (-1.5, None)],
                                   "Meter_Reading double, Meter_Unit string").selectExpr(
        "*", "'Run' AS Status", "'Start' AS Event_Type")
    kept = mining._events_derive(events).collect()
    assert [r.Meter_Reading_Hours_AsRecorded for r in kept] == [999999.0, None, -1.5]
