"""Delay audit on hand-built rows: every delay rule, flags and dedupe."""

import pytest

from tidemark.plans.run import audit_frame
from tidemark.plans.mining import SPEC_BY_NAME
from tidemark.plans.audit import audit_table
from tidemark.plans.mining import RULE_ORDER

# A made-up asset master for the test: a few aliases of three assets.
MASTER = [
    ("TRK001", "TRK001", "Truck 1", "Truck"), ("TRUCK 1", "TRK001", "Truck 1", "Truck"),
    ("TRK002", "TRK002", "Truck 2", "Truck"), ("TRK-002", "TRK002", "Truck 2", "Truck"),
    ("EXC001", "EXC001", "Excavator 1", "Excavator"),
    ("EXC-01", "EXC001", "Excavator 1", "Excavator"),
    ("DRL001", "DRL001", "Drill 1", "Drill"), ("DRILL 1", "DRL001", "Drill 1", "Drill"),
]
SCHEMA = ("Delay_ID string, Start_Time string, End_Time string, Equipment_Name string, "
          "Delay_Category string, Duration double, Duration_Unit string, Approved_By string, "
          "row_no bigint")
ROWS = [
    ("DLY0001", "2026-07-01 09:00:00", "2026/07/01 10:00", "Truck 1", "weather", 1.0, "hours", "SUP1"),
    ("DLY0002", "07/01/2026 09:00 AM", "01/07/2026 09:35", "TRK-002", "Other", 30.0, "minutes", "SUP1"),
    ("DLY0003", "2026-07-01 09:00:00", "2026-07-01 09:35:01", "TRK002", "Other", 30.0, "minutes", "SUP1"),
    ("DLY0004", "2026-07-01 09:00:00", "2026-07-01 09:30:00", "EXC-01", "Mecanical", -30.0, "minutes", "SUP1"),
    ("DLY0005", "2026-07-01 09:00:00", "2026-07-01 17:00:00", "Drill 1", "Other", 8.0, "hours", "SUP1"),
    ("DLY0006", "2026-07-01 09:00:00", "2026-07-01 18:00:00", "Drill 1", "Other", 9.0, "Hours", "SUP1"),
    ("DLY0007", "not a date", None, "TRK099", "Unlisted", None, "minutes", None),
    ("DLY0001", "2026-07-01 09:00:00", "2026/07/01 10:00", "Truck 1", "weather", 1.0, "hours", "SUP1"),
]
EXPECTED_FLAGS = {
    "DLY0001": "DUP", "DLY0002": "", "DLY0003": "CROSS_RECORD_CONFLICT",
    "DLY0004": "BAD_CATEGORY;NEG_DURATION;CROSS_RECORD_CONFLICT", "DLY0005": "",
    "DLY0006": "OUTLIER", "DLY0007": "DATE_UNPARSED;EQUIP_UNKNOWN;MISSING;MISSING",
}


@pytest.fixture(scope="module")
def frames(spark):
    master = spark.createDataFrame(MASTER, "Alias string, Asset_Code string, "
                                           "Display_Name string, Asset_Class string")
    rows = [(*r, i + 1) for i, r in enumerate(ROWS)]
    return spark.createDataFrame(rows, SCHEMA), master


def test_log_counts(spark, frames):
    delays, master = frames
    log = audit_frame(spark, "delays_downtime", delays, master).collect()
    assert len(log) == 10
    assert len({(r.Sheet, r.Record_ID) for r in log}) == 5
    dup = [r for r in log if r.Code == "DUP"]
    assert [(r.Record_ID, r.row_no) for r in dup] == [("DLY0001", 8)]


def test_log_order_is_sheet_id_rule_row(spark, frames):
    delays, master = frames
    log = audit_frame(spark, "delays_downtime", delays, master).collect()
    keys = [(r.Record_ID, RULE_ORDER[r.rule], r.row_no) for r in log]
    assert keys == sorted(keys)


def test_flags_and_clean_rows(spark, frames):
    delays, master = frames
    a = audit_table(spark, SPEC_BY_NAME["delays_downtime"], delays, master, RULE_ORDER)
    clean = {r.Delay_ID: r for r in a.clean().collect()}
    assert len(clean) == 7
    assert {k: v.Exception_Flags for k, v in clean.items()} == EXPECTED_FLAGS
    assert clean["DLY0006"].Duration_Minutes == 540.0
    assert clean["DLY0005"].Duration_Minutes == 480.0
    assert clean["DLY0004"].Equipment_Name_Canonical == "EXC001"
    assert clean["DLY0007"].Equipment_Name_Canonical == "TRK099"
    assert clean["DLY0004"].Delay_Category_Clean == "Mechanical"
    # raw columns are never overwritten
    assert clean["DLY0004"].Delay_Category == "Mecanical"
    assert a.removed.count() == 1
