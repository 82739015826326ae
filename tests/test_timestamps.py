"""Mixed-layout date parsing: accepted layouts, midnight defaults, rejects."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.functions.timestamps import is_unparsed, parse_timestamp

D = dt.datetime
CASES = [
    ("2026-07-01 09:15:30", D(2026, 7, 1, 9, 15, 30)),
    ("2026/07/01 09:15", D(2026, 7, 1, 9, 15)),
    ("  2026-07-01 09:15:30\t", D(2026, 7, 1, 9, 15, 30)),
    ("2026-07-01", D(2026, 7, 1)),
    ("2026/07/01", D(2026, 7, 1)),
    ("01/07/2026", D(2026, 7, 1)),
    ("25/07/2026", D(2026, 7, 25)),
    ("07/25/2026", D(2026, 7, 25)),
    ("01/07/2026 09:35", D(2026, 7, 1, 9, 35)),
    ("07/01/2026 12:00 AM", D(2026, 7, 1, 0, 0)),
    ("07/01/2026 12:30 PM", D(2026, 7, 1, 12, 30)),
    ("07/01/2026 00:30 PM", D(2026, 7, 1, 12, 30)),
    ("07/01/2026 13:00 AM", D(2026, 7, 1, 13, 0)),
    ("07/25/2026 09:00", None),
    ("07/01/2026 13:00 PM", None),
    ("07/01/2026 09:00 am", None),
    ("2026-02-30", None),
    ("0000-07-01", None),
    ("13/13/2026", None),
    ("2026-07-01 09:00:60", None),
    ("1/7/2026", None),
    ("2026-07-01T09:00:00", None),
    ("2026-07-01 09:00", None),
    ("not a date", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, text) for i, (text, _) in enumerate(CASES)] + [(100, None), (101, ""), (102, "  ")]
    df = spark.createDataFrame(rows, "i int, raw string")
    out = df.select("i", "raw", parse_timestamp("raw").alias("ts"))
    out = out.select("*", is_unparsed("raw", "ts").alias("bad"))
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_layouts(parsed, i):
    text, want = CASES[i]
    row = parsed[i]
    assert row.ts == want, text
    assert row.bad == (want is None), text


def test_blank_is_missing_not_unparsed(parsed):
    for i in (100, 101, 102):
        assert parsed[i].ts is None
        assert not parsed[i].bad


def test_parse_is_one_jvm_expression(spark):
    df = spark.createDataFrame([("2026-07-01",)], "raw string")
    plan = df.select(parse_timestamp("raw")).select(F.lit(1))._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
