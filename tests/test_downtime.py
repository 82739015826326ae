"""Stops against delays, compared with marking every covered second."""

import random
from datetime import datetime, timedelta

from conftest import data_dir
from tidemark.operators.intervals import covered_time, epoch_seconds
from tidemark.plans import downtime
from tidemark.plans.run import MineAudit

SCHEMA = "asset string, row_no long, begin long, end long"


def plain_cover(asked, covers):
    out = {}
    for asset, row, begin, end in asked:
        near = [(max(b, begin), min(e, end)) for a, _, b, e in covers if a == asset and b < end and e > begin]
        total, reach = 0, begin
        for b, e in sorted(near):
            total, reach = total + max(0, e - max(b, reach)), max(reach, e)
        out[row] = (len(near), total)
    return out


def test_cover_equals_marking(spark):
    rng = random.Random(3)
    day = 86_400

    def intervals(n):
        # Few distinct times, so that ends often touch; some last for days, one key is busy.
        found = []
        for i in range(n):
            begin = rng.randrange(0, 6 * day, 3600) + rng.choice([0, 0, 1])
            found.append((rng.choice("aaaab"), i, begin, begin + rng.choice([1, 3600, 7200, 2 * day])))
        return found

    for n in (0, 3, 60, 300):
        asked, covers = intervals(n), intervals(n // 3)
        got = covered_time(spark.createDataFrame(asked, SCHEMA), spark.createDataFrame(covers, SCHEMA), "asset", "row_no")
        assert {r.row_no: (r.n_covers, r.covered_seconds) for r in got.collect()} == plain_cover(asked, covers)


def test_seconds_do_not_depend_on_the_zone(spark):
    times = [datetime(1969, 12, 31, 23, 59, 59), datetime(2026, 3, 29, 2, 30), datetime(2026, 10, 25, 3, 0, 1)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert [r[0] for r in df.select(epoch_seconds(df.t)).collect()] == [
            (t - datetime(1970, 1, 1)) // timedelta(seconds=1) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stops_of_the_log(spark):
    root = data_dir("odd")
    run = MineAudit.for_root(spark, root)

    def rows(name, start, length, factor):
        out = []
        for r in run.audit(name).annotated.collect():
            seconds = r[length] and int(r[length] * factor + 0.5)
            if r["_Equipment_Name_known"] and r[start] and seconds and seconds > 0:
                begin = (r[start] - datetime(1970, 1, 1)) // timedelta(seconds=1)
                out.append((r["Equipment_Name_Canonical"], r["row_no"], begin, begin + seconds))
        return out

    stops = rows("maintenance_notifications", "Actual_Start_Parsed", "Downtime_Hours", 3600)
    want = plain_cover(stops, rows("delays_downtime", "Start_Time_Parsed", "Duration_Minutes", 60))
    got = downtime.reconcile_downtime(spark, root).collect()
    assert {r.row_no: (r.n_delays, round(r.covered_minutes * 60)) for r in got} == want and len(got) == len(want)
    assert all(r.covered_minutes <= r.stop_minutes and r.unexplained == (r.n_delays == 0) for r in got)
    assert {r.row_no: round(r.stop_minutes * 60) for r in got} == {row: e - b for _, row, b, e in stops}
    assert {r.unexplained for r in got} == {True, False}
