"""Site presence on made-up rows and on the odd tables, against a search of all gate events."""

import datetime as dt

from conftest import data_dir
from tidemark.operators.asof import last_event_before
from tidemark.plans import jobs, presence


def test_last_event_with_a_hot_entity(spark):
    day = dt.datetime(2024, 1, 1)
    events = [("hot" if i % 3 else f"e{i % 7}", day + dt.timedelta(minutes=i * 37 % 500), i) for i in range(900)]
    rows = [("hot" if i % 4 else f"e{i % 9}", day + dt.timedelta(minutes=i * 53 % 600 - 20), i) for i in range(600)]
    events += [(None, day, 900), ("hot", None, 901)]
    rows += [(None, day, 600), ("e1", None, 601)]
    schema = "entity string, at timestamp_ntz, row_no long"
    found = last_event_before(spark.createDataFrame(rows, schema), spark.createDataFrame(events, schema)).collect()

    def last(entity, at):
        return max(((t, n) for e, t, n in events if e == entity and t is not None and t <= at), default=None)

    assert {r.row_no: r.event and (r.event["at"], r.event["row_no"]) for r in found} == {
        n: last(e, t) for e, t, n in rows if e is not None and t is not None}
    assert len(found) == 600


def test_presence_equals_searching_every_gate_event(spark):
    root = data_dir("odd")
    gate = [r for r in jobs.clean_table(spark, root, "access_control", with_raw=True).collect()
            if r.Event_Time_Parsed and ":" in r.Event_Time and r.Employee_ID is not None
            and r.Access_Result_Clean == "Granted" and r.Direction_Clean in ("Entry", "Exit")]
    expected = {}
    for a in jobs.clean_table(spark, root, "operator_activities", with_raw=True).collect():
        if a.Operator_ID_Recovered is not None and a.Activity_Start_Parsed and ":" in a.Activity_Start:
            before = [g for g in gate if g.Employee_ID == a.Operator_ID_Recovered
                      and g.Event_Time_Parsed <= a.Activity_Start_Parsed]
            last = max(before, key=lambda g: (g.Event_Time_Parsed, g.row_no), default=None)
            expected[a.row_no] = (a.Activity_ID, a.row_no, a.Operator_ID_Recovered, a.Activity_Start_Parsed,
                                  *((last.Access_Event_ID, last.Event_Time_Parsed, last.Direction_Clean == "Entry")
                                    if last else (None, None, None)))
    found = presence.reconcile_site_presence(spark, root).collect()
    assert {r.row_no: tuple(r) for r in found} == expected and len(found) == len(expected) > 0
    assert any(r.on_site is not None for r in found)
