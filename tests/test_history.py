"""Issues, rates and reviews over time, compared with replaying them in order."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from tidemark.plans import jobs


def stored(spark, scale, name):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").collect()]


def plain_runs(rows):
    """The finished runs of each root in order, and the rows of each run by part."""
    runs, parts = defaultdict(set), defaultdict(list)
    for r in rows:
        run = (r["run_at"], r["run_id"])
        parts[r["input_root"], run, r["part"]].append(r)
        if r["part"] == "info":
            runs[r["input_root"]].add(run)
    return {root: sorted(found) for root, found in runs.items()}, parts


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lifecycle_equals_replay(spark, scale):
    runs, parts = plain_runs(stored(spark, scale, "audit_history"))
    want = {}
    for root, ordered in runs.items():
        seen = defaultdict(list)
        for n, run in enumerate(ordered):
            for issue in {(r["Sheet"], r["Record_ID"], r["rule"]) for r in parts[root, run, "exception"]}:
                seen[issue].append(n)
        for issue, found in seen.items():
            want[root, *issue] = (ordered[found[0]][0], ordered[found[-1]][0], len(found),
                                  sum(b - a > 1 for a, b in zip(found, found[1:])), found[-1] == len(ordered) - 1)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.issue_lifecycle(spark, data_dir(scale)).collect()}
    assert got == want and {v[4] for v in want.values()} == {True, False}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_trend_equals_replay(spark, scale):
    runs, parts = plain_runs(stored(spark, scale, "audit_history"))
    want = {}
    for root, ordered in runs.items():
        counts = [Counter((r["Sheet"], r["Code"]) for r in parts[root, run, "exception"]) for run in ordered]
        for sheet, code in set().union(*counts):
            before = None
            for n, run in enumerate(ordered):
                records = max((r["Record_Count"] for r in parts[root, run, "count"]
                               if r["Sheet"] == sheet and r["Record_Count"] is not None), default=0)
                issues = counts[n][sheet, code]
                rate = issues / records if records else None
                version = max(r["cleaning_version"] for r in parts[root, run, "info"])
                want[root, n + 1, sheet, code] = (run[1], run[0], version, issues, rate,
                                                  None if None in (rate, before) else rate - before)
                before = rate
    got = {(r.input_root, r.run_no, r.Sheet, r.Code): (r.run_id, r.run_at, r.cleaning_version, r.n_issues, r.rate,
                                                       r.rate_change)
           for r in jobs.quality_trend(spark, data_dir(scale)).collect()}
    assert got == want and any(v[3] == 0 for v in want.values())
