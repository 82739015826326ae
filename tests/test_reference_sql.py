"""Jobs whose result plain SQL can state exactly, checked against that SQL run
in DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from conftest import data_dir
from tidemark.plans import jobs
from tidemark.plans.mining import SPECS

CASES = [
    ("record_counts", jobs.record_counts, jobs.RECORD_COUNTS_SQL, ["Sheet"]),
    ("recode_course_codes", jobs.recode_course_codes, jobs.COURSE_CODE_RECODE_SQL,
     ["raw_code"]),
    ("key_integrity_by_table", jobs.key_integrity_by_table, jobs.KEY_INTEGRITY_SQL,
     ["Sheet"]),
]


def _duckdb_frame(root, sql):
    con = duckdb.connect()
    for spec in SPECS:
        path = os.path.join(root, f"{spec.source.name}.parquet")
        pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {spec.source.name} AS "
                    f"SELECT * FROM read_parquet('{pattern}')")
    return con.execute(sql).df()


def _rows(pdf, key):
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(r) for r in pdf.itertuples(index=False)),
                  key=lambda r: tuple((v is None, str(v)) for v in r[:len(key)]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql, key):
    root = data_dir(scale)
    got = job(spark, root).toPandas()
    want = _duckdb_frame(root, sql)
    assert list(got.columns) == list(want.columns)
    assert _rows(got, key) == _rows(want, key)
