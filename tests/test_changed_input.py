"""Stored audits follow every change of their input."""

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tidemark.plans.incremental import incremental_audit
from tidemark.plans.mining import MASTER_TABLE, SPECS


@pytest.fixture
def root(tmp_path):
    """A copy of a small table set, with one log as a folder of files that has two more columns."""
    for name in [*(s.source.name for s in SPECS), MASTER_TABLE]:
        if name != "delays_downtime":
            shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    (tmp_path / "delays_downtime.parquet").mkdir()
    return tmp_path


def add_file(root, number, rows):
    rows = pd.concat([rows.iloc[:1], rows]).assign(_Batch=[f"B{i:03d}" for i in range(len(rows) + 1)], Shift="N")
    path = root / "delays_downtime.parquet" / f"part-{number}.parquet"
    pq.write_table(pa.Table.from_pandas(rows, preserve_index=False), path, compression="none", use_dictionary=False)
    return os.path.getsize(path)


def test_columns_and_rewritten_files_are_not_missed(spark, root, tmp_path_factory):
    delays = pd.read_parquet(f"{data_dir('sf0.001')}/delays_downtime.parquet")
    delays = delays.assign(Duration_Unit="minutes", Duration=30.0).drop_duplicates("Delay_ID")
    out = str(tmp_path_factory.mktemp("bundles"))
    read = lambda run, *parts: spark.read.parquet("/".join([run, *parts]))
    long_ones = lambda run: {r.Record_ID for r in read(run, "exception_log").where("rule = 'R08'").collect()}

    size = add_file(root, 1, delays[:20])
    first = incremental_audit(spark, str(root), out)
    clean = read(first, "clean", "delays_downtime")
    assert {"_Batch", "Shift"} <= set(clean.columns) and not long_ones(first)
    assert clean.count() == 21  # rows that differ in _Batch alone are no copies

    # Another value of the same length: only the time of writing tells.
    changed = delays[:20].copy()
    changed.loc[changed.index[3], "Duration"] = 900.0
    assert add_file(root, 1, changed) == size
    second = incremental_audit(spark, str(root), out)
    assert long_ones(second) == {changed.iloc[3].Delay_ID}

    # A touched file with the same content changes nothing.
    os.utime(root / "delays_downtime.parquet" / "part-1.parquet")
    assert incremental_audit(spark, str(root), out) == second

    add_file(root, 2, delays[20:30].assign(Duration=700.0))
    third = incremental_audit(spark, str(root), out)
    assert long_ones(third) == {changed.iloc[3].Delay_ID, *delays[20:30].Delay_ID}
    clean = read(third, "clean", "delays_downtime")
    assert clean.count() == 32 and clean.where("_Batch is null or Shift is null").count() == 0
