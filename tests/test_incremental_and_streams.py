"""Incremental bundle updates and streamed audits equal their batch versions."""

import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.plans.incremental import incremental_audit
from tidemark.plans.mining import MASTER_TABLE, SPECS
from tidemark.plans.run import MineAudit
from tidemark.plans.lineage import write_audit_bundle

LOG = ["Sheet", "Record_ID", "row_no", "rule", "Code", "Issue", "Detail"]


def split_table(spark, src, name, out, parts):
    """Write ``name`` of ``src`` as a folder of ``parts`` files, in order."""
    df = spark.read.parquet(f"{src}/{name}.parquet").withColumn(
        "_pos", F.col("_metadata.row_index"))
    n = df.count()
    cuts = [n * i // parts for i in range(parts + 1)]
    staged = f"{out}.staged"
    for i in range(parts):
        (df.where((F.col("_pos") >= cuts[i]) & (F.col("_pos") < cuts[i + 1]))
         .orderBy("_pos").drop("_pos").coalesce(1).write.parquet(f"{staged}/{i}"))
    return [next(f for f in sorted(os.listdir(f"{staged}/{i}")) if f.endswith(".parquet"))
            and os.path.join(f"{staged}/{i}", next(f for f in sorted(os.listdir(f"{staged}/{i}"))
                                                   if f.endswith(".parquet")))
            for i in range(parts)]


def place(files, folder, upto):
    """Let the first ``upto`` files arrive in ``folder``, one second apart.

    A file stream picks files up by modification time (to the millisecond),
    so each file gets its own arrival time in file order."""
    os.makedirs(folder, exist_ok=True)
    now = time.time()
    for i, f in enumerate(files[:upto]):
        target = f"{folder}/part-{i:05d}.parquet"
        if not os.path.exists(target):
            shutil.copy(f, target)
            arrived = now - 100 + i
            os.utime(target, (arrived, arrived))


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    src = data_dir("odd")
    base = str(tmp_path_factory.mktemp("inc"))
    files = {s.source.name: split_table(spark, src, s.source.name, f"{base}/{s.source.name}", 2)
             for s in SPECS}
    for extra in ("exception_reviews",):
        files[extra] = split_table(spark, src, extra, f"{base}/{extra}", 2)
    root = f"{base}/input"
    os.makedirs(root)
    shutil.copy(f"{src}/{MASTER_TABLE}.parquet", f"{root}/{MASTER_TABLE}.parquet")
    return root, files, base


def test_incremental_equals_full_audit(spark, staged):
    root, files, base = staged
    for s in SPECS:
        place(files[s.source.name], f"{root}/{s.source.name}.parquet", 1)
    out = f"{base}/bundle"
    first = incremental_audit(spark, root, out)
    assert incremental_audit(spark, root, out) == first  # nothing new: reused
    for s in SPECS:
        place(files[s.source.name], f"{root}/{s.source.name}.parquet", 2)
    second = incremental_audit(spark, root, out)
    assert second != first
    got = spark.read.parquet(f"{second}/exception_log").select(*LOG)
    full_dir = write_audit_bundle(MineAudit(spark, root), f"{base}/full")
    want = spark.read.parquet(f"{full_dir}/exception_log").select(*LOG)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    for s in SPECS:
        x = spark.read.parquet(f"{second}/clean/{s.source.name}")
        y = spark.read.parquet(f"{full_dir}/clean/{s.source.name}").select(*x.columns)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, s.source.name
    for t in ("record_counts", "duplicates_removed"):
        x, y = spark.read.parquet(f"{second}/{t}"), spark.read.parquet(f"{full_dir}/{t}")
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, t
