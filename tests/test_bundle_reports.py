"""Reports read the stored bundle as it is."""

from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from conftest import data_dir
from tidemark.plans import jobs, lineage, mining
from tidemark.plans.run import MineAudit
from tidemark.sources.bundle import OUTPUTS, AuditBundle, BundleWriter, latest_run, new_run_id


@pytest.fixture
def bundle(spark, tmp_path):
    """A small made-up bundle without counts and run info."""
    log = [("Delays", "D1", 1, "R05", "BAD_CATEGORY", "x", "y"), ("Delays", "D1", 1, "R06", "MISSING", "x", "y")]
    writer = BundleWriter(spark, str(tmp_path), new_run_id(spark, str(tmp_path), lineage.utc_now()))
    writer.write(spark.createDataFrame(log, "Sheet string, Record_ID string, row_no long, rule string, Code string, "
                                            "Issue string, Detail string"), "exception_log")
    return writer


def test_missing_lineage_gives_nulls_and_no_audit(spark, bundle, monkeypatch):
    monkeypatch.setattr(jobs, "write_audit_bundle", None)
    monkeypatch.setattr(jobs, "bundle_root", lambda *_: bundle.out_root)
    bundle.commit("now")
    report = jobs.audit_report(spark, "anywhere").first()
    assert tuple(report) == (2, 1, None, None, None, None)
    assert [r.part for r in jobs.read_audit_bundle(spark, "anywhere").collect()] == ["exception"] * 2

    info = [("total_raw_records", "many"), ("input_root", "/in"), ("own_field", None)]
    bundle.write(spark.createDataFrame(info, "Field string, Value string"), "run_info")
    bundle.write(spark.createDataFrame([("Delays", 7)], "Sheet string, Record_Count long"), "record_counts")
    assert jobs.audit_report(spark, "anywhere").first().total_raw_records is None
    parts = jobs.read_audit_bundle(spark, "anywhere").collect()
    assert {(r.Field, r.Value) for r in parts if r.part == "info"} == {
        ("Total_Raw_Records", "many"), ("Input_File", "/in"), ("own_field", None)}
    assert [(r.Sheet, r.Record_Count) for r in parts if r.part == "count"] == [("Delays", 7)]


def test_the_last_run_wins_when_the_clock_stands_still(spark, tmp_path):
    now = lineage.utc_now()
    for _ in range(3):
        run = new_run_id(spark, str(tmp_path), now)
        BundleWriter(spark, str(tmp_path), run).commit("now")
        assert latest_run(spark, str(tmp_path)) == run


def test_version_follows_the_code_of_the_rules(monkeypatch):
    before = mining.rules_version()
    assert mining.rules_version() == before
    monkeypatch.setattr(mining, "RULE_MODULES", mining.RULE_MODULES[1:])
    assert mining.rules_version() != before


def test_writing_a_bundle_keeps_no_copies_of_whole_logs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(DataFrame, "persist", None)
    run = MineAudit(spark, data_dir("sf0.001"), ["delays_downtime"])
    bundle = AuditBundle(spark, lineage.write_audit_bundle(run, str(tmp_path)))
    assert bundle.read("clean", "delays_downtime").count() == run.split("delays_downtime")[1].count() > 0


def test_a_bundle_holds_only_its_own_tables_and_compresses_them(spark, tmp_path):
    run = MineAudit(spark, data_dir("sf0.001"), ["training_records"])
    folder = Path(lineage.write_audit_bundle(run, str(tmp_path)))
    files = [path.relative_to(folder) for path in folder.rglob("*.parquet")]
    assert {f.parts[0] for f in files} == {"raw", "clean", *OUTPUTS}
    assert all(f.name.endswith(".zstd.parquet") for f in files)
