"""Run lineage and the audit bundle job.

``run_info`` is one row computed by a single aggregation over a tagged union
of its inputs (record counts, log rows, the set fingerprint), so it needs no
joins.  ``write_audit_bundle`` writes every output of a run into a new run
folder and commits it last.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import union_all
from tidemark.operators.flags import attach_flags_in_place
from tidemark.plans.audit import issue_log
from tidemark.plans.mining import MASTER_TABLE, RULE_ORDER, SPEC_BY_NAME, SPECS, rules_version
from tidemark.plans.run import MineAudit, publish_log, removed_copies
from tidemark.session import delete_folders, new_run_folder, scratch_root, shuffles_freed
from tidemark.sources.bundle import COMPACT, BundleWriter, new_run_id
from tidemark.sources.fingerprint import fingerprint_inputs
from tidemark.sources.tables import data_columns, read_raw

# Helper columns a clean table keeps: privacy tags (and, per log, whether
# its asset name was recognised).
KEPT_HELPERS = ("_PII_Fields", "_Proxy_Fields", "_Sensitive_Fields")

RUN_INFO_FIELDS = ("cleaning_version", "run_timestamp_utc", "input_root", "input_sha256",
                   "total_sheets", "total_raw_records", "total_exceptions")


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def iso_utc(clock=None) -> str:
    return (clock or utc_now)().strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def with_rule_order(log: DataFrame) -> DataFrame:
    """Ordering columns for flags from a stored log (rule name to position)."""
    order = F.create_map(*[x for k, v in RULE_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return log.select("Record_ID", "Code", "row_no",
                      F.try_element_at(order, F.col("_rule")).alias("rule_ord"),
                      F.lit(0).alias("sub"))


def record_counts(run: MineAudit) -> DataFrame:
    """Loaded rows per log, every log present even when empty."""
    parts = [run.loaded(s.source.name).agg(F.count(F.lit(1)).alias("Record_Count"))
             .select(F.lit(s.sheet).alias("Sheet"), F.col("Record_Count").cast("bigint"))
             for s in SPECS if s.source.name in run.tables]
    return union_all(parts)


def input_fingerprint(run: MineAudit) -> DataFrame:
    return fingerprint_inputs(run.spark, run.root, [*run.tables, MASTER_TABLE])


def run_info_row(counts: DataFrame, log: DataFrame, fingerprint: DataFrame, input_root: str,
                 n_sheets: int, clock=None) -> DataFrame:
    """The one-row lineage record."""
    tagged = union_all([
        counts.select(F.lit(1).alias("_k"), F.col("Record_Count").alias("_n"),
                      F.lit(None).cast("string").alias("_sha")),
        log.select(F.lit(2).alias("_k"), F.lit(None).cast("bigint").alias("_n"),
                   F.lit(None).cast("string").alias("_sha")),
        fingerprint.where(F.col("file_name") == "*").select(
            F.lit(3).alias("_k"), F.lit(None).cast("bigint").alias("_n"),
            F.col("sha256").alias("_sha")),
    ])
    agg = tagged.agg(
        F.coalesce(F.sum(F.when(F.col("_k") == 1, F.col("_n"))), F.lit(0)).alias("raw"),
        F.count_if(F.col("_k") == 2).alias("issues"),
        F.max(F.when(F.col("_k") == 3, F.col("_sha"))).alias("sha"))
    return agg.select(
        F.lit(rules_version()).alias("cleaning_version"),
        F.lit(iso_utc(clock)).alias("run_timestamp_utc"),
        F.lit(input_root).alias("input_root"),
        F.col("sha").alias("input_sha256"),
        F.lit(n_sheets).cast("bigint").alias("total_sheets"),
        F.col("raw").cast("bigint").alias("total_raw_records"),
        F.col("issues").cast("bigint").alias("total_exceptions"))


def run_info_fields(info: DataFrame) -> DataFrame:
    """The lineage record as Field, Value text rows."""
    cols = [F.col(c).cast("string").alias(c) for c in RUN_INFO_FIELDS]
    return info.select(*cols).unpivot([], list(RUN_INFO_FIELDS), "Field", "Value")


def bundle_root(spark: SparkSession, input_root: str) -> str:
    """Output folder for bundles of one input root: the configured
    ``tidemark.bundle.dir`` or a folder under the shared scratch root."""
    base = spark.conf.get("tidemark.bundle.dir", None) or f"{scratch_root(spark)}/audit-bundles"
    key = hashlib.sha256(input_root.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/{key}"


def write_audit_bundle(run: MineAudit, out_root: str, clock=None) -> str:
    """Audit every log of ``run`` and write the whole bundle; returns its run folder."""
    spark = run.spark
    now = (clock or utc_now)()
    writer = BundleWriter(spark, out_root, new_run_id(spark, out_root, now))
    with shuffles_freed(spark):
        names = [s.source.name for s in SPECS if s.source.name in run.tables]

        def passing(df: DataFrame, purpose: str) -> str:
            """Store rows that are needed only until the bundle's own tables are written."""
            folder = new_run_folder(spark, purpose)
            df.write.options(**COMPACT).parquet(folder)
            return folder

        # One log after the other goes through all its steps.  Its annotated rows are
        # stored for that long, so that no log is standardised twice and none takes up
        # room, on disk or in the driver with its plans, while others are written.
        def write_log(name: str) -> tuple[str, str]:
            spec, a = SPEC_BY_NAME[name], run.audit(name)
            writer.write(read_raw(spark, run.root, spec.source), "raw", name)
            copies = passing(removed_copies(spec, a.removed), "duplicates")
            folder = passing(a.annotated, "annotated")
            annotated = spark.read.schema(a.annotated.schema).parquet(folder)
            issues = passing(issue_log(spec, annotated, a.removed, RULE_ORDER), "issues")
            clean = attach_flags_in_place(annotated, spec.id_col, spark.read.parquet(issues))
            own = {*data_columns(a.loaded), *KEPT_HELPERS, f"_{spec.entity_col}_known"}
            keep = [c for c in clean.columns if not c.startswith("_") or c in own]
            writer.write(clean.select(*keep), "clean", name)
            delete_folders(spark, [folder])
            return issues, copies

        issue_parts, copy_parts = zip(*map(write_log, names))
        log_path = writer.write(publish_log(spark.read.parquet(*issue_parts)), "exception_log")
        written_log = spark.read.parquet(log_path)
        writer.write(spark.read.parquet(*copy_parts), "duplicates_removed")
        delete_folders(spark, [*issue_parts, *copy_parts])
        counts_path = writer.write(record_counts(run), "record_counts")
        fp_path = writer.write(input_fingerprint(run), "fingerprint")
        info = run_info_row(spark.read.parquet(counts_path), written_log,
                            spark.read.parquet(fp_path), run.root, len(run.tables), lambda: now)
        writer.write(run_info_fields(info), "run_info")
        writer.commit(iso_utc(lambda: now))
    return writer.run_dir
