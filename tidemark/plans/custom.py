"""Audit a log that no preset knows, from the caller's own description.

A description is a `TableSpec`: the log's source with the columns that the audit
relies on, its date columns, its asset column and its rules.  Columns that it doesn't
mention are carried along and count when copies are found.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.audit import TableAudit, audit_table, log_view
from tidemark.plans.run import removed_copies
from tidemark.plans.spec import SHARED_RULES, TableSpec, rule_order
from tidemark.session import new_run_folder
from tidemark.sources.tables import SchemaMismatch, load_table


def check_description(spec: TableSpec) -> None:
    """Fail on a description that contradicts itself, naming what is wrong."""
    declared = set(spec.source.columns)
    for col in [*spec.date_cols, *([spec.entity_col] if spec.entity_col else [])]:
        if col not in declared:
            raise SchemaMismatch(f"{spec.source.name}: column {col!r} is used but not declared")
    names = Counter([*SHARED_RULES, *(r.name for r in spec.rules())])
    for name, n in names.items():
        if n > 1:
            raise ValueError(f"{spec.source.name}: rule {name!r} is defined twice")


def audit_log(spark: SparkSession, root: str, spec: TableSpec, master: DataFrame | None = None) -> TableAudit:
    """Audit one described log below `root` like a preset one.

    Duplicates, unparsed dates and unknown assets are found first, then the caller's rules,
    in the order given, over kept rows.  A described column that the stored log lacks
    stops the audit with its name.
    """
    check_description(spec)
    order = rule_order([r.name for r in spec.rules()])
    return audit_table(spark, spec, load_table(spark, root, spec.source), master, order)


@dataclass
class StoredAudit:
    """A described log's audit on disk: issues, clean rows with flags, and removed copies."""
    issues: DataFrame
    clean: DataFrame
    duplicates: DataFrame
    folder: str


def store_audit(spark: SparkSession, audit: TableAudit, folder: str | None = None) -> StoredAudit:
    """Write the three tables of an audit below `folder`, or a new one of this run, and read them back."""
    folder = folder or new_run_folder(spark, "custom-audits")
    clean = audit.clean()
    helpers = {f"_{audit.spec.entity_col}_known"} - set(audit.loaded.columns)
    parts = {"issues": audit.log, "clean": clean.drop("first_row_no", *helpers),
             "duplicates": removed_copies(audit.spec, audit.removed)}
    for name, df in parts.items():
        df.write.parquet(f"{folder}/{name}")
    issues, clean, duplicates = (spark.read.parquet(f"{folder}/{name}") for name in parts)
    return StoredAudit(log_view(issues), clean, duplicates, folder)
