"""Bring a stored audit bundle up to date when new log files arrive.

New files join a log after its existing files, so the rows already audited
keep their ``row_no`` and nothing about them is re-derived except where other
rows decide the outcome:

* ``DUP``: a new row is a copy when its row key (SHA-256 of all loaded
  values) matches a kept row, old or new.  The stored kept rows are reduced
  to the keys of the new rows by a semi-join whose build side is the new
  rows, so history is scanned but never shuffled.  Old rows cannot change:
  a copy always comes after its original.
* Cross-row rules (``TableSpec.cross_rules``: R04 sequence, R12 key recovery,
  R36 modal ID) are re-evaluated over old and new kept rows of the groups the
  new rows touch (one asset, one operator or employee name), and their old
  issues for those rows are replaced.
* Every other rule looks at one row, so it runs on the new rows only.

The merged log, clean tables (flags recomputed from the merged log), the
duplicates audit, record counts, fingerprint and run info are written as a
new run of the bundle and committed last, so a failed run leaves the previous
bundle readable.  Old input files are recognised by name, size and time of writing and
are not read again; only new files, and files written again at the same size, are hashed.  When an old file changed, vanished,
or a new file sorts before an old one, history itself changed and the run
falls back to a full audit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import union_all
from tidemark.functions.text import detail
from tidemark.operators.dedupe import row_key
from tidemark.operators.flags import attach_flags
from tidemark.plans.audit import issue_array, standardize
from tidemark.plans.lineage import (bundle_root, iso_utc, run_info_fields, run_info_row, utc_now,
                                    with_rule_order, write_audit_bundle)
from tidemark.plans.mining import (MASTER_SCHEMA, MASTER_TABLE, RULE_ORDER, SPECS, SPEC_BY_NAME,
                                   rules_version)
from tidemark.plans.run import MineAudit, code_descriptions
from tidemark.plans.spec import TableSpec
from tidemark.sources.bundle import AuditBundle, BundleWriter, latest_run, new_run_id
from tidemark.sources.fingerprint import file_listing, file_digests_of, set_digest
from tidemark.sources.tables import (check_schema, clean_loaded_values, data_columns,
                                     table_path, with_source_order)

LOG_COLUMNS = ("Sheet", "Record_ID", "row_no", "rule", "Code", "Issue", "Detail")


class HistoryChanged(Exception):
    """Stored input files changed: an incremental run is not possible."""


def _new_files(spark: SparkSession, root: str, stored: DataFrame) -> dict[str, list[str]]:
    """New input files per table (full paths, name order).  The listing is
    one row per file, so it is brought to the driver."""
    tables = [*[s.source.name for s in SPECS], MASTER_TABLE]
    listing = {(r.table, r.file_name): r for r in file_listing(spark, root, tables).collect()}
    known = {(r.table, r.file_name): r
             for r in stored.where(F.col("file_name") != "*").collect()}
    rewritten: dict[str, list[str]] = {}
    for key, old in known.items():
        now = listing.get(key)
        if now is None or now.n_bytes != old.n_bytes:
            raise HistoryChanged(f"stored input file {key[1]} changed or vanished")
        if now.modified != old.modified:
            rewritten.setdefault(key[0], []).append(now.path)
    for r in file_digests_of(spark, root, rewritten).collect() if rewritten else ():
        if r.sha256 != known[r.table, r.file_name].sha256:
            raise HistoryChanged(f"stored input file {r.file_name} was written again")
    out: dict[str, list[str]] = {}
    for (table, name), path in sorted((key, r.path) for key, r in listing.items()):
        if (table, name) in known:
            continue
        if table == MASTER_TABLE:
            raise HistoryChanged("the asset master changed")
        old = [n for (t, n) in known if t == table]
        if old and name < max(old):
            raise HistoryChanged(f"new file {name} sorts before stored files")
        out.setdefault(table, []).append(path)
    return out


def _stored_version(bundle: AuditBundle) -> str | None:
    """Rule-set version the bundle was written with (None if unreadable)."""
    info = bundle.run_info()
    if info is None:
        return None
    row = info.where(F.col("Field") == "cleaning_version").first()
    return row.Value if row else None


def _load_new(spark: SparkSession, spec: TableSpec, paths: list[str], base: int) -> DataFrame:
    raw = spark.read.parquet(*paths)
    check_schema(raw, spec.source.schema, spec.source.name)
    ordered = with_source_order(spark, raw, len(paths))
    ordered = ordered.withColumn("row_no", F.col("row_no") + F.lit(base))
    return clean_loaded_values(ordered, spec.source.schema), ordered


def _issue_rows(spec: TableSpec, df: DataFrame, rules: set[str] | None,
                exclude: set[str]) -> DataFrame:
    sheet = F.lit(spec.sheet).alias("Sheet")
    rid = F.col(spec.id_col).cast("string").alias("Record_ID")
    found = df.select(sheet, rid, "row_no", F.inline(issue_array(spec, RULE_ORDER, rules)))
    if exclude:
        found = found.where(~F.col("rule").isin(*exclude))
    return found


def _with_issue(log: DataFrame) -> DataFrame:
    return log.withColumn("Issue", F.try_element_at(code_descriptions(), F.col("Code"))).select(
        *LOG_COLUMNS)


class TableIncrement:
    """New rows of one log, audited against the stored bundle."""

    def __init__(self, spark: SparkSession, spec: TableSpec, bundle: AuditBundle,
                 master: DataFrame | None, paths: list[str], base: int):
        self.spark, self.spec, self.bundle = spark, spec, bundle
        name = spec.source.name
        self.old_clean = bundle.read("clean", name)
        self.old_log = bundle.exception_log().where(F.col("Sheet") == spec.sheet)
        loaded, self.raw_new = _load_new(spark, spec, paths, base)
        cols = sorted(data_columns(loaded))
        if not set(data_columns(loaded)) == set(data_columns(bundle.read("raw", name))) <= set(self.old_clean.columns):
            raise HistoryChanged(f"the columns of {name} changed")
        keyed = loaded.withColumn("_key", row_key(cols, loaded.schema))
        firsts = keyed.groupBy("_key").agg(F.min("row_no").alias("_new_first"))
        old_keys = (self.old_clean.select(row_key(cols, loaded.schema).alias("_key"),
                                          F.col("row_no").alias("_old_first"))
                    .join(firsts.select("_key"), "_key", "left_semi"))
        marked = (keyed.join(firsts, "_key").join(old_keys, "_key", "left")
                  .withColumn("first_row_no", F.coalesce("_old_first", "_new_first"))
                  .drop("_key", "_new_first", "_old_first")
                  .persist(StorageLevel.MEMORY_AND_DISK))
        self.marked = marked
        self.kept = marked.where(F.col("row_no") == F.col("first_row_no"))
        self.removed = marked.where(F.col("row_no") != F.col("first_row_no"))
        self.annotated = standardize(spark, spec, self.kept, master).persist(
            StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self.marked.unpersist()
        self.annotated.unpersist()

    def _recomputed(self) -> tuple[DataFrame | None, DataFrame | None, list[str]]:
        """Issues of cross-row rules over touched groups, the row_nos they
        cover, and prepared columns to refresh in the clean table."""
        if not self.spec.cross_rules:
            return None, None, []
        issues, covered, refreshed = [], [], []
        for rule, (group, base_cols) in self.spec.cross_rules.items():
            base_cols = list(dict.fromkeys([self.spec.id_col, *base_cols]))
            touched = self.annotated.select(group).distinct()
            old = self.old_clean.join(touched, self.old_clean[group].eqNullSafe(touched[group]),
                                      "left_semi")
            union = old.select(*base_cols).unionByName(self.annotated.select(*base_cols))
            prepared = self.spec.prepare(self.spark, union)
            issues.append(_issue_rows(self.spec, prepared, {rule}, set()))
            covered.append(prepared.select("row_no", F.lit(rule).alias("rule")))
            extra = [c for c in self.spec.clean_columns if c in prepared.columns
                     and c not in base_cols]
            if extra:
                refreshed.append(prepared.select("row_no", *extra))
        return union_all(issues), union_all(covered), refreshed

    def merged_log(self) -> DataFrame:
        cross = set(self.spec.cross_rules)
        local = _issue_rows(self.spec, self.annotated, None, cross)
        sheet = F.lit(self.spec.sheet).alias("Sheet")
        rid = F.col(self.spec.id_col).cast("string").alias("Record_ID")
        dups = self.removed.select(
            sheet, rid, "row_no", F.lit("DUP").alias("rule"), F.lit("DUP").alias("Code"),
            detail("exact copy of row ", F.col("first_row_no")).alias("Detail"))
        parts = [dups, local.select("Sheet", "Record_ID", "row_no", "rule", "Code", "Detail")]
        old = self.old_log.select("Sheet", "Record_ID", "row_no", "rule", "Code", "Detail")
        issues, covered, self._refresh = self._recomputed()
        if issues is not None:
            old = old.join(covered, ["row_no", "rule"], "left_anti")
            parts.append(issues.select("Sheet", "Record_ID", "row_no", "rule", "Code", "Detail"))
        return _with_issue(union_all([old, *parts]))

    def clean(self, sheet_log: DataFrame) -> DataFrame:
        """Old and new kept rows, prepared columns refreshed, flags recomputed."""
        cols = [c for c in self.old_clean.columns if c != "Exception_Flags"]
        rows = self.old_clean.select(*cols).unionByName(
            self.annotated.select(*cols), allowMissingColumns=False)
        for refresh in self._refresh:
            extra = [c for c in refresh.columns if c != "row_no"]
            hit = refresh.select("row_no", *[F.col(c).alias(f"_new_{c}") for c in extra],
                                 F.lit(True).alias("_hit"))
            rows = rows.join(hit, "row_no", "left")
            for c in extra:
                rows = rows.withColumn(c, F.when(F.col("_hit"), F.col(f"_new_{c}"))
                                       .otherwise(F.col(c)))
            rows = rows.drop("_hit", *[f"_new_{c}" for c in extra])
        flags_log = with_rule_order(sheet_log.select(
            "Record_ID", "Code", "row_no", F.col("rule").alias("_rule")))
        return attach_flags(rows, self.spec.id_col, flags_log).select(*self.old_clean.columns)

    def removed_rows(self) -> DataFrame:
        cols = data_columns(self.removed)
        return self.removed.select(
            F.lit(self.spec.sheet).alias("Source_Sheet"),
            F.col(self.spec.id_col).cast("string").alias("Record_ID"),
            "row_no", F.col("first_row_no").alias("kept_row_no"),
            F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_json"))


def incremental_audit(spark: SparkSession, root: str, out_root: str | None = None,
                      clock=None) -> str:
    """Update (or first create) the bundle of ``root``; returns the run folder."""
    out_root = out_root or bundle_root(spark, root)
    last = latest_run(spark, out_root, current_layout=True)
    if last is None:
        return write_audit_bundle(MineAudit(spark, root), out_root, clock)
    bundle = AuditBundle(spark, f"{out_root.rstrip('/')}/runs/{last}")
    if _stored_version(bundle) != rules_version():
        return write_audit_bundle(MineAudit(spark, root), out_root, clock)
    stored_fp = bundle.read("fingerprint").persist()
    try:
        new = _new_files(spark, root, stored_fp)
    except HistoryChanged:
        return write_audit_bundle(MineAudit(spark, root), out_root, clock)
    if not new:
        return bundle.run_dir
    counts = {r.Sheet: r.Record_Count for r in bundle.read("record_counts").collect()}
    master = spark.read.parquet(table_path(root, MASTER_TABLE))
    check_schema(master, MASTER_SCHEMA, MASTER_TABLE)
    try:
        increments = {name: TableIncrement(spark, SPEC_BY_NAME[name], bundle,
                                           master if SPEC_BY_NAME[name].entity_col else None,
                                           paths, int(counts.get(SPEC_BY_NAME[name].sheet, 0)))
                      for name, paths in new.items()}
    except HistoryChanged:
        return write_audit_bundle(MineAudit(spark, root), out_root, clock)
    now = (clock or utc_now)()
    writer = BundleWriter(spark, out_root, new_run_id(spark, out_root, now))
    try:
        logs = []
        old_log = bundle.exception_log()
        for spec in SPECS:
            inc = increments.get(spec.source.name)
            logs.append(inc.merged_log() if inc else old_log.where(F.col("Sheet") == spec.sheet))
        log_path = writer.write(union_all(logs), "exception_log")
        written_log = spark.read.parquet(log_path)
        for spec in SPECS:
            name = spec.source.name
            inc = increments.get(name)
            if inc is None:
                writer.write(bundle.read("raw", name), "raw", name)
                writer.write(bundle.read("clean", name), "clean", name)
                continue
            raw_new = inc.raw_new.select(*bundle.read("raw", name).columns)
            writer.write(bundle.read("raw", name).unionByName(raw_new), "raw", name)
            sheet_log = written_log.where(F.col("Sheet") == spec.sheet)
            writer.write(inc.clean(sheet_log), "clean", name)
        removed = [inc.removed_rows() for inc in increments.values()]
        writer.write(union_all([bundle.read("duplicates_removed"), *removed]),
                     "duplicates_removed")
        added = union_all([inc.raw_new.groupBy().agg(F.count(F.lit(1)).alias("_n"))
                           .select(F.lit(inc.spec.sheet).alias("Sheet"), "_n")
                           for inc in increments.values()])
        new_counts = (bundle.read("record_counts").join(added, "Sheet", "left")
                      .select("Sheet", (F.col("Record_Count") + F.coalesce("_n", F.lit(0)))
                              .cast("bigint").alias("Record_Count")))
        counts_path = writer.write(new_counts, "record_counts")
        files = stored_fp.where(F.col("file_name") != "*").unionByName(
            file_digests_of(spark, root, {t: p for t, p in new.items()}))
        fp_path = writer.write(files.unionByName(set_digest(files)), "fingerprint")
        info = run_info_row(spark.read.parquet(counts_path), written_log,
                            spark.read.parquet(fp_path), root, len(SPECS), lambda: now)
        writer.write(run_info_fields(info), "run_info")
        writer.commit(iso_utc(lambda: now))
    finally:
        for inc in increments.values():
            inc.release()
        stored_fp.unpersist()
    return writer.run_dir


def incremental_audit_table_set(spark: SparkSession, root: str) -> DataFrame:
    """Update the stored bundle of ``root`` with newly arrived files and
    return its whole exception log in log order."""
    run_dir = incremental_audit(spark, root)
    order = F.create_map(*[x for k, v in RULE_ORDER.items() for x in (F.lit(k), F.lit(v))])
    log = spark.read.parquet(f"{run_dir}/exception_log")
    return log.orderBy("Sheet", "Record_ID", F.try_element_at(order, F.col("rule")), "row_no", "Detail")
