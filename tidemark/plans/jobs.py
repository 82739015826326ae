"""Table-level jobs over a folder of mine logs.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet dataset per
table (``<root>/<table>.parquet``), and returns a DataFrame.  Jobs are thin:
they pick pieces of a ``MineAudit`` run and shape the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import union_all
from tidemark.functions.text import strip as strip_text
from tidemark.functions.timestamps import is_unparsed, parse_timestamp
from tidemark.operators import citations as citations_ops
from tidemark.operators import history, profile, ranking, reports
from tidemark.operators import reviews as reviews_ops
from tidemark.operators.entities import canonicalize, entity_lookup
from tidemark.operators.flags import attach_flags
from tidemark.operators.identity import modal_keys
from tidemark.operators.privacy import PrivacyPolicy, deidentify, policy_table
from tidemark.operators.reviews import STATE_COLUMNS, apply_reviews
from tidemark.operators.standardize import normalize_label, recode_exact
from tidemark.plans.audit import log_view
from tidemark.plans.incremental import incremental_audit
from tidemark.plans.lineage import (RUN_INFO_FIELDS, bundle_root, input_fingerprint,
                                    run_info_row, write_audit_bundle)
from tidemark.plans.lineage import record_counts as lineage_record_counts
from tidemark.plans.mining import COURSE_CODE_RECODE, LABELS, RULE_ORDER, SPEC_BY_NAME, SPECS
from tidemark.plans.run import EXCEPTION_LOG_COLUMNS, MineAudit, duplicates_frame
from tidemark.session import new_run_folder, scratch_root
from tidemark.sources.bundle import AuditBundle, latest_run
from tidemark.sources.bundle import read_audit_bundle as open_bundle
from tidemark.sources.csv import csv_text_columns, read_csv_text, write_csv
from tidemark.sources.tables import NULL_TOKENS, data_columns, table_path


def rule_position(rule: F.Column) -> F.Column:
    """Position of a rule name in log order (DUP, DATE, EQUIP, R01..R37)."""
    order = F.create_map(*[x for k, v in RULE_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(order, rule)


# ------------------------------------------------------------------ bundle reuse
#
# Reports, triage and evidence jobs read the committed audit bundle of their
# input instead of re-running nine audits each: the bundle is brought up to
# date first (nothing to do when no input file changed, an incremental update
# when files were added, a full audit otherwise), so a report never reads a
# stale log.

def current_bundle(spark: SparkSession, root: str) -> AuditBundle:
    return AuditBundle(spark, incremental_audit(spark, root))


def stored_log(spark: SparkSession, root: str) -> DataFrame:
    """The up-to-date exception log with its ordering columns."""
    log = current_bundle(spark, root).exception_log()
    return log.select("*", rule_position(F.col("rule")).alias("rule_ord"),
                      F.lit(0).alias("sub"))


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    return current_bundle(spark, root).read("record_counts")


# ------------------------------------------------------------------ loading

def load_table_set(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded row of the nine logs: Sheet, Record_ID, row_no, null_cells."""
    run = MineAudit.for_root(spark, root)
    parts = []
    for spec in SPECS:
        df = run.loaded(spec.source.name)
        cols = data_columns(df)
        nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
        parts.append(df.select(F.lit(spec.sheet).alias("Sheet"),
                               F.col(spec.id_col).cast("string").alias("Record_ID"),
                               "row_no", nulls.cast("int").alias("null_cells")))
    return union_all(parts)


def standardize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Parsed dates of maintenance notifications beside their IDs."""
    spec = SPEC_BY_NAME["maintenance_notifications"]
    df = MineAudit.for_root(spark, root).loaded(spec.source.name)
    return df.select(spec.id_col, "row_no",
                     *[parse_timestamp(c).alias(f"{c}_Parsed") for c in spec.date_cols])


def canonicalize_entities(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw asset name resolved through the alias master."""
    run = MineAudit.for_root(spark, root)
    names = union_all([
        run.loaded(s.source.name).select(F.col(s.entity_col).alias("raw_name"))
        for s in SPECS if s.entity_col])
    counted = (names.where(F.col("raw_name").isNotNull())
               .groupBy("raw_name").agg(F.count(F.lit(1)).alias("n_rows")))
    return entity_lookup(counted, "raw_name", run.master()).select(
        "raw_name", "Canonical", "Display", "recognised", "n_rows")


def _loaded_rows_sql(table: str) -> str:
    """DuckDB SQL for a log as loaded: null tokens and NaN become null."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return (f"SELECT CASE WHEN COLUMNS(*)::VARCHAR IN ({tokens}) THEN NULL "
            f"ELSE COLUMNS(*) END FROM {table}")


# ---------------------------------------------------------------- dedupe

def dedupe_exact(spark: SparkSession, root: str) -> DataFrame:
    """Kept/removed split of every log with the row_no of each kept copy."""
    run = MineAudit.for_root(spark, root)
    parts = []
    for spec in SPECS:
        marked, _, _ = run.split(spec.source.name)
        parts.append(marked.select(F.lit(spec.sheet).alias("Sheet"),
                                   F.col(spec.id_col).cast("string").alias("Record_ID"),
                                   "row_no", "kept", "first_row_no"))
    return union_all(parts)


def duplicates_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every removed copy of any log, with its source log and the kept row."""
    return duplicates_frame(MineAudit.for_root(spark, root))


# ---------------------------------------------------------------- audits

def _audit(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return log_view(MineAudit.for_root(spark, root).audit(name).log)
    job.__name__ = f"audit_{name}"
    job.__doc__ = f"Exception log of {SPEC_BY_NAME[name].sheet}: one row per issue."
    return job


audit_equipment_events = _audit("equipment_events")
audit_delays = _audit("delays_downtime")
audit_operator_activities = _audit("operator_activities")
audit_shifts = _audit("shift_performance")
audit_safety = _audit("safety_observations")
audit_training = _audit("training_records")
audit_maintenance = _audit("maintenance_notifications")
audit_environment = _audit("environmental_readings")
audit_access = _audit("access_control")


def exception_log(spark: SparkSession, root: str) -> DataFrame:
    """The combined, ordered exception log of all nine logs (no bundle)."""
    return MineAudit.for_root(spark, root).exception_log()


# ---------------------------------------------------------------- clean tables

def _clean_columns(spec, audit_cols: list[str]) -> list[str]:
    out = [spec.id_col, "row_no"]
    out += [f"{c}_Parsed" for c in spec.date_cols]
    if spec.entity_col:
        out += [f"{spec.entity_col}_Canonical", f"{spec.entity_col}_Display"]
    out += list(spec.clean_columns)
    out.append("Exception_Flags")
    return out


def clean_table(spark: SparkSession, root: str, name: str, with_raw: bool = False) -> DataFrame:
    """Kept rows with standardised columns and flags (raw columns optional)."""
    spec = SPEC_BY_NAME[name]
    audit = MineAudit.for_root(spark, root).audit(name)
    clean = audit.clean()
    cols = _clean_columns(spec, clean.columns)
    if with_raw:
        raw = [c for c in data_columns(audit.loaded) if c not in cols]
        return clean.select(*cols[:2], *raw, *cols[2:])
    return clean.select(*cols)


def _clean(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return clean_table(spark, root, name)
    job.__name__ = f"clean_{name}"
    job.__doc__ = f"Clean {SPEC_BY_NAME[name].sheet}: standardised columns and flags."
    return job


clean_equipment_events = _clean("equipment_events")
clean_delays = _clean("delays_downtime")
clean_operator_activities = _clean("operator_activities")
clean_shifts = _clean("shift_performance")
clean_safety = _clean("safety_observations")
clean_training = _clean("training_records")
clean_maintenance = _clean("maintenance_notifications")
clean_environment = _clean("environmental_readings")
clean_access = _clean("access_control")


# ---------------------------------------------------------------- value reports

def unparsed_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every present date value of any log that matches no accepted layout."""
    run = MineAudit.for_root(spark, root)
    parts = []
    for spec in SPECS:
        if not spec.date_cols:
            continue
        _, kept, _ = run.split(spec.source.name)
        dates = kept.select("*", *[parse_timestamp(c).alias(f"{c}_Parsed") for c in spec.date_cols])
        unparsed = [F.when(is_unparsed(c, f"{c}_Parsed"), F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("raw_text"))) for c in spec.date_cols]
        parts.append(dates.select(
            F.lit(spec.sheet).alias("Sheet"), F.col(spec.id_col).cast("string").alias("Record_ID"),
            "row_no", F.inline(F.array_compact(F.array(*unparsed)))))
    return union_all(parts)


def unknown_entities(spark: SparkSession, root: str) -> DataFrame:
    """Asset names the master does not know, per log, with counts."""
    run = MineAudit.for_root(spark, root)
    parts = []
    for spec in SPECS:
        if not spec.entity_col:
            continue
        e = spec.entity_col
        _, kept, _ = run.split(spec.source.name)
        unknown = canonicalize(kept.select(spec.id_col, "row_no", e), e, run.master()).where(F.col(e).isNotNull() & ~F.col(f"_{e}_known"))
        parts.append(unknown.groupBy(F.col(f"{e}_Canonical").alias("name")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min_by(F.col(spec.id_col).cast("string"), F.col("row_no")).alias("first_record_id"),
        ).select(F.lit(spec.sheet).alias("Sheet"), "name", "n_rows", "first_record_id"))
    return union_all(parts)


def normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each raw spelling of the categorical columns, its standard label, count."""
    run = MineAudit.for_root(spark, root)
    parts = []
    for spec in SPECS:
        mappings = {col: mapping for (sheet, col), mapping in LABELS.items() if sheet == spec.sheet}
        if not mappings:
            continue
        _, kept, _ = run.split(spec.source.name)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in mappings])
        clean = F.coalesce(*[F.when(F.col("column_name") == c, normalize_label(F.col("raw"), mapping))
                             for c, mapping in mappings.items()])
        parts.append(kept.select(F.inline(cells)).groupBy("column_name", "raw")
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(spec.sheet).alias("Sheet"), "column_name", "raw",
                             clean.alias("clean"), "n_rows"))
    return union_all(parts)


# Reference SQL (DuckDB, logs registered as views by name): distinct raw
# course codes over kept rows with the one exact recode and their counts.
COURSE_CODE_RECODE_SQL = f"""
WITH kept AS (SELECT DISTINCT * FROM ({_loaded_rows_sql("training_records")}))
SELECT Course_Code AS raw_code,
       CASE WHEN Course_Code = 'SAFE-1' THEN 'SAFE01' ELSE Course_Code END AS clean_code,
       count(*) AS n_rows
FROM kept GROUP BY Course_Code
"""


def recode_course_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw course codes with their exact recode and counts."""
    _, kept, _ = MineAudit.for_root(spark, root).split("training_records")
    return (kept.groupBy(F.col("Course_Code").alias("raw_code"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("raw_code", recode_exact(F.col("raw_code"), COURSE_CODE_RECODE)
                    .alias("clean_code"), "n_rows"))


# ---------------------------------------------------------------- identity

def recover_operator_ids(spark: SparkSession, root: str) -> DataFrame:
    """Activities without an operator ID, with the ID recovered by name."""
    kept = MineAudit.for_root(spark, root).audit("operator_activities").annotated
    return (kept.where(F.col("Operator_ID").isNull())
            .select("Activity_ID", "row_no", "Operator_ID_Recovered"))


def modal_employee_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per employee name at the gate: usual ID, rows, IDs and contradicting rows.
    The output holds names: restricted access."""
    kept = MineAudit.for_root(spark, root).audit("access_control").annotated
    return modal_keys(kept, "Employee_ID", "Employee_Name")


# ---------------------------------------------------------------- privacy

def privacy_policies() -> list[PrivacyPolicy]:
    return [PrivacyPolicy(s.sheet, s.pii, s.proxy, s.sensitive, s.pseudonymous)
            for s in SPECS if s.pii or s.proxy or s.sensitive]


def tag_sensitive_fields(spark: SparkSession, root: str) -> DataFrame:
    """The declared privacy tags per log (the same constants the clean tables carry).

    The policy is confirmed against the logs' stored schemas: a tag may only
    name a column the log really has."""
    run = MineAudit.for_root(spark, root)
    for p in privacy_policies():
        spec = next(s for s in SPECS if s.sheet == p.sheet)
        missing = set(p.identifying()) - set(run.loaded(spec.source.name).columns)
        if missing:
            raise ValueError(f"{p.sheet}: privacy policy names unknown columns {sorted(missing)}")
    return policy_table(spark, privacy_policies())


def _deidentify(name: str):
    spec = SPEC_BY_NAME[name]
    policy = PrivacyPolicy(spec.sheet, spec.pii, spec.proxy, spec.sensitive, spec.pseudonymous)

    def job(spark: SparkSession, root: str) -> DataFrame:
        kept = MineAudit.for_root(spark, root).audit(name).annotated
        cols = [c for c in spec.source.columns if c not in policy.dropped()]
        return deidentify(kept.select(*cols, "row_no"), policy).select(
            cols[0], "row_no", *cols[1:])
    job.__name__ = f"deidentify_{name}"
    job.__doc__ = f"De-identified extract of {spec.sheet}."
    return job


deidentify_activities = _deidentify("operator_activities")
deidentify_training = _deidentify("training_records")
deidentify_access = _deidentify("access_control")


# ---------------------------------------------------------------- lineage

def fingerprint_inputs(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 of every input file of the ten tables and of the whole set."""
    return input_fingerprint(MineAudit.for_root(spark, root)).drop("modified")


# Reference SQL (DuckDB): loaded rows per log, exact repeats included.
RECORD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.sheet}' AS Sheet, count(*) AS Record_Count FROM {spec.source.name}"
    for spec in SPECS)


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    return lineage_record_counts(MineAudit.for_root(spark, root))


def run_info(spark: SparkSession, root: str) -> DataFrame:
    """The one-row run lineage record of the up-to-date audit of ``root``,
    read back from the bundle's Field/Value rows."""
    info = current_bundle(spark, root).read("run_info")
    wide = info.groupBy().pivot("Field", list(RUN_INFO_FIELDS)).agg(F.first("Value"))
    counts = ("total_sheets", "total_raw_records", "total_exceptions")
    return wide.select(*[F.col(c).cast("bigint").alias(c) if c in counts else F.col(c)
                         for c in RUN_INFO_FIELDS])


# ---------------------------------------------------------------- reports

def counts_by_code(spark: SparkSession, root: str) -> DataFrame:
    return reports.counts_by_code(stored_log(spark, root))


def counts_by_table_and_code(spark: SparkSession, root: str) -> DataFrame:
    return reports.counts_by_table_and_code(stored_log(spark, root))


def affected_records(spark: SparkSession, root: str) -> DataFrame:
    return reports.affected_records(stored_log(spark, root))


def flagged_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.flagged_rate(stored_log(spark, root), stored_counts(spark, root))


def flagged_rate_by_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.flagged_rate_by_table(stored_log(spark, root), stored_counts(spark, root))


def quality_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.quality_matrix(stored_log(spark, root))


def approx_affected_records(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_affected_records(stored_log(spark, root))


# Reference SQL (DuckDB): per log, copies of each distinct loaded row, then
# per record ID all rows and kept (distinct) rows, summed per log.
KEY_INTEGRITY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{spec.sheet}' AS Sheet,
       coalesce(sum(n_all), 0)::BIGINT AS raw_rows,
       coalesce(sum(n_all - n_kept), 0)::BIGINT AS removed_rows,
       count(*)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE n_kept >= 2)::BIGINT AS shared_ids,
       coalesce(sum(n_kept) FILTER (WHERE n_kept >= 2), 0)::BIGINT AS rows_on_shared_ids
FROM (
  SELECT "{spec.id_col}", sum(copies) AS n_all, count(*) AS n_kept
  FROM (SELECT *, count(*) AS copies
        FROM ({_loaded_rows_sql(spec.source.name)}) GROUP BY ALL)
  GROUP BY "{spec.id_col}"
)""" for spec in SPECS)


def key_integrity_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Per log: raw rows, removed copies, distinct IDs, IDs shared by kept rows."""
    run = MineAudit.for_root(spark, root)
    parts = []
    for spec in SPECS:
        marked, _, _ = run.split(spec.source.name)
        per_id = marked.groupBy(spec.id_col).agg(
            F.count(F.lit(1)).alias("_all"), F.count_if(F.col("kept")).alias("_kept"))
        shared = F.col("_kept") >= 2
        parts.append(per_id.agg(
            F.coalesce(F.sum("_all"), F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce(F.sum(F.col("_all") - F.col("_kept")), F.lit(0)).cast("bigint")
            .alias("removed_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
            F.count_if(shared).cast("bigint").alias("shared_ids"),
            F.coalesce(F.sum(F.when(shared, F.col("_kept"))), F.lit(0)).cast("bigint")
            .alias("rows_on_shared_ids"),
        ).select(F.lit(spec.sheet).alias("Sheet"), "*"))
    return union_all(parts)


# ---------------------------------------------------------------- bundle

def audit_table_set(spark: SparkSession, root: str, clock=None) -> DataFrame:
    """Entry job: audit all nine logs, write the full audit bundle and return
    the exception log read back from it, in log order."""
    run = MineAudit.for_root(spark, root)
    run_dir = write_audit_bundle(run, bundle_root(spark, root), clock)
    log = spark.read.parquet(f"{run_dir}/exception_log")
    return log.orderBy("Sheet", "Record_ID", rule_position(F.col("rule")), "row_no", "Detail")


def written_bundle(spark: SparkSession, root: str) -> AuditBundle:
    """The latest stored bundle of ``root`` as it is; the first call writes one."""
    out = bundle_root(spark, root)
    if latest_run(spark, out) is None:
        write_audit_bundle(MineAudit.for_root(spark, root), out)
    return open_bundle(spark, out)


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers of the latest stored bundle for ``root``, without a new audit;
    missing or unreadable lineage gives null totals."""
    return bundle_report(written_bundle(spark, root))


# Names under which a bundle's run info is reported.
INFO_LABELS = dict(zip(RUN_INFO_FIELDS, ("Cleaning_Version", "Run_Timestamp_UTC", "Input_File", "Input_SHA256",
                                         "Total_Sheets", "Total_Raw_Records", "Total_Exceptions_Logged")))


def stored_parts(bundle: AuditBundle) -> DataFrame:
    """Exception log, record counts and run info of a bundle, stacked as ``part``.

    A bundle without run info or counts has no rows of that part; one without an
    exception log is an error."""
    labels = F.create_map(*[F.lit(x) for pair in INFO_LABELS.items() for x in pair])
    parts = [bundle.exception_log().select(F.lit("exception").alias("part"), *EXCEPTION_LOG_COLUMNS)]
    counts, info = bundle.find("record_counts"), bundle.run_info()
    if counts is not None:
        parts.append(counts.select(F.lit("count").alias("part"), "Sheet", "Record_Count"))
    if info is not None:
        parts.append(info.select(F.lit("info").alias("part"), F.coalesce(labels[F.col("Field")], "Field").alias("Field"),
                                 F.col("Value").cast("string").alias("Value")))
    empty = bundle.spark.createDataFrame([], "part string, Sheet string, Record_ID string, row_no long, rule string, "
                                             "Code string, Issue string, Detail string, Record_Count long, Field string, "
                                             "Value string")
    for part in parts:
        empty = empty.unionByName(part, allowMissingColumns=True)
    return empty


def read_audit_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The latest stored bundle of ``root`` for reporting, read without auditing again."""
    return stored_parts(written_bundle(spark, root))


def bundle_report(bundle: AuditBundle) -> DataFrame:
    log = bundle.exception_log()
    info = bundle.run_info()
    head = reports.affected_records(log)
    if info is None:
        total = head.select(F.lit(None).cast("bigint").alias("total_raw_records"))
    else:
        total = info.where(F.col("Field") == "total_raw_records").agg(
            F.max(F.when(strip_text(F.col("Value")).rlike(r"^[0-9]+$"),
                         F.col("Value").cast("decimal(38,0)"))).alias("_v"))
        total = total.select(F.when(F.col("_v") <= F.lit(2 ** 63 - 1), F.col("_v").cast("bigint"))
                             .alias("total_raw_records"))
    # Both sides are single rows; a union and one aggregation pair them.
    both = head.select("total_issues", "affected_records",
                       F.lit(None).cast("bigint").alias("total_raw_records")).unionByName(
        total.select(F.lit(None).cast("bigint").alias("total_issues"),
                     F.lit(None).cast("bigint").alias("affected_records"),
                     "total_raw_records"))
    row = both.agg(F.max("total_issues").alias("total_issues"),
                   F.max("affected_records").alias("affected_records"),
                   F.max("total_raw_records").alias("total_raw_records"))
    n = F.col("total_raw_records")
    rate, low, high = reports.wilson_bounds(F.col("affected_records"), n)
    usable = n.isNotNull() & (n > 0)
    return row.select(
        F.col("total_issues").cast("bigint"), F.col("affected_records").cast("bigint"),
        n.cast("bigint").alias("total_raw_records"),
        F.when(usable, rate).alias("rate"), F.when(usable, low).alias("low"),
        F.when(usable, high).alias("high"))


# ---------------------------------------------------------------- triage

MINE_DATASET = "mine_ops"


def review_state(spark: SparkSession, root: str) -> DataFrame:
    """Every logged issue with its latest mine_ops review ('Open' if none)."""
    reviews = read_reviews(spark, root)
    state = apply_reviews(stored_log(spark, root), reviews, MINE_DATASET)
    return state.orderBy("Sheet", "Record_ID", "rule_ord", "row_no", "Code").select(
        *STATE_COLUMNS)


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "exception_reviews"))


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews_ops.orphan_reviews(stored_log(spark, root), read_reviews(spark, root),
                                      MINE_DATASET)


def filter_exceptions(spark: SparkSession, root: str, sheet: str | None = "Delays_Downtime",
                      code: str | None = "MISSING", status: str | None = "Open") -> DataFrame:
    """Triage view narrowed by exact sheet, code and status filters."""
    return reviews_ops.filter_exceptions(review_state(spark, root), sheet, code, status)


def search_exceptions(spark: SparkSession, root: str, q: str = "duplicate") -> DataFrame:
    """Free-text, case-insensitive literal search over the triage view."""
    return reviews_ops.search_exceptions(review_state(spark, root), q)


def export_exceptions(spark: SparkSession, root: str, target: str | None = None,
                      sheet: str | None = "Delays_Downtime", code: str | None = "MISSING",
                      status: str | None = "Open") -> DataFrame:
    """Write the filtered triage view to one headered CSV file in a new folder
    and return that file read back as text."""
    view = filter_exceptions(spark, root, sheet, code, status)
    path = target or new_run_folder(spark, "exports")
    write_csv(csv_text_columns(view), path, single_file=True)
    return read_csv_text(spark, path, list(STATE_COLUMNS))


def review_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reviews_ops.review_status_counts(review_state(spark, root))


def review_history(spark: SparkSession, root: str) -> DataFrame:
    """Every review of every flag in order, with who set the present status."""
    scratch_root(spark)
    return reviews_ops.review_history(spark.read.parquet(table_path(root, "review_log")))


# ---------------------------------------------------------------- audit history

def issue_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Each issue's first and last run, its returns, and whether it is still open."""
    return history.issue_lifecycle(spark.read.parquet(table_path(root, "audit_history")))


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Issues and rates per log and code, run by run for each input folder."""
    return history.quality_trend(spark.read.parquet(table_path(root, "audit_history")))


# ---------------------------------------------------------------- evidence

def _known_ids(run: MineAudit) -> DataFrame:
    return union_all([run.loaded(s.source.name).select(
        F.lit(s.sheet).alias("Sheet"), F.col(s.id_col).cast("string").alias("Record_ID"))
        for s in SPECS])


def read_citations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "answer_citations"))


def verify_citations(spark: SparkSession, root: str) -> DataFrame:
    """Each citation marked verified (with its log) or unverifiable."""
    run = MineAudit.for_root(spark, root)
    return citations_ops.verify_citations(read_citations(spark, root), _known_ids(run))


def citation_summary(spark: SparkSession, root: str) -> DataFrame:
    return citations_ops.citation_summary(verify_citations(spark, root))


def fetch_evidence(spark: SparkSession, root: str) -> DataFrame:
    """The kept records behind verified citations, read from the up-to-date
    clean tables with their flags; the record is shown as JSON minus the
    columns the privacy policy names."""
    run = MineAudit.for_root(spark, root)
    bundle = current_bundle(spark, root)
    verified = citations_ops.verify_citations(read_citations(spark, root), _known_ids(run))
    cited = (verified.where("verified")
             .select("answer_id", F.col("record_id").alias("_cited_id")).distinct())
    policies = {p.sheet: p for p in privacy_policies()}
    parts = []
    for spec in SPECS:
        clean = bundle.read("clean", spec.source.name)
        hidden = set(policies[spec.sheet].identifying()) if spec.sheet in policies else set()
        shown = [c for c in spec.source.columns if c not in hidden]
        parts.append(clean.join(cited, clean[spec.id_col] == cited["_cited_id"]).select(
            "answer_id", F.col("_cited_id").alias("record_id"), F.lit(spec.sheet).alias("Sheet"),
            "row_no", "Exception_Flags",
            F.to_json(F.struct(*shown), {"ignoreNullFields": "false"}).alias("record_json")))
    return union_all(parts)


def flagged_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Flawed records by how many generated answers cite them."""
    return citations_ops.flagged_evidence(spark.read.parquet(table_path(root, "record_citations")),
                                          stored_log(spark, root))


def _recognised_delays(spark: SparkSession, root: str) -> DataFrame:
    clean = current_bundle(spark, root).read("clean", "delays_downtime")
    return clean.where(F.col("_Equipment_Name_known")).select(
        F.col("Equipment_Name_Canonical").alias("asset"), "Delay_ID", "Duration_Minutes",
        "Exception_Flags")


def rank_by_lost_time(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Recognised assets ranked by minutes lost to delays (top k)."""
    delays = _recognised_delays(spark, root).where(
        F.col("Duration_Minutes").isNotNull() & (F.col("Duration_Minutes") >= 0))
    return ranking.rank_by_lost_time(delays, "asset", "Duration_Minutes", "Delay_ID",
                                     "Exception_Flags", k)


def high_downtime_assets(spark: SparkSession, root: str, bound: float = 480.0) -> DataFrame:
    """Recognised assets with delays longer than ``bound`` minutes."""
    return ranking.high_downtime_assets(_recognised_delays(spark, root), "asset",
                                        "Duration_Minutes", "Delay_ID", bound)


# ---------------------------------------------------------------- CSV

def scan_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Round-trip the loaded safety observations through headered CSV."""
    df = MineAudit.for_root(spark, root).loaded("safety_observations")
    cols = SPEC_BY_NAME["safety_observations"].source.columns
    path = target or new_run_folder(spark, "csv-scan")
    write_csv(csv_text_columns(df.select(*cols)), path)
    return read_csv_text(spark, path)


# ---------------------------------------------------------------- profiler

PROFILED_TABLE = "environmental_readings"


def profiled_table(spark: SparkSession, root: str, name: str = PROFILED_TABLE) -> DataFrame:
    """A log as loaded, every column as text, with its source row_no."""
    return profile.as_text_table(MineAudit.for_root(spark, root).loaded(name))


def infer_column_roles(spark: SparkSession, root: str) -> DataFrame:
    return profile.infer_column_roles(profiled_table(spark, root))


def profile_missing(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_missing(profiled_table(spark, root))


def column_missing_rates(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_missing_rates(profiled_table(spark, root))


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_duplicates(profiled_table(spark, root))


def _roles(df: DataFrame) -> profile.ColumnRoles:
    return profile.ColumnRoles.of(profile.infer_column_roles(df), df)


def profile_invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    df = profiled_table(spark, root)
    return profile.profile_invalid_dates(df, _roles(df))


def _fences(df: DataFrame, roles: profile.ColumnRoles, exact: bool = True) -> list:
    # One row per numeric column: bounded by the table's width.
    return profile.quartile_fences(df, roles, exact).collect()


def profile_outliers(spark: SparkSession, root: str) -> DataFrame:
    df = profiled_table(spark, root)
    return profile.profile_outliers(df, _fences(df, _roles(df)))


def profile_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Fences from quantile sketches and exact counts of values outside them."""
    df = profiled_table(spark, root)
    fences = profile.quartile_fences(df, _roles(df), exact=False)
    rows = fences.collect()
    if not rows:
        return fences.select("*", F.lit(0).cast("bigint").alias("n_outliers"))
    return profile.count_outside(df, rows)


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_report(profiled_table(spark, root)).scorecard


def profile_table(spark: SparkSession, root: str, export_to: str | None = None) -> DataFrame:
    """Generic triage: one ordered issue list with suggested fixes.

    The issues and the scorecard are also written as headered CSV, below `export_to`
    or a new folder of this run."""
    report = profile.profile_report(profiled_table(spark, root))
    ordered = report.issues.orderBy("row_no", "Code")
    target = export_to or new_run_folder(spark, "profiles")
    write_csv(csv_text_columns(ordered), f"{target}/issues")
    write_csv(csv_text_columns(report.scorecard), f"{target}/scorecard")
    return ordered
