"""Generic audit of one table against its spec.

Plan per table: scan with row_no -> exact-duplicate split (one shuffle) ->
one standardising projection (dates, labels, units) with a broadcastable
lookup of asset names -> cross-row helpers where the spec asks -> one
projection that evaluates every row check into an array of issue structs ->
``inline`` into log rows.  All checks share a single pass; nothing is
computed once per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import detail
from tidemark.functions.timestamps import is_unparsed, parse_timestamp
from tidemark.operators.dedupe import split_duplicates
from tidemark.operators.entities import canonicalize
from tidemark.operators.flags import attach_flags
from tidemark.plans.spec import TableSpec
from tidemark.sources.tables import data_columns

ISSUE_FIELDS = ("rule", "rule_ord", "sub", "Code", "Detail", "column_name")
LOG_COLUMNS = ("Sheet", "Record_ID", "row_no", "rule", "Code", "Detail")
# Internal ordering columns kept on log rows until the final projection.
LOG_ORDER = ("rule_ord", "row_no", "sub")


@dataclass
class TableAudit:
    spec: TableSpec
    loaded: DataFrame
    marked: DataFrame      # every loaded row with first_row_no and kept
    removed: DataFrame     # later copies
    annotated: DataFrame   # kept rows with derived and helper columns
    log: DataFrame         # issue rows, with internal ordering columns

    def clean(self) -> DataFrame:
        """Kept rows, raw columns untouched, derived columns and flags."""
        return attach_flags(self.annotated, self.spec.id_col, self.log)


def _issue(name: str, order: int, sub: int, code: str, when: Column, text: Column,
           column: str | None = None) -> Column:
    return F.when(when, F.struct(
        F.lit(name).alias("rule"),
        F.lit(order).alias("rule_ord"),
        F.lit(sub).alias("sub"),
        F.lit(code).alias("Code"),
        text.cast("string").alias("Detail"),
        F.lit(column).cast("string").alias("column_name"),
    ))


def standardize(spark: SparkSession, spec: TableSpec, kept: DataFrame,
                master: DataFrame | None) -> DataFrame:
    """Kept rows plus parsed dates, canonical assets and derived columns."""
    x = kept.select("*", *[parse_timestamp(c).alias(f"{c}_Parsed") for c in spec.date_cols])
    if spec.entity_col:
        if master is None:
            raise ValueError(f"{spec.sheet}: an alias master is needed")
        x = canonicalize(x, spec.entity_col, master)
    if spec.derive:
        x = spec.derive(x)
    if spec.prepare:
        x = spec.prepare(spark, x)
    return x


def issue_array(spec: TableSpec, order: dict[str, int], only: set[str] | None = None) -> Column:
    """Every row check of a table (or just the rules named in ``only``) as
    one array of issue structs."""
    issues = []
    wanted = (lambda name: True) if only is None else (lambda name: name in only)
    for i, c in enumerate(spec.date_cols if wanted("DATE") else ()):
        issues.append(_issue(
            "DATE", order["DATE"], i, "DATE_UNPARSED",
            is_unparsed(c, f"{c}_Parsed"),
            detail(f"{c} is not a date in any accepted layout: '", F.col(c), "'"),
            column=c))
    if spec.entity_col and wanted("EQUIP"):
        e = spec.entity_col
        issues.append(_issue(
            "EQUIP", order["EQUIP"], 0, "EQUIP_UNKNOWN",
            F.col(e).isNotNull() & ~F.col(f"_{e}_known"),
            detail(f"{e} '", F.col(f"{e}_Canonical"), "' is not in the asset master"),
            column=e))
    for rule in [r for r in spec.rules() if wanted(r.name)]:
        issues.append(_issue(rule.name, order[rule.name], 0, rule.code,
                             rule.when(), rule.detail()))
    if not issues:
        return F.array().cast("array<struct<rule:string,rule_ord:int,sub:int,"
                              "Code:string,Detail:string,column_name:string>>")
    return F.array_compact(F.array(*issues))


def audit_table(spark: SparkSession, spec: TableSpec, loaded: DataFrame,
                master: DataFrame | None, order: dict[str, int],
                split: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> TableAudit:
    """Audit one loaded table: duplicates, dates, assets, then its rules.

    ``split`` is what ``split_duplicates`` gave for it, where that is known."""
    marked, kept, removed = split or split_duplicates(loaded, data_columns(loaded))
    annotated = standardize(spark, spec, kept, master)
    return TableAudit(spec, loaded, marked, removed, annotated, issue_log(spec, annotated, removed, order))


def issue_log(spec: TableSpec, annotated: DataFrame, removed: DataFrame, order: dict[str, int]) -> DataFrame:
    """Every issue of a log, from its annotated kept rows and its removed copies."""
    sheet = F.lit(spec.sheet).alias("Sheet")
    rid = F.col(spec.id_col).cast("string").alias("Record_ID")
    found = (annotated
             .select(sheet, rid, "row_no", F.inline(issue_array(spec, order))))
    dups = removed.select(
        sheet, rid, "row_no",
        F.lit("DUP").alias("rule"), F.lit(order["DUP"]).alias("rule_ord"),
        F.lit(0).alias("sub"), F.lit("DUP").alias("Code"),
        detail("exact copy of row ", F.col("first_row_no")).alias("Detail"),
        F.lit(None).cast("string").alias("column_name"))
    return dups.unionByName(found)


def log_view(log: DataFrame) -> DataFrame:
    """The public columns of a table's exception log."""
    return log.select(*LOG_COLUMNS)
