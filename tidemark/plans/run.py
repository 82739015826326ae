"""One audit run over a folder of mine logs.

``MineAudit`` builds (lazily, once per run object) the loaded tables, their
audits and the combined exception log, so every job derived from the same run
shares one logical plan instead of re-deriving its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import union_all
from tidemark.operators.dedupe import split_duplicates
from tidemark.plans.audit import TableAudit, audit_table
from tidemark.plans.mining import (CODES, MASTER_SCHEMA, MASTER_TABLE, RULE_ORDER, SPECS,
                                   SPEC_BY_NAME)
from tidemark.sources.fingerprint import folder_state
from tidemark.sources.tables import (check_schema, clean_loaded_values, data_columns, load_table,
                                     table_path)

EXCEPTION_LOG_COLUMNS = ("Sheet", "Record_ID", "row_no", "rule", "Code", "Issue", "Detail")


def code_descriptions() -> F.Column:
    return F.create_map(*[x for k, v in CODES.items() for x in (F.lit(k), F.lit(v))])


class MineAudit:
    """Audit of the nine mine logs found under ``root``.

    A run object stands for one snapshot of its input: its plans are built
    once and reused by every job asked of it.  ``for_root`` hands out one
    shared run per session and state of the input folder, so that new or
    rewritten files always lead to a fresh run.
    """

    _shared: dict = {}

    @classmethod
    def for_root(cls, spark: SparkSession, root: str) -> "MineAudit":
        key = (id(spark), spark.sparkContext.applicationId, root.rstrip("/"), folder_state(spark, root))
        run = cls._shared.get(key)
        if run is None:
            run = cls._shared[key] = cls(spark, root)
        return run

    def __init__(self, spark: SparkSession, root: str, tables: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables or [s.source.name for s in SPECS]
        self._loaded: dict[str, DataFrame] = {}
        self._splits: dict[str, tuple[DataFrame, DataFrame, DataFrame]] = {}
        self._audits: dict[str, TableAudit] = {}
        self._master: DataFrame | None = None

    # ------------------------------------------------------------ inputs
    def master(self) -> DataFrame:
        if self._master is None:
            m = self.spark.read.parquet(table_path(self.root, MASTER_TABLE))
            check_schema(m, MASTER_SCHEMA, MASTER_TABLE)
            self._master = m
        return self._master

    def loaded(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = load_table(self.spark, self.root, SPEC_BY_NAME[name].source)
        return self._loaded[name]

    def split(self, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """All, kept and removed rows of a log as loaded: enough where no rule is asked for."""
        if name not in self._splits:
            loaded = self.loaded(name)
            self._splits[name] = split_duplicates(loaded, data_columns(loaded))
        return self._splits[name]

    # ------------------------------------------------------------ audits
    def audit(self, name: str) -> TableAudit:
        if name not in self._audits:
            spec = SPEC_BY_NAME[name]
            master = self.master() if spec.entity_col else None
            self._audits[name] = audit_table(self.spark, spec, self.loaded(name), master,
                                             RULE_ORDER, self.split(name))
        return self._audits[name]

    def log_with_order(self) -> DataFrame:
        """All issues of all logs, with internal ordering columns."""
        return union_all([self.audit(n).log for n in self.tables])

    def exception_log(self, ordered: bool = True) -> DataFrame:
        """The combined exception log with each code's description."""
        return publish_log(self.log_with_order(), ordered)


def publish_log(log: DataFrame, ordered: bool = True) -> DataFrame:
    """Issue rows (with internal ordering columns) as the published exception
    log: each code's description added, in log order when ``ordered``."""
    log = log.withColumn("Issue", F.try_element_at(code_descriptions(), F.col("Code")))
    if ordered:
        log = log.orderBy("Sheet", "Record_ID", "rule_ord", "row_no", "sub")
    return log.select(*EXCEPTION_LOG_COLUMNS)


def removed_copies(spec, removed: DataFrame) -> DataFrame:
    """Removed copies of one log: Source_Sheet, Record_ID, row_no,
    kept_row_no and the row's loaded columns as a JSON object."""
    cols = data_columns(removed)
    return removed.select(
        F.lit(spec.sheet).alias("Source_Sheet"),
        F.col(spec.id_col).cast("string").alias("Record_ID"),
        "row_no", F.col("first_row_no").alias("kept_row_no"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_json"))


def duplicates_frame(run: MineAudit) -> DataFrame:
    """Every removed copy of any log, stacked."""
    return union_all([removed_copies(spec, run.split(spec.source.name)[2])
                      for spec in SPECS if spec.source.name in run.tables])


def audit_frame(spark: SparkSession, name: str, frame: DataFrame,
                master: DataFrame | None = None) -> DataFrame:
    """Exception log of one log given as a DataFrame instead of a folder.

    ``frame`` must hold the log's declared columns and a ``row_no`` column
    giving its source order (any increasing numbering will do).  Values are
    cleaned exactly as at load (null tokens and NaN to null, declared types).
    """
    spec = SPEC_BY_NAME[name]
    check_schema(frame, spec.source.schema, name)
    if "row_no" not in frame.columns:
        raise ValueError(f"{name}: a row_no column giving source order is needed")
    if spec.entity_col and master is None:
        raise ValueError(f"{name}: an alias master is needed")
    if master is not None:
        check_schema(master, MASTER_SCHEMA, MASTER_TABLE)
    loaded = clean_loaded_values(
        frame.select(*spec.source.columns, F.col("row_no").cast("bigint")), spec.source.schema)
    audit = audit_table(spark, spec, loaded, master, RULE_ORDER)
    log = audit.log.withColumn("Issue", F.try_element_at(code_descriptions(), F.col("Code")))
    return (log.orderBy("Sheet", "Record_ID", "rule_ord", "row_no", "sub")
            .select(*EXCEPTION_LOG_COLUMNS))
