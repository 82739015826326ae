"""Loading raw logs: declared schemas, null tokens and a fixed source order.

Every loaded table gets ``row_no``: its rows numbered 1, 2, ... in source
order, meaning file path first and then position inside the file.  The number
is built from Parquet's ``_metadata.row_index`` plus a per-file offset, so no
global window or sort over the rows is needed: only a count per file (one row
per file) is taken once, when the table is opened, and joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that pandas' default reader turns into a missing value; matched
# exactly (unstripped, case as written).  White space alone stays text.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Columns that the engine adds to loaded rows; all others are data.
ENGINE_COLUMNS = ("row_no", "first_row_no")

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)


class SchemaMismatch(ValueError):
    """A stored column cannot be read as its declared type."""


@dataclass(frozen=True)
class TableSource:
    """Where a log lives and what it must look like."""
    name: str           # dataset name, e.g. ``delays_downtime``
    sheet: str          # Title_Case log name used in reports
    schema: T.StructType

    @property
    def id_col(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, schema: T.StructType, table: str) -> None:
    """Fail, naming the column, when the stored data cannot meet the schema."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: declared column {field.name!r} is missing")
        got = actual[field.name]
        if isinstance(field.dataType, NUMERIC_TYPES) and not isinstance(got, NUMERIC_TYPES):
            raise SchemaMismatch(
                f"{table}: numeric column {field.name!r} holds {got.simpleString()}")


def _null_tokens_to_null(c: Column) -> Column:
    return F.when(c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clean_loaded_values(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to the declared types, null tokens and NaN to null; extras pass."""
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for field in df.schema.fields:
        name = field.name
        c = F.col(name)
        target = declared.get(name, field.dataType)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            c = _nan_to_null(c)
            if isinstance(target, INTEGRAL_TYPES):
                c = F.when(c == F.floor(c), c).when(c.isNotNull(), F.raise_error(F.lit(
                    f"whole-number column {name!r} holds a fraction")).cast(field.dataType))
        if target != field.dataType:
            c = c.cast(target)
        if isinstance(target, T.StringType):
            c = _null_tokens_to_null(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def with_source_order(spark: SparkSession, df: DataFrame, n_files: int) -> DataFrame:
    """Add ``row_no`` (1-based source order) to a freshly read file scan.

    ``df`` must still expose the hidden ``_metadata`` column of its scan.
    """
    if n_files == 1:
        # A single file needs no offsets: position in the file is the order.
        return df.select("*", (F.col("_metadata.row_index") + 1).cast("bigint").alias("row_no"))
    located = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file, so an unpartitioned window here is over files only.
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # Fetched here, so that queries carry a few rows instead of one more scan for each use of the log.
    offsets = spark.createDataFrame(offsets.toArrow())
    return (located.join(F.broadcast(offsets), "_file")
            .withColumn("row_no", (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_file", "_pos", "_offset"))


def load_table(spark: SparkSession, root: str, source: TableSource) -> DataFrame:
    """Read one log as loaded: declared schema checked, values cleaned, row_no."""
    path = table_path(root, source.name)
    raw = spark.read.parquet(path)
    check_schema(raw, source.schema, source.name)
    n_files = len(raw.inputFiles())
    ordered = with_source_order(spark, raw, n_files)
    data_cols = [c for c in ordered.columns if c != "row_no"]
    cleaned = clean_loaded_values(ordered.select(*data_cols, "row_no"), source.schema)
    # Declared columns first, in declared order, then extras, then row_no.
    extras = [c for c in data_cols if c not in source.columns]
    return cleaned.select(*source.columns, *extras, "row_no")


def read_raw(spark: SparkSession, root: str, source: TableSource) -> DataFrame:
    """Stored rows exactly as written, plus row_no (no value cleaning)."""
    raw = spark.read.parquet(table_path(root, source.name))
    return with_source_order(spark, raw, len(raw.inputFiles()))


def data_columns(df: DataFrame) -> list[str]:
    """Loaded columns of a table, without the engine's own bookkeeping."""
    return [c for c in df.columns if c not in ENGINE_COLUMNS]
