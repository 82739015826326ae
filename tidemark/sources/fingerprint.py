"""SHA-256 fingerprints of input files and of a whole input set.

Files are hashed where they are read (``binaryFile`` source, one row per
file, ``sha2`` in the JVM); only one digest per file is combined into the
set fingerprint, in file-name order, so listing or reading order never
matters.  ``binaryFile`` holds one file per row, so files above its size
limit (2 GiB by default) must be split by the writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import union_all


def _relative(spark: SparkSession, root: str) -> F.Column:
    """A file's path below `root`, which may be relative or name any store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = files.makeQualified(path).toString().rstrip("/")
    return F.expr(f"substring(path, {len(base) + 2})")


def _modified() -> F.Column:
    """When a file was last written, in microseconds."""
    return F.unix_micros("modificationTime").alias("modified")


def folder_state(spark: SparkSession, root: str) -> tuple:
    """Changes whenever a file below `root` is added, removed or written again."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(
        "path", "length", "modificationTime"))).first())


def file_digests(spark: SparkSession, root: str, tables: list[str],
                 suffix: str = ".parquet") -> DataFrame:
    """One row per stored file of the tables: table, file_name, n_bytes, sha256, modified."""
    parts = []
    for t in tables:
        files = (spark.read.format("binaryFile")
                 .option("recursiveFileLookup", "true")
                 .load(f"{root.rstrip('/')}/{t}{suffix}"))
        parts.append(files.select(F.lit(t).alias("table"), _relative(spark, root).alias("file_name"),
                                  F.col("length").cast("bigint").alias("n_bytes"),
                                  F.sha2(F.col("content"), 256).alias("sha256"), _modified()))
    return union_all(parts)


def file_listing(spark: SparkSession, root: str, tables: list[str],
                 suffix: str = ".parquet") -> DataFrame:
    """One row per stored file: table, file_name, n_bytes, path, modified.  File
    contents are not read (the source prunes the unused content column)."""
    parts = []
    for t in tables:
        files = (spark.read.format("binaryFile")
                 .option("recursiveFileLookup", "true")
                 .load(f"{root.rstrip('/')}/{t}{suffix}"))
        parts.append(files.select(F.lit(t).alias("table"), _relative(spark, root).alias("file_name"),
                                  F.col("length").cast("bigint").alias("n_bytes"), "path", _modified()))
    return union_all(parts)


def file_digests_of(spark: SparkSession, root: str, paths: dict[str, list[str]]) -> DataFrame:
    """Digests of the listed files only, with the columns of `file_digests`."""
    parts = []
    for t, files in paths.items():
        df = spark.read.format("binaryFile").load(*files)
        parts.append(df.select(F.lit(t).alias("table"), _relative(spark, root).alias("file_name"),
                               F.col("length").cast("bigint").alias("n_bytes"),
                               F.sha2(F.col("content"), 256).alias("sha256"), _modified()))
    return union_all(parts)


def set_digest(files: DataFrame) -> DataFrame:
    """The '*' row: total bytes and SHA-256 over each file digest plus a line
    feed, in file_name order (one small row per file is combined)."""
    ordered = F.array_sort(F.collect_list(F.struct("file_name", "sha256")))
    text = F.array_join(F.transform(ordered, lambda s: F.concat(s["sha256"], F.lit("\n"))), "")
    return files.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
                     F.sha2(text, 256).alias("sha256"), F.max("modified").alias("modified")).select(
        F.lit("*").alias("table"), F.lit("*").alias("file_name"), "n_bytes", "sha256", "modified")


def fingerprint_inputs(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    files = file_digests(spark, root, tables)
    return files.unionByName(set_digest(files))
