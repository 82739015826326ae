"""Reading corpus tables and storing intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import delete_folders, new_run_folder, shuffles_freed

_written: ContextVar[list[str] | None] = ContextVar("_written", default=None)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder under the shared scratch root and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    table, and nothing that was random or order-dependent is computed twice.
    """
    spark, path = df.sparkSession, new_run_folder(df.sparkSession, purpose)
    with shuffles_freed(spark):
        df.write.parquet(path)
    if (paths := _written.get()) is not None:
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def one_row_at_once(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block hand rows to Python one by one: for rows of many megabytes."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what an operator returns, then delete all tables that it stored on the way."""

    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        paths: list[str] = []
        outer = _written.set(paths)
        spark = None
        try:
            result = operator(*args, **kwargs)
            spark = result.sparkSession
            kept = stored(result, operator.__name__)
            result_path = paths.pop()
        finally:
            _written.reset(outer)
            delete_folders(spark or SparkSession.active(), paths)
        if (above := _written.get()) is not None:
            above.append(result_path)
        return kept

    return run
