"""Spark session helpers.

The engine runs on whatever session the caller provides.  `get_session` is a
convenience for scripts and tests; `scratch_root` resolves the shared folder
used to cut lineage and to stage written bundles.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the engine relies on: adaptive execution (runtime re-planning,
# skew-join splitting, partition coalescing) and a UTC session clock.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Frees the shuffle files of a query as soon as its result is written.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_session(master: str | None = None, app_name: str = "tidemark",
                conf: dict | None = None) -> SparkSession:
    """Return a session configured for the engine (creating one if needed)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage.  Only a local-mode
    session without the setting gets a private folder, created once and then
    recorded in the session so later jobs agree on it.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder")
    local_dir = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the scratch root for one run."""
    return os.path.join(scratch_root(spark), purpose, uuid.uuid4().hex)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that begin in this block give back their shuffle files when they end."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def delete_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete intermediate tables; only for folders that the caller has written itself."""
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
