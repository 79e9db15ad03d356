"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Folders written inside the current ``passing_work``, if any.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)

# Settings every job relies on: UTC time, adaptive execution (runtime join
# strategy, partition coalescing and skew splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "piezoflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root_or_none(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state between runs write below it, so the
    folder must be visible to every executor (HDFS, object store, NFS). In local
    mode, where there is one machine, a temporary folder serves if none is set.
    """
    root = checkpoint_root_or_none(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = checkpoint_root_or_none(spark)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def materialize(df, name: str):
    """Write ``df`` once as Parquet below the checkpoint root and return a
    DataFrame reading it back.

    Used where several later stages share one intermediate result: the plan
    upstream runs once, lineage is cut, and a lost executor re-reads the shared
    files instead of recomputing the whole history. The files go when the
    application ends, or with the ``passing_work`` around the call.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    delete_on_exit(spark, path)
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_work(spark: SparkSession):
    """Remove what ``materialize`` writes inside this context as soon as it ends.

    For steps of a job that runs on and on, whose results are written elsewhere.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            system.delete(folder, True)
            system.cancelDeleteOnExit(folder)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written once the application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
