"""Tables kept as a log of committed runs in a shared folder.

Every attempt of run ``r`` writes its outputs into a fresh folder
``<root>/runs/<r>/<attempt>/<table>`` and then creates the empty file
``<root>/commits/<r>-<attempt>``. Readers only see committed attempts (the first
by name, if a race ever commits two), so a run that stops midway is invisible, and
repeating a committed run is a no-op. Nothing is overwritten or deleted, which keeps
commits atomic and idempotent on any Hadoop-compatible file system without a table
format. Reading a table lists one folder, however many runs there were.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARKER = re.compile(r"/(\d{12,})-([0-9a-f]{32});")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _run_dir(root: str, run_id: int) -> str:
    return f"{root}/runs/{run_id:012d}"


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of the committed attempt of every run, by ascending run id."""
    fs, folder, jvm = _fs(spark, f"{root}/commits")
    if not fs.exists(folder):
        return {}
    files = jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(fs.listStatusIterator(folder))
    # One string for all files: a call to the JVM for each would take longer than the listing.
    listing = jvm.org.apache.hadoop.util.StringUtils.join("\n", files)
    found: dict[int, str] = {}
    for run_id, attempt in sorted(_MARKER.findall(listing), key=lambda x: (int(x[0]), x[1])):
        found.setdefault(int(run_id), f"{_run_dir(root, int(run_id))}/{attempt}")
    return found


def committed_runs(spark: SparkSession, root: str) -> list[int]:
    """Ids of the committed runs below ``root``, ascending."""
    return list(_committed(spark, root))


class Attempt:
    """One attempt of a run: write its tables, then commit them together."""

    def __init__(self, spark: SparkSession, root: str, run_id: int):
        attempt = uuid.uuid4().hex
        self.spark = spark
        self.path = f"{_run_dir(root, run_id)}/{attempt}"
        self.marker = f"{root}/commits/{run_id:012d}-{attempt}"

    def write(self, df: DataFrame, table: str) -> None:
        df.write.parquet(f"{self.path}/{table}")

    def commit(self) -> None:
        fs, p, _ = _fs(self.spark, self.marker)
        fs.create(p, False).close()


def begin(spark: SparkSession, root: str, run_id: int) -> Attempt | None:
    """Start run ``run_id``, or return None when it is committed already."""
    if run_id in _committed(spark, root):
        return None
    return Attempt(spark, root, run_id)


def _paths(spark: SparkSession, root: str, table: str, before: int | None, since: int = 0) -> list[str]:
    return [f"{path}/{table}" for r, path in _committed(spark, root).items()
            if r >= since and (before is None or r < before)]


def latest_table(spark: SparkSession, root: str, table: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """The table as of the latest committed run (before ``before`` if given),
    or an empty DataFrame of ``schema``."""
    paths = _paths(spark, root, table, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths[-1])


def all_appended(spark: SparkSession, root: str, table: str, schema: StructType,
                 before: int | None = None, since: int = 0) -> DataFrame:
    """Union of an append-only table over every committed run, from run ``since`` on."""
    paths = _paths(spark, root, table, before, since)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_and_read(df: DataFrame, root: str, table: str) -> DataFrame:
    """Commit ``df`` as the next run's ``table`` below ``root`` and read it back."""
    spark = df.sparkSession
    runs = committed_runs(spark, root)
    attempt = Attempt(spark, root, runs[-1] + 1 if runs else 1)
    attempt.write(df, table)
    attempt.commit()
    return latest_table(spark, root, table, df.schema)


def append_new(df: DataFrame, root: str, table: str, key: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` the table does not hold yet, and return the table.

    Keys are unique within ``df``. A run without new rows commits nothing.
    """
    spark = df.sparkSession
    held = all_appended(spark, root, table, df.schema).select(*key)
    runs = committed_runs(spark, root)
    attempt = Attempt(spark, root, runs[-1] + 1 if runs else 1)
    attempt.write(df.join(held, key, "left_anti").select(*df.columns), table)
    if not spark.read.schema(df.schema).parquet(f"{attempt.path}/{table}").isEmpty():
        attempt.commit()
    return all_appended(spark, root, table, df.schema)
