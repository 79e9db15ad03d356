"""A reading history kept in monthly parts, into which rows are merged by key.

A merge writes only the months in which something changes, as a committed run (see
``versioned``), together with an index that names each month's current folder. Other
months stay where they are, and a merge that changes nothing writes no file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piezoflow.operators.field_readings import HISTORY_KEY
from piezoflow.sinks import versioned

HISTORY_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType()), T.StructField("inspected_at", T.TimestampType()),
    T.StructField("reading", T.DoubleType()), T.StructField("in_history", T.BooleanType()),
    T.StructField("in_field", T.BooleanType()),
])
INDEX_SCHEMA = T.StructType([T.StructField("month", T.StringType()), T.StructField("path", T.StringType())])
NO_MONTH = "none"


def _month() -> Column:
    return F.coalesce(F.date_format("inspected_at", "yyyy-MM"), F.lit(NO_MONTH))


def _folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Each month's current folder: a row for each month, read by the driver as a file listing is."""
    return {row["month"]: row["path"] for row in versioned.latest_table(spark, root, "index", INDEX_SCHEMA).collect()}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(*folders)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The history as of the last merge."""
    return _read(spark, list(_folders(spark, root).values()))


def merge_history(rows: DataFrame, root: str) -> list[str]:
    """Merge ``rows`` of HISTORY_SCHEMA by instrument, instant and reading; nulls compare equal.

    A row that the history holds already keeps its place; its ``in_history`` and
    ``in_field`` marks are only ever set. Returns the months that were rewritten.
    """
    spark = rows.sparkSession
    folders = _folders(spark, root)
    marks = [F.bool_or(mark).alias(mark) for mark in ("in_history", "in_field")]
    fresh = rows.groupBy(*HISTORY_KEY).agg(*marks)
    months = [row[0] for row in fresh.select(_month()).distinct().collect()]
    held = _read(spark, [folders[month] for month in months if month in folders]).alias("held")
    same = [F.col(f"fresh.{key}").eqNullSafe(F.col(f"held.{key}")) for key in HISTORY_KEY]
    marked = [F.col(f"held.{mark}") | ~F.col(f"fresh.{mark}") for mark in ("in_history", "in_field")]
    added = fresh.alias("fresh").join(held, [*same, *marked], "left_anti")
    changed = sorted(row[0] for row in added.select(_month()).distinct().collect())
    if changed:
        runs = versioned.committed_runs(spark, root)
        attempt = versioned.Attempt(spark, root, runs[-1] + 1 if runs else 1)
        before = _read(spark, [folders[month] for month in changed if month in folders])
        merged = before.unionByName(added).groupBy(*HISTORY_KEY).agg(*marks).withColumn("month", _month())
        # Gathers small months in one file each and splits large ones.
        merged.hint("rebalance", "month").write.partitionBy("month").parquet(f"{attempt.path}/history")
        folders |= {month: f"{attempt.path}/history/month={month}" for month in changed}
        attempt.write(spark.createDataFrame(sorted(folders.items()), INDEX_SCHEMA).coalesce(1), "index")
        attempt.commit()
    return changed
