"""Which daily run took in which messages, kept as ranges of arrival numbers.

A run at midnight (UTC) takes in what landed before it. Neighbouring messages of one
run form a range, so the table grows with the number of late messages, not of all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piezoflow.operators.scan import running_last, time_chunk
from piezoflow.sinks import versioned

RANGE_SCHEMA = T.StructType([
    T.StructField("first_seq", T.LongType()), T.StructField("last_seq", T.LongType()),
    T.StructField("message_count", T.LongType()), T.StructField("run_at", T.TimestampType()),
])


def message_ranges(messages: DataFrame) -> DataFrame:
    """The longest series of neighbours by ``seq`` that the same run takes in.

    The whole log is one sequence. It is scanned in chunks of time, which hand on
    only the run of their last message and the start of its range.
    """
    run_at = F.date_trunc("day", "ingested_at") + F.expr("INTERVAL 1 DAY")
    rows = messages.select("seq", run_at.alias("run_at"), F.lit(0).alias("log"), time_chunk(F.col("ts")).alias("chunk"))
    rows = running_last(rows, ["log"], ["seq"], "chunk", F.col("run_at"), "before", inclusive=False)
    starts = F.when(~F.col("run_at").eqNullSafe(F.col("before")), F.col("seq"))
    rows = running_last(rows, ["log"], ["seq"], "chunk", starts, "first_seq")
    return rows.groupBy("first_seq").agg(F.max("seq").alias("last_seq"), F.count("*").alias("message_count"),
                                         F.first("run_at").alias("run_at"))


def take_in(spark: SparkSession, messages: DataFrame, root: str, midnight: dt.datetime) -> None:
    """Bring the ranges below ``root`` up to date with the run at ``midnight`` (UTC).

    Days without a run of their own are caught up on. Only the part of the log from
    the first affected range on is read; repeating a run changes nothing.
    """
    held = versioned.latest_table(spark, root, "ranges", RANGE_SCHEMA)
    done = held.agg(F.max("run_at")).first()[0]
    until = F.lit(midnight.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    landed = messages.where(F.col("ingested_at") < until)
    fresh = landed if done is None else landed.where(F.col("ingested_at") >= F.lit(done).cast("timestamp"))
    first = fresh.agg(F.min("seq")).first()[0]
    if first is None:
        return
    split = held.where(F.col("last_seq") > first).agg(F.min("first_seq")).first()[0]
    start = first if split is None else min(first, split)
    redone = message_ranges(landed.where(F.col("seq") >= start))
    runs = versioned.committed_runs(spark, root)
    attempt = versioned.Attempt(spark, root, runs[-1] + 1 if runs else 1)
    attempt.write(held.where(F.col("last_seq") < start).unionByName(redone), "ranges")
    attempt.commit()


def processed_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The ranges after the last run."""
    return versioned.latest_table(spark, root, "ranges", RANGE_SCHEMA)
