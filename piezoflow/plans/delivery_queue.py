"""A delivery queue that tries failed batches again after growing delays.

The queue below a root folder holds the batches, every send so far, and the batches
that were given up, with their payloads. A batch's due time follows from its flush
time and its number of sends, so a stopped queue goes on where it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piezoflow.plans.reconcile_jobs import BATCH_SCHEMA
from piezoflow.sinks import versioned

BATCH = ["stream_id", "batch_seq"]
SEND_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("batch_seq", T.LongType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("due_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("outcome", T.StringType()),
])


def enqueue(batches: DataFrame, root: str) -> None:
    """Add the batches that the queue does not hold yet."""
    versioned.append_new(batches.select(*BATCH_SCHEMA.fieldNames()), f"{root}/queue", "batches", BATCH)


def deliver_due(spark: SparkSession, root: str, send: Callable[[DataFrame], DataFrame], now: dt.datetime,
                most_sends: int = 3, first_wait: dt.timedelta = dt.timedelta(minutes=1)) -> None:
    """Send every batch of the queue that is due at ``now`` (UTC).

    ``send`` gets ``stream_id``, ``batch_seq``, ``attempt`` and ``payload`` and
    returns the first three with ``http_status``, null for no response. 200 to 299 is
    a success. After a failure the batch waits ``first_wait``, then twice as long each
    time, until its last send fails and it is rejected. Sends are recorded together;
    those of a run that stops before that are repeated.
    """
    queue = versioned.all_appended(spark, f"{root}/queue", "batches", BATCH_SCHEMA)
    attempt = (F.coalesce("sends", F.lit(0)) + 1).cast("int")
    waited = F.make_dt_interval(secs=F.lit(first_wait.total_seconds()) * (F.pow(F.lit(2), F.col("attempt") - 1) - 1))
    moment = F.lit(now.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    for _ in range(most_sends):  # a batch may be overdue for its next sends as well
        last = sends(spark, root).groupBy(*BATCH).agg(F.max("attempt").alias("sends"), F.max_by("outcome", "attempt").alias("last"))
        due = (queue.join(last, BATCH, "left").where("last is null or last = 'retry'").withColumn("attempt", attempt)
               .withColumn("due_at", F.col("flush_ts") + waited).where(F.col("due_at") <= moment))
        if due.isEmpty():
            return
        delivered = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
        outcome = (F.when(delivered, "delivered").when(F.col("attempt") >= most_sends, "rejected").otherwise("retry"))
        answers = send(due.select(*BATCH, "attempt", "payload"))
        runs = versioned.committed_runs(spark, f"{root}/sends")
        record = versioned.Attempt(spark, f"{root}/sends", runs[-1] + 1 if runs else 1)
        record.write(due.select(*BATCH, "attempt", "due_at").join(answers, [*BATCH, "attempt"])
                     .withColumn("outcome", outcome).select(*SEND_SCHEMA.fieldNames()), "sends")
        written = spark.read.schema(SEND_SCHEMA).parquet(f"{record.path}/sends")
        record.write(queue.join(written.where("outcome = 'rejected'"), BATCH, "left_semi"), "rejected")
        record.commit()


def sends(spark: SparkSession, root: str) -> DataFrame:
    """Every send so far with its due time and outcome."""
    return versioned.all_appended(spark, f"{root}/sends", "sends", SEND_SCHEMA)


def rejected_batches(spark: SparkSession, root: str) -> DataFrame:
    """The batches that were given up."""
    return versioned.all_appended(spark, f"{root}/sends", "rejected", BATCH_SCHEMA)
