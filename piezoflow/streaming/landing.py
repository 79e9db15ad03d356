"""Landing the broker message log into a table, once per message.

Each micro-batch quarantines rows that do not fit (null seq or a required
column missing), drops seqs already landed by earlier committed batches, and
commits its rows under its batch id (a replayed micro-batch is skipped). Replaying a batch after a stop rewrites
the same folder; replaying a file adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from piezoflow.sinks import versioned
from piezoflow.sources.schemas import MESSAGES
from piezoflow.streaming.bursts import read_message_stream

REQUIRED = ["seq", "stream_id", "ts", "ingested_at", "topic", "payload"]
QUARANTINE_SCHEMA = T.StructType(MESSAGES.fields + [T.StructField("reason", T.StringType())])


def land_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    attempt = versioned.begin(spark, root, batch_id)
    if attempt is None:
        return
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    checked = batch.withColumn("_missing", missing)
    bad = (checked.where(F.col("_missing") != "")
           .withColumn("reason", F.concat(F.lit("null:"), F.col("_missing"))).drop("_missing"))
    good = checked.where(F.col("_missing") == "").drop("_missing").dropDuplicates(["seq"])
    # A replayed row keeps its landing time, so only landed rows of the batch's
    # landing-time range can repeat it; Parquet statistics skip the rest.
    lo, hi = good.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    landed = versioned.all_appended(spark, root, "landed", MESSAGES, before=batch_id)
    if lo is not None:
        landed = landed.where(F.col("ingested_at").between(F.lit(lo), F.lit(hi)))
    landed = landed.select("seq")
    new = good.join(landed, on="seq", how="left_anti")
    attempt.write(new, "landed")
    attempt.write(bad, "quarantine")
    attempt.commit()


def start_landing(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str,
                  available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    stream = read_message_stream(spark, source_dir, max_files)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: land_batch(spark, df, root, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed(spark: SparkSession, root: str) -> DataFrame:
    return versioned.all_appended(spark, root, "landed", MESSAGES)
