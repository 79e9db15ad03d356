"""Keeping each instrument's latest reading current as inspections stream in.

A streaming aggregate keeps, per instrument, the greatest (inspected_at,
reading) pair in the state store; in update mode each micro-batch hands over
only the instruments it changed, which are appended to the state table. Its
readers take each instrument's greatest pair; every hundredth micro-batch writes
the whole state, so they read no further back than that. Back-entered older rows
and repeats cannot change a maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from piezoflow.sinks import versioned
from piezoflow.sources.schemas import INSPECTIONS

WHOLE_STATE_EVERY = 100  # micro-batches


def changed_latest(inspections: DataFrame) -> DataFrame:
    best = F.max(F.struct("inspected_at", "reading")).alias("best")
    return (inspections.where(F.col("inspected_at").isNotNull())
            .groupBy("instrument_id").agg(best)
            .select("instrument_id", F.col("best.inspected_at").alias("inspected_at"),
                    F.col("best.reading").alias("reading")))


def upsert_latest(spark: SparkSession, changed: DataFrame, root: str, batch_id: int) -> None:
    attempt = versioned.begin(spark, root, batch_id)
    if attempt is None:
        return
    if batch_id % WHOLE_STATE_EVERY == 0:
        changed = changed_latest(latest_state(spark, root, before=batch_id).unionByName(changed))
    attempt.write(changed, "latest")
    attempt.commit()


def start_latest_reading_stream(spark: SparkSession, source_dir: str, root: str,
                                checkpoint_dir: str, available_now: bool = True,
                                max_files: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(INSPECTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    changed = changed_latest(reader.parquet(source_dir))
    writer = (changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: upsert_latest(spark, df, root, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_state(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The latest reading of every instrument, as of the micro-batches before ``before`` if given."""
    runs = [r for r in versioned.committed_runs(spark, root) if before is None or r < before]
    whole = max((r for r in runs if r % WHOLE_STATE_EVERY == 0), default=0)
    return changed_latest(versioned.all_appended(spark, root, "latest", INSPECTIONS, before=before, since=whole))
