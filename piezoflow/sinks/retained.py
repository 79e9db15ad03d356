"""A retained-message table: the newest payload per topic, as a broker keeps
retained publications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piezoflow.sinks import versioned

RETAINED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])


def publish_retained(spark: SparkSession, snapshot: DataFrame, root: str,
                     run_at: dt.datetime) -> DataFrame:
    """Upsert one run's (topic, payload) rows into the retained table.

    Topics of the run replace their earlier payload; topics the run does not
    publish keep theirs (nothing is ever deleted). The run id is the run time,
    so repeating a run rewrites the same committed state.
    """
    run_id = int(run_at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    attempt = versioned.begin(spark, root, run_id)
    if attempt is not None:
        before = versioned.latest_table(spark, root, "retained", RETAINED_SCHEMA, before=run_id)
        fresh = snapshot.select("topic", "payload",
                                F.lit(run_at.replace(tzinfo=dt.timezone.utc)).cast("timestamp").alias("published_at"))
        kept = before.join(fresh.select("topic"), on="topic", how="left_anti")
        attempt.write(kept.unionByName(fresh), "retained")
        attempt.commit()
    return versioned.latest_table(spark, root, "retained", RETAINED_SCHEMA, before=run_id + 1)
