"""The reconciliation run continuously over the message stream.

Each micro-batch is one step of the incremental job: its rows join the
carried state, and every burst whose flush lies before the boundary is
reconciled and committed under the micro-batch id. The boundary trails the
newest landing time by the allowed lateness, so a burst is closed only when
no late row can still reach it. A replayed micro-batch reads the state of the
previous committed one and rewrites the same outputs; each batch is written
(and so handed to delivery) once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from piezoflow.plans import reconcile_jobs as jobs
from piezoflow.plans.delivery import deliver_new_batches
from piezoflow.session import passing_work
from piezoflow.sinks import versioned
from piezoflow.sinks.webhook import Sender
from piezoflow.streaming.bursts import read_message_stream

DEFAULT_LATENESS = dt.timedelta(hours=48)
# Micro-batches take every thousandth run id; the ids between are for closing runs.
RUNS_PER_BATCH = 1000


def reconcile_micro_batch(spark: SparkSession, batch: DataFrame, photo_store: DataFrame, root: str,
                          batch_id: int, lateness: dt.timedelta = DEFAULT_LATENESS,
                          make_sender: Callable[[], Sender] | None = None) -> None:
    newest = batch.agg(F.max("ingested_at")).first()[0]
    run_id = (batch_id + 1) * RUNS_PER_BATCH
    prev = versioned.latest_table(spark, root, "progress", jobs.PROGRESS_SCHEMA, before=run_id).first()
    boundary = prev["boundary"] if prev else None
    if newest is not None and (boundary is None or newest - lateness > boundary):
        boundary = newest - lateness
    if boundary is None:
        boundary = dt.datetime(1970, 1, 1)
    with passing_work(spark):
        jobs.reconcile_step(spark, batch, photo_store, root, run_id, boundary, hold_later_rows=True)
        if make_sender is not None:
            deliver_new_batches(spark, root, make_sender)


def start_reconcile_stream(spark: SparkSession, source_dir: str, photo_store: DataFrame, root: str,
                           checkpoint_dir: str, available_now: bool = True,
                           max_files: int | None = None,
                           lateness: dt.timedelta = DEFAULT_LATENESS,
                           make_sender: Callable[[], Sender] | None = None) -> StreamingQuery:
    """Reconcile the landed messages of ``source_dir`` and, given a sender, post
    each new batch; batches whose delivery failed are tried again with the next."""
    stream = read_message_stream(spark, source_dir, max_files)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: reconcile_micro_batch(
                  spark, df, photo_store, root, batch_id, lateness, make_sender)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def close_all(spark: SparkSession, photo_store: DataFrame, root: str) -> None:
    """Close every open burst, as the quiet period would once the log ends."""
    runs = versioned.committed_runs(spark, root)
    run_id = (runs[-1] + 1) if runs else 1
    empty = spark.createDataFrame([], jobs.MESSAGES)
    jobs.reconcile_step(spark, empty, photo_store, root, run_id, None, hold_later_rows=True)
