"""Delivering reconciled batches to the webhook, each until it succeeds once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from piezoflow.operators.audit import undelivered_batches
from piezoflow.plans.reconcile_jobs import BATCH_SCHEMA, accumulated
from piezoflow.sinks import versioned
from piezoflow.sinks.webhook import Sender, deliver_batches
from piezoflow.sources.schemas import WEBHOOK_LOG


def deliver_new_batches(spark: SparkSession, root: str, make_sender: Callable[[], Sender],
                        attempted_at: dt.datetime | None = None) -> DataFrame:
    """Post the batches of the reconciliation state below ``root`` that have no
    successful attempt yet and return this run's attempts.

    Attempts are kept below ``root``/delivery, so a delivered batch is not sent
    again and a failed one is tried by the next run. ``attempted_at`` is in UTC,
    the current time by default.
    """
    log_root = f"{root}/delivery"
    attempts = versioned.all_appended(spark, log_root, "attempts", WEBHOOK_LOG)
    todo = undelivered_batches(accumulated(spark, root, "batches", BATCH_SCHEMA), attempts)
    runs = versioned.committed_runs(spark, log_root)
    moment = attempted_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return deliver_batches(spark, todo, make_sender, log_root, runs[-1] + 1 if runs else 1, moment)
