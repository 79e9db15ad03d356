"""Delivering enriched batches to the downstream webhook.

Delivery is the one place where per-row Python is the point: each batch is
one HTTP POST. ``deliver_batches`` runs the sender inside ``mapInPandas`` on
the executors holding the batches, so deliveries are spread over the cluster
and no payload passes through the driver. The attempt log is written once and
read back, because evaluating the plan again would send again.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piezoflow.sinks import versioned
from piezoflow.sources.schemas import WEBHOOK_LOG

Sender = Callable[[str, int, str], tuple[int | None, str | None]]


class HttpSender:
    """POST a JSON body; returns (status, error). Network errors give no status."""

    def __init__(self, url: str, timeout: float = 30.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, stream_id: str, batch_seq: int, payload: str):
        req = urllib.request.Request(self.url, data=payload.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, None
        except urllib.error.HTTPError as exc:
            return exc.code, str(exc)
        except (urllib.error.URLError, OSError) as exc:
            return None, str(exc)


_OUT = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("batch_seq", T.LongType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("error", T.StringType()),
])


def _send_partition(make_sender: Callable[[], Sender]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = make_sender()
        for frame in frames:
            results = [sender(s, int(b), p) for s, b, p in
                       zip(frame["stream_id"], frame["batch_seq"], frame["payload"])]
            yield pd.DataFrame({
                "stream_id": frame["stream_id"], "batch_seq": frame["batch_seq"],
                "http_status": pd.array([r[0] for r in results], dtype="Int32"),
                "error": [r[1] for r in results]})
    return run


def deliver_batches(spark: SparkSession, batches: DataFrame, make_sender: Callable[[], Sender],
                    root: str, run_id: int, attempted_at: dt.datetime) -> DataFrame:
    """Send every batch of ``batches`` once and commit one attempt row each.

    ``make_sender`` is called once per partition (so it may hold a connection
    pool). Attempt ids are derived from (stream, batch, attempt time), so a
    repeated run reproduces the same ids.
    """
    attempt = versioned.begin(spark, root, run_id)
    if attempt is not None:
        sent = batches.select("stream_id", "batch_seq", "payload").mapInPandas(
            _send_partition(make_sender), _OUT)
        attempts = sent.select(
            F.xxhash64("stream_id", "batch_seq", F.lit(attempted_at.isoformat())).alias("attempt_id"),
            "stream_id", "batch_seq", F.lit(attempted_at.replace(tzinfo=dt.timezone.utc)).cast("timestamp").alias("attempted_at"),
            "http_status", "error")
        attempt.write(attempts, "attempts")
        attempt.commit()
    return versioned.latest_table(spark, root, "attempts", WEBHOOK_LOG, before=run_id + 1)


def post_with(make_sender: Callable[[], Sender]) -> Callable[[DataFrame], DataFrame]:
    """How a delivery queue sends its due batches: one request each, from the executors."""
    key = ["stream_id", "batch_seq"]

    def send(due: DataFrame) -> DataFrame:
        answers = due.select(*key, "payload").mapInPandas(_send_partition(make_sender), _OUT)
        return answers.join(due.select(*key, "attempt"), key).select(*key, "attempt", "http_status")
    return send


def payload_is_json(payload: str) -> bool:
    try:
        json.loads(payload)
        return True
    except ValueError:
        return False
