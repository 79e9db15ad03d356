"""Reconciliation of a log that grows after its state was closed. All messages are made up for the tests."""

import base64
import datetime as dt
import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from piezoflow.functions.json import parse_single_value
from piezoflow.functions.photos import decode_base64
from piezoflow.operators.anomaly import reading_anomaly_flags
from piezoflow.sources.schemas import MESSAGES
from piezoflow.streaming.reconcile import close_all

START = dt.datetime(2025, 3, 1, 12)


def message(seq: int, seconds: int, photo_id: str | None = None, readings: list | None = None):
    ts = START + dt.timedelta(seconds=seconds)
    if photo_id is not None:
        body = {"fotoBase64": base64.b64encode(f"photo {seq}".encode()).decode()}
        return seq, "gateway", ts, ts, f"obra/campo/fotos/{photo_id}", json.dumps(body)
    return seq, "gateway", ts, ts, "obra/campo/leituras", json.dumps({"Campo": {"a": readings or []}})


FIRST = [message(1, 0, photo_id="7"), message(2, 100, readings=[{"id": 1, "CD_PIEZOMETRO": 3}])]
# One message newer than all before, one that lands late between them.
LATER = [message(3, 300, readings=[{"id": 7, "CD_PIEZOMETRO": 3}]), message(4, 50, readings=[{"id": 2}])]


def batches_of(df):
    return {r["batch_seq"]: (json.loads(r["payload"]), r["flush_ts"], r["new_photo_count"]) for r in df.collect()}


def tables(spark):
    log = lambda rows: spark.createDataFrame(rows, MESSAGES)
    return log, spark.createDataFrame([], "photo_id string, content binary, stored_at timestamp")


def test_photo_of_over_twenty_million_characters_is_accepted(spark):
    text = F.concat(F.lit('{"fotoBase64":"'), F.repeat(F.lit("QUJD"), 5_500_000), F.lit('"}'))
    row = spark.range(1).select(parse_single_value(text).isNotNull().alias("valid")).first()
    assert row["valid"]
    bad = spark.createDataFrame([('{"a":1,"a":2}',), ("1 2",), ('{"a":1}]',), ("",)], "t string")
    assert [r[0] for r in bad.select(parse_single_value(F.col("t")).isNull()).collect()] == [True] * 4


def test_base64_with_a_trailing_newline_is_refused(spark):
    rows = spark.createDataFrame([("QUJD",), ("QUJD\n",)], "t string").select(decode_base64(F.col("t"))).collect()
    assert [r[0] and bytes(r[0]) for r in rows] == [b"ABC", None]


def test_outlier_in_a_constant_history_is_flagged(spark):
    rows = [(1, START, 5.0)] * 9 + [(1, START, 1e6)] + [(2, START, 5.0)] * 3
    found = reading_anomaly_flags(spark.createDataFrame(rows, "instrument_id long, inspected_at timestamp, reading double"))
    assert [(r["reading"], r["flag"]) for r in found.collect()] == [(1e6, "outlier")]


def test_history_cutoff_does_not_depend_on_the_local_time_zone():
    code = ("from piezoflow.session import build_session; import datetime as dt\n"
            "from piezoflow.operators.history import cutoff_utc\n"
            "s = build_session('local[1]')\n"
            "print('cutoff', s.range(1).select(cutoff_utc(dt.date(2025, 3, 1), 'America/Sao_Paulo', 6).cast('string')).first()[0])")
    env = os.environ | {"TZ": "America/Sao_Paulo", "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120).stdout
    assert "cutoff 2025-03-01 09:00:00" in out
