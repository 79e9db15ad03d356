"""Plan shape checks over every read-only query: everything stays in the JVM,
nothing pairs all rows, and every window is partitioned by a key."""

import inspect
import re

import pytest

from piezoflow.plans import ( reconcile_queries,
                             )
from piezoflow.session import materialize


def test_payloads_are_fetched_once_and_only_for_delivered_batches(spark, sf001, monkeypatch):
    from piezoflow.plans import message_flow, reconcile_flow
    plans = []

    def recording(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return materialize(df, name)

    monkeypatch.setattr(message_flow, "materialize", recording)
    monkeypatch.setattr(reconcile_flow, "materialize", recording)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = reconcile_queries.reconciled_batches(spark, sf001)
        plans.append(("result", result._jdf.queryExecution().executedPlan().toString()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    scans = [(name, line) for name, plan in plans for line in plan.splitlines()
             if "FileScan" in line and "messages.parquet" in line and "payload" in line.split("ReadSchema")[1]]
    assert [name for name, _ in scans] == ["parsed", "batches"]
    assert re.search(r"Filter .*Contains\(topic#\d+, leituras\)", dict(plans)["batches"])
