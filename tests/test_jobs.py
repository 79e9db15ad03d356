import datetime as dt
import json
import tempfile

from helpers import rows_of
from piezoflow.plans import loads
from piezoflow.sinks.retained import RETAINED_SCHEMA, publish_retained
from piezoflow.sources.tables import read_inspections


def final_store_direct(spark, data_dir):
    from piezoflow.plans import reconcile_queries
    return reconcile_queries.store_photos(spark, data_dir)


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_retained_upsert_keeps_vanished_topics(spark):
    root = _root()
    t1, t2 = dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 2, 6)
    first = spark.createDataFrame([("a/PZ", "[1]"), ("a/PV", "[2]")], "topic string, payload string")
    second = spark.createDataFrame([("a/PZ", "[3]")], "topic string, payload string")
    publish_retained(spark, first, root, t1)
    out = sorted(map(tuple, publish_retained(spark, second, root, t2).collect()))
    again = sorted(map(tuple, publish_retained(spark, second, root, t2).collect()))
    expected = [("a/PV", "[2]", t1), ("a/PZ", "[3]", t2)]
    assert out == expected
    assert again == expected
    empty = spark.createDataFrame([], RETAINED_SCHEMA).select("topic", "payload")
    assert sorted(map(tuple, publish_retained(spark, empty, root, dt.datetime(2025, 1, 3)).collect())) == expected


def test_inspection_load_is_idempotent(spark, sf001):
    root = _root()
    extract = read_inspections(spark, sf001)
    first = rows_of(loads.load_inspections(spark, extract, root, 1))
    second = rows_of(loads.load_inspections(spark, extract.orderBy("reading"), root, 2))
    assert first == second
    assert sum(r[3] for r in first) == extract.count()
