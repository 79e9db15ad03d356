"""Tables whose runs append only what changed. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from piezoflow.operators.anomaly import reading_anomaly_flags
from piezoflow.plans import loads
from piezoflow.sinks import versioned
from piezoflow.sources.schemas import INSPECTIONS
from piezoflow.streaming import latest

DAY = dt.datetime(2025, 1, 1)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def inspections(spark, *rows):
    return spark.createDataFrame([(i, day and DAY + dt.timedelta(days=day), value) for i, day, value in rows], INSPECTIONS)


def test_a_load_writes_only_new_and_changed_inspections(spark, tmp_path):
    root = str(tmp_path)
    loads.load_inspections(spark, inspections(spark, (1, 1, 5.0), (1, None, None), (2, 1, 7.0)), root, 1)
    table = loads.load_inspections(spark, inspections(spark, (1, 1, 5.0), (1, 1, 5.0), (1, None, None), (3, 2, 1.0)), root, 2)
    day = lambda n: DAY + dt.timedelta(days=n)
    assert rows_of(table) == sorted([(1, day(1), 5.0, 2), (1, None, None, 1), (2, day(1), 7.0, 1), (3, day(2), 1.0, 1)], key=repr)
    written = versioned.all_appended(spark, root, "inspections", loads.INSPECTION_LOG_SCHEMA, since=2)
    assert {r["instrument_id"] for r in written.collect()} == {1, 3} and written.count() == 2


def test_latest_readings_append_changes_and_now_and_then_the_whole_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(latest, "WHOLE_STATE_EVERY", 3)
    root, everything = str(tmp_path), []
    for batch in range(5):
        changed = [(batch, 2, 1.0), (0, batch + 3, float(batch))]
        everything += changed
        latest.upsert_latest(spark, latest.changed_latest(inspections(spark, *changed)), root, batch)
        assert rows_of(latest.latest_state(spark, root)) == rows_of(latest.changed_latest(inspections(spark, *everything)))
    sizes = [versioned.all_appended(spark, root, "latest", INSPECTIONS, before=b + 1, since=b).count() for b in range(5)]
    assert sizes == [1, 2, 2, 4, 2]


def test_only_the_first_of_two_committed_attempts_counts(spark, tmp_path):
    attempts = [versioned.begin(spark, str(tmp_path), 1) for _ in range(2)]
    for attempt in attempts:
        attempt.write(spark.range(3), "ids")
        attempt.commit()
    assert versioned.committed_runs(spark, str(tmp_path)) == [1]
    assert versioned.all_appended(spark, str(tmp_path), "ids", spark.range(1).schema).count() == 3


def test_outliers_of_a_long_history(spark):
    usual = spark.range(5000).select(F.lit(1).cast("long").alias("instrument_id"), F.timestamp_seconds(F.col("id") + 10**9).alias("inspected_at"),
                                     (F.col("id") % 10).cast("double").alias("reading"))
    flagged = reading_anomaly_flags(usual.unionByName(inspections(spark, (1, 1, 500.0)))).collect()
    assert [(r["reading"], r["flag"]) for r in flagged] == [(500.0, "outlier")]
