"""History and quality queries over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from piezoflow.operators import anomaly, history
from piezoflow.sources.tables import read_inspections, read_instruments

# Day range of the published history: the months covered by the message log.
HISTORY_FIRST_DAY = dt.date(2025, 3, 1)
HISTORY_LAST_DAY = dt.date(2025, 4, 30)


def _spans(spark: SparkSession, data_dir: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return history.value_spans(read_instruments(spark, data_dir), read_inspections(spark, data_dir), first_day, last_day)


def daily_snapshot_history(spark: SparkSession, data_dir: str,
                           first_day: dt.date = HISTORY_FIRST_DAY,
                           last_day: dt.date = HISTORY_LAST_DAY) -> DataFrame:
    """The 06:00 snapshot items of every day in the range."""
    return history.daily_snapshot_history(_spans(spark, data_dir, first_day, last_day))


def snapshot_changes(spark: SparkSession, data_dir: str,
                     first_day: dt.date = HISTORY_FIRST_DAY,
                     last_day: dt.date = HISTORY_LAST_DAY) -> DataFrame:
    """Instruments whose latest inspection moved between consecutive days."""
    return history.snapshot_changes(_spans(spark, data_dir, first_day, last_day))


def reading_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection readings implausible for their instrument."""
    return anomaly.reading_anomaly_flags(read_inspections(spark, data_dir))
