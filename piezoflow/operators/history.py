"""Daily snapshot history: the 06:00 snapshot as it would have been published
on every day of a range, and the day-to-day changes.

Each inspection becomes visible on the first day whose cutoff (06:00 in the
publication time zone) is at or after it. Per instrument, the value can only
change on days where new inspections become visible, and since later visible
days hold strictly later inspections, each such day starts a new interval.
The history is therefore built from one aggregate per (instrument, visible
day) and expanded to days by a generator, never by pairing days with rows.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piezoflow.operators.snapshot import (DEFAULT_COMPANY, DEFAULT_STATUS, DEFAULT_TYPE,
                                          active_instruments, group_type)
from piezoflow.functions.text import clean_text

PUBLICATION_TZ = "America/Sao_Paulo"
CUTOFF_HOUR = 6


def cutoff_utc(day: dt.date, tz: str, hour: int):
    """The cutoff instant of ``day`` as a UTC literal, so the filter on it is
    pushed into the Parquet scan."""
    local = dt.datetime.combine(day, dt.time(hour), tzinfo=zoneinfo.ZoneInfo(tz))
    return F.lit(local.astimezone(dt.timezone.utc)).cast("timestamp")


def visible_day(ts, tz: str = PUBLICATION_TZ, hour: int = CUTOFF_HOUR):
    """First calendar day whose local cutoff is at or after ``ts``."""
    local = F.from_utc_timestamp(ts, tz)
    day = F.to_date(local)
    cutoff = F.to_timestamp(day) + F.expr(f"INTERVAL {int(hour)} HOURS")
    return F.when(local <= cutoff, day).otherwise(F.date_add(day, 1))


def value_intervals(inspections: DataFrame, first_day: dt.date, last_day: dt.date,
                    tz: str = PUBLICATION_TZ, hour: int = CUTOFF_HOUR) -> DataFrame:
    """Per instrument, the day intervals [from_day, to_day] over which its
    latest inspection and reading stay the same."""
    last_cutoff = cutoff_utc(last_day, tz, hour)
    dated = inspections.where(F.col("inspected_at").isNotNull()
                              & (F.col("inspected_at") <= last_cutoff))
    dated = dated.withColumn("from_day", F.greatest(visible_day(F.col("inspected_at"), tz, hour),
                                                    F.lit(first_day)))
    points = (dated.groupBy("instrument_id", "from_day")
              .agg(F.max(F.struct("inspected_at", "reading")).alias("best")))
    # One row per day on which the value changes: bounded by the day range.
    w = Window.partitionBy("instrument_id").orderBy("from_day")
    return points.select(
        "instrument_id", "from_day",
        F.coalesce(F.date_sub(F.lead("from_day").over(w), 1), F.lit(last_day)).alias("to_day"),
        F.col("best.inspected_at").alias("inspected_at"), F.col("best.reading").alias("reading"))


def value_spans(instruments: DataFrame, inspections: DataFrame, first_day: dt.date, last_day: dt.date,
                status: str = DEFAULT_STATUS, company: int | None = DEFAULT_COMPANY,
                default_type: str = DEFAULT_TYPE, tz: str = PUBLICATION_TZ, hour: int = CUTOFF_HOUR) -> DataFrame:
    """Per active instrument, spans of days that together cover the range, each
    with the latest inspection visible at its days' cutoffs (null when none).
    The register is not versioned."""
    active = active_instruments(instruments, status, company).select(
        "instrument_id", group_type(clean_text(F.col("type")), default_type).alias("group_type"))
    intervals = value_intervals(inspections, first_day, last_day, tz, hour)
    joined = active.join(intervals, on="instrument_id", how="left")
    # An instrument with nothing visible before its first interval (or at all)
    # gets a leading null interval.
    lead_in = (joined.groupBy("instrument_id", "group_type")
               .agg(F.min("from_day").alias("_first_from"))
               .where(F.col("_first_from").isNull() | (F.col("_first_from") > F.lit(first_day)))
               .select("instrument_id", "group_type", F.lit(first_day).alias("from_day"),
                       F.coalesce(F.date_sub("_first_from", 1), F.lit(last_day)).alias("to_day"),
                       F.lit(None).cast("timestamp").alias("inspected_at"),
                       F.lit(None).cast("double").alias("reading")))
    return joined.where(F.col("from_day").isNotNull()).unionByName(lead_in)


def daily_snapshot_history(spans: DataFrame) -> DataFrame:
    """One row per day and active instrument, from ``value_spans``."""
    return spans.select(F.explode(F.sequence("from_day", "to_day")).alias("snapshot_day"),
                        "instrument_id", "group_type", "inspected_at", "reading")


def snapshot_changes(spans: DataFrame) -> DataFrame:
    """Days after the first on which an instrument's latest inspection date or
    value differs from the previous day's (null equals null), from ``value_spans``.

    Values only change where a span starts, so days are never expanded.
    """
    w = Window.partitionBy("instrument_id").orderBy("from_day")
    before = F.lag(F.struct("inspected_at", "reading")).over(w)
    changed = (~F.col("inspected_at").eqNullSafe(F.col("before.inspected_at"))
               | ~F.col("reading").eqNullSafe(F.col("before.reading")))
    return (spans.withColumn("before", before).where(F.col("before").isNotNull() & changed)
            .select(F.col("from_day").alias("snapshot_day"), "instrument_id",
                    F.col("before.inspected_at").alias("prev_inspected_at"),
                    F.col("before.reading").alias("prev_reading"), "inspected_at", "reading"))
