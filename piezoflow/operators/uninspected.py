"""Periods in which a published instrument went too long without an inspection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piezoflow.functions.text import status_equals
from piezoflow.operators.snapshot import DEFAULT_COMPANY, DEFAULT_STATUS


def _turns(states: DataFrame, keys: list[str]) -> DataFrame:
    """The states that differ from the one before, and the first."""
    before = F.lag("published").over(Window.partitionBy(*keys).orderBy("changed_at"))
    return states.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("published"))).drop("before")


def published_stays(changes: DataFrame, end: dt.datetime, status: str = DEFAULT_STATUS,
                    company: int = DEFAULT_COMPANY) -> DataFrame:
    """Each instrument's longest unbroken times of being published, cut off at ``end`` (UTC).

    Of several changes at one instant the one with the greatest number holds. Changes that
    leave the instrument published, or unpublished, are dropped month by month first.
    """
    published = F.coalesce(status_equals(F.col("status"), status) & (F.col("company_id") == company), F.lit(False))
    cut = F.lit(end.replace(tzinfo=dt.timezone.utc))
    states = (changes.where(F.col("changed_at") < cut).groupBy("instrument_id", "changed_at")
              .agg(F.max_by(published, "change_id").alias("published"))
              .withColumn("month", F.date_trunc("month", "changed_at")))
    turns = _turns(_turns(states, ["instrument_id", "month"]), ["instrument_id"])
    until = F.lead("changed_at").over(Window.partitionBy("instrument_id").orderBy("changed_at"))
    return (turns.select("instrument_id", "published", F.col("changed_at").alias("from_at"),
                         F.coalesce(until, cut).alias("to_at"))
            .where("published").drop("published"))


def uninspected_periods(changes: DataFrame, inspections: DataFrame, end: dt.datetime, limit_days: int = 90) -> DataFrame:
    """Pieces of published time longer than ``limit_days`` without any inspection.

    Inspections less than the limit apart cannot bound such a piece. So only the first and
    last of each span of that length are kept, which leaves an instrument a few rows however
    often it was inspected.
    """
    limit = limit_days * 86_400
    span = F.floor(F.unix_seconds("inspected_at") / limit)
    spans = (inspections.where(F.col("inspected_at").isNotNull()).groupBy("instrument_id", span.alias("span"))
             .agg(F.min("inspected_at").alias("first"), F.max("inspected_at").alias("last")))
    following = F.lead("first").over(Window.partitionBy("instrument_id").orderBy("span"))
    # Before the first inspection and after the last, a gap is open on one side (null).
    gaps = spans.select("instrument_id", F.col("last").alias("after"), following.alias("before")).unionByName(
        spans.groupBy("instrument_id").agg(F.lit(None).cast("timestamp").alias("after"), F.min("first").alias("before")))
    # greatest and least skip nulls, so an instrument without inspections keeps its whole stays.
    pieces = published_stays(changes, end).join(gaps, "instrument_id", "left").select(
        "instrument_id", F.greatest("from_at", "after").alias("from_at"), F.least("to_at", "before").alias("to_at"))
    length = F.unix_micros("to_at") - F.unix_micros("from_at")
    return pieces.where(length > limit * 1_000_000).select(
        "instrument_id", "from_at", "to_at", F.floor(length / 86_400_000_000).cast("int").alias("days"),
        (F.col("to_at") == F.lit(end.replace(tzinfo=dt.timezone.utc))).alias("still_open"))
