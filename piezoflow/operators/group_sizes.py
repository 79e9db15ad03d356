"""Sizes of the published instrument groups on every day, from the register's change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from piezoflow.functions.text import clean_text, status_equals
from piezoflow.operators.history import CUTOFF_HOUR, PUBLICATION_TZ, cutoff_utc, visible_day
from piezoflow.operators.snapshot import DEFAULT_COMPANY, DEFAULT_STATUS, DEFAULT_TYPE, group_type


def daily_snapshot_groups(changes: DataFrame, first_day: dt.date, last_day: dt.date, status: str = DEFAULT_STATUS,
                          company: int = DEFAULT_COMPANY, default_type: str = DEFAULT_TYPE, tz: str = PUBLICATION_TZ,
                          hour: int = CUTOFF_HOUR) -> DataFrame:
    """Per day and published group: its instruments, and those that came from another group.

    Of an instrument's changes, only the last one before each daily cutoff matters,
    and its state holds until the next one. A group's size is the running sum of the
    instruments that enter and leave it, so instruments are never expanded to days.
    """
    before_first = first_day - dt.timedelta(days=1)
    day = F.greatest(visible_day(F.col("changed_at"), tz, hour), F.lit(before_first))
    published = status_equals(F.col("state.status"), status) & (F.col("state.company_id") == company)
    states = (changes.where(F.col("changed_at") <= cutoff_utc(last_day, tz, hour))
              .groupBy("instrument_id", day.alias("day"))
              .agg(F.max_by(F.struct("type", "status", "company_id"), F.struct("changed_at", "change_id")).alias("state"))
              .select("instrument_id", "day", F.when(published, group_type(clean_text(F.col("state.type")), default_type))
                      .alias("group_type")))
    # No more rows for an instrument than the range has days.
    earlier = F.lag("group_type").over(Window.partitionBy("instrument_id").orderBy("day"))
    moves = states.withColumn("left", earlier).where(~F.col("group_type").eqNullSafe(F.col("left")))
    moved = F.col("left").isNotNull() & (F.col("day") >= F.lit(first_day))
    steps = (moves.select("day", F.explode(F.array(
        F.struct(F.col("group_type").alias("group_type"), F.lit(1).alias("step"), moved.cast("int").alias("moved")),
        F.struct(F.col("left").alias("group_type"), F.lit(-1).alias("step"), F.lit(0).alias("moved")))).alias("s"))
        .select("day", "s.*").where(F.col("group_type").isNotNull())
        .groupBy("group_type", "day").agg(F.sum("step").alias("step"), F.sum("moved").alias("moved")))
    order = Window.partitionBy("group_type").orderBy("day")
    sizes = steps.select("group_type", "day", "moved", F.sum("step").over(order).alias("item_count"),
                         F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(last_day)).alias("until"))
    return (sizes.where("item_count > 0")
            .select("group_type", "day", "moved", "item_count", F.explode(F.sequence("day", "until")).alias("snapshot_day"))
            .where(F.col("snapshot_day") >= F.lit(first_day))
            .select("snapshot_day", "group_type", "item_count",
                    F.when(F.col("snapshot_day") == F.col("day"), F.col("moved")).otherwise(0).cast("long").alias("moved_in")))
