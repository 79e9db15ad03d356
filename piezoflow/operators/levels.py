"""Levels of all instruments on common dates, by interpolation between readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MISSING_VALUE = -9999.0
PERIOD = (dt.datetime(1900, 1, 1), dt.datetime(2025, 5, 1))


def _instant(moment: dt.datetime) -> Column:
    return F.lit(moment.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def levels_on_common_dates(inspections: DataFrame, missing: float = MISSING_VALUE,
                           period: tuple[dt.datetime, dt.datetime] = PERIOD) -> DataFrame:
    """Each instrument's level at the start of every month between its first and last reading.

    The readings next to the start of a month are the last one of an earlier month
    and the first one since. One aggregate therefore keeps two readings for each
    instrument and month, and the ordered step sees no more rows than there are
    months in ``period`` (UTC, end excluded), however often an instrument was read.
    Of several readings at one instant the largest counts.
    """
    value = F.col("reading")
    valid = (value != missing) & ~F.isnan(value) & (F.abs(value) != float("inf"))
    rows = inspections.where((F.col("inspected_at") >= _instant(period[0])) & (F.col("inspected_at") < _instant(period[1]))
                             & valid)
    at = F.unix_micros("inspected_at")
    by_month = (rows.groupBy("instrument_id", F.trunc("inspected_at", "month").alias("month"))
                .agg(F.min(F.struct(at.alias("at"), (-value).alias("minus"))).alias("first"),
                     F.max(F.struct(at.alias("at"), value.alias("level"))).alias("last")))
    order = Window.partitionBy("instrument_id").orderBy("month")
    spans = by_month.select("instrument_id", "month", F.col("first.at").alias("to_at"), (-F.col("first.minus")).alias("to_level"),
                            F.lag("month").over(order).alias("from_month"), F.lag("last").over(order).alias("from"))
    begun = F.unix_micros(F.col("month").cast("timestamp"))
    # An instrument's first month counts only if it starts with a reading.
    starts = F.when(F.col("from_month").isNotNull(), F.sequence(F.add_months("from_month", 1), "month", F.expr("INTERVAL 1 MONTH"))) \
        .when(F.col("to_at") == begun, F.array("month"))
    dates = spans.select("instrument_id", F.explode(starts).alias("month_start"), "from", "to_at", "to_level")
    now = F.unix_micros(F.col("month_start").cast("timestamp"))
    exact = F.col("to_at") == now
    gap = F.col("to_at") - F.col("from.at")
    between = F.col("from.level") + (F.col("to_level") - F.col("from.level")) * ((now - F.col("from.at")) / gap)
    return dates.select("instrument_id", "month_start", F.when(exact, F.col("to_level")).otherwise(between).alias("level"),
                        F.when(exact, 0.0).otherwise(gap / 86_400_000_000).alias("gap_days"))
