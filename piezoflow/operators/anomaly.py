"""Implausible inspection readings, judged against each instrument's history.

Robust statistics per instrument (median and median absolute deviation, from
mergeable quantile sketches) describe its usual level. A reading is flagged
when it is a known sentinel, when its date is a sentinel or in the future, or
when it lies further than ``k`` scaled deviations from the median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTINEL_READING = -9999.0
SENTINEL_DATE = "1899-12-30"
MAD_SCALE = 1.4826
# For histories in which over half the readings are equal: scales the mean deviation.
MEAN_SCALE = 1.2533
# Parts into which an instrument's history is dealt while its deviations are taken.
PARTS = 32


def reading_anomaly_flags(inspections: DataFrame, k: float = 5.0, accuracy: int = 10000,
                          as_of=None) -> DataFrame:
    """One row per flagged inspection row: instrument_id, inspected_at,
    reading, the instrument's median and scaled deviation, the robust score
    and the flag ('sentinel_value', 'sentinel_date', 'future_date',
    'outlier')."""
    usable = F.col("reading").isNotNull() & (F.col("reading") != SENTINEL_READING)
    base = inspections.where(usable)
    med = base.groupBy("instrument_id").agg(
        F.percentile_approx("reading", 0.5, accuracy).alias("median"))
    # Grouping by instrument right after a join on it would keep a long history in one task.
    part = F.pmod(F.xxhash64("inspected_at", "reading"), F.lit(PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    dev = (base.withColumn("part", part).join(med.withColumn("part", parts), on=["instrument_id", "part"])
           .groupBy("instrument_id", "median")
           .agg(F.percentile_approx(F.abs(F.col("reading") - F.col("median")), 0.5, accuracy).alias("mad"),
                F.avg(F.abs(F.col("reading") - F.col("median"))).alias("mean_dev")))
    scale = F.when(F.col("mad") > 0, F.col("mad") * MAD_SCALE).otherwise(F.col("mean_dev") * MEAN_SCALE)
    stats = dev.select("instrument_id", "median", scale.alias("scale"))
    now = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    rows = inspections.join(stats, on="instrument_id", how="left")
    score = F.when(F.col("scale") > 0,
                   F.abs(F.col("reading") - F.col("median")) / F.col("scale"))
    flag = (F.when(F.col("reading") == SENTINEL_READING, "sentinel_value")
            .when(F.to_date("inspected_at") == F.lit(SENTINEL_DATE).cast("date"), "sentinel_date")
            .when(F.col("inspected_at") > now, "future_date")
            .when(score > k, "outlier"))
    return (rows.withColumn("score", score).withColumn("flag", flag)
            .where(F.col("flag").isNotNull())
            .select("instrument_id", "inspected_at", "reading", "median", "scale", "score", "flag"))
