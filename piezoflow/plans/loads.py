"""Loading the raw register and inspection extracts into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from piezoflow.operators.field_readings import HISTORY_KEY, check_field_readings
from piezoflow.operators.reconcile import READING_KEY
from piezoflow.operators.snapshot import REGISTER_COLUMNS
from piezoflow.session import materialize
from piezoflow.sinks import monthly, versioned
from piezoflow.sources.schemas import INSPECTIONS, INSTRUMENTS

INSPECTION_TABLE_SCHEMA = T.StructType(INSPECTIONS.fields + [T.StructField("copies", T.LongType())])
INSPECTION_KEY = INSPECTIONS.fieldNames()
INSPECTION_LOG_SCHEMA = T.StructType(INSPECTION_TABLE_SCHEMA.fields + [T.StructField("run_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(INSTRUMENTS.fields + [T.StructField("reason", T.StringType())])


def load_instruments(spark: SparkSession, extract: DataFrame, root: str, run_id: int) -> DataFrame:
    """Validate the register extract and replace the register table.

    Rows with a null instrument_id are quarantined; copies collapse to one
    row per instrument_id; the new register replaces the old one in a single
    commit, so readers see either the old or the new table.
    """
    attempt = versioned.begin(spark, root, run_id)
    if attempt is not None:
        rows = extract.select(*REGISTER_COLUMNS)
        bad = rows.where(F.col("instrument_id").isNull()).withColumn("reason", F.lit("null_instrument_id"))
        good = rows.where(F.col("instrument_id").isNotNull()).dropDuplicates(["instrument_id"])
        attempt.write(good, "register")
        attempt.write(bad, "quarantine")
        attempt.commit()
    return versioned.latest_table(spark, root, "register", INSTRUMENTS)


def inspection_table(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The loaded inspections: of each key, the row of the latest run that wrote it."""
    log = versioned.all_appended(spark, root, "inspections", INSPECTION_LOG_SCHEMA, before=before)
    return log.groupBy(*INSPECTION_KEY).agg(F.max(F.struct("run_id", "copies"))["copies"].alias("copies"))


def load_inspections(spark: SparkSession, extract: DataFrame, root: str, run_id: int) -> DataFrame:
    """Merge an inspection extract into the inspection table without duplicates.

    Each distinct (instrument_id, inspected_at, reading) is one row with the
    number of copies the extract held (nulls compare equal). Rows of the
    extract replace rows with the same key; other rows stay. Only rows that are new
    or changed are written, so loading the same extract again, in any order, adds
    nothing; a stopped load is simply repeated under the same run id.
    """
    attempt = versioned.begin(spark, root, run_id)
    if attempt is not None:
        fresh = extract.groupBy(*INSPECTION_KEY).agg(F.count("*").alias("copies"))
        loaded = inspection_table(spark, root, before=run_id)
        same = [loaded[c].eqNullSafe(fresh[c]) for c in INSPECTION_TABLE_SCHEMA.fieldNames()]
        attempt.write(fresh.join(loaded, on=same, how="left_anti").withColumn("run_id", F.lit(run_id).cast("long")),
                      "inspections")
        attempt.commit()
    return inspection_table(spark, root, before=run_id + 1)


def merge_field_readings(inspections: DataFrame, readings: DataFrame, instruments: DataFrame, root: str) -> list[str]:
    """Merge inspections and delivered field readings into the history below ``root``.

    Readings without a known instrument, a number or a real time go to the
    quarantine instead. Repeating a merge writes nothing; returns the months written.
    """
    checked = materialize(check_field_readings(readings, instruments), "field-readings")
    usable = checked.where("reason is null").select(*HISTORY_KEY, F.lit(False).alias("in_history"), F.lit(True).alias("in_field"))
    held = inspections.select(*HISTORY_KEY, F.lit(True).alias("in_history"), F.lit(False).alias("in_field"))
    changed = monthly.merge_history(held.unionByName(usable), f"{root}/history")
    versioned.append_new(checked.where("reason is not null"), f"{root}/quarantine", "readings", READING_KEY)
    return changed
