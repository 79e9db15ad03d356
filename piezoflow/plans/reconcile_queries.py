"""Reconciliation queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from piezoflow.operators import reconcile as rc
from piezoflow.operators import reconcile_reports as rep
from piezoflow.plans import reconcile_flow as flow
from piezoflow.plans.pending import advance_pending, pending_steps, pending_uploads
from piezoflow.session import new_work_dir
from piezoflow.sinks.versioned import append_new, write_and_read
from piezoflow.sources.tables import (read_instruments, read_messages, read_photo_store,
                                      scan_photo_ids)


def _flow(spark: SparkSession, data_dir: str) -> flow.ReconcileFlow:
    return flow.reconcile_flow(read_messages(spark, data_dir), scan_photo_ids(spark, data_dir))


def explode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading of every delivered batch."""
    return _flow(spark, data_dir).readings.select(
        "stream_id", "batch_seq", "category", "cat_pos", "pos", "reading_id", "instrument_code",
        "own_image", "has_inline_photo")


def match_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that consumed a new photo upload."""
    return _flow(spark, data_dir).matches


def match_stored_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without a new photo whose id is already stored."""
    return _flow(spark, data_dir).stored


def pending_photos(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Uploads still unclaimed at the end of the log, kept below ``target`` for the next run."""
    target = target or new_work_dir(spark, "pending")
    advance_pending(spark, read_messages(spark, data_dir), scan_photo_ids(spark, data_dir), target)
    return pending_uploads(spark, target)


def photo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name and public URL per reading id."""
    return rc.photo_urls(_flow(spark, data_dir).readings)


def resolve_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's final image and its source."""
    return _flow(spark, data_dir).resolved.select(*rc.READING_KEY, "source", "image_url")


def reconciled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered reading with its matched photo, source and image URL."""
    return flow.reconciled_readings(_flow(spark, data_dir))


def patch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading object rewritten with its image path and without 'foto'."""
    return _flow(spark, data_dir).patched.select(*rc.READING_KEY, "reading_json")


def nest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's category lists rebuilt from patched readings."""
    return _flow(spark, data_dir).nested


def reconciled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched batches, ready for delivery."""
    return _flow(spark, data_dir).batches


def append_photo_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Catalogue rows of the consumed uploads; the table below ``target`` gets each upload once."""
    rows = flow.catalog_rows(_flow(spark, data_dir))
    return append_new(rows, target or new_work_dir(spark, "catalog"), "catalog", ["photo_seq"])


def store_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The photo store after reconciliation, written as a table."""
    rows = flow.final_store(_flow(spark, data_dir), read_photo_store(spark, data_dir))
    return write_and_read(rows, new_work_dir(spark, "photo_store"), "photo_store")


def photo_match_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each consumed upload waited for its batch's flush."""
    return rep.photo_match_latency(_flow(spark, data_dir))


def photo_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store writes that replaced an existing photo."""
    return rep.photo_overwrites(_flow(spark, data_dir), scan_photo_ids(spark, data_dir))


def expired_pending_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending uploads older than seven days before the last message."""
    return rep.expired_pending_photos(_flow(spark, data_dir), read_messages(spark, data_dir))


def image_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of reconciled readings per stream and image source."""
    return rep.image_source_counts(_flow(spark, data_dir))


def readings_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered readings with a missing or null id."""
    return rep.readings_without_id(_flow(spark, data_dir))


def unknown_instrument_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered readings that cannot be tied to a registered instrument."""
    return rep.unknown_instrument_readings(_flow(spark, data_dir), read_instruments(spark, data_dir))


def approx_distinct_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reading and photo ids per stream and day."""
    return rep.approx_distinct_reading_ids(_flow(spark, data_dir))


def carry_over_photos(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Pending photos before and after each burst; the state below ``target`` goes on from the last run."""
    target = target or new_work_dir(spark, "carry_over")
    advance_pending(spark, read_messages(spark, data_dir), scan_photo_ids(spark, data_dir), target)
    return pending_steps(spark, target)
