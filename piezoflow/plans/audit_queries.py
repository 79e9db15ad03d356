"""Audit queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from piezoflow.operators import audit
from piezoflow.plans.reconcile_queries import reconciled_batches
from piezoflow.sources.tables import (read_instruments, read_photo_catalog, read_photo_store,
                                      read_webhook_log, scan_photo_ids)


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch in the webhook log: attempts and whether it was delivered."""
    return audit.delivery_outcomes(read_webhook_log(spark, data_dir))


def webhook_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery health."""
    return audit.webhook_failure_summary(read_webhook_log(spark, data_dir))


def undelivered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched batches still awaiting a successful delivery."""
    return audit.undelivered_batches(reconciled_batches(spark, data_dir),
                                     read_webhook_log(spark, data_dir))


def catalog_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries without a file and files without a catalogue entry."""
    return audit.catalog_store_audit(read_photo_catalog(spark, data_dir),
                                     scan_photo_ids(spark, data_dir))


def catalog_reuploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files catalogued more than once."""
    return audit.catalog_reuploads(read_photo_catalog(spark, data_dir))


def instrument_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued photos per instrument."""
    return audit.instrument_photo_counts(read_photo_catalog(spark, data_dir),
                                         read_instruments(spark, data_dir))


def stored_photo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored photo ids with time and size."""
    return audit.stored_photo_ids(read_photo_store(spark, data_dir))
