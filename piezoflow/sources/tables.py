"""Readers for the Parquet tables of a data folder, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from piezoflow.session import table_path
from piezoflow.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def read_instrument_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instrument_changes")


def read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inspections")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def read_photo_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_store")


def read_photo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_catalog")


def read_webhook_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "webhook_log")


def scan_photo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored photo ids only; column pruning keeps the bytes unread."""
    return read_photo_store(spark, data_dir).select("photo_id")
