"""Audits of the delivery log, the photo catalogue and the photo store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piezoflow.functions.photos import photo_id_of_file
from piezoflow.functions.text import clean_text


def _success(status: Column) -> Column:
    return status.between(200, 299)


def delivery_outcomes(webhook_log: DataFrame) -> DataFrame:
    """Per batch of the webhook log: attempts, whether any succeeded, the first
    success and the latest attempt's status and error (latest by attempted_at,
    then attempt_id). One partial aggregate per batch key."""
    ok = _success(F.col("http_status"))
    latest = F.max_by(F.struct("http_status", "error"), F.struct("attempted_at", "attempt_id"))
    agg = webhook_log.groupBy("stream_id", "batch_seq").agg(
        F.count("*").alias("attempts"),
        F.coalesce(F.max(ok), F.lit(False)).alias("delivered"),
        F.min(F.when(ok, F.col("attempted_at"))).alias("first_success_at"),
        latest.alias("_last"))
    return agg.select("stream_id", "batch_seq", "attempts", "delivered", "first_success_at",
                      F.col("_last.http_status").alias("last_status"),
                      F.col("_last.error").alias("last_error"))


def webhook_failure_summary(webhook_log: DataFrame) -> DataFrame:
    """Per UTC day of attempted_at: attempts, successes, HTTP errors and
    attempts that got no response."""
    status = F.col("http_status")
    return webhook_log.groupBy(F.to_date("attempted_at").alias("day")).agg(
        F.count("*").alias("attempts"),
        F.count(F.when(_success(status), 1)).alias("ok"),
        F.count(F.when(status.isNotNull() & ~_success(status), 1)).alias("http_errors"),
        F.count(F.when(status.isNull(), 1)).alias("no_response"))


def undelivered_batches(batches: DataFrame, webhook_log: DataFrame) -> DataFrame:
    """Enriched batches with no successful attempt, unchanged, with their
    attempt count and latest error."""
    outcomes = delivery_outcomes(webhook_log).select(
        "stream_id", "batch_seq", "attempts", "delivered", "last_error")
    joined = batches.join(outcomes, on=["stream_id", "batch_seq"], how="left")
    return (joined.where(F.col("delivered").isNull() | ~F.col("delivered"))
            .select("stream_id", "batch_seq", "flush_ts", "payload",
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    "last_error"))


def catalog_store_audit(catalog: DataFrame, store_ids: DataFrame) -> DataFrame:
    """Ids catalogued without a stored file, and stored photos never catalogued."""
    cat = (catalog.groupBy(photo_id_of_file(F.col("file_name")).alias("photo_id"))
           .agg(F.count("*").alias("catalog_rows")))
    store = store_ids.select("photo_id", F.lit(True).alias("_stored")).distinct()
    both = cat.join(store, on="photo_id", how="full_outer")
    issue = (F.when(F.col("_stored").isNull(), "missing_file")
             .when(F.col("catalog_rows").isNull(), "uncatalogued"))
    return (both.where(issue.isNotNull())
            .select("photo_id", issue.alias("issue"),
                    F.coalesce("catalog_rows", F.lit(0)).cast("long").alias("catalog_rows")))


def catalog_reuploads(catalog: DataFrame) -> DataFrame:
    """Files catalogued two or more times, with their distinct instrument codes."""
    agg = catalog.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.sort_array(F.collect_set("instrument_code")).alias("codes"))
    return (agg.where(F.col("rows") >= 2)
            .withColumn("conflicting", F.size(F.filter("codes", lambda c: c != 0)) > 1))


def instrument_photo_counts(catalog: DataFrame, instruments: DataFrame) -> DataFrame:
    """Catalogued photos per instrument code, with the decoded name when the
    code is in the register."""
    counts = catalog.groupBy("instrument_code").agg(
        F.count("*").alias("photo_rows"), F.countDistinct("file_name").alias("distinct_files"))
    register = (instruments.select("instrument_id", "name").dropDuplicates(["instrument_id"])
                .select(F.col("instrument_id").alias("instrument_code"),
                        clean_text(F.col("name")).alias("name"), F.lit(True).alias("_known")))
    joined = counts.join(register, on="instrument_code", how="left")
    return joined.select("instrument_code", "photo_rows", "distinct_files",
                         F.coalesce("_known", F.lit(False)).alias("in_register"), "name")


def stored_photo_ids(photo_store: DataFrame) -> DataFrame:
    """Stored ids with their time and size; only the id, time and byte length
    leave the scan."""
    return photo_store.select("photo_id", "stored_at",
                              F.length("content").cast("long").alias("n_bytes"))
