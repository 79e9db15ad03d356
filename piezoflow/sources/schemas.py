"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring it) keeps scans cheap and
makes a drifting extract fail loudly rather than silently change types.
"""

from pyspark.sql import types as T

# Instrument register, extracted raw from the legacy database. Text columns
# keep the legacy Windows-1252 bytes; they are decoded by functions.text.
INSTRUMENTS = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("tag", T.BinaryType()),
    T.StructField("name", T.BinaryType()),
    T.StructField("type", T.BinaryType()),
    T.StructField("status", T.BinaryType()),
    T.StructField("company_id", T.LongType()),
])

# History of the register's type, status and company, one row per recorded change.
INSTRUMENT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("instrument_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("type", T.BinaryType()),
    T.StructField("status", T.BinaryType()),
    T.StructField("company_id", T.LongType()),
])

# Inspection history: one row per recorded reading of an instrument.
INSPECTIONS = T.StructType([
    T.StructField("instrument_id", T.LongType()),
    T.StructField("inspected_at", T.TimestampType()),
    T.StructField("reading", T.DoubleType()),
])

# Landed broker message log.
MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Photos already stored, keyed by the id their file is named after.
PHOTO_STORE = T.StructType([
    T.StructField("photo_id", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

# Append-only photo catalogue.
PHOTO_CATALOG = T.StructType([
    T.StructField("instrument_code", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("full_url", T.StringType()),
])

# Earlier webhook delivery attempts.
WEBHOOK_LOG = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

SCHEMAS = {
    "instruments": INSTRUMENTS,
    "instrument_changes": INSTRUMENT_CHANGES,
    "inspections": INSPECTIONS,
    "messages": MESSAGES,
    "photo_store": PHOTO_STORE,
    "photo_catalog": PHOTO_CATALOG,
    "webhook_log": WEBHOOK_LOG,
}
