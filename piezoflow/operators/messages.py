"""From a landed broker message log to bursts, batches and photos.

The service subscribes to one readings topic and one photo subtree. Each
accepted message restarts a quiet-period timer; when it expires the burst is
flushed: the last readings batch of the burst is reconciled with the photos.
Here the timer is a sessionization: per stream, a new burst starts when the
previous accepted message is more than ``gap`` older.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piezoflow.functions.json import PARSE_OPTIONS, is_falsy, parse_single_value, parse_text, text_value_type
from piezoflow.functions.photos import decode_base64
from piezoflow.operators.scan import DEFAULT_CHUNK_SECONDS, time_chunk

READINGS_TOPIC = "obra/campo/leituras"
PHOTO_ROOT = "obra/campo/fotos"
OWN_OUTPUT_PREFIX = "obra/saida/piezometro"
GAP_SECONDS = 2

MESSAGE_COLUMNS = ["seq", "stream_id", "ts", "topic", "payload"]


def read_subscribed(messages: DataFrame, readings_topic: str = READINGS_TOPIC,
                    photo_root: str = PHOTO_ROOT) -> DataFrame:
    """Messages of the subscribed topics: the exact readings topic and the whole
    photo subtree (its root included). Matching is exact and case-sensitive."""
    topic = F.col("topic")
    return messages.where((topic == readings_topic) | (topic == photo_root)
                          | topic.startswith(photo_root + "/"))


def drop_own_output(messages: DataFrame, prefix: str = OWN_OUTPUT_PREFIX) -> DataFrame:
    """Remove messages whose topic starts with the service's own output prefix."""
    return messages.where(~F.col("topic").startswith(prefix))


def route_messages(messages: DataFrame, readings_topic: str = READINGS_TOPIC,
                   photo_root: str = PHOTO_ROOT,
                   own_prefix: str = OWN_OUTPUT_PREFIX) -> DataFrame:
    """Subscribed, non-own messages with their kind and photo id.

    'leituras' anywhere in the topic makes a readings batch (tested first);
    otherwise 'fotos' makes a photo, whose id is the last topic segment.
    """
    subscribed = drop_own_output(read_subscribed(messages, readings_topic, photo_root), own_prefix)
    topic = F.col("topic")
    kind = (F.when(topic.contains("leituras"), "readings")
            .when(topic.contains("fotos"), "photo"))
    return (subscribed.withColumn("kind", kind)
            .withColumn("photo_id", F.when(kind == "photo", F.substring_index(topic, "/", -1))))


def parse_messages(routed: DataFrame) -> DataFrame:
    """Parse every routed payload once.

    Adds ``value_type`` (null when the payload is not valid) and ``reject_reason``:
    'invalid_json' when the payload is not exactly one JSON value,
    'null_photo' for a photo whose payload is JSON null, otherwise null.
    """
    valid = parse_single_value(F.col("payload")).isNotNull()
    parsed = routed.withColumn("value_type", F.when(valid, text_value_type(F.col("payload"))))
    reason = (F.when(F.col("value_type").isNull(), "invalid_json")
              .when((F.col("kind") == "photo") & (F.col("value_type") == "null"), "null_photo"))
    return parsed.withColumn("reject_reason", reason)


def judge_payloads(parsed: DataFrame) -> DataFrame:
    """What later stages have to know about accepted payloads, so that they can do without them.

    Readings get an ``outcome``: 'batch', 'cancelled' (falsy payload) or 'invalid'.
    Photos get ``n_bytes``, the size of their image, null without a valid one.
    """
    accepted = F.col("reject_reason").isNull()
    payload = F.col("payload")
    outcome = (F.when(is_falsy(parse_text(payload), F.col("value_type")), "cancelled")
               .when(valid_campo(parse_text(payload), _campo_categories(payload)), "batch")
               .otherwise("invalid"))
    return (parsed.withColumn("outcome", F.when(accepted & (F.col("kind") == "readings"), outcome))
            .withColumn("n_bytes", F.when(accepted & (F.col("kind") == "photo"), F.length(photo_content(payload)))))


def accepted_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def sessionize(accepted: DataFrame, gap_seconds: int = GAP_SECONDS,
               chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Give every accepted message its burst: ``burst_first_seq`` and
    ``burst_first_ts`` of the message that opened it.

    Per stream, ordered by (ts, seq), a burst starts when the gap to the
    previous accepted message exceeds ``gap_seconds``; exactly the gap
    continues the burst, and bursts have no length limit.

    A hot stream is split into time chunks. Inside a (stream, chunk) window,
    every row but the chunk's first knows whether it starts a burst from the
    row before it. One small per-chunk summary (first row, last ts, last local
    start) then decides each chunk's first row from the previous chunk's last
    ts and carries the latest start across chunks; a join hands it back.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    start = F.struct(F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    w = Window.partitionBy("stream_id", "_chunk").orderBy("ts", "seq")
    df = accepted.withColumn("_chunk", time_chunk(F.col("ts"), chunk_seconds))
    df = df.withColumn("_prev_ts", F.lag("ts").over(w))
    df = df.withColumn("_local_start", F.when(F.col("ts") > F.col("_prev_ts") + gap, start))
    df = df.withColumn("_local_last", F.last("_local_start", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary = df.groupBy("stream_id", "_chunk").agg(
        F.min(F.struct("ts", "seq")).alias("_first"),
        F.max("ts").alias("_max_ts"),
        F.max_by("_local_start", F.when(F.col("_local_start").isNotNull(),
                                        F.struct("ts", "seq"))).alias("_chunk_local_last"))
    cw = Window.partitionBy("stream_id").orderBy("_chunk")
    prev_max = F.lag("_max_ts").over(cw)
    first_start = F.struct(F.col("_first.seq").alias("seq"), F.col("_first.ts").alias("ts"))
    summary = summary.withColumn(
        "_first_start", F.when(prev_max.isNull() | (F.col("_first.ts") > prev_max + gap), first_start))
    summary = summary.withColumn(
        "_chunk_last", F.coalesce("_chunk_local_last", "_first_start"))
    summary = summary.withColumn("_carry", F.last("_chunk_last", ignorenulls=True).over(
        cw.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select("stream_id", "_chunk", "_first_start", "_carry")

    out = df.join(summary, on=["stream_id", "_chunk"], how="left")
    burst = F.coalesce("_local_last", "_first_start", "_carry")
    return (out.withColumn("burst_first_seq", burst["seq"])
            .withColumn("burst_first_ts", burst["ts"])
            .drop("_chunk", "_prev_ts", "_local_start", "_local_last", "_first_start", "_carry"))


def flush_time(last_ts: Column, gap_seconds: int = GAP_SECONDS) -> Column:
    return last_ts + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")


def message_bursts(sessionized: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per burst with its bounds, flush time and message counts."""
    last = F.max(F.struct("ts", "seq"))
    agg = sessionized.groupBy("stream_id", F.col("burst_first_seq").alias("first_seq")).agg(
        F.first("burst_first_ts").alias("first_ts"),
        last.alias("_last"),
        F.count("*").alias("message_count"),
        F.count(F.when(F.col("kind") == "readings", 1)).alias("readings_count"),
        F.count(F.when(F.col("kind") == "photo", 1)).alias("photo_count"))
    return agg.select(
        "stream_id", "first_seq", F.col("_last.seq").alias("last_seq"), "first_ts",
        F.col("_last.ts").alias("last_ts"), flush_time(F.col("_last.ts"), gap_seconds).alias("flush_ts"),
        "message_count", "readings_count", "photo_count")


def _campo_categories(payload: Column) -> Column:
    """Categories of a batch's 'Campo' object, in document order."""
    return F.from_json(payload, "struct<Campo: map<string, variant>>", PARSE_OPTIONS)["Campo"]


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def valid_campo(value: Column, categories: Column) -> Column:
    """A batch is an object whose 'Campo' is an object and every category is
    null or a list of objects."""
    campo_is_object = _is_object(F.try_variant_get(value, "$.Campo", "variant"))

    def category_ok(v: Column) -> Column:
        schema = F.schema_of_variant(v)
        elems = F.try_variant_get(v, "$", "array<variant>")
        return (schema == "VOID") | (schema.startswith("ARRAY")
                                     & F.forall(elems, lambda e: _is_object(e)))

    return (campo_is_object & categories.isNotNull()
            & F.forall(F.map_values(categories), category_ok))


def deciding_batches(sessionized: DataFrame) -> DataFrame:
    """Per burst with readings, the readings message with the greatest seq and
    its outcome."""
    readings = sessionized.where(F.col("kind") == "readings")
    picked = readings.groupBy("stream_id", "burst_first_seq").agg(
        F.max_by(F.struct("seq", "ts", "topic", "outcome"), F.col("seq")).alias("d"))
    return picked.select("stream_id", "burst_first_seq", "d.*")


def burst_batches(deciders: DataFrame, bursts: DataFrame, payloads: DataFrame) -> DataFrame:
    """One delivered batch per burst whose deciding readings message is valid.

    Only these messages fetch their payload from ``payloads`` (seq, payload)."""
    batches = (deciders.where(F.col("outcome") == "batch").join(payloads, on="seq")
               .withColumn("categories", _campo_categories(F.col("payload"))))
    lists = F.map_values(F.col("categories"))
    reading_count = F.aggregate(
        lists, F.lit(0),
        lambda acc, v: acc + F.coalesce(F.size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0)))
    flush = bursts.select("stream_id", F.col("first_seq").alias("burst_first_seq"),
                          F.col("first_ts").alias("burst_first_ts"), "flush_ts")
    return (batches.join(flush, on=["stream_id", "burst_first_seq"], how="inner")
            .select("stream_id", F.col("seq").alias("batch_seq"), "burst_first_seq", "flush_ts",
                    "burst_first_ts",
                    F.size("categories").cast("int").alias("category_count"),
                    reading_count.cast("int").alias("reading_count"),
                    "payload"))


def photo_content(payload: Column) -> Column:
    """Decoded bytes of a photo message, null when its payload is no object
    with a valid base64 image in 'fotoBase64'."""
    field = F.try_variant_get(parse_text(payload), "$.fotoBase64", "variant")
    text = F.when(F.schema_of_variant(field) == "STRING",
                  F.try_variant_get(field, "$", "string"))
    return F.when(text_value_type(payload) == "object", decode_base64(text))


def valid_uploads(sessionized: DataFrame) -> DataFrame:
    """Photo messages with a valid image, without its bytes."""
    return (sessionized.where((F.col("kind") == "photo") & F.col("n_bytes").isNotNull())
            .select("seq", "stream_id", "ts", "photo_id", "n_bytes", "burst_first_seq", "burst_first_ts"))


def decode_photos(uploads: DataFrame, payloads: DataFrame, seq: str = "seq") -> DataFrame:
    """``uploads`` with the ``content`` of the photo message that ``seq`` names.

    Only these messages fetch their payload from ``payloads`` (seq, payload)."""
    return (uploads.join(payloads.withColumnRenamed("seq", seq), on=seq)
            .withColumn("content", photo_content(F.col("payload"))).drop("payload"))


def last_photo_per_id(sessionized: DataFrame) -> DataFrame:
    """Per (stream, burst, photo id): the latest upload and how many came."""
    photos = sessionized.where(F.col("kind") == "photo")
    return photos.groupBy("stream_id", "burst_first_seq", "photo_id").agg(
        F.max("seq").alias("photo_seq"),
        F.max_by("ts", "seq").alias("photo_ts"),
        F.count("*").alias("upload_count"))


def rejected_messages(parsed: DataFrame, sessionized: DataFrame, deciders: DataFrame) -> DataFrame:
    """Every routed message set aside, with exactly one reason."""
    cols = ["seq", "stream_id", "ts", "topic"]
    parse_rejects = (parsed.where(F.col("reject_reason").isNotNull())
                     .select(*cols, F.col("reject_reason").alias("reason")))
    photo_rejects = (sessionized.where((F.col("kind") == "photo") & F.col("n_bytes").isNull())
                     .select(*cols, F.lit("invalid_photo").alias("reason")))
    batch_rejects = (deciders.where(F.col("outcome") == "invalid")
                     .select(*cols, F.lit("invalid_batch").alias("reason")))
    return parse_rejects.unionByName(photo_rejects).unionByName(batch_rejects)
