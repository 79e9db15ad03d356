"""Reconciliation: match photos to the readings of delivered batches.

Rules, per stream:

* batches are applied in flush order; a photo is pending from its upload until
  a reading with its id claims it, and a later upload of an id replaces its
  earlier pending ones;
* readings are visited in category document order, then list order; the first
  reading with an id takes the latest pending upload of that id ('new');
* otherwise a reading is 'stored' when the photo store already holds its id or
  an earlier batch (of any stream) or an earlier position of the same batch
  stored it; else 'carried' when it has its own non-empty image path; else
  'none'.

Consume-once matching looks sequential, but it is relational: per
(stream, id), photo and reading events are ordered by (burst, photos before
readings, seq, category, position). A reading is 'new' exactly when the event
just before it is a photo, and that photo is the upload it consumes. The
previous event comes from a chunked running scan, so a hot id is split across
tasks rather than sorted by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piezoflow.functions.json import PARSE_OPTIONS, id_text, instrument_code, json_value
from piezoflow.functions.photos import PHOTO_BASE_URL, photo_file_name, photo_url
from piezoflow.operators.scan import DEFAULT_CHUNK_SECONDS, running_last, time_chunk

READING_KEY = ["stream_id", "batch_seq", "cat_pos", "pos"]


def _field(r: Column, name: str) -> Column:
    return F.try_variant_get(r, f"$.{name}", "variant")


def explode_readings(batches: DataFrame) -> DataFrame:
    """One row per reading of every delivered batch.

    Keeps the category position in document order (``cat_pos``) and the list
    position (``pos``); null or empty categories give no row. ``reading`` is the
    reading object as a VARIANT, used later to patch it.
    """
    cats = batches.select(
        "stream_id", "batch_seq", "burst_first_seq", "burst_first_ts", "flush_ts",
        F.posexplode(F.from_json("payload", "struct<Campo: map<string, variant>>", PARSE_OPTIONS)["Campo"])
        .alias("cat_pos", "category", "_list"))
    rows = cats.select(
        "stream_id", "batch_seq", "burst_first_seq", "burst_first_ts", "flush_ts", "cat_pos", "category",
        F.posexplode(F.try_variant_get("_list", "$", "array<variant>")).alias("pos", "reading"))
    r = F.col("reading")
    own = _field(r, "caminho_imagem")
    own_schema = F.schema_of_variant(own)
    ident = _field(r, "id")
    return rows.select(
        "stream_id", "batch_seq", "burst_first_seq", "burst_first_ts", "flush_ts", "category",
        F.col("cat_pos").cast("int").alias("cat_pos"), F.col("pos").cast("int").alias("pos"),
        id_text(ident).alias("reading_id"),
        F.when(ident.isNull(), "missing")
        .when(F.schema_of_variant(ident) == "VOID", "null").alias("id_state"),
        instrument_code(_field(r, "CD_PIEZOMETRO")).alias("instrument_code"),
        F.when(own_schema == "VOID", F.lit(None).cast("string"))
        .otherwise(F.try_variant_get(own, "$", "string")).alias("own_image"),
        (own_schema == "STRING").alias("own_image_is_text"),
        _field(r, "foto").isNotNull().alias("has_inline_photo"),
        "reading")


def match_photos(readings: DataFrame, photos: DataFrame,
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Consume-once matching of valid photo uploads to readings.

    Returns every event with its previous event per (stream, id): reading rows
    get ``photo_seq`` when they consume an upload; photo rows are returned too,
    so pending uploads can be derived from the same scan.
    """
    photo_events = photos.select(
        "stream_id", F.col("photo_id").alias("id"), "burst_first_ts", "burst_first_seq",
        F.lit(0).alias("side"), F.col("seq").alias("ev_seq"),
        F.lit(-1).alias("cat_pos"), F.lit(-1).alias("pos"),
        F.lit(None).cast("long").alias("batch_seq"),
        time_chunk(F.col("ts"), chunk_seconds).alias("_chunk"))
    reading_events = readings.where(F.col("reading_id").isNotNull()).select(
        "stream_id", F.col("reading_id").alias("id"), "burst_first_ts", "burst_first_seq",
        F.lit(1).alias("side"), F.lit(0).cast("long").alias("ev_seq"),
        "cat_pos", "pos", "batch_seq",
        time_chunk(F.col("flush_ts"), chunk_seconds).alias("_chunk"))
    events = photo_events.unionByName(reading_events)
    order = ["burst_first_ts", "burst_first_seq", "side", "ev_seq", "cat_pos", "pos"]
    scanned = running_last(events, ["stream_id", "id"], order, "_chunk",
                           F.struct(F.col("side").alias("side"), F.col("ev_seq").alias("seq")),
                           "_prev", inclusive=False)
    consumed = (F.col("side") == 1) & (F.col("_prev.side") == 0)
    return scanned.withColumn("photo_seq", F.when(consumed, F.col("_prev.seq"))).drop("_prev", "_chunk")


def consumed_uploads(events: DataFrame) -> DataFrame:
    """Readings that consumed an upload: one row per consumed upload."""
    return (events.where(F.col("photo_seq").isNotNull())
            .select("stream_id", "batch_seq", "cat_pos", "pos",
                    F.col("id").alias("reading_id"), "photo_seq"))


def pending_photos(events: DataFrame, photos: DataFrame) -> DataFrame:
    """Per (stream, photo id) whose last event is an upload: that upload.

    A per-key aggregate, not a window, so a hot id costs one partial row per
    map task.
    """
    order = F.struct("burst_first_ts", "burst_first_seq", "side", "ev_seq", "cat_pos", "pos")
    last = (events.groupBy("stream_id", "id")
            .agg(F.max_by(F.struct("side", "ev_seq"), order).alias("last")))
    pending = last.where(F.col("last.side") == 0).select(
        "stream_id", F.col("id").alias("photo_id"), F.col("last.ev_seq").alias("photo_seq"))
    return pending.join(photos.select(F.col("seq").alias("photo_seq"), F.col("ts").alias("photo_ts"),
                                      "n_bytes"), on="photo_seq").select(
        "stream_id", "photo_id", "photo_seq", "photo_ts", "n_bytes")


def _flush_order(prefix: str = "") -> Column:
    """Global store order of a reading: flush time, batch, category, position."""
    return F.struct(F.col(prefix + "flush_ts").alias("f"), F.col(prefix + "batch_seq").alias("b"),
                    F.col(prefix + "cat_pos").alias("c"), F.col(prefix + "pos").alias("p"))


def with_flush(matches: DataFrame, readings: DataFrame) -> DataFrame:
    """Consumed uploads with the flush time of their batch."""
    flush = readings.select("stream_id", "batch_seq", "flush_ts").distinct()
    return matches.join(flush, on=["stream_id", "batch_seq"])


def match_stored_photos(readings: DataFrame, matches: DataFrame, store_ids: DataFrame) -> DataFrame:
    """Readings without a new photo whose id is already stored: in the photo
    store, or written by an earlier consumed upload (earlier flush of any
    stream, or an earlier position of the same batch).

    ``first_stored_seq`` is the earliest consumed upload of the id when it came
    before the reading, else null (the store alone holds it).
    """
    m = with_flush(matches, readings)
    earliest = (m.groupBy("reading_id")
                .agg(F.min(F.struct(_flush_order().alias("o"), F.col("photo_seq").alias("s"))).alias("first")))
    store = store_ids.select(F.col("photo_id").alias("reading_id"), F.lit(True).alias("in_store"))
    new_keys = matches.select(*READING_KEY, F.lit(True).alias("_new"))
    cand = (readings.where(F.col("reading_id").isNotNull())
            .join(new_keys, on=READING_KEY, how="left").where(F.col("_new").isNull())
            .join(earliest, on="reading_id", how="left")
            .join(store, on="reading_id", how="left"))
    earlier = F.col("first").isNotNull() & (F.col("first.o") < _flush_order())
    return (cand.withColumn("_earlier", earlier)
            .where(F.col("_earlier") | F.col("in_store").isNotNull())
            .select(*READING_KEY, "reading_id",
                    F.when(F.col("_earlier"), F.col("first.s")).alias("first_stored_seq")))


def resolve_readings(readings: DataFrame, matches: DataFrame, stored: DataFrame,
                     base_url: str = PHOTO_BASE_URL) -> DataFrame:
    """Every reading with its source, consumed upload and final image URL."""
    new = matches.select(*READING_KEY, "photo_seq")
    st = stored.select(*READING_KEY, F.lit(True).alias("_stored"))
    joined = (readings.join(new, on=READING_KEY, how="left")
              .join(st, on=READING_KEY, how="left"))
    carried = F.col("own_image_is_text") & (F.col("own_image") != "")
    source = (F.when(F.col("photo_seq").isNotNull(), "new")
              .when(F.col("_stored").isNotNull(), "stored")
              .when(carried, "carried")
              .otherwise("none"))
    url = (F.when(source.isin("new", "stored"), photo_url(F.col("reading_id"), base_url))
           .when(source == "carried", F.col("own_image")))
    return joined.withColumn("source", source).withColumn("image_url", url).drop("_stored")


def photo_urls(readings: DataFrame, base_url: str = PHOTO_BASE_URL) -> DataFrame:
    """File name and public URL for every reading with an id."""
    return readings.where(F.col("reading_id").isNotNull()).select(
        *READING_KEY, photo_file_name(F.col("reading_id")).alias("file_name"),
        photo_url(F.col("reading_id"), base_url).alias("url"))


def patch_readings(resolved: DataFrame) -> DataFrame:
    """Each reading object without 'foto' and with 'caminho_imagem' set to
    its image URL (null included); every other field kept as sent."""
    fields = F.try_variant_get(F.col("reading"), "$", "map<string, variant>")
    kept = F.map_filter(fields, lambda k, v: ~k.isin("foto", "caminho_imagem"))
    image = F.map_from_arrays(F.array(F.lit("caminho_imagem")),
                              F.array(json_value(F.col("image_url"))))
    patched = F.map_concat(kept, image)
    return resolved.withColumn("reading_json", F.to_json(patched))


def nest_readings(patched: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch and category (document order): the JSON array of its patched
    readings in list order. Null categories stay null and empty lists stay [].

    Each group is one category of one message, so its size is bounded by the
    message itself.
    """
    per_cat = (patched.groupBy("stream_id", "batch_seq", "cat_pos")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "reading_json"))),
                                             lambda s: s["reading_json"]), ",").alias("_body")))
    cats = batches.select(
        "stream_id", "batch_seq",
        F.posexplode(F.from_json("payload", "struct<Campo: map<string, variant>>", PARSE_OPTIONS)["Campo"])
        .alias("cat_pos", "category", "_list"))
    cats = cats.withColumn("cat_pos", F.col("cat_pos").cast("int"))
    joined = cats.join(per_cat, on=["stream_id", "batch_seq", "cat_pos"], how="left")
    json = (F.when(F.col("_body").isNotNull(), F.concat(F.lit("["), F.col("_body"), F.lit("]")))
            .otherwise(F.to_json(F.col("_list"))))
    return joined.select("stream_id", "batch_seq", "cat_pos", "category", json.alias("readings_json"))


def reconciled_batches(nested: DataFrame, batches: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each delivered batch with its categories rebuilt from the patched
    readings, inside the original envelope."""
    campo = (nested.groupBy("stream_id", "batch_seq")
             .agg(F.sort_array(F.collect_list(F.struct("cat_pos", "category", "readings_json"))).alias("_c")))
    campo = campo.select("stream_id", "batch_seq", F.map_from_entries(F.transform(
        "_c", lambda s: F.struct(s["category"], F.parse_json(s["readings_json"])))).alias("_campo"))
    counts = (resolved.groupBy("stream_id", "batch_seq")
              .agg(F.count("*").alias("_n"), F.count(F.when(F.col("source") == "new", 1)).alias("_new")))
    env = F.from_json("payload", "map<string, variant>", PARSE_OPTIONS)
    out = (batches.select("stream_id", "batch_seq", "flush_ts", "payload")
           .join(campo, on=["stream_id", "batch_seq"], how="left")
           .join(counts, on=["stream_id", "batch_seq"], how="left"))
    campo_value = F.coalesce(F.to_variant_object(F.col("_campo")), F.parse_json(F.lit("{}")))
    payload = F.to_json(F.map_concat(
        F.map_filter(env, lambda k, v: k != "Campo"),
        F.map_from_arrays(F.array(F.lit("Campo")), F.array(campo_value))))
    return out.select("stream_id", "batch_seq", "flush_ts", payload.alias("payload"),
                      F.coalesce("_n", F.lit(0)).cast("int").alias("reading_count"),
                      F.coalesce("_new", F.lit(0)).cast("int").alias("new_photo_count"))
