"""The reconciliation stages over a bounded message log, wired once per query."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piezoflow.functions.photos import PHOTO_BASE_URL, photo_file_name, photo_url
from piezoflow.operators import reconcile as rc
from piezoflow.operators.messages import decode_photos
from piezoflow.operators.scan import DEFAULT_CHUNK_SECONDS
from piezoflow.plans.message_flow import MessageFlow
from piezoflow.session import materialize


class ReconcileFlow:
    """All reconciliation stages for a message log against the stored photo ids.

    The exploded readings and the matching scan feed most later stages, so
    both are written once below the checkpoint root.
    """

    def __init__(self, messages: DataFrame, store_ids: DataFrame,
                 base_url: str = PHOTO_BASE_URL, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                 cut_lineage: bool = True, prior_pending: DataFrame | None = None,
                 **message_options):
        self.messages = MessageFlow(messages, chunk_seconds=chunk_seconds,
                                    cut_lineage=cut_lineage, **message_options)
        # Uploads left pending by earlier runs, in the shape of valid photos.
        self.prior_pending = prior_pending
        self.store_ids = store_ids
        self.base_url = base_url
        self.chunk_seconds = chunk_seconds
        self.cut_lineage = cut_lineage

    def _cut(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.cut_lineage else df

    @cached_property
    def photos(self) -> DataFrame:
        """Valid uploads of the closed bursts, plus those carried in as pending, without their bytes."""
        own = self.messages.uploads
        if self.prior_pending is None:
            return own
        return own.unionByName(self.prior_pending.select(*own.columns))

    def with_content(self, uploads: DataFrame, seq: str) -> DataFrame:
        """``uploads`` with the bytes of the photo that ``seq`` names; no other photo is fetched."""
        own = decode_photos(uploads, self.messages.payloads_of("photo"), seq)
        if self.prior_pending is None:
            return own
        earlier = self.prior_pending.select(F.col("seq").alias(seq), "content")
        return own.unionByName(uploads.join(earlier, on=seq))

    @cached_property
    def readings(self) -> DataFrame:
        return self._cut(rc.explode_readings(self.messages.batches), "readings")

    @cached_property
    def events(self) -> DataFrame:
        return self._cut(rc.match_photos(self.readings, self.photos, self.chunk_seconds),
                         "photo_events")

    @cached_property
    def matches(self) -> DataFrame:
        return rc.consumed_uploads(self.events)

    @cached_property
    def stored(self) -> DataFrame:
        return rc.match_stored_photos(self.readings, self.matches, self.store_ids)

    @cached_property
    def resolved(self) -> DataFrame:
        return rc.resolve_readings(self.readings, self.matches, self.stored, self.base_url)

    @cached_property
    def patched(self) -> DataFrame:
        return rc.patch_readings(self.resolved)

    @cached_property
    def nested(self) -> DataFrame:
        return rc.nest_readings(self.patched, self.messages.batches)

    @cached_property
    def batches(self) -> DataFrame:
        return rc.reconciled_batches(self.nested, self.messages.batches, self.resolved)

    @cached_property
    def pending(self) -> DataFrame:
        return rc.pending_photos(self.events, self.photos)

    @cached_property
    def pending_state(self) -> DataFrame:
        """Pending uploads with their bytes and burst, to carry into a later run."""
        keep = self.pending.select("photo_seq")
        kept = self.photos.join(keep.withColumnRenamed("photo_seq", "seq"), on="seq", how="left_semi")
        return self.with_content(kept, "seq")


def reconcile_flow(messages: DataFrame, store_ids: DataFrame, **options) -> ReconcileFlow:
    return ReconcileFlow(messages, store_ids, **options)


def reconciled_readings(rf: ReconcileFlow) -> DataFrame:
    return rf.resolved.select("stream_id", "batch_seq", "flush_ts", "category", "cat_pos", "pos",
                              "reading_id", "source", "photo_seq", "image_url")


def catalog_rows(rf: ReconcileFlow) -> DataFrame:
    """One catalogue row per consumed upload."""
    codes = rf.readings.select(*rc.READING_KEY, "instrument_code")
    return rf.matches.join(codes, on=rc.READING_KEY).select(
        "photo_seq", "instrument_code",
        photo_file_name(F.col("reading_id")).alias("file_name"),
        photo_url(F.col("reading_id"), rf.base_url).alias("full_url"))


def store_writes(rf: ReconcileFlow) -> DataFrame:
    """Every consumed upload as a store write, with its global store order."""
    return rc.with_flush(rf.matches, rf.readings)


def run_writes(rf: ReconcileFlow) -> DataFrame:
    """The store writes of this run: per photo id its last consumed upload,
    with the bytes joined back only for those winners."""
    writes = store_writes(rf)
    order = F.struct("flush_ts", "batch_seq", "cat_pos", "pos")
    last = (writes.groupBy(F.col("reading_id").alias("photo_id"))
            .agg(F.max_by(F.struct("photo_seq", "flush_ts", "batch_seq", "cat_pos", "pos"), order)
                 .alias("w")))
    last = last.select("photo_id", F.col("w.photo_seq").alias("written_seq"),
                       F.col("w.flush_ts").alias("flush_ts"), F.col("w.batch_seq").alias("batch_seq"),
                       F.col("w.cat_pos").alias("cat_pos"), F.col("w.pos").alias("pos"))
    return (rf.with_content(last, "written_seq")
            .select("photo_id", "content", "written_seq", "flush_ts", "batch_seq", "cat_pos", "pos"))


def store_view(photo_store: DataFrame, writes: DataFrame) -> DataFrame:
    """The store as readers see it: the initial store overlaid with the
    appended writes, the latest write of each id winning. The winner is picked
    on keys alone and only the winning bytes are joined back."""
    order = F.struct("flush_ts", "batch_seq", "cat_pos", "pos")
    last = (writes.groupBy("photo_id").agg(F.max_by("written_seq", order).alias("written_seq")))
    written = last.join(writes.select("written_seq", "content"), on="written_seq").select(
        "photo_id", "content", "written_seq")
    untouched = (photo_store.join(last.select("photo_id"), on="photo_id", how="left_anti")
                 .select("photo_id", "content", F.lit(None).cast("long").alias("written_seq")))
    return untouched.unionByName(written)


def final_store(rf: ReconcileFlow, photo_store: DataFrame) -> DataFrame:
    """The store after reconciliation: the last write of each id wins, ids
    never written keep their stored content. Bytes are joined back only for
    the winning uploads."""
    writes = store_writes(rf)
    order = F.struct("flush_ts", "batch_seq", "cat_pos", "pos")
    last = (writes.groupBy(F.col("reading_id").alias("photo_id"))
            .agg(F.max_by("photo_seq", order).alias("written_seq")))
    written = rf.with_content(last, "written_seq").select("photo_id", "content", "written_seq")
    previous_seq = (F.col("written_seq") if "written_seq" in photo_store.columns
                    else F.lit(None).cast("long"))
    untouched = (photo_store.join(last.select("photo_id"), on="photo_id", how="left_anti")
                 .select("photo_id", "content", previous_seq.alias("written_seq")))
    return untouched.unionByName(written)
