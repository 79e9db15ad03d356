"""The message stages of the reconciliation, wired once per query.

Stages are built lazily. The log is scanned and parsed once into a narrow table
without payloads, which also tells valid batches and photos from others. Payloads
are fetched by ``seq`` for delivered batches, and for photos whose bytes are needed.
The parsed and sessionized messages and the delivered batches are written once
below the checkpoint root so the upstream plan runs once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piezoflow.operators import messages as msg
from piezoflow.operators.scan import DEFAULT_CHUNK_SECONDS
from piezoflow.session import materialize


class MessageFlow:
    """Route, parse, sessionize and split a message log into its stages."""

    def __init__(self, messages: DataFrame, gap_seconds: int = msg.GAP_SECONDS,
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                 readings_topic: str = msg.READINGS_TOPIC, photo_root: str = msg.PHOTO_ROOT,
                 own_prefix: str = msg.OWN_OUTPUT_PREFIX, cut_lineage: bool = True,
                 closed_until=None):
        self.messages = messages.select("seq", "stream_id", "ts", "ingested_at", "topic", "payload")
        self.gap_seconds = gap_seconds
        self.chunk_seconds = chunk_seconds
        self.readings_topic = readings_topic
        self.photo_root = photo_root
        self.own_prefix = own_prefix
        self.cut_lineage = cut_lineage
        # Bursts flushing after this instant stay open (None: all are closed).
        self.closed_until = closed_until

    def _cut(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.cut_lineage else df

    @cached_property
    def routed(self) -> DataFrame:
        return msg.route_messages(self.messages, self.readings_topic, self.photo_root,
                                  self.own_prefix)

    @cached_property
    def parsed(self) -> DataFrame:
        """Routed messages with all that is known about their payloads, not these themselves."""
        return self._cut(msg.judge_payloads(msg.parse_messages(self.routed)).drop("payload"), "parsed")

    @cached_property
    def payloads(self) -> DataFrame:
        return self.messages.select("seq", "payload")

    def payloads_of(self, kind: str) -> DataFrame:
        """Payloads of readings or of photos; the others are left out by the scan."""
        return self.routed.where(F.col("kind") == kind).select("seq", "payload")

    @cached_property
    def sessionized(self) -> DataFrame:
        accepted = msg.accepted_messages(self.parsed).drop("reject_reason")
        return self._cut(msg.sessionize(accepted, self.gap_seconds, self.chunk_seconds),
                         "sessionized")

    @cached_property
    def bursts(self) -> DataFrame:
        return msg.message_bursts(self.sessionized, self.gap_seconds)

    @cached_property
    def closed_bursts(self) -> DataFrame:
        if self.closed_until is None:
            return self.bursts
        return self.bursts.where(F.col("flush_ts") <= F.lit(self.closed_until).cast("timestamp"))

    @cached_property
    def closed_messages(self) -> DataFrame:
        """Accepted messages of closed bursts."""
        if self.closed_until is None:
            return self.sessionized
        keys = self.closed_bursts.select("stream_id", F.col("first_seq").alias("burst_first_seq"))
        return self.sessionized.join(keys, on=["stream_id", "burst_first_seq"], how="left_semi")

    @cached_property
    def open_messages(self) -> DataFrame:
        """Accepted messages of bursts still open, in the log's own columns."""
        keys = self.closed_bursts.select("stream_id", F.col("first_seq").alias("burst_first_seq"))
        return (self.sessionized.join(keys, on=["stream_id", "burst_first_seq"], how="left_anti")
                .select("seq", "stream_id", "ts", "ingested_at", "topic")
                .join(self.payloads, on="seq").select(*self.messages.columns))

    @cached_property
    def deciders(self) -> DataFrame:
        return msg.deciding_batches(self.closed_messages)

    @cached_property
    def batches(self) -> DataFrame:
        return self._cut(msg.burst_batches(self.deciders, self.closed_bursts, self.payloads_of("readings")),
                         "batches")

    @cached_property
    def uploads(self) -> DataFrame:
        """Valid photo uploads of closed bursts, without their bytes."""
        return msg.valid_uploads(self.closed_messages)

    @cached_property
    def photos(self) -> DataFrame:
        """Valid photo uploads of closed bursts, with their bytes."""
        return msg.decode_photos(self.uploads, self.payloads_of("photo"))

    @cached_property
    def rejected(self) -> DataFrame:
        return msg.rejected_messages(self.parsed, self.closed_messages, self.deciders)


def message_flow(messages: DataFrame, **options) -> MessageFlow:
    return MessageFlow(messages, **options)
