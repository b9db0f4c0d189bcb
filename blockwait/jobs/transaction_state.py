"""A table of each transaction's latest known state, updated incrementally from new frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from blockwait.operators.frames import sightings
from blockwait.operators.joins import prefilter_by_keys
from blockwait.session import materialize
from blockwait.sources.folders import UpsertTable
from blockwait.sources.storage import Location

_STATE_SCHEMA = (
    "tx_hash string, announcements bigint, replies bigint, first_seen timestamp, "
    "last_reply struct<received_at:timestamp,frame_id:bigint,block_hash:string>"
)

# Offset that makes frame ids non-negative, so their zero-padded labels sort in the same order as the ids.
_ID_SHIFT = 2**63


def _aggregate_by_hash(frames: DataFrame) -> DataFrame:
    is_reply = col("is_reply")
    grouped = sightings(frames).groupBy("tx_hash")
    return grouped.agg(
        count_if(~is_reply).alias("announcements"),
        count_if(is_reply).alias("replies"),
        F.min(when(~is_reply, col("received_at"))).alias("first_seen"),
        F.max(when(is_reply, struct("received_at", "frame_id", "block_hash"))).alias(
            "last_reply"
        ),
    )


class TransactionStateTable:
    """Tracks whether each transaction is announced, pending or mined, with one row per hash.

    Frames are merged incrementally in ascending ``frame_id`` order.
    """

    def __init__(self, location: Location):
        self._table = UpsertTable(location, _STATE_SCHEMA, ["tx_hash"])

    def merged_through(self) -> int | None:
        """Return the high-water mark: the frame id up to which all frames have been merged."""
        label = self._table.latest()
        return None if label is None else int(label) - _ID_SHIFT

    def merge(self, frames: DataFrame, max_frame_id: int) -> None:
        """Merge unprocessed frames up to and including ``max_frame_id``, upserting only the affected hashes."""
        last_merged_id = self.merged_through()
        if last_merged_id is not None and max_frame_id <= last_merged_id:
            return
        is_new = (
            lit(True) if last_merged_id is None else col("frame_id") > last_merged_id
        )
        updates = materialize(
            _aggregate_by_hash(frames.where(is_new & (col("frame_id") <= max_frame_id)))
        )
        existing = self._table.read(
            lambda df: prefilter_by_keys(df, updates, ["tx_hash"])
        )
        # Sum, min and max are order-independent, so a late-arriving frame can't overwrite newer state.
        merged = (
            updates.alias("new")
            .join(existing.alias("old"), "tx_hash", "left")
            .selectExpr(
                "tx_hash",
                "new.announcements + coalesce(old.announcements, 0) as announcements",
                "new.replies + coalesce(old.replies, 0) as replies",
                "least(new.first_seen, old.first_seen) as first_seen",
                "greatest(new.last_reply, old.last_reply) as last_reply",
            )
        )
        self._table.upsert(merged, f"{max_frame_id + _ID_SHIFT:020d}")

    def read(self) -> DataFrame:
        block_hash = col("last_reply.block_hash")
        state = (
            when(col("replies") == 0, "announced")
            .when(block_hash.isNull(), "pending")
            .otherwise("mined")
        )
        return self._table.read().select(
            "tx_hash",
            "announcements",
            "replies",
            "first_seen",
            col("last_reply.received_at").alias("last_reply_at"),
            block_hash,
            state.alias("tx_state"),
        )
