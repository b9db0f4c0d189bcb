"""Dead-letter stores that keep a streaming job's rejected input unchanged, along with the rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from blockwait.sources.folders import BatchTable
from blockwait.sources.schemas import RPC_FRAMES_SCHEMA
from blockwait.streaming.job import Job


class _DeadLetterStore:
    _NAME: str
    _SCHEMA: str

    def __init__(self, job: Job):
        self._batches = BatchTable(
            job.folder / self._NAME, f"{self._SCHEMA}, reason string"
        )

    def append(self, batch: DataFrame, label: str) -> None:
        """Append the rows with a non-null ``reason``, rebalancing to avoid writing one small file per task."""
        self._batches.append(
            batch.where(col("reason").isNotNull()).hint("rebalance"), label
        )

    def read(self) -> DataFrame:
        return self._batches.read()


class RejectedFrames(_DeadLetterStore):
    """Dead-letter store for an ingest job's error, malformed and oversized frames."""

    _NAME = "rejected"
    _SCHEMA = RPC_FRAMES_SCHEMA

    @staticmethod
    def columns() -> list[Column | str]:
        """Return the dead-letter columns for parsed frames. Only rejected frames retain their raw text."""
        is_rejected = col("frame_class").isin("error", "malformed", "oversized")
        return [
            "frame_id",
            "connection_id",
            "received_at",
            when(is_rejected, col("frame")).alias("frame"),
            when(is_rejected, col("frame_class")).alias("reason"),
        ]


class Quarantine(_DeadLetterStore):
    """Dead-letter store for a scoring job's invalid messages."""

    _NAME = "quarantine"
    _SCHEMA = (
        "topic_partition bigint, msg_offset bigint, sent_at timestamp, msg_value binary"
    )

    @staticmethod
    def columns() -> list[Column | str]:
        """Return the dead-letter columns for decoded messages. Only invalid messages retain their raw bytes."""
        raw_value = when(col("reason").isNotNull(), col("msg_value"))
        return [
            "topic_partition",
            "msg_offset",
            "sent_at",
            raw_value.alias("msg_value"),
            "reason",
        ]
