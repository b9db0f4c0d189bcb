"""Alerts for transactions that stay unmined too long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from blockwait.functions.instants import MINUTE, add_seconds
from blockwait.operators.frames import announcements
from blockwait.operators.joins import LookupTable
from blockwait.operators.waits import get_latest_block_time
from blockwait.sources.folders import UpsertTable
from blockwait.streaming.job import LARGE_STATE_CONF, Job

_BLOCKS_SCHEMA = "block_hash string, mined_at timestamp"
_WATCHED_SCHEMA = "tx_hash string, first_seen timestamp, block_hash string"


class OverdueWatch:
    """Tracks announcements and blocks, and reports transactions not mined within ``limit_seconds``.

    Each batch upserts only its new blocks and the hashes in its announcements or new transaction files. Deadlines
    are evaluated on read, so a late block can clear an alert and a late announcement can correct one without
    rewriting any others.
    """

    def __init__(self, job: Job, limit_seconds: int = 10 * MINUTE):
        self._job = job
        self._limit_seconds = limit_seconds
        self._blocks = UpsertTable(
            job.folder / "blocks", _BLOCKS_SCHEMA, ["block_hash"]
        )
        self._watched = UpsertTable(
            job.folder / "watched", _WATCHED_SCHEMA, ["tx_hash"]
        )

    def start(
        self, frames: DataFrame, transactions: DataFrame, blocks: DataFrame
    ) -> StreamingQuery:
        """Start monitoring the three input streams, keeping the most recently read transaction record per hash."""
        record = struct(current_timestamp().alias("read_at"), "block_hash").alias(
            "report"
        )
        events = announcements(frames).unionByName(
            transactions.select("tx_hash", record), allowMissingColumns=True
        )
        state = events.groupBy("tx_hash").agg(
            F.min("received_at").alias("first_seen"), F.max("report").alias("report")
        )
        tracked = state.dropna().select("tx_hash", "first_seen", "report.block_hash")
        updates = tracked.unionByName(
            blocks.select("block_hash", "mined_at"), allowMissingColumns=True
        )
        return self._job.start_stateful(
            updates, self._store, "update", LARGE_STATE_CONF
        )

    def read(self) -> DataFrame:
        """Return the active alerts. ``mined_at`` is null while the transaction's block is unknown."""
        blocks = self._blocks.read()
        deadline = add_seconds("first_seen", self._limit_seconds)
        past_deadline = self._watched.read().where(
            deadline <= get_latest_block_time(blocks)
        )
        with_mined_at = LookupTable(blocks, ["block_hash"]).join_to(
            past_deadline, "left"
        )
        is_overdue = col("mined_at").isNull() | (col("mined_at") > deadline)
        return with_mined_at.where(is_overdue).select(
            "tx_hash", "first_seen", "mined_at"
        )

    def _store(self, updates: DataFrame, label: str) -> None:
        block_count, tx_count = updates.agg(count("mined_at"), count("tx_hash")).first()
        if block_count:
            self._blocks.upsert(
                updates.select("block_hash", "mined_at").dropna().distinct(), label
            )
        if tx_count:
            self._watched.upsert(updates.where(col("tx_hash").isNotNull()), label)
