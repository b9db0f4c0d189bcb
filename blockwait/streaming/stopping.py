"""Fail-mode ingestion with per-connection isolation: an error frame stops only its own connection, not the job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from blockwait.operators.frames import LOOKUP_DELAY_SECONDS, parse_frames, due_time
from blockwait.operators.joins import LookupTable
from blockwait.session import cached, materialize
from blockwait.sources.files import stream_files
from blockwait.sources.folders import BatchTable, VersionedTable, generate_batch_label
from blockwait.streaming.delay import DUE_SCHEMA
from blockwait.streaming.job import BatchWriter, Job

log = logging.getLogger(__name__)

_PENDING_SCHEMA = f"{DUE_SCHEMA}, connection_id bigint"
_STOP_TYPE = (
    "struct<frame_id:bigint,received_at:timestamp,error_code:int,error_message:string>"
)
_CONNECTIONS_SCHEMA = f"connection_id bigint, clock timestamp, stop {_STOP_TYPE}"


class StoppingDelay:
    """Buffers each announcement until its connection's clock reaches the due time or the connection stops.

    Batches must arrive in ascending ``frame_id`` order. A connection's clock is the maximum ``received_at`` of its
    frames and stops advancing at its first error frame. Announcements not yet due at that point are marked
    *abandoned*, and later ones are marked *after_stop*. Released announcements are never retracted.
    """

    def __init__(self, job: Job, delay_seconds: int = LOOKUP_DELAY_SECONDS):
        self._job = job
        self._delay_seconds = delay_seconds
        self._connections = VersionedTable(
            job.folder / "connections", _CONNECTIONS_SCHEMA
        )
        self._held = VersionedTable(job.folder / "held", _PENDING_SCHEMA)
        self._decided = BatchTable(
            job.folder / "decided", f"{_PENDING_SCHEMA}, outcome string"
        )
        self._endings = job.folder / "endings"
        self._endings.create_folder()

    def start(self, frames: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        """Start the query, passing announcements to ``write_batch`` as they become due."""
        error_details = struct("frame_id", "received_at", "error_code", "error_message")
        parsed_df = parse_frames(frames).select(
            "frame_id",
            "connection_id",
            col("received_at").alias("clock"),
            col("announced_hash").alias("tx_hash"),
            due_time(self._delay_seconds).alias("due_at"),
            when(col("frame_class") == "error", error_details).alias("stop"),
        )
        stream = parsed_df.unionByName(
            stream_files(self._endings, "ended boolean", "json"),
            allowMissingColumns=True,
        )
        return self._job.start(
            stream, lambda batch_df, label: self._advance(batch_df, label, write_batch)
        )

    def let_time_pass(self) -> bool:
        """Mark the end of a recording so the next batch flushes the buffer. Return False if the buffer is empty."""
        if self._held.read().isEmpty():
            return False
        self._endings.write_json(f"{generate_batch_label()}.json", {"ended": True})
        return True

    def stops(self) -> DataFrame:
        """Return stopped connections with their ``stop_frame_id``, ``stopped_at`` and error code as ``exit_code``."""
        stopped_df = self._connections.read().where(col("stop").isNotNull())
        stop_exprs = (
            "frame_id as stop_frame_id",
            "received_at as stopped_at",
            "error_code as exit_code",
            "error_message",
        )
        return stopped_df.selectExpr(
            "connection_id", *(f"stop.{expr}" for expr in stop_exprs)
        )

    def outcomes(self) -> DataFrame:
        """Return announcements that are no longer pending, with their ``outcome``: released, abandoned or after_stop."""
        return self._decided.read()

    def _advance(
        self, batch_df: DataFrame, label: str, write_batch: BatchWriter
    ) -> None:
        with cached(batch_df):
            end_marker_count, error_count = batch_df.agg(
                count("ended"), count("stop")
            ).first()
            if error_count:
                log.error(
                    "%d error frame(s) have stopped their connections; see %s.",
                    error_count,
                    self._job.folder,
                )
            self._connections.replace(
                self._moved_on(batch_df.where(col("ended").isNull()), label), label
            )
            connections = LookupTable(
                self._connections.read_version(label), ["connection_id"]
            )

            buffered_df = self._held.read_version(self._held.latest(before=label))
            pending_df = (
                batch_df.where(col("tx_hash").isNotNull())
                .select(*buffered_df.columns)
                .union(buffered_df)
            )
            outcome = (
                when(col("frame_id") > col("stop.frame_id"), "after_stop")
                .when(col("due_at") <= col("clock"), "released")
                .when(col("stop").isNotNull(), "abandoned")
                .when(lit(end_marker_count > 0), "released")
            )
            classified_df = connections.join_to(pending_df).withColumn(
                "outcome", outcome
            )
            self._decided.append(classified_df.where(col("outcome").isNotNull()), label)
            write_batch(
                self._decided.read([label]).where(col("outcome") == "released"), label
            )
            self._held.replace(classified_df.where(col("outcome").isNull()), label)

    def _moved_on(self, frames: DataFrame, label: str) -> DataFrame:
        """Return each connection's updated ``clock`` and ``stop`` after applying ``frames``."""
        previous_df = self._connections.read_version(
            self._connections.latest(before=label)
        )
        events = frames.unionByName(previous_df, allowMissingColumns=True)
        first_errors = materialize(
            events.groupBy("connection_id").agg(F.min("stop").alias("stop"))
        )
        joined_df = LookupTable(first_errors, ["connection_id"]).join_to(
            events.drop("stop")
        )
        up_to_stop_df = joined_df.where(
            ~(col("frame_id") > col("stop.frame_id")).eqNullSafe(True)
        )
        return up_to_stop_df.groupBy("connection_id", "stop").agg(
            F.max("clock").alias("clock")
        )
