"""Shared streaming job setup: checkpointing, triggers and micro-batch labels."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blockwait.session import (
    PARTITIONS_SETTING,
    cached,
    overriding,
    get_shuffle_partitions,
)
from blockwait.sources.folders import generate_batch_label
from blockwait.sources.storage import Location

# For state that grows with traffic: store it on disk instead of the heap, and checkpoint only the changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, RocksDB preallocates megabytes of disk per state store and partition, regardless of state size, and
# shuffle files from completed batches remain until JVM garbage collection runs.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Keeping state stores loaded speeds up small batches, but duplicates all state in executor memory and on local disk.
_UNLOAD_STATE_STORES_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}

_IDENTITY_FILE = "identity.json"

# A query copies the session config on startup, so jobs with their own config defaults must start one at a time.
_QUERY_START_LOCK = threading.Lock()

BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Job:
    """Checkpoint and trigger configuration for a streaming job.

    The job checkpoints under ``folder`` and resumes from there on restart. It triggers a micro-batch every
    ``interval_seconds`` until stopped or, with ``catch_up``, processes all available input and terminates.
    """

    folder: Location
    catch_up: bool = False
    interval_seconds: float = 1.0

    @property
    def _checkpoint(self) -> Location:
        return self.folder / "checkpoint"

    def stage(self, name: str) -> Job:
        """Return a job for an additional query, with the same trigger and its own checkpoint in a subdirectory."""
        return replace(self, folder=self.folder / name)

    def has_run(self) -> bool:
        return (self._checkpoint / _IDENTITY_FILE).exists()

    def identity(self) -> str:
        """Return a unique job ID that is stable across restarts, creating it on first use."""
        if not self.has_run():
            self._checkpoint.write_json(_IDENTITY_FILE, generate_batch_label())
        return self._checkpoint.read_json(_IDENTITY_FILE)

    def compact_state(self) -> dict[str, str]:
        """Return ``LARGE_STATE_CONF`` tuned for input-sized state. Catch-up jobs unload state stores on commit."""
        return {
            **LARGE_STATE_CONF,
            **_LOW_DISK_USAGE_CONF,
            **(_UNLOAD_STATE_STORES_CONF if self.catch_up else {}),
        }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer with this job's checkpoint and trigger, for use with a built-in sink."""
        writer = stream.writeStream.option("checkpointLocation", self._checkpoint.path)
        if self.catch_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.interval_seconds * 1000)} milliseconds"
        )

    def start(
        self, stream: DataFrame, write: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``write`` with each micro-batch and its label.

        A batch retried after a failure keeps its label. A job with a new checkpoint generates new labels, so it can
        write to a sink that already contains an earlier job's output.
        """
        job_id = self.identity()
        writer = self.writer(stream).foreachBatch(
            lambda batch, batch_id: write(batch, f"{job_id}-{batch_id:012d}")
        )
        return writer.outputMode(output_mode).start()

    def start_stateful(
        self,
        stream: DataFrame,
        write: BatchWriter,
        output_mode: str,
        default_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Like :meth:`start`, for a stateful query. ``default_conf`` applies only to keys not set in the session.

        State is committed only when a batch is computed, so each batch is fully materialized once, even if ``write``
        skips it as already written or reads it twice. Empty batches aren't passed to ``write``.
        """

        def materialize_and_write(batch: DataFrame, label: str) -> None:
            with cached(batch):
                if batch.count():
                    write(batch, label)

        spark = stream.sparkSession
        query_conf = {
            PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
            **(default_conf or {}),
        }
        with _QUERY_START_LOCK:
            missing_conf = {
                key: value
                for key, value in query_conf.items()
                if spark.conf.get(key, None) is None
            }
            with overriding(spark, missing_conf):
                return self.start(stream, materialize_and_write, output_mode)
