"""Buffer announced hashes until they are due, in event time or processing time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    least,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blockwait.functions.instants import MICROS_PER_SECOND
from blockwait.operators.frames import LOOKUP_DELAY_SECONDS, parse_frames, due_time
from blockwait.session import cached, runs_on_executors
from blockwait.sources.files import stream_files
from blockwait.sources.folders import VersionedTable, generate_batch_label
from blockwait.streaming.job import BatchWriter, Job
from blockwait.streaming.rejects import RejectedFrames

DUE_SCHEMA = "frame_id bigint, tx_hash string, due_at timestamp"

_PENDING_COLUMNS = {
    "frame_id": "bigint",
    "connection_id": "bigint",
    "tx_hash": "string",
    "due_micros": "bigint",
}


class FeedClockDelay:
    """Emits each announcement once event time reaches its due time.

    The event-time clock is the maximum ``received_at`` seen so far. A watermark is unsuitable: it has millisecond
    precision and drops late rows, which must be emitted immediately here. Instead, each batch persists the clock
    with the pending announcements, which cover only the last ``delay_seconds``. No shuffle is needed.
    """

    def __init__(self, job: Job, delay_seconds: int = LOOKUP_DELAY_SECONDS):
        self._job = job
        self._delay_seconds = delay_seconds
        self._held = VersionedTable(job.folder / "held", DUE_SCHEMA)
        self._rejected = RejectedFrames(job)
        self._ticks = job.folder / "ticks"
        self._ticks.create_folder()

    def start(self, frames: DataFrame, write_due: BatchWriter) -> StreamingQuery:
        """Start a query that passes due announcements to ``write_due`` and dead-letters error and malformed frames."""
        ticks = stream_files(self._ticks, "clock bigint", "json")
        parsed = parse_frames(frames).select(
            *RejectedFrames.columns(),
            col("announced_hash").alias("tx_hash"),
            when(
                col("announced_hash").isNotNull(), due_time(self._delay_seconds)
            ).alias("due_at"),
            unix_micros("received_at").alias("clock"),
        )
        stream = parsed.unionByName(ticks, allowMissingColumns=True)
        return self._job.start(
            stream, lambda batch, label: self._advance(batch, label, write_due)
        )

    def let_time_pass(self) -> bool:
        """Advance event time at the end of a recording so that the next batch flushes all pending announcements.

        Returns ``False`` without advancing the clock if nothing is pending.
        """
        version = self._held.latest()
        if version is None or not (metadata := self._held.note(version))["holding"]:
            return False
        event_time = metadata["clock"] + self._delay_seconds * MICROS_PER_SECOND
        self._ticks.write_json(f"{generate_batch_label()}.json", {"clock": event_time})
        return True

    def _advance(self, batch: DataFrame, label: str, write_due: BatchWriter) -> None:
        previous_version = self._held.latest(before=label)
        due_micros = unix_micros("due_at")
        with cached(batch):
            df = batch.unionByName(
                self._held.read_version(previous_version), allowMissingColumns=True
            )
            summary = df.agg(
                F.max("clock"), count("reason"), F.min(due_micros), F.max(due_micros)
            )
            clock, rejected_count, min_due_micros, max_due_micros = summary.first()
            if clock is None:
                return
            if previous_version:
                clock = max(clock, self._held.note(previous_version)["clock"])
            if rejected_count:
                self._rejected.append(batch, label)
            if min_due_micros is not None and min_due_micros <= clock:
                write_due(
                    df.where(due_micros <= clock).select(
                        "frame_id", "tx_hash", "due_at"
                    ),
                    label,
                )
            has_pending = max_due_micros is not None and max_due_micros > clock
            self._held.replace(
                df.where(due_micros > clock),
                label,
                note={"clock": clock, "holding": has_pending},
            )


@runs_on_executors
def _release_due(
    shard: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a shard's due rows, keep the rest in state, and set a timeout for the next due time."""
    now_micros = state.getCurrentProcessingTimeMs() * 1000
    state_pdfs = (
        [pd.DataFrame(dict(zip(_PENDING_COLUMNS, state.get)))] if state.exists else []
    )
    pending_pdfs = []
    for pdf in chain(state_pdfs, () if state.hasTimedOut else arrivals):
        is_due = pdf["due_micros"] <= now_micros
        pending_pdfs.append(pdf[~is_due])
        yield pdf.loc[is_due, list(_PENDING_COLUMNS)]
    pending = pd.concat(pending_pdfs)
    if pending.empty:
        state.remove()
    else:
        state.update(tuple(pending[column].tolist() for column in _PENDING_COLUMNS))
        state.setTimeoutDuration(
            int(pending["due_micros"].min() - now_micros) // 1000 + 1
        )


def delay_by_processing_time(
    announcements: DataFrame,
    delay_seconds: int = LOOKUP_DELAY_SECONDS,
    num_shards: int = 256,
) -> DataFrame:
    """Delay each announcement until ``delay_seconds`` after it was received, in processing time.

    Timeouts fire even when the input is idle. State is sharded by frame ID, so repeated announcements of a hash are
    distributed across shards and each is emitted. Future timestamps are clamped to the current time.
    """
    received_micros = unix_micros(least("received_at", current_timestamp()))
    sharded = announcements.withColumns(
        {
            "due_micros": received_micros + delay_seconds * MICROS_PER_SECOND,
            "shard": pmod(xxhash64("frame_id"), lit(num_shards)),
        }
    )
    return (
        sharded.select("shard", *_PENDING_COLUMNS)
        .groupBy("shard")
        .applyInPandasWithState(
            _release_due,
            ", ".join(
                f"{name} {data_type}" for name, data_type in _PENDING_COLUMNS.items()
            ),
            ", ".join(
                f"{name} array<{data_type}>"
                for name, data_type in _PENDING_COLUMNS.items()
            ),
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
