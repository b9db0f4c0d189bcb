"""Start consuming a folder topic from a point in time, like a broker consumer with no committed offsets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, try_add

from blockwait.operators.joins import fits_broadcast
from blockwait.operators.messages import POSITION_COLUMNS
from blockwait.sources.folders import BatchTable, generate_batch_label
from blockwait.streaming.job import Job


def starting_offsets(job: Job) -> BatchTable:
    """Return the table that stores the job's starting offset for each partition."""
    return BatchTable(
        job.folder / "starting_offsets", "topic_partition bigint, first_offset bigint"
    )


def skip_backlog(
    stream: DataFrame, archived_messages: DataFrame, start_time: Column, job: Job
) -> DataFrame:
    """Filter each partition to start at its lowest offset sent after ``start_time``.

    Later offsets are kept regardless of send time. A partition's starting offset is saved by the first run that finds
    one, and reused by later runs.
    """
    offsets = starting_offsets(job)
    by_partition = archived_messages.where(col("sent_at") > start_time).groupBy(
        "topic_partition"
    )
    candidate_offsets = by_partition.agg(F.min("msg_offset").alias("first_offset"))
    offsets.append(
        candidate_offsets.join(offsets.read(), "topic_partition", "left_anti"),
        generate_batch_label(),
    )
    saved_offsets = offsets.read()
    joined = stream.join(
        broadcast(saved_offsets) if fits_broadcast(saved_offsets) else saved_offsets,
        "topic_partition",
    )
    return joined.where(col("msg_offset") >= col("first_offset")).drop("first_offset")


def start_from_latest(stream: DataFrame, job: Job) -> None:
    """On a job's first run, skip the folder topic's current backlog and record its end offsets.

    The job's checkpoint marks the files as processed, so they are never parsed and a restart skips nothing further.
    """
    backlog_dir = job.folder / "backlog"
    offsets = starting_offsets(job)
    if offsets.labels() or (job.has_run() and not backlog_dir.exists()):
        return
    backlog = BatchTable(backlog_dir, offsets.schema)

    def record_end_offsets(batch: DataFrame, label: str) -> None:
        next_offset = try_add(F.max("msg_offset"), lit(1)).alias("first_offset")
        backlog.append(batch.groupBy("topic_partition").agg(next_offset), label)

    replace(job, catch_up=True).start(
        stream.select(*POSITION_COLUMNS), record_end_offsets
    ).awaitTermination()
    offsets.append(
        backlog.read()
        .groupBy("topic_partition")
        .agg(F.max("first_offset").alias("first_offset")),
        "start",
    )
