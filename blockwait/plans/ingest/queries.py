"""Ingest jobs replayed over recorded frames. Each returns its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    octet_length,
    percentile_approx,
    when,
)

from blockwait.jobs.fail_fast import ingest_until_error
from blockwait.jobs.transaction_state import TransactionStateTable
from blockwait.operators.joins import join_lookup
from blockwait.plans.inputs import replay_table_in_batches, create_replay_job
from blockwait.session import resolve_work_dir
from blockwait.sources.archive import Archive
from blockwait.sources.files import TIMESTAMP_OPTIONS, stream_files
from blockwait.sources.folders import BatchTable
from blockwait.sources.schemas import LANDED_FRAMES_SCHEMA, RPC_FRAMES_SCHEMA
from blockwait.sources.topics import FolderTopic
from blockwait.streaming.delay import DUE_SCHEMA, FeedClockDelay
from blockwait.streaming.ingest import (
    AnnouncementIngest,
    start_landing,
    start_reply_ingest,
)
from blockwait.streaming.stopping import StoppingDelay


def ingest_replies_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each transaction in the node's replies as a keyless message and return the topic's contents."""
    job = create_replay_job(spark, work_dir)
    topic = FolderTopic(job.folder / "topic")
    start_reply_ingest(
        Archive(spark, data_dir).stream("rpc_frames"), topic, job
    ).awaitTermination()
    return topic.read().select("frame_id", "msg_key", "msg_value", "tx_hash")


def ingest_announcements_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Look up each announced hash after a 30-second delay, publish its transaction and return the topic's contents."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    topic = FolderTopic(job.folder / "topic")
    AnnouncementIngest(
        archive.stream("rpc_frames"), archive.stream("node_transactions"), topic, job
    ).start()
    return topic.read().select(
        "frame_id", "tx_hash", col("sent_at").alias("due_at"), "msg_key", "msg_value"
    )


def ingest_stop_on_error(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest in fail-fast mode and report where each connection stopped, its code and what was left unpublished."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    return ingest_until_error(
        archive.frames,
        archive.stream("rpc_frames"),
        FolderTopic(job.folder / "topic"),
        job,
    )


def stream_ingest_until_error(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Ingest with lookups until each connection's first error frame and return every announcement's outcome."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    topic = FolderTopic(job.folder / "topic")
    delay = StoppingDelay(job)
    for frames in replay_table_in_batches(
        archive, "rpc_frames", "frame_id", num_batches, job
    ):
        ingest = AnnouncementIngest(
            frames, archive.stream("node_transactions"), topic, job, delay
        )
        ingest.start_delay().awaitTermination()
    ingest.start()

    delay_outcomes = delay.outcomes().join(
        topic.read().select("frame_id", "msg_value"), "frame_id", "left"
    )
    lookup_outcome = when(col("msg_value").isNull(), "missed").otherwise("published")
    outcome = (
        when(col("outcome") == "released", lookup_outcome)
        .otherwise(col("outcome"))
        .alias("outcome")
    )
    return join_lookup(delay_outcomes, delay.stops(), ["connection_id"], "left").select(
        "frame_id",
        "connection_id",
        "tx_hash",
        outcome,
        "msg_value",
        "stop_frame_id",
        "exit_code",
    )


def release_after_delay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return announcements released after a 30-second event-time delay. Those at the end of the feed stay buffered."""
    job = create_replay_job(spark, work_dir)
    released_table = BatchTable(job.folder / "released", DUE_SCHEMA)
    FeedClockDelay(job).start(
        Archive(spark, data_dir).stream("rpc_frames"), released_table.append
    ).awaitTermination()
    return released_table.read()


def land_frames_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land frames from JSON Lines files in a date-partitioned table and summarize them per day and connection."""
    job = create_replay_job(spark, work_dir)
    recording_folder = job.folder / "recording"
    table_folder = job.folder / "frames_by_day"
    writer = job.stage("recorder").writer(Archive(spark, data_dir).stream("rpc_frames"))
    writer.format("json").options(**TIMESTAMP_OPTIONS).start(
        recording_folder.path
    ).awaitTermination()
    start_landing(
        stream_files(recording_folder, RPC_FRAMES_SCHEMA, "json"), table_folder, job
    ).awaitTermination()
    landed = spark.read.schema(LANDED_FRAMES_SCHEMA).parquet(table_folder.path)
    return landed.groupBy("received_date", "connection_id").agg(
        count("*").alias("frames"),
        count_if(col("frame").isNull()).alias("null_frames"),
        F.sum(coalesce(octet_length("frame"), lit(0))).alias("frame_bytes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def merge_transaction_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Merge frames incrementally in roughly equal batches and return each transaction's latest state."""
    frames = Archive(spark, data_dir).frames
    state_table = TransactionStateTable(resolve_work_dir(spark, work_dir) / "states")
    quantiles = (
        percentile_approx("frame_id", i / num_batches) for i in range(1, num_batches)
    )
    upper_bounds = array_compact(
        array(
            *(least(quantile, F.max("frame_id")) for quantile in quantiles),
            F.max("frame_id"),
        )
    )
    for max_frame_id in frames.agg(upper_bounds).first()[0]:
        state_table.merge(frames, max_frame_id)
    return state_table.read()
