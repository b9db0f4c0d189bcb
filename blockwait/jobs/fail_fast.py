"""Fail-fast ingestion and scoring of recorded data, where an error also blocks the valid records around it.

Errors are detected over the full recording. Output is written from ``stream``, the same recording streamed by a
``catch_up`` job, so a rerun appends only new data and never retracts the output of an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, format_string, struct, when

from blockwait.functions.instants import time_bucket_start
from blockwait.models.wait_model import WaitModel
from blockwait.operators.documents import document_id, document_members
from blockwait.operators.frames import parse_frames, error_frames
from blockwait.operators.joins import LookupTable
from blockwait.operators.messages import (
    POSITION_COLUMNS,
    decode_messages,
    decode_valid_messages,
)
from blockwait.session import cached, materialize
from blockwait.sources.folders import VersionedTable, generate_batch_label
from blockwait.sources.indexes import Index
from blockwait.sources.schemas import RPC_FRAMES_SCHEMA
from blockwait.sources.topics import Topic
from blockwait.streaming.ingest import reply_message_columns
from blockwait.streaming.job import Job

STOPS_SCHEMA = f"{RPC_FRAMES_SCHEMA}, error_code int, error_message string"
FAILED_BATCHES_SCHEMA = "batch_start timestamp, messages bigint, invalid_messages bigint, explanation string"


def ingest_until_error(
    frames: DataFrame, stream: DataFrame, topic: Topic, job: Job
) -> DataFrame:
    """Publish each connection's replies up to its first error frame, and write those error frames to ``stops``.

    Returns one row per connection: the error's frame ID and time, its code as ``exit_code``, and the ``published`` and
    ``withheld`` reply counts. The first error is found with a min aggregate to avoid sorting each connection's frames.
    """
    report = VersionedTable(job.folder / "stops", STOPS_SCHEMA)
    first_error = F.min(
        struct("received_at", "frame_id", "error_code", "error_message", "frame")
    ).alias("stop")
    stop_frames = error_frames(frames).groupBy("connection_id").agg(first_error)
    report.replace(
        stop_frames.select("connection_id", "stop.*"), generate_batch_label()
    )
    order_key = struct("received_at", "frame_id")
    stop_lookup = LookupTable(
        report.read().select("connection_id", order_key.alias("stop"), "error_code"),
        ["connection_id"],
    )
    is_before_error = col("stop").isNull() | (order_key < col("stop"))
    frame_columns = ["frame_id", "connection_id", "received_at"]

    def publish_batch(batch: DataFrame, label: str) -> None:
        replies = (
            parse_frames(batch)
            .where("is_reply")
            .select(*frame_columns, *reply_message_columns())
        )
        topic.publish(
            stop_lookup.join_to(replies, "left").where(is_before_error), label
        )

    job.start(stream, publish_batch).awaitTermination()
    frames_with_stops = stop_lookup.join_to(
        parse_frames(frames).select(*frame_columns, "is_reply"), "left"
    )
    return frames_with_stops.groupBy("connection_id").agg(
        F.max("stop.frame_id").alias("stop_frame_id"),
        F.max("stop.received_at").alias("stopped_at"),
        F.max("error_code").alias("exit_code"),
        count_if(col("is_reply") & is_before_error).alias("published"),
        count_if(col("is_reply") & ~is_before_error).alias("withheld"),
    )


def score_valid_batches(
    messages: DataFrame,
    stream: DataFrame,
    model: WaitModel,
    index: Index,
    job: Job,
    batch_seconds: int = 1,
) -> DataFrame:
    """Batch messages by ``sent_at``, index the fully valid batches, and report the others in ``failed``.

    Returns one row per non-empty batch.
    """
    batch_start = time_bucket_start("sent_at", batch_seconds).alias("batch_start")
    all_valid = count("reason") == 0
    first_error = F.min(
        when(col("reason").isNotNull(), struct(*POSITION_COLUMNS, "reason"))
    )
    explanation = format_string(
        "%s at offset %d of partition %d",
        first_error["reason"],
        first_error["msg_offset"],
        first_error["topic_partition"],
    )
    aggregations = {
        "messages": count("*"),
        "invalid_messages": count("reason"),
        "documents": when(all_valid, count("*")).otherwise(0),
        "mean_expected_time": when(all_valid, avg("expected_time")),
        "explanation": explanation,
    }
    by_batch = model.score(decode_messages(messages)).groupBy(batch_start)
    batch_stats = materialize(
        by_batch.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    report = VersionedTable(job.folder / "failed", FAILED_BATCHES_SCHEMA)
    report.replace(batch_stats.where("invalid_messages > 0"), generate_batch_label())
    failed_batches = LookupTable(report.read().select("batch_start"), ["batch_start"])

    def append_batch(batch: DataFrame, label: str) -> None:
        with cached(
            failed_batches.join_to(batch, "left_anti").drop("batch_start")
        ) as valid_documents:
            if valid_documents.count():
                index.append(valid_documents, label)

    output_columns = [
        batch_start,
        *document_members(),
        document_id(stream, job.identity()),
    ]
    job.start(
        model.score(decode_valid_messages(stream)).select(*output_columns), append_batch
    ).awaitTermination()
    return batch_stats.drop("explanation")
