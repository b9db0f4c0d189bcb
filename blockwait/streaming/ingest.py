"""Ingest the node's frames into the transaction topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from blockwait.functions.instants import utc_date
from blockwait.operators.frames import (
    LOOKUP_DELAY_SECONDS,
    announcements,
    parse_frames,
    lookup_request,
)
from blockwait.session import cached
from blockwait.sources.folders import BatchTable
from blockwait.sources.storage import Location
from blockwait.sources.topics import Topic
from blockwait.streaming.delay import (
    DUE_SCHEMA,
    FeedClockDelay,
    delay_by_processing_time,
)
from blockwait.streaming.job import Job
from blockwait.streaming.lookup import start_lookups
from blockwait.streaming.rejects import RejectedFrames
from blockwait.streaming.stopping import StoppingDelay


def reply_message_columns() -> list[Column]:
    """Return the columns that map a parsed reply to a topic message."""
    return [
        col("received_at").alias("sent_at"),
        col("reply_hash").alias("tx_hash"),
        col("reply_text").alias("msg_value"),
    ]


def _publish_replies(
    frames: DataFrame, label: str, topic: Topic, rejected: RejectedFrames
) -> None:
    parsed = parse_frames(frames).select(
        *RejectedFrames.columns(), *reply_message_columns(), "is_reply"
    )
    with cached(parsed.where("is_reply or reason is not null")) as batch:
        reply_count, rejected_count = batch.agg(
            count_if("is_reply"), count("reason")
        ).first()
        if rejected_count:
            rejected.append(batch, label)
        if reply_count:
            topic.publish(batch.where("is_reply"), label)


def start_reply_ingest(frames: DataFrame, topic: Topic, job: Job) -> StreamingQuery:
    """Start a query that publishes each transaction reply and dead-letters error and malformed frames."""
    rejected = RejectedFrames(job)
    return job.start(
        frames, lambda batch, label: _publish_replies(batch, label, topic, rejected)
    )


class AnnouncementIngest:
    """Buffers each announced hash until it is due, looks it up in a table and publishes the transaction.

    Runs as two streaming queries connected by a staging table of due hashes. ``transactions`` is the lookup table
    read as a stream. ``delay`` determines when a hash is due and defaults to an event-time delay.
    """

    def __init__(
        self,
        frames: DataFrame,
        transactions: DataFrame,
        topic: Topic,
        job: Job,
        delay: FeedClockDelay | StoppingDelay | None = None,
    ):
        self._frames = frames
        self._transactions = transactions
        self._topic = topic
        self._job = job
        self._delay = delay or FeedClockDelay(job)
        self._due = BatchTable(job.folder / "due", DUE_SCHEMA)

    def start_delay(self) -> StreamingQuery:
        """Start only the delay query. Hashes that aren't due when it terminates stay buffered for the next run."""
        return self._delay.start(self._frames, self._due.append)

    def start_lookups(self) -> StreamingQuery:
        """Start only the lookup query."""
        return start_lookups(
            self._due.stream(),
            self._transactions,
            self._topic,
            self._job.stage("lookups"),
        )

    def start(self) -> list[StreamingQuery]:
        """Start both queries and return them.

        A ``catch_up`` job instead processes a complete recording, flushes any pending hashes and returns an empty list.
        """
        if not self._job.catch_up:
            return [self.start_delay(), self.start_lookups()]
        self.start_delay().awaitTermination()
        if self._delay.let_time_pass():
            self.start_delay().awaitTermination()
        self.start_lookups().awaitTermination()
        return []


def start_live_ingest(
    frames: DataFrame,
    query_node: Callable[[DataFrame], DataFrame],
    topic: Topic,
    job: Job,
    delay_seconds: int = LOOKUP_DELAY_SECONDS,
) -> StreamingQuery:
    """Delay each announced hash in processing time, look it up with ``query_node`` and publish the response.

    ``query_node`` maps rows with a ``request`` column to response frames; see :class:`blockwait.sources.node.LiveNode`.
    Error responses are dead-lettered.
    """
    if job.catch_up:
        raise ValueError(
            "A live ingest can't catch up and end, because its timers run until it is stopped."
        )
    rejected = RejectedFrames(job)

    def fetch_and_publish(due_hashes: DataFrame, label: str) -> None:
        responses = query_node(
            due_hashes.withColumn("request", lookup_request(col("tx_hash")))
        )
        _publish_replies(responses, label, topic, rejected)

    return job.start_stateful(
        delay_by_processing_time(announcements(frames), delay_seconds),
        fetch_and_publish,
        "append",
    )


def start_landing(frames: DataFrame, table: Location, job: Job) -> StreamingQuery:
    """Land raw frames in a Parquet table partitioned by ``received_date``, processing each input file exactly once."""
    frames_with_date = frames.withColumn("received_date", utc_date("received_at"))
    return (
        job.writer(frames_with_date)
        .format("parquet")
        .partitionBy("received_date")
        .start(table.path)
    )
