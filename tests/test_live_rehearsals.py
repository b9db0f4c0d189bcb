"""End-to-end tests for the two live jobs, requiring no node, broker or search index.

The library's jobs run unchanged, on their one-second processing-time trigger. Only the external services are faked:
node responses are replayed from recorded replies, and directories replace the broker and the index. The CLI
runs the same jobs against real services.
"""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from blockwait.operators.documents import from_documents
from blockwait.operators.frames import parse_frames
from blockwait.operators.joins import salted_join
from blockwait.plans.catalog import complete
from blockwait.plans.inputs import fit_archive_model
from blockwait.session import resolve_work_dir
from blockwait.sources.archive import Archive
from blockwait.sources.folders import BatchTable
from blockwait.sources.indexes import FolderIndex
from blockwait.sources.schemas import TOPIC_MESSAGES_SCHEMA
from blockwait.sources.topics import FolderTopic
from blockwait.streaming.ingest import start_live_ingest
from blockwait.streaming.job import Job
from blockwait.streaming.scoring import start_scoring
from tests.results import assert_matches_sql

ANSWERED_ANNOUNCEMENTS_SQL = """-- Uses: announced
SELECT frame_id, tx_hash, NULL::VARCHAR AS msg_key, msg_value
FROM announced
JOIN (
    SELECT reply_hash AS tx_hash, last(body ->> '$.result' ORDER BY received_at, frame_id) AS msg_value
    FROM frames
    GROUP BY reply_hash
) USING (tx_hash)
"""

INDEXED_MESSAGES_SQL = """-- Uses: score_stream_to_index
SELECT * FROM score_stream_to_index
"""

_MISS = '{"jsonrpc":"2.0","id":1,"result":null}'


def _make_replay_node(frames: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a fake node that returns the latest recorded reply for each requested hash, or a null result if none exists."""
    replies = parse_frames(frames).select(
        col("reply_hash").alias("tx_hash"), "received_at", "frame_id", "frame"
    )
    latest_frame = max_by("frame", struct("received_at", "frame_id")).alias("frame")
    latest_replies = replies.dropna().groupBy("tx_hash").agg(latest_frame)

    def lookup_replies(requests: DataFrame) -> DataFrame:
        joined = salted_join(
            requests.drop("request"), latest_replies, ["tx_hash"], "left"
        ).fillna(_MISS, ["frame"])
        return joined.select(
            "frame_id",
            "connection_id",
            current_timestamp().alias("received_at"),
            "frame",
        )

    return lookup_replies


def _is_idle(query: StreamingQuery) -> bool:
    progress = query.lastProgress
    if progress is None:
        return query.status["message"] == "Waiting for next trigger"
    return progress.numInputRows == 0 and not any(
        operator.numRowsTotal for operator in progress.stateOperators
    )


def live_node_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the live ingest job until its input is consumed and its state is empty, then return the topic's messages."""
    archive = Archive(spark, sf_dir)
    job = Job(resolve_work_dir(spark))
    topic = FolderTopic(job.folder / "topic")
    query = start_live_ingest(
        archive.stream("rpc_frames"), _make_replay_node(archive.frames), topic, job
    )
    try:
        while not _is_idle(query):
            query.awaitTermination(0.05)
    finally:
        query.stop()
    return topic.read().select("frame_id", "tx_hash", "msg_key", "msg_value")


def live_broker_to_search_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start the scoring job on an empty topic, publish the archived messages, and return the indexed documents."""
    archive = Archive(spark, sf_dir)
    job = Job(resolve_work_dir(spark))
    producer = BatchTable(job.folder / "topic", TOPIC_MESSAGES_SCHEMA)
    index = FolderIndex(job.folder / "index")
    query = start_scoring(
        FolderTopic(producer.location).stream(), fit_archive_model(archive), index, job
    )
    try:
        producer.append(archive.messages, "live")
        # The first call may return after a file listing that started before the append; the second call cannot.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    documents = from_documents(index.read())
    return documents.select(
        "tx_hash", "from_address", "to_address", "ether", "gwei", "expected_time"
    )


@pytest.mark.parametrize(
    "rehearsal, sql",
    [
        (live_node_ingest, ANSWERED_ANNOUNCEMENTS_SQL),
        (live_broker_to_search_index, INDEXED_MESSAGES_SQL),
    ],
    ids=["ingest", "scoring"],
)
def test_live_jobs_match_reference_sql(spark, data_root, rehearsal, sql):
    archive_path = str(data_root / "sf0.01")
    assert_matches_sql(rehearsal(spark, archive_path), complete(sql), archive_path)
    assert not spark.streams.active


def test_live_ingest_terminates_on_empty_input(spark, feed):
    assert live_node_ingest(spark, feed.path).count() == 0
