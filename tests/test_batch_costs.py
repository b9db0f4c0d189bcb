"""Use Spark task metrics to check that micro-batch cost scales with batch size rather than history size."""

import pytest

from blockwait.session import overriding
from blockwait.sources.archive import Archive
from blockwait.sources.files import BATCH_BYTES_PER_CORE
from blockwait.sources.topics import FolderTopic
from blockwait.streaming.ingest import AnnouncementIngest
from blockwait.streaming.matching import ReplyMatcher
from blockwait.streaming.monitors import SenderBursts
from blockwait.streaming.overdue import OverdueWatch
from tests.feed import announcement, reply, make_transaction
from tests.results import get_job_metrics

HISTORY_SIZE = 3000
HASHES = [f"0x{n}" for n in range(HISTORY_SIZE)]


def get_final_query_metrics(spark, query):
    query.awaitTermination()
    return get_job_metrics(spark, query.runId)


def test_lookups_read_and_shuffle_node_transactions_once_across_batches(
    spark, feed, job
):
    feed.known(*((tx_hash, 5, None) for tx_hash in HASHES))
    for n in range(10):
        feed.frames((100 * n, announcement(HASHES[n])), (100 * n + 30, None))
    archive = Archive(spark, feed.path)
    topic = FolderTopic(job.folder / "topic")
    with overriding(
        spark, {BATCH_BYTES_PER_CORE[0]: "1", "spark.sql.shuffle.partitions": "2"}
    ):
        ingest = AnnouncementIngest(
            archive.stream("rpc_frames"),
            archive.stream("node_transactions"),
            topic,
            job,
        )
        delay_metrics = get_final_query_metrics(spark, ingest.start_delay())
        lookup_metrics = get_final_query_metrics(spark, query := ingest.start_lookups())
    assert len(query.recentProgress) >= topic.read().count() == 10
    assert HISTORY_SIZE <= delay_metrics.read + lookup_metrics.read < 1.1 * HISTORY_SIZE
    assert (
        HISTORY_SIZE
        <= delay_metrics.shuffled + lookup_metrics.shuffled
        < 1.1 * HISTORY_SIZE
    )


MONITORS = {
    "bursts": (SenderBursts, ["topic_messages"]),
    "overdue": (OverdueWatch, ["rpc_frames", "node_transactions", "block_heads"]),
    "replies": (ReplyMatcher, ["rpc_frames"]),
}


@pytest.mark.parametrize("monitor, tables", MONITORS.values(), ids=MONITORS)
def test_new_and_late_rows_are_processed_incrementally(
    spark, feed, job, monitor, tables
):
    def append_and_run(indices):
        feed.frames(
            *((2 * n, announcement(HASHES[n])) for n in indices),
            (30, reply({"hash": HASHES[0]})),
        )
        feed.messages(
            *((2 * n, make_transaction(HASHES[n], sender=HASHES[n])) for n in indices)
        )
        feed.blocks(*((f"0xb{n}", f"0xb{n - 1}", n, 2 * n) for n in indices))
        return get_final_query_metrics(
            spark, monitor(job).start(*map(Archive(spark, feed.path).stream, tables))
        )

    feed.known(*((tx_hash, 5, None) for tx_hash in HASHES))
    assert append_and_run(range(HISTORY_SIZE - 1)).wrote >= HISTORY_SIZE - 1
    metrics = append_and_run([0, HISTORY_SIZE - 1])
    assert (
        metrics.read < HISTORY_SIZE / 5
        and metrics.shuffled < HISTORY_SIZE / 20
        and 0 < metrics.wrote < 10
    )
