"""Tests for ingest jobs across stops, crashes and late frames. All frames, including malformed ones, are synthetic."""

import json
import time
from datetime import UTC, datetime

import pytest

from blockwait.jobs.fail_fast import STOPS_SCHEMA
from blockwait.plans.catalog import build_sql_statements
from blockwait.plans.ingest import queries
from blockwait.sources.archive import Archive
from blockwait.sources.files import stream_files, write_json_lines
from blockwait.sources.folders import BatchTable
from blockwait.sources.node import LiveNode
from blockwait.sources.schemas import RPC_FRAMES_SCHEMA
from blockwait.sources.topics import FolderTopic
from blockwait.streaming.ingest import (
    AnnouncementIngest,
    start_landing,
    start_live_ingest,
)
from blockwait.streaming.job import Job
from blockwait.streaming.rejects import RejectedFrames
from blockwait.streaming.stopping import StoppingDelay
from tests.crashes import delete_last_commit
from tests.feed import START, announcement, error, reply
from tests.results import collect_sorted_rows


def test_replies_are_published_exactly_once_across_crash(spark, feed, job):
    payload = {"hash": "0x1", "to": None, "extra": [1.5, {"é": 10**30}]}
    feed.frames(
        (0, reply(payload)),
        (1, error()),
        (2, "cut {"),
        (3, reply(None)),
        (4, announcement("0x2")),
    )
    queries.ingest_replies_to_topic(spark, feed.path, job.folder.path)
    delete_last_commit(job)
    feed.frames((5, reply({})))
    published = collect_sorted_rows(
        queries.ingest_replies_to_topic(spark, feed.path, job.folder.path)
    )
    assert [
        (frame_id, key, json.loads(value)) for frame_id, key, value, _ in published
    ] == [(1, None, payload), (6, None, {})]
    assert collect_sorted_rows(
        RejectedFrames(job).read(), "frame_id", "reason", "frame"
    ) == [
        (2, "error", error()),
        (3, "malformed", "cut {"),
    ]


def test_buffered_announcements_survive_restarts_and_late_ones_are_released_immediately(
    spark, feed, job
):
    def run_release() -> list[str]:
        return sorted(
            row.tx_hash
            for row in queries.release_after_delay(
                spark, feed.path, job.folder.path
            ).collect()
        )

    feed.frames(
        (0, announcement("a")),
        (0, announcement("a")),
        (20, announcement("b")),
        (49.999999, None),
    )
    assert run_release() == ["a", "a"]
    feed.frames((-9000, announcement("late")), (19, announcement("just due")))
    assert run_release() == ["a", "a", "just due", "late"]
    delete_last_commit(job)
    feed.frames((50, "any frame moves the clock"), (50, announcement("c")))
    assert run_release() == ["a", "a", "b", "just due", "late"]


def test_announcement_ingest_processes_full_recording_and_resumes(spark, feed, job):
    def run_ingest() -> list[tuple]:
        return collect_sorted_rows(
            queries.ingest_announcements_to_topic(spark, feed.path, job.folder.path),
            "frame_id",
            "tx_hash",
        )

    feed.known(("0x1", 5, None), ("0x1", 5, None), ("0x2", 6, "0xb"))
    feed.frames(
        (0, announcement("0x1")), (1, announcement("0xmiss")), (40, announcement("0x1"))
    )
    assert run_ingest() == [(1, "0x1"), (3, "0x1")]
    delete_last_commit(job)
    delete_last_commit(job.stage("lookups"))
    feed.known(("0xmiss", 7, None))
    feed.frames((2, announcement("0x2")), (3, announcement("0xmiss")))
    assert run_ingest() == [(1, "0x1"), (3, "0x1"), (4, "0x2"), (5, "0xmiss")]


def test_ingest_stops_only_failed_connection_and_persists_stop_state(spark, feed, job):
    archive = Archive(spark, feed.path)
    topic = FolderTopic(job.folder / "topic")

    def resume_ingest() -> tuple[list, list]:
        delay = StoppingDelay(job)
        ingest = AnnouncementIngest(
            *map(archive.stream, ("rpc_frames", "node_transactions")), topic, job, delay
        )
        ingest.start_delay().awaitTermination()
        ingest.start_lookups().awaitTermination()
        delete_last_commit(job)
        unreleased_df = delay.outcomes().where("outcome != 'released'")
        return collect_sorted_rows(topic.read(), "frame_id"), collect_sorted_rows(
            unreleased_df, "frame_id", "outcome"
        )

    feed.known(("0x1", 5, None))
    feed.frames(
        (0, announcement("0x1")),
        (5, announcement("0x1")),
        (6, announcement("0x1")),
        (30, "cut {"),
    )
    feed.frames((9000, announcement("0x1")), connection=2)
    assert resume_ingest() == ([(1,)], [])
    feed.frames((35, error(-5)), (99, error(-6)))
    assert resume_ingest() == ([(1,), (2,)], [(3, "abandoned")])
    feed.frames((0, announcement("0x1")))
    feed.frames((9030, None), connection=2)
    assert resume_ingest() == (
        [(1,), (2,), (5,)],
        [(3, "abandoned"), (8, "after_stop")],
    )
    assert collect_sorted_rows(
        StoppingDelay(job).stops(), "connection_id", "stop_frame_id", "exit_code"
    ) == [(1, 6, -5)]


def test_fail_fast_publishes_only_frames_received_before_error(spark, feed, folder):
    feed.frames(
        (2, reply({"hash": "after"})),
        (1, error(-5)),
        (0, reply({"hash": "before"})),
        (3, error(-6)),
    )
    feed.frames((9, reply({"hash": "elsewhere"})), connection=2)
    queries.ingest_stop_on_error(spark, feed.path, folder.path)
    assert collect_sorted_rows(FolderTopic(folder / "topic").read(), "tx_hash") == [
        ("before",),
        ("elsewhere",),
    ]
    assert collect_sorted_rows(
        BatchTable(folder / "stops", STOPS_SCHEMA).read(), "error_code", "frame"
    ) == [(-5, error(-5))]


def test_landing_keeps_frames_intact_and_loads_each_file_once(spark, feed, folder, job):
    feed.frames(
        (0.000001, None),
        (-0.000001, ""),
        (86_400, ' two\r\nlines \N{LINE SEPARATOR} 接続 🙂 "\\'),
        (5, "late"),
    )
    frames = Archive(spark, feed.path).frames
    landing_dir = folder / "landed"
    for part, predicate in enumerate(["frame_id < 4", "frame_id = 4"]):
        write_json_lines(frames.where(predicate), folder / "recording" / str(part))
        start_landing(
            stream_files(folder / "recording" / "*", RPC_FRAMES_SCHEMA, "json"),
            landing_dir,
            job,
        ).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(landing_dir.path).drop("received_date")
    ) == collect_sorted_rows(frames)
    assert [name[-10:] for name in landing_dir.names() if "=" in name] == [
        "2024-02-29",
        "2024-03-01",
        "2024-03-02",
    ]


def test_live_ingest_queries_node_only_after_wall_clock_delay(spark, feed, folder):
    def fake_send(url: str, request: str) -> str:
        (tx_hash,) = json.loads(request)["params"]
        response = {"result": {"hash": tx_hash, "asked": time.time()}}
        return json.dumps({"error": {"code": -1}} if tx_hash == "0xbad" else response)

    job = Job(folder / "job", interval_seconds=0.5)
    topic = FolderTopic(folder / "topic")
    delay_seconds = 8
    received_at = datetime.now(UTC)
    now_seconds = (received_at - START).total_seconds()
    feed.frames(
        (0, announcement("0xold")),
        (0, announcement("0xbad")),
        *[(now_seconds, announcement("0xnew"))] * 2,
    )
    frames = Archive(spark, feed.path).stream("rpc_frames")
    query = start_live_ingest(
        frames,
        LiveNode("http://node.invalid", send=fake_send),
        topic,
        job,
        delay_seconds,
    )
    try:
        while topic.read().count() < 3 and time.time() < received_at.timestamp() + 120:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    published = [
        json.loads(value)
        for _, value in collect_sorted_rows(topic.read(), "frame_id", "msg_value")
    ]
    assert [body["hash"] for body in published] == ["0xold", "0xnew", "0xnew"]
    assert all(
        body["asked"] >= received_at.timestamp() + delay_seconds
        for body in published[1:]
    )
    assert collect_sorted_rows(RejectedFrames(job).read(), "frame_id", "reason") == [
        (2, "error")
    ]


def test_live_ingest_rejects_catch_up_mode(spark, feed, folder, job):
    frames = Archive(spark, feed.path).stream("rpc_frames")
    with pytest.raises(ValueError, match="can't catch up"):
        start_live_ingest(
            frames, LiveNode("http://node.invalid"), FolderTopic(folder / "topic"), job
        )
