"""Tests for scoring job output, quarantine and reruns. All messages, including malformed ones, are synthetic."""

import json
import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col, count, count_if, lit, raise_error, when

from blockwait.jobs.cold_start import start_from_latest, starting_offsets
from blockwait.jobs.fail_fast import FAILED_BATCHES_SCHEMA, score_valid_batches
from blockwait.jobs.rescoring import VersionedIndex
from blockwait.jobs.retention import RetentionIndex
from blockwait.jobs.validation import DailyScores, ValidatedMessages
from blockwait.models.wait_model import WaitModel
from blockwait.operators.messages import decode_valid_messages
from blockwait.plans.catalog import complete
from blockwait.plans.scoring.batches import prediction_documents, preview_transactions
from blockwait.plans.scoring.streams import score_from_cold_start, serve_saved_model
from blockwait.sources.archive import Archive
from blockwait.sources.folders import BatchTable
from blockwait.sources.indexes import FolderIndex
from blockwait.sources.storage import Location
from blockwait.streaming.job import Job
from blockwait.streaming.rejects import Quarantine
from blockwait.streaming.scoring import (
    ScoringOptions,
    start_scoring,
    start_deduplicated_scoring,
)
from tests.crashes import delete_last_commit
from tests.feed import ETHER, at, make_gas_table, make_transaction
from tests.results import assert_matches_sql, collect_sorted_rows

MODEL = WaitModel(slope=-0.5, intercept=30.0)


@pytest.fixture
def index(folder) -> FolderIndex:
    return FolderIndex(folder / "index")


@pytest.fixture
def topic(spark, feed):
    return Archive(spark, feed.path).stream("topic_messages")


def test_documents_match_index_schema(feed, topic, index, folder, job):
    feed.messages((0, make_transaction("0xa1", gwei=80, wei=ETHER // 20, to=None)))
    start_scoring(
        topic, MODEL, index, job, ScoringOptions(clock=at(0.25))
    ).awaitTermination()
    assert "".join(
        path.read_text() for path in Path(folder.path).glob("index/*/*.json")
    ) == (
        '{"from":"0xf1","hash":"0xa1","value":0.05,"gas_price":{"type":1,"values":[80.0]},'
        '"expected_time":-10.0,"timestamp":"2024-03-01T00:00:00.250Z"}\n'
    )


def test_batch_replay_after_crash_writes_no_duplicates(feed, topic, index, job):
    feed.messages(
        (0, make_transaction("0x1")), (0, b"bad"), (1, make_transaction("0x1"))
    )
    start_scoring(topic, MODEL, index, job).awaitTermination()
    delete_last_commit(job)
    feed.messages((2, make_transaction("0x2")))
    start_scoring(topic, MODEL, index, job).awaitTermination()
    hashes, timestamps = zip(*collect_sorted_rows(index.read(), "hash", "timestamp"))
    assert hashes == ("0x1", "0x1", "0x2")
    assert timestamps[0] == timestamps[1] < timestamps[2]
    assert collect_sorted_rows(Quarantine(job).read(), "msg_value", "reason") == [
        (b"bad", "malformed")
    ]


def test_new_job_appends_to_existing_index(feed, topic, index, folder):
    feed.messages((0, make_transaction("0x1")))
    for job_name in ("first", "second"):
        start_scoring(
            topic, MODEL, index, Job(folder / job_name, catch_up=True)
        ).awaitTermination()
    assert index.read().count() == 2


def test_batch_without_valid_messages_writes_and_prints_nothing(
    feed, topic, index, folder, job, capsys
):
    feed.messages((0, None))
    start_scoring(
        topic, MODEL, index, job, ScoringOptions(preview=True)
    ).awaitTermination()
    assert (folder / "index").names() == []
    assert capsys.readouterr().out == ""


def test_strict_scoring_fails_before_writing(feed, topic, index, job):
    feed.messages(
        (0, make_transaction("0x1")), (0, make_transaction("0x2", value="0x"))
    )
    with pytest.raises(StreamingQueryException, match="bad_value at offset 2"):
        start_scoring(
            topic, MODEL, index, job, ScoringOptions(strict=True)
        ).awaitTermination()
    assert index.read().isEmpty()


def test_deduplicates_by_hash_across_restarts(feed, topic, index, job):
    feed.messages(
        (5, make_transaction("0x1", gwei=1)),
        (5, make_transaction("0x2", gasPrice="bad")),
    )
    start_deduplicated_scoring(topic, MODEL, index, job).awaitTermination()
    delete_last_commit(job)
    feed.messages(
        (0, make_transaction("0x1", gwei=2)),
        (10**7, make_transaction("0x1", gwei=3)),
        (9, make_transaction("0x2", gwei=4)),
    )
    start_deduplicated_scoring(topic, MODEL, index, job).awaitTermination()
    assert collect_sorted_rows(index.read(), "hash", "gas_price.values") == [
        ("0x1", [1.0]),
        ("0x2", [4.0]),
    ]


def test_backfill_overwrites_only_requested_dates(spark, feed, folder):
    feed.messages(
        (86_399.999999, make_transaction("0x1")),
        (86_400, make_transaction("0x2")),
        (86_401, None),
    )
    feed.messages((172_800, make_transaction("0x3")))
    messages = Archive(spark, feed.path).messages
    table = DailyScores(folder)
    table.backfill(messages, MODEL)
    table.backfill(messages, WaitModel(0.0, 1.0), date(2024, 3, 2), date(2024, 3, 2))
    assert collect_sorted_rows(table.accepted(), "tx_hash", "expected_time") == [
        ("0x1", 20.0),
        ("0x2", 1.0),
        ("0x3", 20.0),
    ]
    assert collect_sorted_rows(table.quarantined(), "msg_offset", "reason") == [
        (3, "no_body")
    ]


def test_every_message_is_accepted_or_quarantined_with_raw_bytes(spark, feed, folder):
    feed.messages((0, make_transaction("0x1")), (0, b"\xff damage"), (0, None))
    messages = Archive(spark, feed.path).messages
    validated = ValidatedMessages(folder)
    validated.create(messages)
    outputs = [
        collect_sorted_rows(df, "msg_offset", "msg_value")
        for df in (validated.accepted(), validated.quarantined())
    ]
    assert [len(rows) for rows in outputs] == [1, 2]
    assert outputs[0] + outputs[1] == collect_sorted_rows(
        messages, "msg_offset", "msg_value"
    )


def test_invalid_message_fails_entire_one_second_batch(spark, feed, topic, index, job):
    feed.messages(
        (0, make_transaction("0x1")),
        (0.999, make_transaction(None)),
        (1, make_transaction("0x2")),
    )
    score_valid_batches(Archive(spark, feed.path).messages, topic, MODEL, index, job)
    assert collect_sorted_rows(index.read(), "hash") == [("0x2",)]
    failed_df = BatchTable(job.folder / "failed", FAILED_BATCHES_SCHEMA).read()
    assert collect_sorted_rows(failed_df) == [
        (at(0), 2, 1, "bad_hash at offset 2 of partition 0")
    ]


def test_failed_rescore_leaves_previous_index_readable(spark, feed, folder):
    class BrokenModel(WaitModel):
        def predict(self, gwei):
            return when(gwei > 0, raise_error(lit("broken"))).otherwise(0.0)

    feed.messages((0, make_transaction("0x1")))
    index = VersionedIndex(folder)
    index.fill(MODEL.score(decode_valid_messages(Archive(spark, feed.path).messages)))
    with pytest.raises(PySparkException, match="broken"):
        index.rescore(BrokenModel(0.0, 0.0))
    assert collect_sorted_rows(index.read(), "hash", "expected_time") == [("0x1", 20.0)]


def test_exported_documents_round_trip(spark, feed, folder):
    feed.snapshots((0, make_gas_table((1, 7))))
    feed.messages((0, make_transaction('a"\nb', gwei=3, wei=1, sender=None)), (0, None))
    ((_, _, document, *parsed_values),) = collect_sorted_rows(
        prediction_documents(spark, feed.path, folder.path)
    )
    assert (
        "".join(path.read_text() for path in Path(folder.path).glob("documents/*.txt"))
        == document + "\n"
    )
    assert json.loads(document)["timestamp"] == "2024-02-01T00:00:00.000Z"
    field_names = "to,hash,value,gas_price,expected_time,timestamp"
    assert parsed_values == [
        field_names,
        'a"\nb',
        1e-18,
        3.0,
        7.0,
        at(0).replace(month=2),
    ]


def test_preview_prints_both_stages_unless_topic_is_empty(spark, feed, capsys):
    feed.snapshots((0, make_gas_table((1, 7))))
    preview_transactions(spark, feed.path)
    assert capsys.readouterr().out == ""
    feed.messages((0, make_transaction("0x" + "a" * 64)))
    preview_transactions(spark, feed.path)
    stdout = capsys.readouterr().out
    assert "0x" + "a" * 15 + "..." in stdout and "0x" + "a" * 64 in stdout


def test_resume_reads_file_with_month_old_mtime(feed, topic, index, job):
    feed.messages((0, make_transaction("0x1")))
    start_scoring(topic, MODEL, index, job).awaitTermination()
    feed.messages((1, make_transaction("0x2")))
    os.utime(
        max(Path(feed.path).glob("topic_messages.parquet/*")),
        (0, time.time() - 30 * 86_400),
    )
    start_scoring(topic, MODEL, index, job).awaitTermination()
    assert collect_sorted_rows(index.read(), "hash") == [("0x1",), ("0x2",)]


def test_backfill_removes_repaired_message_from_daily_quarantine(spark, feed, folder):
    feed.messages((0, b"damaged"), (0, make_transaction("0x1")))
    messages = Archive(spark, feed.path).messages
    table = DailyScores(folder)
    for offset in (1, 2):
        table.backfill(messages.where(col("msg_offset") == offset), MODEL)
    assert (table.accepted().count(), table.quarantined().count()) == (1, 0)


def test_cold_start_records_starting_offsets_once(spark, feed, job):
    feed.snapshots((0, make_gas_table((1, 7))))
    feed.messages(
        (0, make_transaction("0x1")),
        (51, None),
        (3, make_transaction("0x3")),
        partition=4,
    )
    feed.messages(
        (50, make_transaction("0x4")), (100, make_transaction("0x5")), partition=5
    )
    for _ in range(2):
        score_from_cold_start(spark, feed.path, job.folder.path)
        assert collect_sorted_rows(starting_offsets(job).read()) == [(4, 2), (5, 5)]
        feed.messages((9000, make_transaction("0x6")), partition=5)


def test_start_from_latest_skips_backlog_only_on_first_run(feed, topic, index, job):
    feed.messages((0, make_transaction("0xold")), (0, b"bad"))
    for tx_hash in ("0x1", "0x2", "0xunread"):
        start_from_latest(topic, job)
        start_scoring(topic, MODEL, index, job).awaitTermination()
        feed.messages((0, make_transaction(tx_hash)), partition=len(tx_hash))
    assert collect_sorted_rows(index.read(), "hash") == [("0x1",), ("0x2",)]
    assert collect_sorted_rows(starting_offsets(job).read()) == [(0, 3)]
    assert Quarantine(job).read().isEmpty()


def test_start_from_latest_skips_nothing_after_run_from_earliest(
    feed, topic, index, job
):
    start_scoring(topic, MODEL, index, job).awaitTermination()
    feed.messages((0, make_transaction("0x1")))
    start_from_latest(topic, job)
    start_scoring(topic, MODEL, index, job).awaitTermination()
    assert index.read().count() == 1


def test_saved_model_scores_and_previews_second_half_of_topic(spark, data_root, capsys):
    sample_path = str(data_root / "sf0.01")
    scored_df = serve_saved_model(spark, sample_path)
    columns = ["topic_partition", "msg_offset", "tx_hash", "gwei", "expected_time"]
    second_half_sql = """-- Uses: score_stream_restart
        SELECT * EXCLUDE (run_number) FROM score_stream_restart WHERE run_number = 2"""
    assert_matches_sql(
        scored_df.select(*columns), complete(second_half_sql), sample_path
    )

    batch_counts = collect_sorted_rows(
        scored_df.groupBy("batch_id").agg(
            count("*"), count_if("shown_scored"), count("raw_line")
        )
    )
    assert len(batch_counts) > 1 and all(
        (shown_scored, shown_raw) == (min(size, 100), min(size, 20))
        for _, size, shown_scored, shown_raw in batch_counts
    )
    stdout = capsys.readouterr().out
    for tx_hash, line in collect_sorted_rows(
        scored_df.where("shown_scored"), "tx_hash", "raw_line"
    ):
        assert tx_hash in stdout
        assert line is None or (
            line in stdout and line.split("|")[2] == tx_hash[:17] + "..."
        )


def test_maintenance_rolls_up_only_expired_partitions_and_recovers_from_failure(
    spark, feed, folder
):
    feed.messages(
        *(
            (day * 86_400, make_transaction("0x1", gwei=gwei))
            for day, gwei in ((0, 1), (1, 2), (2, 3), (0, 5))
        )
    )
    scored_df = MODEL.score(decode_valid_messages(Archive(spark, feed.path).messages))
    index = RetentionIndex(folder)

    def append_and_maintain(label: str, *offsets: int) -> list[tuple]:
        index.append(scored_df.where(col("msg_offset").isin(*offsets)), label)
        index.maintain()
        return collect_sorted_rows(index.read(), "row_kind", "documents", "gwei")

    assert append_and_maintain("a", 1, 2) == [
        ("document", 1, 1.0),
        ("document", 1, 2.0),
    ]
    second_day_files = list(Path(folder.path).rglob("*2024-03-02/*.parquet"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "write_json", lambda *args: 1 / 0)
        append_and_maintain("b", 3)
    assert collect_sorted_rows(index.read(), "row_kind") == [("document",)] * 3

    append_and_maintain("b", 3)
    for _ in range(2):
        assert append_and_maintain("c", 4) == [
            ("document", 1, 2.0),
            ("document", 1, 3.0),
            ("summary", 2, 3.0),
        ]
    assert list(Path(folder.path).rglob("*2024-03-02/*.parquet")) == second_day_files
    assert (
        len(list(Path(folder.path).rglob("*.parquet")))
        == 3 + len(index.leftovers())
        == 5
    )
