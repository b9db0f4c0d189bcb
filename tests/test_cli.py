"""End-to-end CLI tests, from recorded frames to the index."""

import pytest

from blockwait.cli import main
from blockwait.jobs.system import SystemSettings, run_system
from blockwait.jobs.validation import DailyScores
from blockwait.models.wait_model import ModelStore, WaitModel
from blockwait.sources.archive import Archive
from blockwait.sources.files import write_json_lines
from blockwait.sources.indexes import FolderIndex, open_keyed_index
from blockwait.sources.topics import FolderTopic
from tests.feed import announcement, error, make_gas_table, reply, make_transaction
from tests.results import collect_sorted_rows


@pytest.fixture
def run(spark, feed, folder):
    return lambda command: main(
        command.format(data=feed.path, work=folder.path).split(), spark
    )


def test_stages_run_as_separate_commands(spark, feed, folder, tmp_path, run):
    feed.frames(
        (0, reply(make_transaction("0x1", gasPrice=hex(1_500_000_000), wei=1))),
        (1, error(-32005)),
    )
    write_json_lines(Archive(spark, feed.path).frames, folder / "recording")
    (tmp_path / "download.json").write_text(make_gas_table((1, 7)).replace(",", ",\n"))
    commands = [
        f"train --downloads --snapshots {tmp_path}/download.json --models {{work}}/models",
        "land --catch-up --frames {work}/recording --table {work}/frames --work-dir {work}/landing",
        "ingest --catch-up --frames {work}/frames --topic {work}/topic --work-dir {work}/ingest",
        "score --catch-up --fractional-gwei --legacy-ether"
        " --topic {work}/topic --models {work}/models --index {work}/index --work-dir {work}/scoring",
        "backfill --first-date 2024-03-01 --messages {work}/topic --models {work}/models --table {work}/scores",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    documents = FolderIndex(folder / "index").read()
    assert collect_sorted_rows(
        documents, "hash", "gas_price.values", "value", "expected_time"
    ) == [("0x1", [1.5], 0.1, 7.0)]
    assert collect_sorted_rows(
        DailyScores(folder / "scores").accepted(), "gwei", "ether"
    ) == [(1.0, 1e-18)]
    exit_code = run(
        "ingest --stop-on-error --frames {work}/frames --topic {work}/strict --work-dir {work}/stop"
    )
    assert exit_code == -32005 % 256


def test_system_runs_continuously_and_resumes(spark, feed, folder, run):
    feed.snapshots((0, make_gas_table((1, 7))))
    feed.known(("0x1", 5, None), ("0x2", 6, None))
    feed.frames((0, announcement("0x1")), (30, announcement("0x2")))
    topic, index = folder / "topic", folder / "index"
    for query in run_system(
        spark,
        SystemSettings(
            feed.path, topic.path, index.path, folder.path, interval_seconds=0
        ),
    ):
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(FolderIndex(index).read(), "hash") == [("0x1",)]
    assert (
        run(
            "run --catch-up --data {data} --topic {work}/topic --index {work}/index --work-dir {work}"
        )
        == 0
    )
    assert collect_sorted_rows(FolderIndex(index).read(), "hash") == [
        ("0x1",),
        ("0x2",),
    ]
    assert [
        (folder / "metrics").read_json(name)["rmse"]
        for name in (folder / "metrics").names()
    ] == [0, 0]


def test_refreshed_model_scores_each_hash_once(spark, feed, folder, run):
    feed.snapshots((0, make_gas_table((1, 7))))
    feed.messages(
        (0, make_transaction("0x1", gwei=1)), (1, make_transaction("0x1", gwei=2))
    )
    common_args = "--catch-up --models {work}/models"
    assert (
        run(
            f"refresh {common_args} --snapshots {{data}}/gas_snapshots.parquet --work-dir {{work}}/refresh"
        )
        == 0
    )
    for keep in ("first", "latest"):
        path_args = f"--topic {{data}}/topic_messages.parquet --index {{work}}/{keep} --work-dir {{work}}/{keep}-job"
        assert run(f"score-unique {common_args} --keep {keep} {path_args}") == 0
    assert collect_sorted_rows(
        FolderIndex(folder / "first").read(), "gas_price.values", "expected_time"
    ) == [([1.0], 7.0)]
    assert collect_sorted_rows(
        open_keyed_index(spark, (folder / "latest").path).read(),
        "gwei",
        "expected_time",
    ) == [(2.0, 7.0)]


VIEWS = {
    "prices": "windows",
    "bursts": "bursts",
    "errors": "intervals",
    "replies": "pairs",
    "overdue": "watched",
}


@pytest.mark.parametrize("view, store", VIEWS.items())
def test_each_monitor_writes_to_its_store(spark, feed, folder, run, view, store):
    feed.snapshots((0, make_gas_table((1, 7))))
    feed.messages(*[(0, make_transaction("0x1"))] * 3)
    feed.frames((0, announcement("0x1")), (30, reply({"hash": "0x1"})), (31, error()))
    feed.known(("0x1", 5, None))
    assert run(f"monitor {view} --catch-up --data {{data}} --work-dir {{work}}") == 0
    assert not spark.read.parquet((folder / store).path).isEmpty()


def test_reports_all_invalid_settings_before_running(folder, run, caplog):
    assert (
        run(
            "run --data {work}/none --topic {work}/same --index {work}/same/below --work-dir {work} --delay -1"
        )
        == 2
    )
    assert all(
        message in caplog.text
        for message in ("lacks rpc_frames", "index must not", "negative")
    )
    assert not folder.exists()


def test_trains_model_on_rebuilt_gas_tables(feed, folder, run):
    feed.frames((0, announcement("0x1")))
    feed.known(("0x1", 5, "0xb"))
    feed.blocks(("0xb", "0xa", 1, 42))
    assert (
        run(
            "plan rebuild_gas_table --data {data} --work-dir {work} --output {work}/result"
        )
        == 0
    )
    assert run("plan train_wait_model --data {work} --work-dir {work}") == 0
    assert ModelStore(folder / "models").load() == WaitModel(0.0, 42.0)


def test_list_command_prints_plans(run, capsys):
    assert run("list") == 0
    assert "feed_silences" in capsys.readouterr().out


def test_scoring_from_latest_skips_backlog_and_uses_saved_mllib_pipeline(
    feed, folder, run, caplog
):
    score_command = (
        "score --catch-up --from-latest --mllib"
        " --topic {data}/topic_messages.parquet --models {work}/models --index {work}/index --work-dir {work}/scoring"
    )
    assert run(score_command) == 2 and "run the training job first" in caplog.text
    feed.snapshots((0, make_gas_table((1, 7))))
    assert (
        run(
            "train --mllib --snapshots {data}/gas_snapshots.parquet --models {work}/models"
        )
        == 0
    )
    for tx_hash in ("0xbacklog", "0xnew"):
        feed.messages((0, make_transaction(tx_hash)), (0, None))
        assert run(score_command) == 0
    assert collect_sorted_rows(
        FolderIndex(folder / "index").read(), "hash", "expected_time"
    ) == [("0xnew", 7.0)]


def test_ingest_with_lookups_exits_with_rpc_error_code(feed, folder, run):
    feed.known(("0x1", 5, None))
    feed.frames((0, announcement("0x1")), (20, announcement("0x1")), (30, error(-7)))
    path_args = "--frames {data}/rpc_frames.parquet --transactions {data}/node_transactions.parquet --topic {work}/topic"
    assert (
        run(f"ingest --catch-up --stop-on-error {path_args} --work-dir {{work}}/ingest")
        == -7 % 256
    )
    assert collect_sorted_rows(FolderTopic(folder / "topic").read(), "frame_id") == [
        (1,)
    ]
