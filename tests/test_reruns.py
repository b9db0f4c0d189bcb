"""Idempotency tests: run each stateful plan twice in the same work directory, then again after new input arrives."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blockwait.plans.catalog import discover_plans
from tests.feed import (
    Feed,
    announcement,
    error,
    make_gas_table,
    reply,
    make_transaction,
)
from tests.results import assert_same_rows, collect_sorted_rows
from tests.together import run_checks_concurrently

PLANS = {
    name: plan
    for name, plan in discover_plans().items()
    if "work_dir" in inspect.signature(plan).parameters
}


def add_traffic(feed: Feed, wave: int) -> None:
    """Append an input batch. Batches share a time range, so the model and each job's starting point stay unchanged."""
    hashes = [f"0x{wave}{i}" for i in range(6)]
    feed.snapshots(
        *((time, make_gas_table((10, 30), (60, 1))) for time in (-wave, 3600))
    )
    feed.known(
        *((tx_hash, 10 + 9 * i, f"0xb{wave}") for i, tx_hash in enumerate(hashes))
    )
    feed.blocks((f"0xb{wave}", f"0xb{wave - 1}", wave, 700))
    announcements = [
        (130 * i, announcement(tx_hash)) for i, tx_hash in enumerate(hashes)
    ]
    feed.frames(
        *announcements,
        (30, reply(make_transaction(hashes[0]))),
        (660, error()),
        connection=wave,
    )
    messages = [(20 * i, make_transaction(tx_hash)) for i, tx_hash in enumerate(hashes)]
    feed.messages(*messages, (80, None), partition=wave)


def count_sink_rows(work_dir: Path) -> tuple[int, int]:
    message_count = sum(
        pq.read_metadata(path).num_rows
        for path in work_dir.glob("topic/batch=*/*.parquet")
    )
    document_paths = [
        *work_dir.glob("index/batch=*-????????????/*.json"),
        *work_dir.glob("documents/*.txt"),
    ]
    return message_count, sum(
        len(path.read_text().splitlines()) for path in document_paths
    )


def assert_same_outcome(actual: tuple, expected: tuple) -> None:
    assert actual[0] and actual[1] == expected[1]
    assert_same_rows(actual[0], expected[0])


@pytest.fixture(scope="module")
def rerun_checks(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def check_reruns(name: str) -> None:
        def run_plan(dir_name: str) -> tuple[list[tuple], tuple[int, int]]:
            work_dir = root / name / dir_name
            return collect_sorted_rows(
                PLANS[name](spark, feed.path, work_dir=str(work_dir)).drop("batch_id")
            ), count_sink_rows(work_dir)

        feed = Feed(root / name / "archive")
        add_traffic(feed, wave=1)
        first_result = run_plan("reused")
        assert_same_outcome(run_plan("reused"), first_result)
        add_traffic(feed, wave=2)
        if name == "serve_saved_model":
            # A fresh start would skip a new backlog, but a resumed job scores all six new valid messages.
            rows, (_, document_count) = run_plan("reused")
            assert len(set(rows)) == document_count == len(first_result[0]) + 6
        else:
            assert_same_outcome(run_plan("reused"), run_plan("fresh"))

    return run_checks_concurrently(request, check_reruns)


@pytest.mark.parametrize("name", PLANS)
def test_rerun_does_not_drop_or_duplicate_records(rerun_checks, name):
    rerun_checks[name].result()
