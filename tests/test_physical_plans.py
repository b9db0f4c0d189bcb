"""Tests for physical plan properties that affect scalability."""

import pytest

from blockwait.plans.catalog import discover_plans
from blockwait.session import overriding
from blockwait.sources.archive import Archive
from blockwait.sources.storage import Location

SHUFFLE_FREE_PLANS = [
    "classify_frames",
    "expected_waits",
    "fit_model_per_snapshot",
    "gas_table_entries",
    "lookup_requests",
    "normalize_transactions",
]


@pytest.fixture
def explain(spark, data_root, capsys):
    def get_physical_plan(name: str) -> str:
        with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            discover_plans()[name](spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", SHUFFLE_FREE_PLANS)
def test_row_level_plans_parse_once_without_shuffles_or_python_udfs(explain, name):
    plan = explain(name)
    assert plan.count('{"found":') == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_unused_columns_are_pruned(explain):
    assert "struct<tx_hash:string,gas_price:string,block_hash:string>" in explain(
        "observed_waits"
    )
    assert "struct<sent_at:timestamp,msg_value:binary>" in explain("wait_timeline")


@pytest.mark.parametrize(
    "name", ["top_addresses", "largest_pending_transfers", "scatter_sample"]
)
def test_top_n_plans_apply_partial_limit_before_shuffle(explain, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in explain(name).splitlines()
    )


@pytest.mark.parametrize(
    "size, is_dealt_out", [(10**4, False), (10**6, True), (10**12, False)]
)
def test_gas_tables_are_repartitioned_only_to_avoid_idle_cores(
    spark, feed, monkeypatch, size, is_dealt_out
):
    feed.snapshots((0, "[]"))
    monkeypatch.setattr(Location, "size", lambda self: size)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    assert Archive(spark, feed.path).snapshots.rdd.getNumPartitions() == (
        8 if is_dealt_out else 1
    )


@pytest.mark.parametrize("name", ["score_with_model_as_of", "table_wait_as_of"])
def test_as_of_scoring_does_not_shuffle_messages(explain, name):
    plan = explain(name)
    assert (
        "topic_messages" in plan
        and plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    )
