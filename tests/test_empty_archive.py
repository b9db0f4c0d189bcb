"""Test every plan against an archive with no frames, messages, transactions or blocks."""

import pytest

from blockwait.plans.catalog import discover_plans
from tests.feed import Feed, make_gas_table
from tests.together import run_checks_concurrently

PLANS = discover_plans()

# These plans return no rows without a gas-price table; the other plans that use one fail if it is missing.
PLANS_REQUIRING_GAS_TABLES = [
    "score_from_cold_start",
    "rescore_index_after_retrain",
    "score_with_log_model",
    "stream_refresh_model",
    "gas_snapshot_health",
    "gas_table_entries",
    *(
        name
        for name, plan in PLANS.items()
        if ".training." in plan.__module__ and not name.startswith("train_")
    ),
]
SINGLE_ROW_PLANS = ["approx_active_addresses", "train_wait_model", "train_mllib_model"]


@pytest.fixture(scope="module")
def empty_checks(request, spark, tmp_path_factory):
    empty_feed, gas_table_feed = (
        Feed(tmp_path_factory.mktemp("empty")) for _ in range(2)
    )
    gas_table_feed.snapshots((0, make_gas_table((1, 7))))

    def assert_row_count(name: str) -> None:
        feed = empty_feed if name in PLANS_REQUIRING_GAS_TABLES else gas_table_feed
        assert len(PLANS[name](spark, feed.path).collect()) == (
            1 if name in SINGLE_ROW_PLANS else 0
        )

    return run_checks_concurrently(request, assert_row_count)


@pytest.mark.parametrize("name", PLANS)
def test_plans_handle_empty_tables(empty_checks, name):
    empty_checks[name].result()
