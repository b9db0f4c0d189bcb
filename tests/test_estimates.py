"""Tests for approximate aggregations and sampling, compared with exact results."""

import numpy as np
import pandas as pd
import pytest

from blockwait.plans.backtests.queries import approx_wait_quantiles, observed_waits
from blockwait.plans.dashboard.queries import (
    approx_active_addresses,
    approx_heavy_recipients,
    scatter_sample,
)
from blockwait.plans.inputs import load_scored_messages
from blockwait.sources.archive import Archive
from tests.feed import make_transaction
from tests.results import collect_sorted_rows


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def messages(spark, sample) -> pd.DataFrame:
    columns = [
        "topic_partition",
        "msg_offset",
        "sent_at",
        "tx_hash",
        "gwei",
        "expected_time",
    ]
    address_exprs = ["lower(from_address) as sender", "lower(to_address) as recipient"]
    pdf = (
        load_scored_messages(Archive(spark, sample))
        .selectExpr(*columns, *address_exprs)
        .toArrow()
        .to_pandas()
    )
    return pdf.assign(price_band=(pdf.gwei // 10 * 10).clip(upper=200))


def test_approx_distinct_counts_are_within_tolerance_for_each_time_range(
    spark, sample, messages
):
    time_ranges = [
        messages.sent_at.dt.strftime(pattern)
        for pattern in ("%Y-%m-%d %H", "%Y-%m-%d", "all")
    ]
    aggregations = {
        "gwei": "size",
        "tx_hash": "nunique",
        "sender": "nunique",
        "recipient": "nunique",
    }
    exact = pd.concat(
        messages.groupby(labels).agg(aggregations) for labels in time_ranges
    ).sort_index()
    estimated = (
        approx_active_addresses(spark, sample)
        .toPandas()
        .set_index("time_range")
        .sort_index()
    )
    assert estimated.messages.to_dict() == exact.gwei.to_dict()
    assert (
        abs(estimated.to_numpy() - exact.to_numpy())
        <= np.maximum(0.03 * exact.to_numpy(), 1)
    ).all()


def test_distinct_counts_include_empty_addresses_and_exclude_nulls(spark, feed):
    feed.messages((0, make_transaction("", sender="", to=None)))
    assert collect_sorted_rows(
        approx_active_addresses(spark, feed.path).where("time_range = 'all'")
    ) == [("all", 1, 1, 1, 0)]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, feed):
    recipients = (
        ["0xHOT", "0xhot"] * 9000
        + ["0xedge"] * 600
        + ["0xlight"] * 290
        + [f"0x{n}" for n in range(41_110)]
    )
    shuffled = np.random.default_rng(0).permutation(recipients).tolist()
    feed.messages(*((0, make_transaction("0x1", to=to)) for to in [*shuffled, None, 5]))
    assert collect_sorted_rows(approx_heavy_recipients(spark, feed.path)) == [
        ("0xedge", pytest.approx(600, abs=60), 60_000),
        ("0xhot", pytest.approx(18_000, abs=60), 60_000),
    ]


def test_approx_quantiles_are_within_rank_error_tolerance(spark, sample):
    waits = observed_waits(spark, sample).select("gwei", "wait_seconds").toPandas()
    waits_by_band = {
        band: np.sort(group.wait_seconds)
        for band, group in waits.groupby((waits.gwei // 10 * 10).clip(upper=200))
    }
    estimates = collect_sorted_rows(approx_wait_quantiles(spark, sample))
    assert len(estimates) == 3 * len(waits_by_band)
    for band, pct, count, wait in estimates:
        ranks = np.flatnonzero(waits_by_band[band] == wait) + 1
        assert count == len(waits_by_band[band])
        assert abs(ranks - count * pct / 100).min() <= 0.002 * count + 1


def test_stratified_sample_is_deterministic_uniform_and_weighted(
    spark, sample, messages
):
    sampled = scatter_sample(spark, sample).toPandas()
    key_columns = ["topic_partition", "msg_offset"]
    assert collect_sorted_rows(scatter_sample(spark, sample), *key_columns) == sorted(
        map(tuple, sampled[key_columns].to_numpy())
    )
    band_sizes = messages.groupby("price_band").size()
    assert (
        sampled.groupby("price_band").size().to_dict()
        == band_sizes.clip(upper=100).to_dict()
    )
    assert sampled.groupby("price_band").weight.sum().to_dict() == pytest.approx(
        band_sizes.to_dict()
    )
    ranked = messages.assign(
        lateness=messages.groupby("price_band").sent_at.rank(pct=True)
    )
    matched = sampled.merge(ranked, on=[*key_columns, "price_band", "gwei"])
    assert len(matched) == len(sampled)
    assert 0.45 < (matched.lateness[matched.weight > 1] <= 0.5).mean() < 0.55
