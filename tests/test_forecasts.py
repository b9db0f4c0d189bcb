"""Tests for the forecasting models, evaluated on a chronological holdout set."""

import numpy as np
import pandas as pd
import pytest

from blockwait.models.market import with_market_features
from blockwait.plans.backtests.queries import observed_waits
from blockwait.plans.forecasts import queries
from blockwait.sources.archive import Archive
from tests.feed import announcement, at, make_gas_table
from tests.results import collect_sorted_rows, table


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def waits(spark, sample) -> pd.DataFrame:
    pdf = (
        observed_waits(spark, sample)
        .toArrow()
        .to_pandas()
        .sort_values(["first_seen", "tx_hash"])
    )
    return pdf.assign(
        log_wait=np.log1p(pdf.wait_seconds),
        is_training=np.arange(len(pdf)) < len(pdf) * 4 // 5,
    )


def test_predicted_waits_outperform_mean_baseline(spark, sample, waits):
    predictions = queries.predict_observed_wait(spark, sample).toPandas()
    assert sorted(predictions.tx_hash) == sorted(waits.tx_hash[~waits.is_training])
    actual = np.log1p(predictions.wait_seconds)
    baseline = waits.log_wait[waits.is_training].mean()
    assert np.linalg.norm(
        actual - np.log1p(predictions.predicted_seconds)
    ) < 0.85 * np.linalg.norm(actual - baseline)


def test_upper_bound_has_90_percent_coverage_and_outperforms_constant_baseline(
    spark, sample, waits
):
    predictions = queries.predict_wait_upper_bound(spark, sample).toPandas()
    residuals = np.log1p(predictions.wait_seconds) - np.log1p(predictions.bound_seconds)
    baseline_residuals = np.log1p(predictions.wait_seconds) - waits.log_wait[
        waits.is_training
    ].quantile(0.9)
    assert 0.85 < (residuals <= 0).mean() < 0.95
    assert (
        np.maximum(0.9 * residuals, -0.1 * residuals).mean()
        < 0.8 * np.maximum(0.9 * baseline_residuals, -0.1 * baseline_residuals).mean()
    )


def test_fast_transactions_get_higher_probabilities(spark, sample):
    predictions = queries.classify_fast_inclusion(spark, sample).toPandas()
    num_fast = predictions.mined_fast.sum()
    auc = (
        (
            predictions.probability.rank()[predictions.mined_fast].sum()
            - num_fast * (num_fast + 1) / 2
        )
        / num_fast
        / (len(predictions) - num_fast)
    )
    assert predictions.probability.between(0, 1).all()
    assert auc > 0.72


def test_robust_regression_and_price_tiers_use_all_waits(spark, sample, waits):
    model = queries.fit_robust_wait_line(spark, sample).first()
    clipped_residuals = (
        waits.log_wait - model.intercept - model.slope * np.log1p(waits.gwei)
    ).clip(-1.35, 1.35)
    assert (model.transactions, clipped_residuals.mean()) == (
        len(waits),
        pytest.approx(0, abs=1e-9),
    )
    tiers = queries.gas_price_tiers(spark, sample).toPandas().sort_values("tier")
    assert (
        tiers.transactions.sum() == len(waits) and tiers.centre.is_monotonic_increasing
    )


def test_features_do_not_leak_future_data(spark, feed):
    def compute_features(bids: list[tuple]) -> list[tuple]:
        bids_df = table(
            spark,
            "first_seen timestamp, gwei bigint",
            [(at(time), gwei) for time, gwei in bids],
        )
        return collect_sorted_rows(
            with_market_features(bids_df, bids_df, Archive(spark, feed.path).snapshots)
        )

    past_bids = [(0, 20), (400, 30), (700, 25), (21_500, 28), (21_700, 22)]
    feed.snapshots((100, make_gas_table((10, 50), (40, 1))))
    original_features = compute_features(past_bids)
    feed.snapshots((21_700.5, make_gas_table((100, 50), (400, 1))))
    assert compute_features([*past_bids, (21_700.5, 900)])[:-1] == original_features
    assert len({tuple(row[-1]) for row in original_features}) == len(past_bids)


@pytest.mark.parametrize(
    "plan", [queries.predict_wait_upper_bound, queries.classify_fast_inclusion]
)
def test_predicts_with_single_training_row_and_no_gas_table(spark, feed, plan):
    feed.frames((0, announcement("0x1")), (1, announcement("0x2")))
    feed.known(("0x1", 5, "0xb"), ("0x2", 5, "0xb"))
    feed.blocks(("0xb", "0xa", 1, 30), ("0xc", "0xb", 2, 300))
    ((tx_hash, _, prediction),) = collect_sorted_rows(plan(spark, feed.path))
    assert tx_hash == "0x2" and 0 <= prediction < 31
