import random

import numpy as np
import pytest

from blockwait.jobs.training import MalformedSnapshotError, set_aside, train
from blockwait.models import mllib
from blockwait.models.monotone import with_decreasing_fit
from blockwait.models.robust import HUBER_THRESHOLD, fit_huber_line
from blockwait.models.tiers import price_tiers
from blockwait.models.wait_model import (
    ModelStore,
    NoTrainingDataError,
    WaitModel,
    evaluate,
    fit,
    fit_single_table,
)
from blockwait.operators.gas_tables import training_entries
from blockwait.plans.training.queries import (
    promote_wait_model,
    train_mllib_model,
    tune_penalties,
)
from blockwait.sources.archive import Archive
from tests.feed import make_gas_table
from tests.results import assert_same_rows, collect_sorted_rows, table

ENTRIES_SCHEMA = "gasprice double, expected_time double"
SMALL_DATASET = [(10, 30), (20, 12), (30, 5), (40, 2), (50, 1), (60, 0.5)]

# Each case is (training entries, expected slope, expected intercept).
KNOWN_FITS = {
    "falling": (SMALL_DATASET, -0.507307, 26.172396),
    "curved": ([(x, 0.5 + 120 / x) for x in range(1, 151)], -0.110010, 13.278674),
    "too weak for the penalty": ([(1, 1), (2, 1.1), (3, 0.9), (4, 1.05)], 0, 1.0125),
    "constant time": ([(1, 3), (2, 3), (9, 3)], 0, 3),
}


@pytest.mark.parametrize(
    "entries, slope, intercept", KNOWN_FITS.values(), ids=KNOWN_FITS
)
def test_single_pass_fit_matches_mllib(spark, entries, slope, intercept):
    df = table(spark, ENTRIES_SCHEMA, entries)
    model = fit(df)
    assert (model.slope, model.intercept) == pytest.approx((slope, intercept), abs=1e-6)
    assert_same_rows(
        collect_sorted_rows(evaluate(model, df)),
        collect_sorted_rows(mllib.evaluate(mllib.fit(df), df)),
    )


def test_constant_price_gives_zero_slope_despite_rounding_error(spark):
    assert fit(
        table(spark, ENTRIES_SCHEMA, [(0.1, float(n)) for n in range(101)]).repartition(
            7
        )
    ) == WaitModel(0.0, 50.0)


def test_training_saves_model_version_and_quarantines_invalid_snapshots(
    spark, feed, folder
):
    # The failed downloads are synthetic test data.
    feed.snapshots(
        (0, make_gas_table(*SMALL_DATASET, ("n/a", 1))),
        (1, "<html>"),
        (2, None),
        (3, "[]"),
    )
    snapshots = Archive(spark, feed.path).snapshots
    metrics = train(snapshots, folder).first()
    assert ModelStore(folder).load() == WaitModel(metrics.slope, metrics.intercept)
    assert collect_sorted_rows(
        set_aside(folder).read(), "snapshot_id", "health", "unusable_positions"
    ) == [
        (1, "damaged", [6]),
        (2, "malformed", None),
        (3, "missing", None),
        (4, "empty", []),
    ]
    with pytest.raises(MalformedSnapshotError, match="4 gas-price"):
        train(snapshots, folder, strict=True)
    assert len(ModelStore(folder).labels()) == 1


def test_empty_training_set_raises_descriptive_error(spark, feed, folder):
    feed.snapshots((0, "[]"))
    with pytest.raises(NoTrainingDataError, match="Nothing to train on"):
        train(Archive(spark, feed.path).snapshots, folder)
    with pytest.raises(FileNotFoundError, match="training job"):
        ModelStore(folder).load()


def test_uses_latest_usable_snapshot_after_long_outage(spark, feed):
    feed.snapshots(
        (0, make_gas_table((1, 9))),
        (0, make_gas_table((1, 4))),
        *((time, None) for time in range(1, 40))
    )
    assert fit_single_table(Archive(spark, feed.path).snapshots) == (
        2,
        WaitModel(0.0, 4.0),
    )


def test_tuning_and_mllib_training_save_their_models(spark, feed, folder):
    feed.snapshots(
        *(
            (n, make_gas_table(*((x, y + n) for x, y in SMALL_DATASET)))
            for n in range(7)
        )
    )
    entries = training_entries(Archive(spark, feed.path).snapshots)
    best = tune_penalties(spark, feed.path, folder.path).where("chosen").first()
    assert ModelStore(folder / "models").load().slope == pytest.approx(
        fit(entries, best.strength, best.mixing).slope
    )
    train_mllib_model(spark, feed.path, folder.path)
    saved_model = mllib.SavedPipeline.load(folder / "models").stages.stages[-1]
    assert mllib.to_wait_model(saved_model).slope == pytest.approx(fit(entries).slope)


def test_partitioned_isotonic_regression_matches_reference(spark):
    rng = random.Random(4)
    points = [
        ("day", float(x), rng.gauss(-x / 4, 2), rng.randint(1, 5)) for x in range(40)
    ]
    df = table(spark, "key string, x double, y double, n bigint", points)
    fitted = with_decreasing_fit(df, ["key"], "x", "y", "n", pools_per_task=10)

    def weighted_mean(first: int, last: int) -> float:
        return np.average(
            [p[2] for p in points[first : last + 1]],
            weights=[p[3] for p in points[first : last + 1]],
        )

    expected = [
        min(
            max(weighted_mean(first, last) for last in range(x, 40))
            for first in range(x + 1)
        )
        for x in range(40)
    ]
    assert [
        level for _, level in collect_sorted_rows(fitted, "x", "level")
    ] == pytest.approx(expected)


def generate_noisy_points(seed: int, count: int, noise_scale: float) -> list[tuple]:
    rng = np.random.default_rng(seed)
    return [
        (x, 9 - x + noise_scale * rng.standard_cauchy())
        for x in rng.integers(0, 6, count).astype(float)
    ]


ROBUST_CASES = {
    "heavy tails": generate_noisy_points(1, 300, 1),
    "hardly any inlier": generate_noisy_points(2, 15, 40),
    "an exact line": [(0.0, 1.0), (1.0, 3.0)],
    "many best lines": [(0.0, 0.0), (0.0, 20.0), (1.0, 0.0), (1.0, 20.0)],
}


@pytest.mark.parametrize("points", ROBUST_CASES.values(), ids=ROBUST_CASES)
def test_robust_regression_minimizes_huber_loss(spark, points):
    model = fit_huber_line(table(spark, "x double, y double", points))
    x, y = np.array(points).T
    residuals = y - model.intercept - model.slope * x
    clipped_residuals = residuals.clip(-HUBER_THRESHOLD, HUBER_THRESHOLD)
    loss = np.where(
        abs(residuals) <= HUBER_THRESHOLD,
        residuals**2 / 2,
        HUBER_THRESHOLD * (abs(residuals) - HUBER_THRESHOLD / 2),
    )
    # The loss is convex, so it is minimized exactly where its gradient is zero.
    assert (clipped_residuals.mean(), (clipped_residuals * x).mean()) == pytest.approx(
        (0, 0), abs=1e-9
    )
    assert (model.rows, model.mean_loss) == (len(points), pytest.approx(loss.mean()))


def test_robust_regression_returns_none_for_constant_price(spark):
    assert (
        fit_huber_line(table(spark, "x double, y double", [(1.0, 2.0), (1.0, 5.0)]))
        is None
    )


PRICES = {
    "spread": np.random.default_rng(5).lognormal(4, 0.8, 500).astype(int),
    "tied": np.array([7] * 9 + [900]),
}


@pytest.mark.parametrize("prices", PRICES.values(), ids=PRICES)
def test_price_tiers_match_lloyds_algorithm_on_all_rows(spark, prices):
    x = prices.clip(max=200)
    centroids = np.quantile(
        x, [0.125, 0.375, 0.625, 0.875], method="inverted_cdf"
    ).astype(float)
    for _ in range(100):
        tiers = abs(x[:, None] - centroids).argmin(axis=1)
        centroids = np.array(
            [x[tiers == t].mean() if t in tiers else centroids[t] for t in range(4)]
        )
    prices_by_tier = {t: prices[tiers == t].tolist() for t in set(tiers.tolist())}
    expected = [
        (
            t + 1,
            centroids[t],
            len(values),
            min(values),
            max(values),
            np.mean(values) / 2,
        )
        for t, values in prices_by_tier.items()
    ]
    waits = table(
        spark,
        "gwei bigint, wait_seconds double",
        [(price, price / 2) for price in prices],
    )
    assert_same_rows(collect_sorted_rows(price_tiers(waits)), expected)


def test_model_promotion_is_idempotent(spark, feed, folder):
    feed.snapshots(
        *(
            (hour * 3600, make_gas_table((1, time)))
            for hour, time in enumerate([9, 5, 5, 1, 5])
        )
    )
    for _ in range(2):
        decisions = collect_sorted_rows(
            promote_wait_model(spark, feed.path, folder.path),
            "hour_start",
            "promoted",
            "intercept",
        )
        assert [decision[1:] for decision in decisions] == [
            (False, 9),
            (True, 5),
            (False, 5),
            (False, 5),
        ]
    model_store = ModelStore(folder / "models")
    assert (len(model_store.labels()), model_store.load()) == (1, WaitModel(0.0, 5.0))
    assert [
        spark.read.parquet((folder / name).path).count()
        for name in ("versions", "decisions")
    ] == [5, 4]
