"""Outlier-robust linear regression, using the Huber loss with a fixed threshold.

MLlib's Huber regression also estimates a scale, which makes the threshold data-dependent, so its objective differs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from blockwait.session import materialize

HUBER_THRESHOLD = 1.35

_MAX_PASSES = 200
_TOLERANCE = 1e-11

# Weight of the outliers in the Hessian of each candidate step: 0 is Newton's method, which is exact once the outliers
# are known, and 1 is iteratively reweighted least squares, which is slow but always reduces the loss.
# Intermediate values are tried only if the first passes do not converge.
_DEFAULT_DAMPING = (0.0, 1.0)
_FALLBACK_DAMPING = (0.0, *(0.25**power for power in range(12)))
_PASSES_BEFORE_FALLBACK = 5


@dataclass(frozen=True)
class RobustLine:
    rows: int
    slope: float
    intercept: float
    mean_loss: float


@dataclass(frozen=True)
class _Trial:
    line: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def next_lines(self, damping_factors: Sequence[float]) -> list[np.ndarray]:
        hessians = (
            self.inlier_curvature + damping * self.outlier_curvature
            for damping in damping_factors
        )
        return [
            self.line + np.linalg.lstsq(hessian, self.descent)[0]
            for hessian in hessians
        ]


def _curvature(weight: Column) -> Column:
    mean_w, mean_wx, mean_wxx = (
        avg(weight * factor) for factor in (1, col("x"), col("x") * col("x"))
    )
    return array(array(mean_w, mean_wx), array(mean_wx, mean_wxx))


def _select_best_trial(
    points: DataFrame, candidates: list[np.ndarray], threshold: float
) -> _Trial:
    """Evaluate candidate (intercept, slope) pairs in one pass over the points, and return the best trial."""
    x = col("x")
    residual = col("y") - col("line")[0] - col("line")[1] * x
    clipped_residual = greatest(least(residual, lit(threshold)), lit(-threshold))
    is_inlier = F.abs(residual) <= threshold
    inlier_weight = is_inlier.cast("double")
    outlier_weight = when(is_inlier, 0.0).otherwise(clipped_residual / residual)
    exploded = points.select(
        "x",
        "y",
        posexplode(lit([line.tolist() for line in candidates])).alias("number", "line"),
    )
    summaries = exploded.groupBy("number").agg(
        avg(clipped_residual * (residual - clipped_residual / 2)),
        array(avg(clipped_residual), avg(clipped_residual * x)),
        _curvature(inlier_weight),
        _curvature(outlier_weight),
    )
    trials = [
        _Trial(candidates[index], loss, *map(np.array, derivatives))
        for index, loss, *derivatives in summaries.collect()
    ]
    # Near the minimum the losses differ only by rounding error, so break ties by the smallest gradient.
    min_loss = min(trial.loss for trial in trials)
    return min(
        (t for t in trials if t.loss <= min_loss * (1 + 1e-13)),
        key=lambda t: np.abs(t.descent).max(),
    )


def fit_huber_line(
    points: DataFrame, threshold: float = HUBER_THRESHOLD
) -> RobustLine | None:
    """Regress ``y`` on ``x`` by minimizing the mean Huber loss. Return ``None`` with fewer than two distinct ``x``."""
    points = materialize(points.select("x", "y"))
    row_count, has_variance, mean_x, stddev_x, mean_y, covariance = points.agg(
        count("*"),
        F.min("x") < F.max("x"),
        avg("x"),
        stddev_pop("x"),
        avg("y"),
        covar_pop("x", "y"),
    ).first()
    if not has_variance:
        return None
    standardized = points.withColumn("x", (col("x") - mean_x) / stddev_x)
    candidates = [np.array([mean_y, covariance / stddev_x])]
    for iteration in range(_MAX_PASSES):
        best = _select_best_trial(standardized, candidates, threshold)
        if np.abs(best.descent).max() < _TOLERANCE:
            slope = float(best.line[1] / stddev_x)
            return RobustLine(
                row_count, slope, float(best.line[0] - slope * mean_x), float(best.loss)
            )
        candidates = best.next_lines(
            _DEFAULT_DAMPING
            if iteration < _PASSES_BEFORE_FALLBACK
            else _FALLBACK_DAMPING
        )
    raise ArithmeticError(
        f"The robust line did not settle within {_MAX_PASSES} passes."
    )
