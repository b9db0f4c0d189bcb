"""Minimum covariance determinant estimates (Rousseeuw and Van Driessen, 1999) for any number of groups of any size.

A concentration step (C-step) refits a group on the fraction of its rows closest to the previous fit. Each step is one
aggregation over all rows: moments are summed in narrow distance bins, so a task only gathers a group's bins rather
than its rows. Each feature's variance is regularized by adding its squared resolution (Boudt et al., 2020), because
many text statistics are exactly zero in most documents and would make the covariance matrix singular.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    sqrt,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockwait.llm.batches import find_run_offsets, flatten_list_column
from blockwait.operators.joins import LookupTable
from blockwait.session import materialize

# Squared distances are grouped into log-scale bins (rings): this many per doubling, starting at this lower bound.
_RINGS_PER_DOUBLING = 8
_INNERMOST_RING_BOUND = 2.0**-6

# The final estimate uses the rows within this quantile of the raw fit, recovering most of the statistical efficiency.
_REWEIGHTING_QUANTILE = 0.975

# Iteration stops once no log-determinant decreases by more than this.
_TOLERANCE = 0.01

_FITS_SCHEMA = "group string, start int, center array<double>, whitener array<double>, log_det double, gain double"


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shapes = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _consistency_factor(support_fraction: float, dof: int) -> float:
    """Return the covariance correction for using only the central ``support_fraction`` of normally distributed data."""
    return support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dof), dof + 2
    )


def _fit_from_moments(moments: np.ndarray, cov_scale: float) -> dict:
    """Compute a fit from the summed pairwise products of (1, x1, x2, ...), with features scaled by their resolution."""
    size = math.isqrt(2 * len(moments))
    products = np.zeros((size, size))
    products[np.tril_indices(size)] = moments / moments[0]
    center = products[1:, 0]
    cholesky = np.linalg.cholesky(
        cov_scale * (products[1:, 1:] - np.outer(center, center)) + np.eye(size - 1)
    )
    return {
        "center": center,
        "whitener": np.linalg.inv(cholesky).ravel(),
        "log_det": 2 * np.log(cholesky.diagonal()).sum(),
    }


def _initialize_fits(sums: pa.Table) -> Iterator[dict]:
    """Yield two initial fits at the mean: identity covariance, which outliers can't distort, and sample covariance."""
    for start_id, cov_scale in enumerate([0.0, 1.0]):
        fit = _fit_from_moments(flatten_list_column(sums, "moments"), cov_scale)
        yield {
            "group": sums["group"][0].as_py(),
            "start": start_id,
            **fit,
            "log_det": math.inf,
        }


def _fit_each_group(
    df: DataFrame, fit_fn: Callable[[pa.Table], Iterator[dict]]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_FITS_SCHEMA))
    fits = df.groupBy("group").applyInArrow(
        lambda group: pa.Table.from_pylist(list(fit_fn(group)), schema), _FITS_SCHEMA
    )
    return materialize(fits)


def _refit_group(
    bins: pa.Table,
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    cov_scale: float,
) -> Iterator[dict]:
    """Yield an updated fit per initialization of a group. ``weight_fn`` maps bin ids and row counts to bin weights."""
    bins = bins.sort_by([("start", "ascending"), ("ring", "ascending")])
    moments = flatten_list_column(bins, "moments").reshape(len(bins), -1)
    bin_ids = bins["ring"].to_numpy()
    offsets = find_run_offsets(bins["start"].to_numpy()).tolist()
    for begin, end in zip(offsets, offsets[1:]):
        (previous_fit,) = bins[begin : begin + 1].to_pylist()
        fit = _fit_from_moments(
            weight_fn(bin_ids[begin:end], moments[begin:end, 0]) @ moments[begin:end],
            cov_scale,
        )
        yield {**previous_fit, **fit, "gain": previous_fit["log_det"] - fit["log_det"]}


class RobustScatter:
    """Robust location and scatter estimates per ``group`` for the columns named in ``resolutions``.

    ``support_fraction`` is the fraction of each group assumed to be inliers; the rest may be outliers. The estimate is
    the better of two local minima. ``df`` is read once per step and must have no nulls in these columns.
    """

    def __init__(
        self,
        df: DataFrame,
        resolutions: Mapping[str, float],
        support_fraction: float = 0.6,
        max_steps: int = 20,
    ):
        self._stored, self._degrees = df, len(resolutions)
        self._coordinates = [
            col(name) / resolution for name, resolution in resolutions.items()
        ]
        terms = [lit(1.0), *self._coordinates]
        products = (
            terms[row] * terms[column]
            for row, column in zip(*np.tril_indices(len(terms)))
        )
        self._moments = array(*map(F.sum, products))
        self._distance = self._squared_distance()

        def get_support_weights(_: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return np.clip(
                (support_fraction * counts.sum() - counts.cumsum()) / counts + 1, 0, 1
            )

        def get_inlier_weights(bin_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return np.maximum(
                bin_ids < cutoff_bin, get_support_weights(bin_ids, counts)
            )

        cutoff_bin = _RINGS_PER_DOUBLING * math.log2(
            chi_square_quantile(_REWEIGHTING_QUANTILE, self._degrees)
        )
        sums = df.groupBy("group").agg(self._moments.alias("moments"))
        fits = _fit_each_group(sums, _initialize_fits)
        for _ in range(max_steps):
            fits = self._refit(fits, get_support_weights, support_fraction)
            if not fits.where(col("gain") > _TOLERANCE).count():
                break
        min_det_fit = min_by(
            struct(*fits.columns), struct(F.round("log_det", 9), "start")
        )
        best_fits = fits.groupBy("group").agg(min_det_fit.alias("fit"))
        reweighted_fits = self._refit(
            materialize(best_fits.select("fit.*")),
            get_inlier_weights,
            _REWEIGHTING_QUANTILE,
        )
        self.fits = reweighted_fits.select("group", "center", "whitener")

    def _squared_distance(self) -> Column:
        centered = [
            coordinate - col("center")[index]
            for index, coordinate in enumerate(self._coordinates)
        ]

        def whiten(row: int) -> Column:
            weights = (
                col("whitener")[row * self._degrees + column]
                for column in range(row + 1)
            )
            return reduce(operator.add, map(operator.mul, weights, centered))

        return reduce(
            operator.add, (F.pow(whiten(row), 2) for row in range(self._degrees))
        )

    def _refit(
        self, fits: DataFrame, weight_fn: Callable, support_fraction: float
    ) -> DataFrame:
        cov_scale = _consistency_factor(support_fraction, self._degrees)
        bin_id = floor(
            _RINGS_PER_DOUBLING
            * log2(greatest(self._distance, lit(_INNERMOST_RING_BOUND)))
        )
        joined = LookupTable(fits, ["group"]).join_to(self._stored)
        bins = joined.groupBy("group", "start", "log_det", bin_id.alias("ring")).agg(
            self._moments.alias("moments")
        )
        return _fit_each_group(
            bins, lambda group: _refit_group(group, weight_fn, cov_scale)
        )

    def with_distances(self, df: DataFrame) -> DataFrame:
        """Add each row's Mahalanobis ``distance`` from its group's center, or null if the group has no estimate."""
        joined = LookupTable(self.fits, ["group"]).join_to(df, "left")
        return joined.select(*df.columns, sqrt(self._distance).alias("distance"))
