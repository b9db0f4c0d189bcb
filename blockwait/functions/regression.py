"""Single-feature elastic net regression as column expressions.

With a single standardised feature, coordinate descent converges in one soft-thresholding step (Friedman, Hastie and
Tibshirani, 2010, "Regularization Paths for Generalized Linear Models via Coordinate Descent"). A fit therefore needs
only a few moments of the data, so one aggregation can fit millions of models and a stream can refit incrementally.

Moments are a struct of ``count``, ``mean_x``, ``mean_y`` and the population statistics ``var_x``, ``var_y`` and
``cov``; the variance of a constant is exactly 0. A line is a struct of ``slope`` and ``intercept``. String arguments
are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

# The wait model's regularisation strength and L1 ratio (the share of the penalty that is L1 rather than L2).
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8


def moments(x: str, y: str) -> Column:
    """Return an aggregate expression that computes the moments of each group."""
    # Rounding error can shift a constant's mean and give it a tiny variance, so detect constants with min and max.
    return expr(f"""named_struct(
        'count', count({x}),
        'mean_x', if(min({x}) < max({x}), avg({x}), min({x})),
        'mean_y', if(min({y}) < max({y}), avg({y}), min({y})),
        'var_x', if(min({x}) < max({x}), var_pop({x}), 0),
        'var_y', if(min({y}) < max({y}), var_pop({y}), 0),
        'cov', covar_pop({x}, {y}))""")


def array_moments(points: str, x: str, y: str) -> Column:
    """Compute the moments of a non-empty array of structs with fields ``x`` and ``y``, using Welford's algorithm."""
    dx = f"(p.{x} - m.mean_x)"
    dy = f"(p.{y} - m.mean_y)"
    count = "(m.count + 1)"
    return expr(f"""aggregate(
        {points},
        named_struct('count', 0L, 'mean_x', 0D, 'mean_y', 0D, 'var_x', 0D, 'var_y', 0D, 'cov', 0D),
        (m, p) -> named_struct(
            'count', {count}, 'mean_x', m.mean_x + {dx} / {count}, 'mean_y', m.mean_y + {dy} / {count},
            'var_x', (m.var_x + {dx} * {dx} / {count}) * m.count / {count},
            'var_y', (m.var_y + {dy} * {dy} / {count}) * m.count / {count},
            'cov', (m.cov + {dx} * {dy} / {count}) * m.count / {count}))""")


def merge_moments(partial_moments: str) -> Column:
    """Merge a non-empty array of partial moments using Chan's pairwise algorithm."""
    dx = "(p.mean_x - m.mean_x)"
    dy = "(p.mean_y - m.mean_y)"
    count = "(m.count + p.count)"
    old_weight = f"(m.count / {count})"
    new_weight = f"(p.count / {count})"
    return expr(
        f"""aggregate(
        {partial_moments},
        named_struct('count', 0L, 'mean_x', 0D, 'mean_y', 0D, 'var_x', 0D, 'var_y', 0D, 'cov', 0D),
        (m, p) -> named_struct(
            'count', {count}, 'mean_x', m.mean_x + {dx} * {new_weight}, 'mean_y', m.mean_y + {dy} * {new_weight},
            'var_x', (m.var_x + {dx} * {dx} * {new_weight}) * {old_weight} + p.var_x * {new_weight},
            'var_y', (m.var_y + {dy} * {dy} * {new_weight}) * {old_weight} + p.var_y * {new_weight},
            'cov', (m.cov + {dx} * {dy} * {new_weight}) * {old_weight} + p.cov * {new_weight}))"""
    )


def fit_line(
    stats: str,
    reg_param: str | float = REG_PARAM,
    l1_ratio: str | float = ELASTIC_NET_PARAM,
) -> Column:
    """Fit an elastic net regression line from the given moments. The slope is 0 if x or y is constant."""
    l1_penalty = f"double({reg_param}) * {l1_ratio}"
    l2_penalty = f"double({reg_param}) * (1 - {l1_ratio})"
    abs_scaled_cov = f"try_divide(abs({stats}.cov), sqrt({stats}.var_x))"
    slope = f"""case
        when {stats}.var_x <= 0 or {stats}.var_y <= 0 or {abs_scaled_cov} <= {l1_penalty} then 0
        else signum({stats}.cov) * ({abs_scaled_cov} - {l1_penalty}) / (sqrt({stats}.var_x) * (1 + {l2_penalty} / sqrt({stats}.var_y)))
    end"""
    return expr(
        f"named_struct('slope', {slope}, 'intercept', {stats}.mean_y - {slope} * {stats}.mean_x)"
    )


def predict(line: Column, x: Column) -> Column:
    """Evaluate the regression line at x."""
    return line["intercept"] + line["slope"] * x


def mean_squared_error(line: Column, stats: Column) -> Column:
    """Compute the mean squared error of any line on data with the given moments."""
    slope = line["slope"]
    residual_variance = (
        stats["var_y"] - 2 * slope * stats["cov"] + slope * slope * stats["var_x"]
    )
    return greatest(residual_variance, lit(0.0)) + F.pow(
        stats["mean_y"] - predict(line, stats["mean_x"]), 2
    )
