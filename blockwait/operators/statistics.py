"""Exact rank and survival statistics over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    product,
    sqrt,
    try_divide,
    when,
)

from blockwait.operators.joins import join_lookup
from blockwait.operators.ordered import running_sum, with_running_aggregates
from blockwait.session import materialize


def _mean_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and value, with the number of ``ties`` and their mean ``rank``."""
    counts_df = df.groupBy(*by, value_col).agg(count("*").alias("ties"), *extra_aggs)
    ranked_df = with_running_aggregates(
        counts_df, by, [value_col], below=running_sum(col("ties"))
    )
    return ranked_df.withColumn("rank", col("below") + (col("ties") + 1) / 2)


def rank_correlation(
    df: DataFrame, by: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute each group's number of ``rows`` and Spearman ``rank_correlation`` (null if either column is constant).

    Only the ranks of ``x_col`` are joined back to the input, so it should be the lower-cardinality column.
    """
    df = materialize(df.select(*by, x_col, y_col))
    x_ranks_df = _mean_ranks(df, by, x_col).select(
        *by, x_col, col("rank").alias("coarse_rank")
    )
    x = col("coarse_rank")
    y = col("rank")
    ties = col("ties")
    y_ranks_df = _mean_ranks(
        join_lookup(df, x_ranks_df, [*by, x_col]),
        by,
        y_col,
        F.sum(x).alias("sum_x"),
        F.sum(x * x).alias("sum_xx"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    )
    # Both columns have a mean rank of (n + 1) / 2.
    mean_correction = F.sum(ties) * F.pow((F.sum(ties) + 1) / 2, 2)
    denominator = sqrt(
        (F.sum("sum_xx") - mean_correction) * (F.sum(ties * y * y) - mean_correction)
    )
    both_vary = (F.min("min_x") < F.max("max_x")) & (count("*") > 1)
    correlation = when(
        both_vary, try_divide(F.sum(col("sum_x") * y) - mean_correction, denominator)
    )
    return y_ranks_df.groupBy(*by).agg(
        F.sum(ties).alias("rows"), correlation.alias("rank_correlation")
    )


def estimate_survival_curve(
    df: DataFrame, by: Sequence[str], duration_col: str, event_observed: Column
) -> DataFrame:
    """Compute the Kaplan-Meier ``at_risk``, ``ended`` and ``survival`` at each duration with an observed event.

    Rows without an event are right-censored at their duration. Durations must be coarse, such as whole minutes,
    because a single task sorts each group's distinct durations.
    """
    exits_df = df.groupBy(*by, duration_col).agg(
        count("*").alias("leaving"), count_if(event_observed).alias("ended")
    )
    window = Window.partitionBy(*by)
    at_risk = F.sum("leaving").over(window.orderBy(desc(duration_col))).alias("at_risk")
    risk_table_df = exits_df.select(*by, duration_col, at_risk, "ended").where(
        "ended > 0"
    )
    return risk_table_df.withColumn(
        "survival",
        product(1 - col("ended") / col("at_risk")).over(window.orderBy(duration_col)),
    )
