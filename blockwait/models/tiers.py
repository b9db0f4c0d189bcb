"""Cluster gas prices into tiers with one-dimensional k-means."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from blockwait.session import materialize

# Prices are capped at this many gwei before clustering, so that a few outliers don't form their own tier.
PRICE_CAP = 200

_MAX_ITERATIONS = 100


def _assign_tiers(counts: Mapping[int, int], num_tiers: int) -> dict[int, int]:
    """Run Lloyd's algorithm on a histogram, initialized at evenly spaced quantiles. Fractions keep ties exact."""
    prices = sorted(counts)
    cumulative_counts = list(zip(prices, accumulate(counts[price] for price in prices)))
    quantiles = (Fraction(2 * tier + 1, 2 * num_tiers) for tier in range(num_tiers))
    centroids = [
        next(
            price
            for price, count in cumulative_counts
            if count >= q * cumulative_counts[-1][1]
        )
        for q in quantiles
    ]
    assignments: dict[int, int] = {}
    for _ in range(_MAX_ITERATIONS):
        new_assignments = {
            p: min(
                (abs(p - centroid), tier) for tier, centroid in enumerate(centroids)
            )[1]
            for p in prices
        }
        if new_assignments == assignments:
            break
        assignments = new_assignments
        for tier in set(assignments.values()):
            members = [price for price in prices if assignments[price] == tier]
            centroids[tier] = Fraction(
                sum(p * counts[p] for p in members), sum(counts[p] for p in members)
            )
    return assignments


def price_tiers(waits: DataFrame, num_tiers: int = 4) -> DataFrame:
    """Return one row per non-empty tier, numbered from the cheapest, with its centroid, price range and mean wait.

    Spark aggregates the waits to one row per integer price up to the cap, and k-means runs on that histogram alone.
    """
    histogram = materialize(
        waits.groupBy(least("gwei", lit(PRICE_CAP)).cast("int").alias("price")).agg(
            F.count("*").alias("rows"),
            F.min("gwei").alias("min_gwei"),
            F.max("gwei").alias("max_gwei"),
            F.sum("wait_seconds").alias("total_wait"),
        )
    )
    counts = dict(histogram.select("price", "rows").collect())
    assignments = _assign_tiers(counts, num_tiers) if counts else {}
    tier = lit([assignments.get(price, 0) + 1 for price in range(PRICE_CAP + 1)])[
        col("price")
    ]
    return histogram.groupBy(tier.alias("tier")).agg(
        (F.sum(col("price") * col("rows")) / F.sum("rows")).alias("centre"),
        F.sum("rows").alias("transactions"),
        F.min("min_gwei").alias("min_gwei"),
        F.max("max_gwei").alias("max_gwei"),
        (F.sum("total_wait") / F.sum("rows")).alias("mean_wait_seconds"),
    )
