"""Features that compare a transaction's gas price with the market price when it was first seen.

The same price can be high off-peak and too low during congestion, so wait time depends on the *premium* over the market
price. Market levels are computed per five-minute slot from earlier slots only, using all announced transactions, mined
or not. This prevents leakage of any data from after the transaction was first seen.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    last,
    least,
    lit,
    log1p,
    sqrt,
)

from blockwait.functions.instants import MINUTE, floor_div, time_bucket_index
from blockwait.operators.gas_tables import usable_tables
from blockwait.operators.joins import join_lookup
from blockwait.operators.parsing import with_computed_once

SLOT_SECONDS = 5 * MINUTE

# Lookback windows, in slots, for announced prices and gas-price tables.
_BID_LOOKBACK_SLOTS = 12
_TABLE_LOOKBACK_SLOTS = 72

# The premium, a difference of log prices, is encoded as a piecewise linear spline with these knots.
_PREMIUM_KNOTS = (-1.2, -0.8, -0.4, 0.0, 0.4, 0.8)


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _table_levels(snapshots: DataFrame) -> DataFrame:
    """Return, per slot, the mean log price at the boundary between slow and fast entries of its gas-price tables."""
    times = col("entries.expected_time")
    geometric_midpoint = sqrt(F.abs(array_min(times) * array_max(times)))
    tables = with_computed_once(usable_tables(snapshots), "middle", geometric_midpoint)
    fast_prices = F.filter(
        "entries", lambda entry: entry["expected_time"] <= col("middle")
    )["gasprice"]
    slow_prices = F.filter(
        "entries", lambda entry: entry["expected_time"] > col("middle")
    )["gasprice"]
    level = (log1p(array_min(fast_prices)) + log1p(array_max(slow_prices))) / 2
    return tables.groupBy(
        time_bucket_index("fetched_at", SLOT_SECONDS).alias("slot")
    ).agg(avg(level).alias("table"))


def _market_by_slot(bids: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the previous hour's mean log bid price and the latest earlier table level for each slot with bids."""
    bid_totals = bids.groupBy("slot").agg(
        count("*").alias("bids"), F.sum("log_price").alias("total")
    )
    slots = bid_totals.unionByName(_table_levels(snapshots), allowMissingColumns=True)
    # Replicate each range of slots into the next window partition, so that lookbacks never cross partitions.
    partition_id = floor_div(col("slot"), _TABLE_LOOKBACK_SLOTS)
    slot_window = Window.partitionBy("stretch").orderBy("slot")
    bid_window = slot_window.rangeBetween(-_BID_LOOKBACK_SLOTS, -1)
    table_window = slot_window.rangeBetween(-_TABLE_LOOKBACK_SLOTS, -1)
    levels = {
        "bid_level": F.sum("total").over(bid_window) / F.sum("bids").over(bid_window),
        "table_level": last("table", ignorenulls=True).over(table_window),
    }
    slot_levels = slots.withColumn(
        "stretch", explode(array(partition_id, partition_id + 1))
    ).withColumns(levels)
    return slot_levels.where(
        (col("stretch") == partition_id) & col("bids").isNotNull()
    ).select("slot", *levels)


def _with_slot_and_log_price(df: DataFrame, max_gwei: float) -> DataFrame:
    log_price = log1p(least("gwei", lit(max_gwei)))
    return df.withColumns(
        {"slot": time_bucket_index("first_seen", SLOT_SECONDS), "log_price": log_price}
    )


def with_market_features(
    df: DataFrame,
    announced: DataFrame,
    snapshots: DataFrame,
    max_gwei: float = 5000,
    max_log_spread: float = 0.5,
) -> DataFrame:
    """Add the ``features`` array. Both ``df`` and ``announced`` (all transactions) need ``first_seen`` and ``gwei``.

    To limit the effect of outliers, bids are capped at ``max_gwei``, and the log price difference between the bids and
    the provider's table is clipped to +/- ``max_log_spread``. Pass infinity to disable either limit.
    """
    bid_level = col("bid_level")
    table_level = col("table_level")
    market_log_price = coalesce(table_level, bid_level, "log_price")
    premium = col("log_price") - market_log_price
    features = array(
        *(_clip(premium, low, high) - low for low, high in pairwise(_PREMIUM_KNOTS)),
        _clip(
            coalesce(bid_level - table_level, lit(0.0)), -max_log_spread, max_log_spread
        ),
    )
    market = _market_by_slot(_with_slot_and_log_price(announced, max_gwei), snapshots)
    joined = join_lookup(_with_slot_and_log_price(df, max_gwei), market, ["slot"])
    return joined.select(*df.columns, features.alias("features"))
