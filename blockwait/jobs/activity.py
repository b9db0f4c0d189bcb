"""Hourly sketches for approximate distinct counts over any range of hours, without rescanning the messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
)

from blockwait.functions.instants import HOUR, time_bucket_start
from blockwait.sources.folders import BatchTable
from blockwait.sources.storage import Location

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of about 0.6%.
_HLL_PRECISION = 15
_SKETCH_COLUMNS = ("transactions", "senders", "recipients")


class ActivitySketchStore:
    """Stores hourly HyperLogLog sketches of transaction hashes, senders and recipients."""

    def __init__(self, location: Location):
        sketch_ddl = ", ".join(f"{name} binary" for name in _SKETCH_COLUMNS)
        self._hours = BatchTable(
            location, f"hour_start timestamp, messages bigint, {sketch_ddl}"
        )

    def add(self, valid_messages: DataFrame, label: str) -> None:
        """Append hourly sketches for a batch of valid messages. Multiple batches may cover the same hour."""
        values = (col("tx_hash"), lower("from_address"), lower("to_address"))
        # HLL sketches ignore empty strings, so prefix every value.
        sketches = (
            hll_sketch_agg(concat(lit("#"), value), _HLL_PRECISION) for value in values
        )
        hourly_sketches = valid_messages.groupBy(
            time_bucket_start("sent_at", HOUR).alias("hour_start")
        ).agg(
            count("*").alias("messages"),
            *(sketch.alias(name) for sketch, name in zip(sketches, _SKETCH_COLUMNS)),
        )
        self._hours.append(hourly_sketches, label)

    def estimate(self, *group_columns: Column) -> DataFrame:
        """Return exact message counts and approximate distinct counts, overall or by expressions of ``hour_start``."""
        estimates = (
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        )
        message_count = coalesce(F.sum("messages"), lit(0)).alias("messages")
        return self._hours.read().groupBy(*group_columns).agg(message_count, *estimates)
