"""Observed outcomes of announced transactions, used as ground truth for all backtests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from blockwait.functions.instants import seconds_between
from blockwait.functions.quantities import decode_long, price_band, whole_gwei
from blockwait.operators.frames import announcements
from blockwait.operators.joins import join_lookup


def outcomes(
    frames_df: DataFrame, transactions_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Return one row per announced hash that has a transaction record with a valid gas price, mined or not.

    The columns are ``tx_hash``, ``first_seen`` (its earliest announcement), ``gas_price_wei``, ``gwei``,
    ``price_band`` and, if its block is known, ``mined_at`` and ``wait_seconds``. A miner's clock may run behind
    ours, so negative waits are clamped to 0.
    """
    prices_df = transactions_df.select(
        "tx_hash", "block_hash", decode_long(col("gas_price")).alias("gas_price_wei")
    )
    enriched_df = join_lookup(
        prices_df,
        blocks_df.select("block_hash", "mined_at").distinct(),
        ["block_hash"],
        "left",
    )
    # A single aggregation deduplicates both sources and matches them by hash.
    combined_df = announcements(frames_df).unionByName(
        enriched_df, allowMissingColumns=True
    )
    matched_df = combined_df.groupBy("tx_hash").agg(
        F.min("received_at").alias("first_seen"),
        F.max("mined_at").alias("mined_at"),
        F.max("gas_price_wei").alias("gas_price_wei"),
    )
    gwei = whole_gwei(col("gas_price_wei"))
    wait = seconds_between("first_seen", "mined_at")
    return matched_df.dropna(subset=["first_seen", "gas_price_wei"]).withColumns(
        {
            "gwei": gwei,
            "price_band": price_band(gwei),
            "wait_seconds": when(wait < 0, 0.0).otherwise(wait),
        }
    )


def filter_mined(outcomes_df: DataFrame) -> DataFrame:
    """Keep only mined transactions, which have an observed wait time."""
    return outcomes_df.where(col("mined_at").isNotNull())


def get_latest_block_time(blocks_df: DataFrame) -> Column:
    """Return the latest block time, the observation cutoff, as a constant column; null if there are no blocks."""
    latest_micros = blocks_df.agg(F.max(unix_micros("mined_at"))).first()[0]
    return timestamp_micros(lit(latest_micros).cast("bigint"))
