"""Queries for transactions whose wait is not explained by gas price alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from blockwait.functions.instants import HOUR, time_bucket_start
from blockwait.functions.quantities import whole_gwei
from blockwait.operators.chain import chain_positions
from blockwait.operators.joins import join_lookup
from blockwait.operators.messages import (
    POSITION_COLUMNS,
    deduplicate_by_hash,
    decode_valid_messages,
)
from blockwait.operators.nonces import find_replacements, classify_queue_states
from blockwait.operators.ordered import compute_percentiles
from blockwait.plans.inputs import fit_archive_model
from blockwait.session import materialize
from blockwait.sources.archive import Archive


def fee_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replacement transactions (same sender and nonce) with the change in price and predicted wait."""
    archive = Archive(spark, data_dir)
    price = col("price")
    previous_price = col("previous_price")
    return find_replacements(archive.messages).select(
        "tx_hash",
        "sender",
        "nonce",
        "previous_hash",
        "attempt",
        (price - previous_price).alias("price_change_wei"),
        (
            fit_archive_model(archive).slope
            * (whole_gwei(price) - whole_gwei(previous_price))
        ).alias("expected_time_change"),
    )


def blocked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unmined transaction as next in its sender's queue, blocked by lower nonces, or superseded."""
    return classify_queue_states(Archive(spark, data_dir).transactions)


def overpaid_transactions(
    spark: SparkSession, data_dir: str, median_multiplier: int = 5
) -> DataFrame:
    """Return transactions priced above a multiple of the hourly median, where the linear model is least reliable."""
    archive = Archive(spark, data_dir)
    transactions = deduplicate_by_hash(decode_valid_messages(archive.messages), "gwei")
    transactions = materialize(
        transactions.select(
            "tx_hash", time_bucket_start("sent_at", HOUR).alias("hour_start"), "gwei"
        )
    )
    with_median = join_lookup(
        transactions,
        compute_percentiles(transactions, ["hour_start"], "gwei", {"median_gwei": 50}),
        ["hour_start"],
    )
    overpaid = with_median.where(col("gwei") > median_multiplier * col("median_gwei"))
    return fit_archive_model(archive).score(
        overpaid.select("tx_hash", "hour_start", "gwei", "median_gwei")
    )


def reorged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that appeared mined but reference a block outside the main chain, so were still pending."""
    archive = Archive(spark, data_dir)
    mined = (
        decode_valid_messages(archive.messages, strings=["block_hash"])
        .select(*POSITION_COLUMNS, "tx_hash", "block_hash")
        .dropna()
    )
    joined = join_lookup(mined, chain_positions(archive.blocks), ["block_hash"], "left")
    block_state = (
        when(col("is_main").isNull(), "unknown")
        .otherwise("abandoned")
        .alias("block_state")
    )
    return joined.where("is_main is not true").select(
        *POSITION_COLUMNS, "tx_hash", "block_hash", block_state, "fork_depth"
    )
