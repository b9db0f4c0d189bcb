"""Analyze gas prices, the pending pool and model accuracy using observed transaction wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    unix_micros,
)

from blockwait.functions.instants import MICROS_PER_SECOND, MINUTE, floor_div, utc_date
from blockwait.functions.quantities import decode_long
from blockwait.operators import pool
from blockwait.operators.gas_tables import with_table_time
from blockwait.operators.ordered import compute_percentiles
from blockwait.operators.statistics import rank_correlation, estimate_survival_curve
from blockwait.operators.waits import get_latest_block_time
from blockwait.plans.inputs import fit_archive_model, load_outcomes, load_waits
from blockwait.session import materialize, resolve_work_dir
from blockwait.sources.archive import Archive

LOOKUP_DELAYS_SECONDS = (5, 15, 30, 60, 120)
WAIT_PERCENTILES = (50, 90, 99)

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def observed_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's wait time from first announcement to block inclusion."""
    return load_waits(Archive(spark, data_dir)).select(
        "tx_hash", "first_seen", "mined_at", "gwei", "wait_seconds"
    )


def _predicted_waits(archive: Archive) -> DataFrame:
    return (
        fit_archive_model(archive)
        .score(load_waits(archive))
        .withColumn("seen_date", utc_date("first_seen"))
    )


def backtest_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted waits (in model units) with observed waits (in seconds) per day and price band."""
    return compute_percentiles(
        _predicted_waits(Archive(spark, data_dir)),
        ["seen_date", "price_band"],
        "wait_seconds",
        {"p50_wait_seconds": 50, "p90_wait_seconds": 90},
        transactions=count("*"),
        mean_expected_time=avg("expected_time"),
        negative_predictions=count_if(col("expected_time") < 0),
        mean_wait_seconds=avg("wait_seconds"),
    )


def backtest_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Spearman correlation of predicted and observed waits, which is independent of model units."""
    daily_df = rank_correlation(
        _predicted_waits(Archive(spark, data_dir)),
        ["seen_date"],
        "expected_time",
        "wait_seconds",
    )
    return daily_df.withColumnRenamed("rows", "transactions")


def calibrate_table_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate observed seconds per unit of the provider's expected time, by price band.

    Each wait is divided by the expected time, where positive, from the gas-price table in effect at ``first_seen``.
    """
    archive = Archive(spark, data_dir)
    waits_df = load_waits(archive).select(
        "tx_hash", "first_seen", "gwei", "price_band", "wait_seconds"
    )
    matched_df = with_table_time(waits_df, archive.snapshots, "first_seen").where(
        "table_time > 0"
    )
    ratios_df = matched_df.withColumn("ratio", try_divide("wait_seconds", "table_time"))
    percentiles = {f"p{pct}_seconds_per_unit": pct for pct in (25, 50, 75)}
    return compute_percentiles(
        ratios_df, ["price_band"], "ratio", percentiles, transactions=count("*")
    )


def rebuild_gas_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the gas-price table at every block time from the last 200 mined transactions, without a provider.

    The tables are also saved as ``gas_snapshots`` in ``work_dir``, which can then be used as a training archive.
    """
    tables_df = materialize(
        pool.recent_waits_by_price(load_waits(Archive(spark, data_dir)))
    )
    with resolve_work_dir(spark, work_dir).export(
        "gas_snapshots.parquet"
    ) as staging_dir:
        pool.to_gas_snapshots(tables_df).write.parquet(staging_dir.path)
    return tables_df


def pending_pool_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog size and the age of its oldest transaction per minute and price band."""
    return pool.compute_pool_depth(load_waits(Archive(spark, data_dir)))


def queue_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions already pending when each one was first seen, and how many had a higher gas price."""
    return pool.compute_queue_positions(load_waits(Archive(spark, data_dir)))


def block_clearing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median and maximum gas price per block, including orphaned blocks."""
    archive = Archive(spark, data_dir)
    prices_df = archive.transactions.select(
        "tx_hash", "block_hash", decode_long(col("gas_price")).alias("price")
    )
    percentiles = {"min_wei": 0, "median_wei": 50, "max_wei": 100}
    price_stats_df = compute_percentiles(
        prices_df.dropna().distinct(),
        ["block_hash"],
        "price",
        percentiles,
        transactions=count("*"),
    )
    blocks_df = archive.blocks.select(
        "block_hash", "block_number", "mined_at"
    ).distinct()
    return blocks_df.join(price_stats_df, "block_hash", "left").fillna(
        0, ["transactions"]
    )


def mined_before_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of transactions that would be mined before scoring, per price band and lookup delay."""
    mined_within = array(
        *(count_if(col("wait_seconds") <= delay) for delay in LOOKUP_DELAYS_SECONDS)
    )
    by_band = load_waits(Archive(spark, data_dir)).groupBy("price_band")
    counts_df = by_band.agg(
        count("*").alias("transactions"), mined_within.alias("mined_within")
    )
    by_delay = explode(
        map_from_arrays(lit(list(LOOKUP_DELAYS_SECONDS)), "mined_within")
    )
    return counts_df.select(
        "*", by_delay.alias("delay_seconds", "already_mined")
    ).select(
        "price_band",
        "delay_seconds",
        "transactions",
        "already_mined",
        (col("already_mined") / col("transactions")).alias("mined_share"),
    )


def wait_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier probability of still being pending after each minute, by price band.

    Transactions without a known block are right-censored at the latest block time to avoid underestimating waits.
    """
    archive = Archive(spark, data_dir)
    cutoff = get_latest_block_time(archive.blocks)
    wait_micros = unix_micros(coalesce("mined_at", cutoff)) - unix_micros("first_seen")
    wait_minutes = -floor_div(
        -greatest(wait_micros, lit(0)), MINUTE * MICROS_PER_SECOND
    )
    observed_df = (
        load_outcomes(archive)
        .where(col("first_seen") <= cutoff)
        .withColumn("wait_minutes", wait_minutes)
    )
    curve_df = estimate_survival_curve(
        observed_df, ["price_band"], "wait_minutes", col("mined_at").isNotNull()
    )
    return curve_df.withColumnRenamed("ended", "mined")


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait times per price band using mergeable, bounded-size quantile sketches."""
    quantiles = [pct / 100 for pct in WAIT_PERCENTILES]
    estimates = percentile_approx("wait_seconds", quantiles, _QUANTILE_ACCURACY).alias(
        "estimates"
    )
    waits_df = load_waits(Archive(spark, data_dir))
    band_stats_df = waits_df.groupBy("price_band").agg(
        count("*").alias("transactions"), estimates
    )
    by_pct = explode(map_from_arrays(lit(list(WAIT_PERCENTILES)), "estimates")).alias(
        "pct", "wait_seconds"
    )
    return band_stats_df.select("*", by_pct).select(
        "price_band", "pct", "transactions", "wait_seconds"
    )
