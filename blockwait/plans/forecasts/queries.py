"""Models of the wait time in seconds, trained on observed outcomes.

Predictive models train on the first 80% of transactions by first-seen time and return their predictions for the
remaining test set alongside the actual values.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log1p

from blockwait.functions.instants import add_seconds
from blockwait.models import learned
from blockwait.models.market import with_market_features
from blockwait.models.robust import fit_huber_line
from blockwait.models.tiers import price_tiers
from blockwait.operators.ordered import with_training_flag
from blockwait.operators.waits import get_latest_block_time
from blockwait.plans.inputs import load_outcomes, load_waits
from blockwait.session import materialize, create_empty_df, create_single_row_df
from blockwait.sources.archive import Archive

FAST_THRESHOLD_SECONDS = 60


def _split_train_test(
    archive: Archive, has_outcome: Column
) -> tuple[DataFrame, DataFrame]:
    announced = materialize(
        load_outcomes(archive).select("tx_hash", "first_seen", "gwei", "wait_seconds")
    )
    examples = with_training_flag(
        announced.where(has_outcome), ["first_seen", "tx_hash"]
    )
    examples = materialize(with_market_features(examples, announced, archive.snapshots))
    return examples.where("is_training"), examples.where("not is_training")


def predict_observed_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's wait from its gas price relative to the market."""
    training, test = _split_train_test(
        Archive(spark, data_dir), col("wait_seconds").isNotNull()
    )
    if training.isEmpty():
        return create_empty_df(
            spark, "tx_hash string, wait_seconds double, predicted_seconds double"
        )
    return learned.with_predicted_wait(training, test).select(
        "tx_hash", "wait_seconds", "predicted_seconds"
    )


def predict_wait_upper_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an upper bound on each transaction's wait with 90% coverage."""
    training, test = _split_train_test(
        Archive(spark, data_dir), col("wait_seconds").isNotNull()
    )
    if training.isEmpty():
        return create_empty_df(
            spark, "tx_hash string, wait_seconds double, bound_seconds double"
        )
    return learned.with_wait_bound(training, test).select(
        "tx_hash", "wait_seconds", "bound_seconds"
    )


def classify_fast_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a transaction is mined within a minute.

    Transactions too recent to label are excluded. Other unmined transactions count as negative examples.
    """
    archive = Archive(spark, data_dir)
    has_outcome = add_seconds(
        "first_seen", FAST_THRESHOLD_SECONDS
    ) <= get_latest_block_time(archive.blocks)
    mined_fast = coalesce(col("wait_seconds") <= FAST_THRESHOLD_SECONDS, lit(False))
    training, test = (
        df.withColumn("mined_fast", mined_fast)
        for df in _split_train_test(archive, has_outcome)
    )
    if training.isEmpty():
        return create_empty_df(
            spark, "tx_hash string, mined_fast boolean, probability double"
        )
    return learned.with_probability(training, test, "mined_fast").select(
        "tx_hash", "mined_fast", "probability"
    )


def fit_robust_wait_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log wait on log price, using Huber loss so that stuck transactions can't dominate the fit."""
    waits = load_waits(Archive(spark, data_dir))
    huber_fit = fit_huber_line(
        waits.select(log1p("gwei").alias("x"), log1p("wait_seconds").alias("y"))
    )
    schema = "transactions bigint, slope double, intercept double, mean_loss double"
    return (
        create_empty_df(spark, schema)
        if huber_fit is None
        else create_single_row_df(spark, schema, astuple(huber_fit))
    )


def gas_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster gas prices into four tiers (slow to fastest) using k-means, with each tier's mean observed wait."""
    return price_tiers(load_waits(Archive(spark, data_dir)))
