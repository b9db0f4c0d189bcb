"""Queries that train and evaluate the wait model on saved gas-price snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    explode,
    greatest,
    lit,
    sqrt,
    when,
)

from blockwait.functions.instants import utc_date
from blockwait.jobs.promotion import promote_models
from blockwait.jobs.training import train, train_with_mllib
from blockwait.models.monotone import with_decreasing_fit
from blockwait.models.validation import cross_validate, errors_by_age, holdout_errors
from blockwait.models.wait_model import ModelStore, error_sum, fit_each_table
from blockwait.operators.gas_tables import training_entries, usable_tables
from blockwait.session import resolve_work_dir
from blockwait.sources.archive import Archive

REG_PARAMS = (0.01, 0.3, 1.0, 3.0)
ELASTIC_NET_PARAMS = (0.0, 0.5, 0.8, 1.0)
MODEL_AGES_HOURS = (0, 1, 6, 24)
TARGET_TIMES = (1, 2, 5, 30)


def train_wait_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the wait model on all gas-price snapshots, save it, and return it with its five metrics."""
    return train(
        Archive(spark, data_dir).snapshots, resolve_work_dir(spark, work_dir) / "models"
    )


def train_mllib_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the wait model with MLlib's solver, save it in MLlib's format, and return it with its five metrics."""
    return train_with_mllib(
        Archive(spark, data_dir).snapshots, resolve_work_dir(spark, work_dir) / "models"
    )


def fit_model_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate wait model per gas-price snapshot and return each with its five metrics."""
    slope = col("line.slope")
    count = col("moments.count")
    fits = fit_each_table(usable_tables(Archive(spark, data_dir).snapshots)).select(
        "snapshot_id",
        count.alias("entries"),
        "line.*",
        (slope * slope * col("moments.var_x")).alias("explained_variance"),
        (count - 2).alias("degrees_of_freedom"),
        (error_sum(power=1) / count).alias("mae"),
        (error_sum(power=2) / count).alias("mse"),
    )
    return fits.withColumn("rmse", sqrt("mse"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 80% of snapshots, and compare training and holdout errors against a mean baseline."""
    return holdout_errors(Archive(spark, data_dir).snapshots)


def tune_penalties(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grid-search penalties with 5-fold cross-validation, then refit the best model on all entries and save it."""
    scores, model = cross_validate(
        Archive(spark, data_dir).snapshots, REG_PARAMS, ELASTIC_NET_PARAMS
    )
    if model is not None:
        ModelStore(resolve_work_dir(spark, work_dir) / "models").save(model)
    return scores


def promote_wait_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain hourly, and report whether each version outperformed the serving model on the next hour's snapshots."""
    return promote_models(
        Archive(spark, data_dir).snapshots, resolve_work_dir(spark, work_dir)
    )


def model_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model decay without retraining: the error of models 0, 1, 6 and 24 hours older than a snapshot."""
    return errors_by_age(Archive(spark, data_dir).snapshots, MODEL_AGES_HOURS)


def price_for_target_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas price needed for each target wait, according to each snapshot's entries and its fitted model."""
    target = col("target_time")
    slope = col("line.slope")
    entries_within_target = F.filter(
        "entries", lambda entry: entry["expected_time"] <= target
    )
    model_price = greatest((target - col("line.intercept")) / slope, lit(0.0))
    fitted = fit_each_table(usable_tables(Archive(spark, data_dir).snapshots))
    return fitted.withColumn("target_time", explode(lit(list(TARGET_TIMES)))).select(
        "snapshot_id",
        target,
        array_min(entries_within_target["gasprice"]).alias("table_price"),
        when(slope < 0, model_price).alias("model_price"),
    )


def fit_monotone_wait_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression per day, constraining wait time to be non-increasing in gas price."""
    entries = training_entries(Archive(spark, data_dir).snapshots)
    points = entries.groupBy(
        utc_date("fetched_at").alias("fetched_date"), "gasprice"
    ).agg(F.count("*").alias("entries"), avg("expected_time").alias("mean_time"))
    fitted = with_decreasing_fit(
        points, ["fetched_date"], x="gasprice", y="mean_time", weight="entries"
    )
    return fitted.withColumnRenamed("level", "fitted_time")
