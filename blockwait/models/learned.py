"""MLlib models trained on observed wait times.

Each function takes materialized training and test DataFrames with a ``features`` array column, fits on the training
set only, and returns the test set with a prediction column. The training set must not be empty.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, percentile_approx

# A small ridge penalty keeps the fits well-defined when features are constant or there are only a few rows.
_RIDGE_REG_PARAM = 0.01


def _as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))


def _with_log_wait(df: DataFrame) -> DataFrame:
    return _as_vectors(df).withColumn("label", log1p("wait_seconds"))


def _fit_log_wait(train_df: DataFrame) -> LinearRegressionModel:
    return LinearRegression(solver="normal", regParam=_RIDGE_REG_PARAM).fit(
        _with_log_wait(train_df)
    )


def _log_wait_to_seconds(log_wait: Column) -> Column:
    return expm1(greatest(log_wait, lit(0.0)))


def with_predicted_wait(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``. Wait times span five orders of magnitude, so the model is fitted on a log scale."""
    predictions = _fit_log_wait(train_df).transform(_as_vectors(test_df))
    return predictions.withColumn(
        "predicted_seconds", _log_wait_to_seconds(col("prediction"))
    )


def with_wait_bound(
    train_df: DataFrame, test_df: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Add ``bound_seconds``, an upper prediction bound from the ``coverage`` quantile of the training log residuals."""
    model = _fit_log_wait(train_df)
    residual = col("label") - col("prediction")
    margin = (
        model.transform(_with_log_wait(train_df))
        .agg(percentile_approx(residual, coverage))
        .first()[0]
    )
    return model.transform(_as_vectors(test_df)).withColumn(
        "bound_seconds", _log_wait_to_seconds(col("prediction") + margin)
    )


def with_probability(
    train_df: DataFrame, test_df: DataFrame, label_col: str
) -> DataFrame:
    """Add the ``probability`` that the boolean column ``label_col`` is true, using logistic regression."""
    labeled_df = _as_vectors(train_df).withColumn(
        "label", col(label_col).cast("double")
    )
    model = LogisticRegression(
        family="binomial", regParam=_RIDGE_REG_PARAM, tol=1e-4
    ).fit(labeled_df)
    return model.transform(_as_vectors(test_df)).withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )
