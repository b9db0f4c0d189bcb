"""The wait model as MLlib pipeline stages, for teams that serve, store or extend their models with MLlib.

MLlib's solver converges to the same coefficients as :func:`blockwait.models.wait_model.fit`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from blockwait.functions.regression import ELASTIC_NET_PARAM, REG_PARAM
from blockwait.models.wait_model import NoTrainingDataError, WaitModel
from blockwait.session import create_single_row_df
from blockwait.sources.storage import Location

MAX_ITERATIONS = 1000

_MODEL_DIR = "mllib_model"


def with_feature_vector(df: DataFrame, price_col: str) -> DataFrame:
    """Replace ``price_col``, a price in gwei, with the one-element vector column ``gas_price``."""
    return (
        VectorAssembler(inputCols=[price_col], outputCol="gas_price")
        .transform(df.drop("gas_price"))
        .drop(price_col)
    )


def feature_gwei() -> Column:
    """Extract the price in gwei from the feature vector."""
    return vector_to_array(col("gas_price"))[0]


def _to_training_examples(entries: DataFrame) -> DataFrame:
    return with_feature_vector(
        entries.select("gasprice", col("expected_time").alias("label")), "gasprice"
    )


def fit(
    entries: DataFrame,
    reg_param: float = REG_PARAM,
    elastic_net_param: float = ELASTIC_NET_PARAM,
) -> LinearRegressionModel:
    """Regress ``expected_time`` on ``gasprice``. MLlib scans ``entries`` several times, so materialize it first."""
    if entries.isEmpty():
        raise NoTrainingDataError()
    regression = LinearRegression(
        featuresCol="gas_price",
        predictionCol="expected_time",
        maxIter=MAX_ITERATIONS,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
    )
    return regression.fit(_to_training_examples(entries))


def evaluate(model: LinearRegressionModel, entries: DataFrame) -> DataFrame:
    """Return one row with the model's coefficients and five MLlib summary metrics computed on ``entries``."""
    summary = model.evaluate(_to_training_examples(entries))
    wait_model = to_wait_model(model)
    metrics = {
        "entries bigint": summary.numInstances,
        "slope double": wait_model.slope,
        "intercept double": wait_model.intercept,
        "explained_variance double": summary.explainedVariance,
        "degrees_of_freedom bigint": summary.degreesOfFreedom,
        "mae double": summary.meanAbsoluteError,
        "mse double": summary.meanSquaredError,
        "rmse double": summary.rootMeanSquaredError,
    }
    return create_single_row_df(
        entries.sparkSession, ", ".join(metrics), metrics.values()
    )


def score(model: LinearRegressionModel, transactions: DataFrame) -> DataFrame:
    """Replace ``gwei`` with its feature vector and add ``expected_time``. Supports batch and streaming DataFrames."""
    return model.transform(with_feature_vector(transactions, "gwei"))


def to_wait_model(model: LinearRegressionModel) -> WaitModel:
    """Convert an MLlib model to the equivalent ``WaitModel`` for the scoring jobs."""
    return WaitModel(slope=float(model.coefficients[0]), intercept=model.intercept)


def save(model: LinearRegressionModel, folder: Location) -> None:
    """Save the model and its feature assembler to ``folder`` as one MLlib pipeline."""
    stages = [
        VectorAssembler(inputCols=["gwei"], outputCol="features"),
        model.copy().setFeaturesCol("features"),
    ]
    with folder.export(_MODEL_DIR) as staging_dir:
        PipelineModel(stages).save(staging_dir.path)


@dataclass(frozen=True)
class SavedPipeline:
    """Adapts a saved pipeline for the scoring jobs. Supports any stages that map ``gwei`` to ``expected_time``."""

    stages: PipelineModel

    @classmethod
    def load(cls, folder: Location) -> SavedPipeline:
        if not (folder / _MODEL_DIR).exists():
            raise FileNotFoundError(
                f"No MLlib model is saved in {folder}; run the training job first."
            )
        return cls(PipelineModel.load((folder / _MODEL_DIR).path))

    def score(self, transactions: DataFrame) -> DataFrame:
        return self.stages.transform(transactions).select(
            *transactions.columns, "expected_time"
        )
