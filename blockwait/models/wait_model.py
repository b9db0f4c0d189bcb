"""Wait-time model: elastic-net linear regression of expected time on gas price in gwei."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, lit, sqrt, var_pop

from blockwait.functions.nested import array_sum
from blockwait.functions.regression import (
    ELASTIC_NET_PARAM,
    REG_PARAM,
    array_moments,
    fit_line,
    moments,
    predict,
)
from blockwait.operators.gas_tables import FETCH_ORDER, training_entries
from blockwait.operators.parsing import with_computed_once
from blockwait.sources.folders import generate_batch_label
from blockwait.sources.storage import Location

_INITIAL_SCAN_LIMIT = 16


class NoTrainingDataError(ValueError):
    """Raised when no gas-price table has a valid entry."""

    def __init__(self) -> None:
        super().__init__(
            "Nothing to train on: no gas-price table has an entry with a finite price and time."
        )


class Scorer(Protocol):
    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``expected_time`` to a batch or streaming DataFrame with a ``gwei`` column."""


@dataclass(frozen=True)
class WaitModel:
    """A fitted linear model. Scoring uses column arithmetic, with no shuffle or Python UDF."""

    slope: float
    intercept: float

    def predict(self, gwei: Column) -> Column:
        """Predict the expected time for a gas price. The result is negative for a high enough price."""
        return self.intercept + self.slope * gwei

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``expected_time`` to a batch or streaming DataFrame with a ``gwei`` column."""
        return transactions.withColumn("expected_time", self.predict(col("gwei")))


class ModelStore:
    """A directory of model versions. Saved versions are never overwritten."""

    def __init__(self, location: Location):
        self._location = location

    def labels(self) -> list[str]:
        """Return the labels of the saved versions, oldest first."""
        return sorted(
            name.removesuffix(".json")
            for name in self._location.names()
            if name.endswith(".json")
        )

    def save(self, model: WaitModel, label: str | None = None) -> str:
        """Save a model version and return its label. The write is skipped if the label already exists."""
        label = label or generate_batch_label()
        if not (self._location / f"{label}.json").exists():
            self._location.write_json(f"{label}.json", asdict(model))
        return label

    def load(self, label: str | None = None) -> WaitModel:
        """Load the version with the given label, defaulting to the latest."""
        label = label or max(self.labels(), default=None)
        if label is None:
            raise FileNotFoundError(
                f"No model is saved in {self._location}; run the training job first."
            )
        return WaitModel(**self._location.read_json(f"{label}.json"))


def entry_moments() -> Column:
    """Return an aggregate expression for the moments of the training entries, aliased as ``moments``."""
    return moments("gasprice", "expected_time").alias("moments")


def fit(
    entries: DataFrame,
    reg_param: float = REG_PARAM,
    elastic_net_param: float = ELASTIC_NET_PARAM,
) -> WaitModel:
    """Regress ``expected_time`` on ``gasprice`` in a single pass over the entries."""
    moments_df = entries.agg(entry_moments()).where("moments.count > 0")
    model_rows = moments_df.select(
        fit_line("moments", reg_param, elastic_net_param).alias("line")
    ).collect()
    if not model_rows:
        raise NoTrainingDataError()
    return WaitModel(**model_rows[0].line.asDict())


def evaluate(model: WaitModel, entries: DataFrame) -> DataFrame:
    """Return one row with the entry count, the model coefficients and five regression metrics."""
    prediction = model.predict(col("gasprice"))
    residual = col("expected_time") - prediction
    return entries.agg(
        count("*").alias("entries"),
        lit(model.slope).alias("slope"),
        lit(model.intercept).alias("intercept"),
        (var_pop(prediction) + F.pow(avg(residual), 2)).alias("explained_variance"),
        (count("*") - 2).alias("degrees_of_freedom"),
        avg(F.abs(residual)).alias("mae"),
        avg(residual * residual).alias("mse"),
        sqrt(avg(residual * residual)).alias("rmse"),
    )


def fit_each_table(tables: DataFrame) -> DataFrame:
    """Fit a model to each row's ``entries`` array without a shuffle, adding ``moments`` and ``line``."""
    moments_df = with_computed_once(
        tables, "moments", array_moments("entries", "gasprice", "expected_time")
    )
    return moments_df.withColumn("line", fit_line("moments"))


def fit_snapshot_lines(snapshots: DataFrame) -> DataFrame:
    """Return ``fetched_at``, ``snapshot_id`` and the fitted ``line`` for each snapshot with a valid entry."""
    moments_df = training_entries(snapshots).groupBy(*FETCH_ORDER).agg(entry_moments())
    return moments_df.select(*FETCH_ORDER, fit_line("moments").alias("line"))


def fit_single_table(
    snapshots: DataFrame, latest: bool = True
) -> tuple[int, WaitModel]:
    """Return the ``snapshot_id`` and fitted model of the latest (or earliest) snapshot with a valid entry.

    That snapshot is almost always among the first few in sort order, so the rest are parsed only as a fallback.
    """
    sort_order = [desc(column) if latest else asc(column) for column in FETCH_ORDER]
    for candidates in (
        snapshots.orderBy(*sort_order).limit(_INITIAL_SCAN_LIMIT),
        snapshots,
    ):
        if model_row := fit_snapshot_lines(candidates).orderBy(*sort_order).first():
            return model_row.snapshot_id, WaitModel(**model_row.line.asDict())
    raise NoTrainingDataError()


def error_sum(power: int) -> Column:
    """Sum the absolute errors of a row's ``line`` over its ``entries`` array, each raised to ``power``."""

    def compute_error(entry: Column) -> Column:
        return F.pow(
            F.abs(entry["expected_time"] - predict(col("line"), entry["gasprice"])),
            power,
        )

    return array_sum(col("entries"), compute_error)
