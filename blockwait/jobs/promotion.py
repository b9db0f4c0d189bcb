"""Hourly retraining that promotes a challenger model only if it outperforms the serving model."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockwait.functions.instants import HOUR, time_bucket_start
from blockwait.functions.regression import fit_line
from blockwait.models.wait_model import ModelStore, WaitModel, entry_moments
from blockwait.operators.gas_tables import training_entries
from blockwait.session import materialize
from blockwait.sources.storage import Location

_DECISIONS_SCHEMA = (
    "hour_start timestamp, entries bigint, serving_version timestamp, challenger_version timestamp, "
    "serving_rmse double, challenger_rmse double, promoted boolean, slope double, intercept double"
)


def _rmse(line: dict, stats: dict) -> float:
    slope = line["slope"]
    residual_variance = (
        stats["var_y"] - 2 * slope * stats["cov"] + slope * slope * stats["var_x"]
    )
    return math.hypot(
        math.sqrt(max(residual_variance, 0)),
        stats["mean_y"] - line["intercept"] - slope * stats["mean_x"],
    )


def _evaluate_challengers(
    hourly_fits: list[dict], min_improvement: float
) -> Iterator[dict]:
    """Compare the previous hour's model with the serving model on each hour's entries, which neither was trained on."""
    serving = None
    for challenger, current in pairwise(hourly_fits):
        serving = serving or challenger
        decision = {
            "hour_start": current["hour_start"],
            "entries": current["moments"]["count"],
        }
        for role, version in (("serving", serving), ("challenger", challenger)):
            decision[f"{role}_version"] = version["hour_start"]
            decision[f"{role}_rmse"] = _rmse(version["line"], current["moments"])
        promoted = (
            decision["serving_rmse"] - decision["challenger_rmse"] > min_improvement
        )
        serving = challenger if promoted else serving
        yield {**decision, "promoted": promoted, **serving["line"]}


def promote_models(
    snapshots: DataFrame, output_dir: Location, min_improvement: float = 1e-6
) -> DataFrame:
    """Fit a model version per hour, evaluate the challengers in time order, and return the promotion decisions.

    One aggregation reduces the entries to hourly moments, from which every RMSE is derived. Only these are collected
    to the driver: under 9,000 rows a year at any data volume. Writes the ``versions`` and ``decisions`` tables under
    ``output_dir``, and saves the final serving model to ``models`` unless it is already the latest version there.
    """
    spark = snapshots.sparkSession
    by_hour = training_entries(snapshots).groupBy(
        time_bucket_start("fetched_at", HOUR).alias("hour_start")
    )
    fits_df = materialize(
        by_hour.agg(entry_moments()).withColumn("line", fit_line("moments"))
    )
    hourly_fits = fits_df.toArrow().sort_by("hour_start").to_pylist()
    decisions = list(_evaluate_challengers(hourly_fits, min_improvement))
    schema = StructType.fromDDL(_DECISIONS_SCHEMA)
    decisions_df = spark.createDataFrame(
        pa.Table.from_pylist(decisions, to_arrow_schema(schema)), schema
    )
    for name, df in (
        ("versions", fits_df.select("hour_start", "line.*")),
        ("decisions", decisions_df),
    ):
        with output_dir.export(name) as staging_dir:
            df.write.parquet(staging_dir.path)

    if hourly_fits:
        line = decisions[-1] if decisions else hourly_fits[0]["line"]
        model_store = ModelStore(output_dir / "models")
        serving_model = WaitModel(line["slope"], line["intercept"])
        if not model_store.labels() or not all(
            map(math.isclose, astuple(model_store.load()), astuple(serving_model))
        ):
            model_store.save(serving_model)
    return decisions_df
