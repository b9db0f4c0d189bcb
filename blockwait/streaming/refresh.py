"""Incrementally refit the wait model as gas-price tables arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from blockwait.functions.instants import HOUR, time_bucket_start
from blockwait.functions.regression import fit_line
from blockwait.models.wait_model import ModelStore, WaitModel, entry_moments
from blockwait.operators.gas_tables import training_entries
from blockwait.sources.folders import VersionedTable
from blockwait.streaming.job import Job

_VERSIONS_SCHEMA = (
    "hour_start timestamp, entries bigint, slope double, intercept double"
)


class ModelRefresh:
    """Maintains one model version per hour, each fitted on all entries fetched up to the end of that hour.

    State holds each hour's statistical moments, so no payload is read twice, and a late table updates its own hour
    and all later ones. After each batch, the latest version is saved to ``models`` for scoring jobs to load.
    """

    def __init__(self, job: Job, models: ModelStore):
        self._job = job
        self._models = models
        self._versions = VersionedTable(job.folder / "versions", _VERSIONS_SCHEMA)

    def start(self, snapshots: DataFrame) -> StreamingQuery:
        by_hour = training_entries(snapshots).groupBy(
            time_bucket_start("fetched_at", HOUR).alias("hour_start")
        )
        return self._job.start_stateful(
            by_hour.agg(entry_moments()), self._store, "complete"
        )

    def read(self) -> DataFrame:
        """Return one model version per hour in which a valid gas-price table was fetched."""
        return self._versions.read()

    def _store(self, hourly_stats: DataFrame, label: str) -> None:
        fitted = _accumulate_moments(hourly_stats).withColumn(
            "line", fit_line("moments")
        )
        self._versions.replace(
            fitted.select(
                "hour_start", col("moments.count").alias("entries"), "line.*"
            ),
            label,
        )
        latest = (
            self._versions.read_version(label)
            .orderBy(desc("hour_start"))
            .select("slope", "intercept")
            .first()
        )
        self._models.save(WaitModel(**latest.asDict()), label)


def _accumulate_moments(hourly_stats: DataFrame) -> DataFrame:
    """Compute cumulative ``moments`` by hour. The window covers under 9,000 rows a year, regardless of data volume."""
    over_clause = "over (order by hour_start)"

    def mean_sql(expr: str) -> str:
        return f"(sum(count * ({expr})) {over_clause} / sum(count) {over_clause})"

    # Shift by the first hour's means to avoid catastrophic cancellation in the variance when prices are large.
    deltas = (
        f"moments.mean_{axis} - first(moments.mean_{axis}) {over_clause} as d{axis}"
        for axis in "xy"
    )
    pooled = f"""named_struct(
        'count', sum(count) {over_clause}, 'mean_x', {mean_sql("mean_x")}, 'mean_y', {mean_sql("mean_y")},
        'var_x', {mean_sql("var_x + dx * dx")} - pow({mean_sql("dx")}, 2),
        'var_y', {mean_sql("var_y + dy * dy")} - pow({mean_sql("dy")}, 2),
        'cov', {mean_sql("cov + dx * dy")} - {mean_sql("dx")} * {mean_sql("dy")})"""
    return hourly_stats.selectExpr("hour_start", "moments.*", *deltas).selectExpr(
        "hour_start", f"{pooled} as moments"
    )
