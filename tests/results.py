"""Test helpers for building small DataFrames and for collecting and comparing Spark and DuckDB results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blockwait.sources.schemas import TABLE_SCHEMAS
from tests.feed import arrow_schema


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return str(exact_values), [
        (value is None, float(f"{value or 0:.8g}"))
        for value in row
        if isinstance(value, float | None)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order, nulls last, with timezone-aware UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(statement: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement against an archive in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.register(name, pq.read_table(path, schema=arrow_schema(name)))
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match regardless of order, comparing floats with a 1e-9 tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else a == b
            ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def get_job_metrics(spark: SparkSession, group_id: str) -> SimpleNamespace:
    """Return a job group's record counts: ``read`` (from files or caches), ``shuffled`` and ``wrote``."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return SimpleNamespace(
        read=sum(stage.inputRecords() for stage in stages),
        shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
        wrote=sum(stage.outputRecords() for stage in stages),
    )


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """Run the enclosed Spark jobs in a new job group. Streaming queries use their ``runId`` as the group ID instead."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
