"""Spark session helpers and shared scratch space for intermediate results."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache, wraps

from pyspark import SparkContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from blockwait.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Shuffle files aren't needed once a result is materialized. Spark reads this setting when a DataFrame is created.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CONF_OVERRIDE_LOCK = threading.Lock()

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with convenient defaults. Results don't depend on them, so any other session works too."""
    builder = SparkSession.builder.appName("blockwait").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="blockwait-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> Location:
    """Return a job's working directory: ``work_dir``, or a new shared folder that is deleted when Spark exits."""
    if work_dir is not None:
        return Location(spark, work_dir)
    scratch = (
        Location(spark, get_shared_folder(spark)) / f"blockwait-{uuid.uuid4().hex}"
    )
    scratch.create_temporary_folder()
    return scratch


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    with _CONF_OVERRIDE_LOCK, overriding(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        cleanup_enabled_df = rows.select("*")
    return cleanup_enabled_df.checkpoint()


def materialize_columnar(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that wide rows benefit from compression and column pruning.

    Files are written under ``folder``, or to a new shared folder that is deleted when Spark exits.
    """
    path = (
        (folder or resolve_work_dir(rows.sparkSession)) / f"rows-{uuid.uuid4().hex}"
    ).path
    with overriding(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.select("*").write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a new shared folder and delete it when the block exits."""
    folder = resolve_work_dir(spark)
    try:
        yield folder
    finally:
        folder.remove()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(inline(lit(None).cast(f"array<struct<{schema}>>")))


def create_single_row_df(
    spark: SparkSession, schema: str, values: Iterable[float]
) -> DataFrame:
    """Create a single-row DataFrame of numeric values. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(array(struct(*map(lit, values)).cast(f"struct<{schema}>")))
    )


def built_once(build: Callable) -> Callable:
    """Memoize a large column expression per SparkContext, since building it takes hundreds of JVM calls."""
    cached_build = cache(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def runs_on_executors(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE can't resize: the configured value, or enough for all cores."""
    if configured := spark.conf.get(PARTITIONS_SETTING, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(PARTITIONS_SETTING)))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist them when the block exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them when the block exits."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
