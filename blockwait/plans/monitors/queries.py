"""Monitoring streams replayed over the archive. Each returns the final state of its view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockwait.functions.instants import HOUR
from blockwait.models.wait_model import ModelStore
from blockwait.plans.inputs import (
    fit_archive_model,
    replay_table_in_batches,
    create_replay_job,
)
from blockwait.sources.archive import Archive
from blockwait.streaming.matching import ReplyMatcher
from blockwait.streaming.monitors import ErrorAlerts, SenderBursts, SlidingPrices
from blockwait.streaming.overdue import OverdueWatch
from blockwait.streaming.refresh import ModelRefresh


def stream_sliding_prices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate gas prices and predicted wait over ten-minute windows that slide every two minutes."""
    archive = Archive(spark, data_dir)
    monitor = SlidingPrices(create_replay_job(spark, work_dir))
    monitor.start(
        archive.stream("topic_messages"), fit_archive_model(archive)
    ).awaitTermination()
    return monitor.read()


def stream_match_replies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Left join each announcement to the replies received 30 to 90 seconds after it."""
    matcher = ReplyMatcher(create_replay_job(spark, work_dir), period_seconds=HOUR)
    matcher.start(Archive(spark, data_dir).stream("rpc_frames")).awaitTermination()
    return matcher.read()


def stream_sender_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return per-sender sessions of three or more messages with no gap longer than two minutes."""
    monitor = SenderBursts(create_replay_job(spark, work_dir))
    monitor.start(Archive(spark, data_dir).stream("topic_messages")).awaitTermination()
    return monitor.read()


def stream_error_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the five-minute windows in which at least 10% of the node's responses were errors."""
    monitor = ErrorAlerts(create_replay_job(spark, work_dir))
    monitor.start(Archive(spark, data_dir).stream("rpc_frames")).awaitTermination()
    return monitor.read()


def stream_overdue_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return transactions that weren't mined within ten minutes of their first announcement."""
    archive = Archive(spark, data_dir)
    monitor = OverdueWatch(create_replay_job(spark, work_dir))
    monitor.start(
        *map(archive.stream, ("rpc_frames", "node_transactions", "block_heads"))
    ).awaitTermination()
    return monitor.read()


def stream_refresh_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Refresh the wait model as batches of gas-price tables arrive and return the model as of the end of each hour."""
    job = create_replay_job(spark, work_dir)
    refresh = ModelRefresh(job, ModelStore(job.folder / "models"))
    for snapshots in replay_table_in_batches(
        Archive(spark, data_dir), "gas_snapshots", "snapshot_id", num_batches, job
    ):
        refresh.start(snapshots).awaitTermination()
    return refresh.read()
