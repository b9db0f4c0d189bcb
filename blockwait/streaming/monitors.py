"""Streaming aggregations over topic messages and frames. Late rows update previously written results."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lit,
    lower,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from blockwait.functions.instants import seconds_between, time_bucket_index
from blockwait.models.wait_model import WaitModel
from blockwait.operators.frames import parse_frames
from blockwait.operators.messages import decode_valid_messages
from blockwait.sources.folders import UpsertTable
from blockwait.streaming.job import LARGE_STATE_CONF, Job


class SlidingPrices:
    """Computes gas price statistics and predicted wait time over sliding windows. State is one small row per window."""

    _SCHEMA = (
        "window_start timestamp, messages bigint, min_gwei bigint, max_gwei bigint, "
        "mean_gwei double, mean_expected_time double"
    )

    def __init__(
        self, job: Job, length: str = "10 minutes", slide_duration: str = "2 minutes"
    ):
        self._job = job
        self._window = window("sent_at", length, slide_duration)
        self._windows = UpsertTable(
            job.folder / "windows", self._SCHEMA, ["window_start"]
        )

    def start(self, messages: DataFrame, model: WaitModel) -> StreamingQuery:
        by_window = (
            decode_valid_messages(messages)
            .select("sent_at", "gwei")
            .groupBy(self._window)
        )
        price_stats = by_window.agg(
            count("*").alias("messages"),
            F.min("gwei").alias("min_gwei"),
            F.max("gwei").alias("max_gwei"),
            avg("gwei").alias("mean_gwei"),
            model.predict(avg("gwei")).alias("mean_expected_time"),
        ).withColumn("window_start", col("window.start"))
        return self._job.start_stateful(price_stats, self._windows.upsert, "update")

    def read(self) -> DataFrame:
        """Return one row per window that contains a valid message."""
        return self._windows.read()


class ErrorAlerts:
    """Flags tumbling windows in which the node's error rate is high. State is one small row per window."""

    _SCHEMA = "window_start timestamp, answers bigint, errors bigint, error_share double, first_error_at timestamp"

    def __init__(self, job: Job, length: str = "5 minutes", alert_percent: int = 10):
        self._job = job
        self._window = window("received_at", length)
        self._alert_percent = alert_percent
        self._intervals = UpsertTable(
            job.folder / "intervals", self._SCHEMA, ["window_start"]
        )

    def start(self, frames: DataFrame) -> StreamingQuery:
        is_error = col("frame_class") == "error"
        responses = parse_frames(frames).where(
            col("frame_class").isin("error", "result")
        )
        window_stats = responses.groupBy(self._window).agg(
            count("*").alias("answers"),
            count_if(is_error).alias("errors"),
            (count_if(is_error) / count("*")).alias("error_share"),
            F.min(when(is_error, col("received_at"))).alias("first_error_at"),
        )
        # Store every window with an error, so that late successful responses can clear its alert.
        error_windows = window_stats.where("errors > 0").withColumn(
            "window_start", col("window.start")
        )
        return self._job.start_stateful(error_windows, self._intervals.upsert, "update")

    def read(self) -> DataFrame:
        """Return the active alerts: windows with an error rate of at least ``alert_percent``."""
        return self._intervals.read().where(
            col("errors") * 100 >= col("answers") * self._alert_percent
        )


class SenderBursts:
    """Sessionizes each sender's messages into bursts with no gap longer than ``gap_seconds``.

    A sender's messages in a time bucket of that width always belong to the same burst. Each batch updates only the
    buckets its messages fall in, however late they arrive, and adjacent buckets are merged into bursts on read.
    """

    _SCHEMA = (
        "sender string, slot bigint, burst_start timestamp, burst_end timestamp, "
        "messages bigint, min_gwei bigint, max_gwei bigint"
    )

    def __init__(self, job: Job, gap_seconds: int = 120, min_messages: int = 3):
        self._job = job
        self._gap_seconds = gap_seconds
        self._min_messages = min_messages
        self._fragments = UpsertTable(
            job.folder / "bursts", self._SCHEMA, ["sender", "slot"]
        )

    @staticmethod
    def _merged(grouped: GroupedData) -> DataFrame:
        agg_funcs = {
            "burst_start": F.min,
            "burst_end": F.max,
            "messages": F.sum,
            "min_gwei": F.min,
            "max_gwei": F.max,
        }
        return grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        message_stats = decode_valid_messages(messages).select(
            lower("from_address").alias("sender"),
            time_bucket_index("sent_at", self._gap_seconds).alias("slot"),
            *(col("sent_at").alias(name) for name in ("burst_start", "burst_end")),
            lit(1).alias("messages"),
            *(col("gwei").alias(name) for name in ("min_gwei", "max_gwei")),
        )
        bucket_stats = self._merged(
            message_stats.where(col("sender").isNotNull()).groupBy("sender", "slot")
        )
        return self._job.start_stateful(
            bucket_stats, self._fragments.upsert, "update", LARGE_STATE_CONF
        )

    def read(self) -> DataFrame:
        """Return one row per burst. Even a high-volume sender has only one row per time bucket to sort."""
        sender_window = Window.partitionBy("sender").orderBy("slot")
        exceeds_gap = (
            seconds_between(lag("burst_end").over(sender_window), "burst_start")
            > self._gap_seconds
        )
        bucket_stats = self._fragments.read().withColumn("paused", exceeds_gap)
        with_burst_id = bucket_stats.withColumn(
            "burst", count_if("paused").over(sender_window)
        )
        bursts = self._merged(with_burst_id.groupBy("sender", "burst"))
        return bursts.where(col("messages") >= self._min_messages).drop("burst")
