"""Join announcements to their lookup replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence, struct, when
from pyspark.sql.streaming import StreamingQuery

from blockwait.functions.instants import (
    MINUTE,
    add_seconds,
    seconds_between,
    time_bucket_index,
)
from blockwait.operators.frames import LOOKUP_DELAY_SECONDS, sightings
from blockwait.operators.joins import prefilter_by_keys, salted_join
from blockwait.session import cached
from blockwait.sources.folders import UpsertTable
from blockwait.streaming.job import Job

_EVENTS_SCHEMA = "frame_id bigint, connection_id bigint, tx_hash string, is_reply boolean, at timestamp, batch string"
_PAIRS_SCHEMA = (
    "frame_id bigint, tx_hash string, reply_frame_id bigint, reply_seconds double"
)
_JOIN_KEYS = ["connection_id", "tx_hash"]


class ReplyMatcher:
    """Joins each announcement to all replies with the same hash and connection that follow it within a time range.

    A stream-stream outer join requires a watermark and would drop late frames. Instead, processed frames are stored
    in a narrow Parquet log partitioned by event time. Each batch reads only the partitions that can contain a match,
    so a frame that is hours late adds just one or two partitions to the scan.
    """

    def __init__(
        self,
        job: Job,
        min_seconds: int = LOOKUP_DELAY_SECONDS,
        max_seconds: int = 90,
        period_seconds: int = 2 * MINUTE,
    ):
        if min_seconds >= max_seconds:
            raise ValueError("min_seconds must be less than max_seconds.")
        self._job = job
        self._min_seconds = min_seconds
        self._max_seconds = max_seconds
        self._log = job.folder / "sightings"
        self._pairs = UpsertTable(
            job.folder / "pairs", _PAIRS_SCHEMA, ["frame_id", "reply_frame_id"]
        )
        # An existing log keeps the partition interval it was created with.
        if not (self._log / "_period.json").exists():
            self._log.write_json("_period.json", period_seconds)
        self._period_seconds = self._log.read_json("_period.json")

    def start(self, frames: DataFrame) -> StreamingQuery:
        return self._job.start(
            sightings(frames).drop("block_hash").withColumnRenamed("received_at", "at"),
            self._match,
        )

    def read(self) -> DataFrame:
        """Return one row per matched pair, plus one with null reply columns per unmatched announcement."""
        df = self._pairs.read()
        is_matched = col("reply_frame_id").isNotNull()
        matched = df.where(is_matched)
        return matched.union(
            df.where(~is_matched).join(
                matched.select("frame_id").distinct(), "frame_id", "left_anti"
            )
        )

    def _match(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            candidates = batch.withColumn("is_new", lit(True))
            if paths := self._periods_near(batch):
                history = (
                    batch.sparkSession.read.schema(_EVENTS_SCHEMA)
                    .parquet(*paths)
                    .where(col("batch") < label)
                )
                # Deduplicate: a batch retried after a failure appears in the log twice.
                previous_events = (
                    prefilter_by_keys(history, batch, _JOIN_KEYS)
                    .drop("batch")
                    .distinct()
                )
                candidates = candidates.unionByName(
                    previous_events.withColumn("is_new", lit(False))
                )
            announcements = batch.where("not is_reply").select("frame_id", "tx_hash")
            self._pairs.upsert(
                self._new_pairs(candidates).unionByName(
                    announcements, allowMissingColumns=True
                ),
                label,
            )
            entries = batch.withColumns(
                {
                    "batch": lit(label),
                    "period": time_bucket_index("at", self._period_seconds),
                }
            )
            entries.write.partitionBy("period").parquet(self._log.path, mode="append")

    def _periods_near(self, batch: DataFrame) -> list[str]:
        """Return the paths of log partitions that may contain matches. Their count is bounded by the time range."""
        direction = when(col("is_reply"), -1).otherwise(1)
        time_bounds = (
            add_seconds("at", direction * seconds)
            for seconds in (self._min_seconds, self._max_seconds)
        )
        periods = sequence(
            *(time_bucket_index(bound, self._period_seconds) for bound in time_bounds)
        )
        distinct_periods = batch.select(explode(periods)).distinct().collect()
        partitions = (self._log / f"period={period}" for (period,) in distinct_periods)
        return [partition.path for partition in partitions if partition.exists()]

    def _new_pairs(self, candidates: DataFrame) -> DataFrame:
        # With time buckets as wide as the join range, each reply probes only two, however often its hash recurs.
        bucket_seconds = self._max_seconds - self._min_seconds
        first_bucket = time_bucket_index(
            add_seconds("at", -self._max_seconds), bucket_seconds
        )
        replies = candidates.where("is_reply").select(
            *_JOIN_KEYS,
            explode(array(first_bucket, first_bucket + 1)).alias("slot"),
            struct("frame_id", "at", "is_new").alias("reply"),
        )
        announcements = candidates.where("not is_reply").withColumn(
            "slot", time_bucket_index("at", bucket_seconds)
        )
        reply_seconds = seconds_between("at", "reply.at")
        is_in_range = reply_seconds.between(self._min_seconds, self._max_seconds)
        pairs = salted_join(
            announcements, replies, [*_JOIN_KEYS, "slot"], many_to_many=True
        )
        return pairs.where(is_in_range & (col("is_new") | col("reply.is_new"))).select(
            "frame_id",
            "tx_hash",
            col("reply.frame_id").alias("reply_frame_id"),
            reply_seconds.alias("reply_seconds"),
        )
