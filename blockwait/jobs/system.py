"""End-to-end entry point: train the model, ingest announcements into the topic, and write scores to the index."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import permutations
from pathlib import PurePosixPath

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockwait.jobs.training import train
from blockwait.models.wait_model import ModelStore
from blockwait.operators.frames import LOOKUP_DELAY_SECONDS
from blockwait.sources.archive import Archive
from blockwait.sources.folders import generate_batch_label
from blockwait.sources.indexes import open_index
from blockwait.sources.storage import Location
from blockwait.sources.topics import KafkaTopic, open_topic
from blockwait.streaming.delay import FeedClockDelay
from blockwait.streaming.ingest import AnnouncementIngest
from blockwait.streaming.job import Job
from blockwait.streaming.scoring import start_scoring

log = logging.getLogger(__name__)

_REQUIRED_TABLES = ("rpc_frames", "node_transactions", "gas_snapshots")


@dataclass(frozen=True)
class SystemSettings:
    """Settings for the end-to-end pipeline.

    ``source`` is the archive directory. ``work_dir`` stores models, metrics and streaming progress.
    ``topic`` and ``index`` are addresses in the formats accepted by :func:`open_topic` and :func:`open_index`.
    """

    source: str
    topic: str
    index: str
    work_dir: str
    delay_seconds: int = LOOKUP_DELAY_SECONDS
    interval_seconds: float = 1.0
    catch_up: bool = False

    def check(self, spark: SparkSession) -> None:
        """Validate the settings, raising a single ``ValueError`` that lists all errors."""
        outputs = {"topic": self.topic, "index": self.index, "work_dir": self.work_dir}
        errors = [
            f"{name} is empty" for name, address in outputs.items() if not address
        ]
        errors += [
            f"{inner} must not be or lie within {outer}"
            for inner, outer in permutations(outputs, 2)
            if outer != "work_dir"
            and outputs[outer]
            and PurePosixPath(outputs[inner]).is_relative_to(outputs[outer])
        ]
        archive = Archive(spark, self.source)
        errors += [
            f"source lacks {table}"
            for table in _REQUIRED_TABLES
            if not archive.location(table).exists()
        ]
        if self.delay_seconds < 0 or self.interval_seconds < 0:
            errors.append("delay_seconds and interval_seconds must not be negative")
        if errors:
            raise ValueError(f"Invalid settings: {'; '.join(errors)}.")


def run_system(spark: SparkSession, settings: SystemSettings) -> list[StreamingQuery]:
    """Train the model, then start ingestion and scoring, resuming each from its saved progress.

    Returns the active queries. With ``catch_up``, the stages run to completion sequentially and the list is empty.
    """
    settings.check(spark)
    archive = Archive(spark, settings.source)
    work_dir = Location(spark, settings.work_dir)
    topic = open_topic(spark, settings.topic)
    index = open_index(spark, settings.index)
    if isinstance(topic, KafkaTopic):
        # Start from the earliest offset so scoring doesn't miss messages published before it subscribes.
        topic.options.setdefault("startingOffsets", "earliest")

    metrics = train(archive.snapshots, work_dir / "models").first().asDict()
    log.info("Trained the wait model: %s", metrics)
    (work_dir / "metrics").write_json(f"{generate_batch_label()}.json", metrics)
    model = ModelStore(work_dir / "models").load()

    ingest_job, scoring_job = (
        Job(work_dir / stage, settings.catch_up, settings.interval_seconds)
        for stage in ("ingest", "scoring")
    )
    frames = archive.stream("rpc_frames")
    transactions = archive.stream("node_transactions")
    delay = FeedClockDelay(ingest_job, settings.delay_seconds)
    ingest_queries = AnnouncementIngest(
        frames, transactions, topic, ingest_job, delay
    ).start()
    scoring_query = start_scoring(topic.stream(), model, index, scoring_job)
    if not settings.catch_up:
        return [*ingest_queries, scoring_query]
    scoring_query.awaitTermination()
    return []
