"""Streaming scoring jobs that replay the archived topic. Each returns the contents of its index."""

from __future__ import annotations

import logging
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from blockwait.jobs.cold_start import start_from_latest, skip_backlog
from blockwait.jobs.retention import RetentionIndex
from blockwait.jobs.system import SystemSettings, run_system
from blockwait.jobs.training import train_with_mllib
from blockwait.models.mllib import SavedPipeline
from blockwait.models.wait_model import (
    ModelStore,
    NoTrainingDataError,
    fit_single_table,
)
from blockwait.operators.documents import from_documents
from blockwait.operators.joins import join_lookup
from blockwait.operators.messages import POSITION_COLUMNS, decode_valid_messages
from blockwait.plans.inputs import (
    fit_archive_model,
    replay_table_in_batches,
    create_replay_job,
)
from blockwait.session import resolve_work_dir
from blockwait.sources.archive import Archive
from blockwait.sources.folders import BatchTable, UpsertTable
from blockwait.sources.indexes import FolderIndex
from blockwait.sources.schemas import LATEST_BY_HASH_SCHEMA, TOPIC_MESSAGES_SCHEMA
from blockwait.streaming.job import Job
from blockwait.streaming.previews import Previews
from blockwait.streaming.replay import replay_in_batches
from blockwait.streaming.scoring import (
    ScoringOptions,
    start_scoring,
    start_deduplicated_scoring,
    start_upserting,
)
from blockwait.streaming.settlement import Settlement

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = (
    "tx_hash",
    "from_address",
    "to_address",
    "ether",
    "gwei",
    "expected_time",
)
_POSITION_SCHEMA = "topic_partition bigint, msg_offset bigint"


def _options_with_field(field_name: str) -> ScoringOptions:
    return ScoringOptions(extra_members=[*POSITION_COLUMNS, field_name])


def _stage_offset_halves(archive: Archive, job: Job) -> tuple[BatchTable, BatchTable]:
    """Stage the archive's new messages in two tables, split at each partition's midpoint offset."""
    lower, upper = (
        BatchTable(job.folder / "halves" / name, TOPIC_MESSAGES_SCHEMA)
        for name in ("lower", "upper")
    )
    offset = col("msg_offset").cast("decimal(20,0)")
    midpoints = archive.messages.groupBy("topic_partition").agg(
        ((F.min(offset) + F.max(offset)) / 2).alias("midpoint")
    )

    def stage_batch(batch_df: DataFrame, label: str) -> None:
        messages = join_lookup(batch_df, midpoints, ["topic_partition"])
        lower.append(messages.where(offset <= col("midpoint")), f"{label}-lower")
        upper.append(messages.where(offset > col("midpoint")), f"{label}-upper")

    job.stage("halves").start(
        archive.stream("topic_messages"), stage_batch
    ).awaitTermination()
    return lower, upper


def score_stream_to_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train once, then predict the wait time for every valid topic message and append it to the index."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    index = FolderIndex(job.folder / "index")
    start_scoring(
        archive.stream("topic_messages"), fit_archive_model(archive), index, job
    ).awaitTermination()
    return from_documents(index.read()).select(*_PREDICTION_COLUMNS)


def frames_to_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: train, ingest announcements into a topic, and score that topic into the index."""
    work_folder = resolve_work_dir(spark, work_dir)
    topic = work_folder / "topic"
    index = work_folder / "index"
    run_system(
        spark,
        SystemSettings(
            data_dir, topic.path, index.path, work_folder.path, catch_up=True
        ),
    )
    return from_documents(FolderIndex(index).read()).select(*_PREDICTION_COLUMNS)


def score_stream_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate job restarts, tagging each document with the number of the run that wrote it.

    Run 1 processes the lower half of each partition's offsets. The rest arrives while the job is down, run 2 resumes
    from the checkpoint, and run 3 finds no new messages.
    """
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    model_store = ModelStore(job.folder / "models")
    topic = BatchTable(job.folder / "topic", TOPIC_MESSAGES_SCHEMA)
    index = FolderIndex(job.folder / "index", f"{_POSITION_SCHEMA}, run_number int")
    model_store.save(fit_archive_model(archive))

    staged_by_run = dict(zip((1, 2), _stage_offset_halves(archive, job)))
    for run in (1, 2, 3):
        if run in staged_by_run:
            staged_by_run[run].move(staged_by_run[run].labels(), topic)
        stream = topic.stream().withColumn("run_number", lit(run))
        start_scoring(
            stream, model_store.load(), index, job, _options_with_field("run_number")
        ).awaitTermination()
    return from_documents(index.read()).select(
        *POSITION_COLUMNS, "tx_hash", "gwei", "expected_time", "run_number"
    )


def score_from_cold_start(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score from the archive's midpoint in time, using the gas-price snapshot as of then and skipping the backlog."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    index = FolderIndex(job.folder / "index", f"{_POSITION_SCHEMA}, snapshot_id bigint")
    min_micros, max_micros = archive.messages.agg(
        F.min(unix_micros("sent_at")), F.max(unix_micros("sent_at"))
    ).first()
    start_time = timestamp_micros(
        lit(None if min_micros is None else (min_micros + max_micros) // 2).cast(
            "bigint"
        )
    )
    try:
        snapshot_id, model = fit_single_table(
            archive.read("gas_snapshots").where(col("fetched_at") <= start_time)
        )
    except NoTrainingDataError as exc:
        log.warning(
            "%s Only tables fetched before the start count, so nothing is scored.", exc
        )
    else:
        stream = skip_backlog(
            archive.stream("topic_messages"), archive.messages, start_time, job
        )
        stream = stream.withColumn("snapshot_id", lit(snapshot_id))
        start_scoring(
            stream, model, index, job, _options_with_field("snapshot_id")
        ).awaitTermination()
    return from_documents(index.read()).select(
        *POSITION_COLUMNS, "tx_hash", "snapshot_id", "gwei", "expected_time"
    )


def serve_saved_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Score with a saved MLlib pipeline from the topic's latest offsets, and report the rows each batch previewed.

    The lower half of each partition's offsets is on the topic before the job first starts. The rest arrives in batches.
    """
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    topic = BatchTable(job.folder / "topic", TOPIC_MESSAGES_SCHEMA)
    index = FolderIndex(job.folder / "index", _POSITION_SCHEMA)
    train_with_mllib(archive.snapshots, job.folder / "models")
    backlog, pending = _stage_offset_halves(archive, job)
    backlog.move(backlog.labels(), topic)

    model = SavedPipeline.load(job.folder / "models")
    options = ScoringOptions(preview=True, extra_members=POSITION_COLUMNS)
    start_from_latest(topic.stream(), job)
    for messages in replay_in_batches(
        pending.stream(), "msg_offset", batches, job.folder / "arrivals", topic
    ):
        start_scoring(messages, model, index, job, options).awaitTermination()

    previews = Previews(job).read().select(*POSITION_COLUMNS, "line_number", "raw_line")
    documents = from_documents(index.read_labelled()).join(
        previews, list(POSITION_COLUMNS), "left"
    )
    return documents.select(
        *POSITION_COLUMNS,
        "tx_hash",
        "ether",
        "gwei",
        "expected_time",
        substring_index("batch", "-", -1).cast("bigint").alias("batch_id"),
        col("line_number").isNotNull().alias("shown_scored"),
        "raw_line",
    )


def stream_score_once_per_hash(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index each transaction once, deduplicating by hash no matter how far apart the duplicates arrive."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    index = FolderIndex(job.folder / "index", _POSITION_SCHEMA)
    start_deduplicated_scoring(
        archive.stream("topic_messages"), fit_archive_model(archive), index, job
    ).awaitTermination()
    return from_documents(index.read()).select(
        "tx_hash", *POSITION_COLUMNS, col("gwei").cast("bigint"), "expected_time"
    )


def index_upsert_by_hash(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert each batch by transaction hash, keeping one document for each transaction's latest message."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    index = UpsertTable(job.folder / "index", LATEST_BY_HASH_SCHEMA, ["tx_hash"])
    model = fit_archive_model(archive)
    for messages in replay_table_in_batches(
        archive, "topic_messages", "msg_offset", batches, job
    ):
        start_upserting(messages, model, index, job).awaitTermination()
    return index.read()


def compact_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batches: int = 3,
    retention_days: int = 2,
) -> DataFrame:
    """Index the topic in batches. After each, compact by day and roll up expired days into hourly summaries."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    model = fit_archive_model(archive)
    index = RetentionIndex(job.folder / "index", retention_days)
    for messages in replay_table_in_batches(
        archive, "topic_messages", "msg_offset", batches, job
    ):
        scored = model.score(
            decode_valid_messages(messages).select(
                *POSITION_COLUMNS, "sent_at", "tx_hash", "ether", "gwei"
            )
        )
        job.start(scored, index.append).awaitTermination()
        index.maintain()
    return index.read()


def settle_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Return each prediction with its outcome, updating the index as messages and blocks arrive in batches."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    model = fit_archive_model(archive)
    settlement = Settlement(job.folder / "fates", job)
    replay_steps = zip_longest(
        replay_table_in_batches(archive, "topic_messages", "msg_offset", batches, job),
        replay_table_in_batches(archive, "block_heads", "block_number", batches, job),
    )
    messages = blocks = None
    for next_messages, next_blocks in replay_steps:
        messages = next_messages or messages
        blocks = next_blocks or blocks
        settlement.start(messages, archive.stream("node_transactions"), blocks, model)
    return settlement.read()
