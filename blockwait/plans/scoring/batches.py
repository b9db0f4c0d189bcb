"""Batch scoring of the archived topic with the standard and alternative models."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    exp,
    from_json,
    json_object_keys,
    lit,
    log1p,
)

from blockwait.functions.regression import predict
from blockwait.jobs.fail_fast import score_valid_batches
from blockwait.jobs.rescoring import VersionedIndex
from blockwait.jobs.validation import DailyScores
from blockwait.models import mllib
from blockwait.models.wait_model import (
    ModelStore,
    NoTrainingDataError,
    fit,
    fit_single_table,
    fit_snapshot_lines,
)
from blockwait.operators.documents import to_document_json, from_documents
from blockwait.operators.gas_tables import (
    FETCH_ORDER,
    training_entries,
    with_table_time,
)
from blockwait.operators.messages import (
    POSITION_COLUMNS,
    SEND_ORDER,
    decode_valid_messages,
)
from blockwait.operators.ordered import bucketed_as_of_join
from blockwait.operators.parsing import with_computed_once
from blockwait.plans.inputs import (
    fit_archive_model,
    create_replay_job,
    load_scored_messages,
)
from blockwait.session import materialize, create_empty_df, resolve_work_dir
from blockwait.sources.archive import Archive
from blockwait.sources.indexes import FolderIndex
from blockwait.sources.schemas import DOCUMENT_SCHEMA
from blockwait.streaming.previews import (
    RAW_PREVIEW_ROWS,
    SCORED_PREVIEW_ROWS,
    get_preview_rows,
    truncate_cell,
)

log = logging.getLogger(__name__)

# Use a fixed processing time so that exports of the same archive are reproducible.
EXPORT_TIME = datetime(2024, 2, 1, tzinfo=UTC)


def expected_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid message's expected wait in a single scan, without shuffling or persisting data."""
    return load_scored_messages(Archive(spark, data_dir)).select(
        *POSITION_COLUMNS,
        "tx_hash",
        "from_address",
        "to_address",
        "ether",
        "gwei",
        "expected_time",
    )


def score_with_mllib_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid message's expected wait with MLlib: assemble the feature vector, fit and transform."""
    archive = Archive(spark, data_dir)
    model = mllib.fit(
        materialize(
            training_entries(archive.snapshots).select("gasprice", "expected_time")
        )
    )
    scored = mllib.score(
        model,
        decode_valid_messages(archive.messages).select(
            *POSITION_COLUMNS, "tx_hash", "gwei"
        ),
    )
    return scored.select(
        *POSITION_COLUMNS,
        "tx_hash",
        mllib.feature_gwei().alias("gwei"),
        "expected_time",
    )


def score_backfill_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill scores into a date-partitioned table, then rescore the last day to simulate a nightly rerun."""
    archive = Archive(spark, data_dir)
    work_folder = resolve_work_dir(spark, work_dir)
    model_store = ModelStore(work_folder / "models")
    table = DailyScores(work_folder / "scores")
    model_store.save(fit_archive_model(archive))
    table.backfill(archive.messages, model_store.load())
    last_date = table.accepted().agg(F.max("sent_date")).first()[0]
    if last_date:
        table.backfill(archive.messages, model_store.load(), last_date, last_date)
    return table.accepted().select(
        *POSITION_COLUMNS, "sent_date", "tx_hash", "ether", "gwei", "expected_time"
    )


def score_strict_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score in fail-fast mode and report what each one-second batch wrote. An invalid message fails its whole batch."""
    archive = Archive(spark, data_dir)
    job = create_replay_job(spark, work_dir)
    index = FolderIndex(job.folder / "index")
    return score_valid_batches(
        archive.messages,
        archive.stream("topic_messages"),
        fit_archive_model(archive),
        index,
        job,
    )


def rescore_index_after_retrain(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index the topic with the oldest snapshot's model, then rescore the index with the latest snapshot's model."""
    archive = Archive(spark, data_dir)
    work_folder = resolve_work_dir(spark, work_dir)
    model_store = ModelStore(work_folder / "models")
    index = VersionedIndex(work_folder / "index")
    snapshots = archive.read("gas_snapshots")
    try:
        old_version, new_version = (
            model_store.save(fit_single_table(snapshots, use_latest)[1])
            for use_latest in (False, True)
        )
    except NoTrainingDataError as exc:
        log.warning("%s Nothing is indexed.", exc)
    else:
        index.fill(
            model_store.load(old_version).score(decode_valid_messages(archive.messages))
        )
        index.rescore(model_store.load(new_version))
    return from_documents(index.read()).select(
        "tx_hash", "ether", "gwei", "old_expected_time", "expected_time"
    )


def prediction_documents(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    processing_time: datetime | None = EXPORT_TIME,
) -> DataFrame:
    """Export the index documents as JSON Lines and return each one with its parsed fields.

    Documents are timestamped with ``processing_time``, or with the current time if it is ``None``.
    """
    document = to_document_json(processing_time).alias("document")
    serialized = materialize(
        load_scored_messages(Archive(spark, data_dir)).select(
            *POSITION_COLUMNS, document
        )
    )
    with resolve_work_dir(spark, work_dir).export("documents") as staging_folder:
        serialized.select("document").write.text(staging_folder.path)
    parsed = with_computed_once(
        serialized, "members", from_json("document", DOCUMENT_SCHEMA)
    )
    json_keys = array_join(json_object_keys("document"), ",").alias("member_names")
    return from_documents(
        parsed.select(*POSITION_COLUMNS, "document", "members.*")
    ).select(
        *POSITION_COLUMNS,
        "document",
        json_keys,
        "tx_hash",
        "ether",
        "gwei",
        "expected_time",
        "stamped_at",
    )


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the first 20 valid messages (truncated) and the first 100 predictions (untruncated)."""
    preview_columns = ("tx_hash", "gas_price", "expected_time")
    preview_rows = get_preview_rows(
        load_scored_messages(Archive(spark, data_dir)), *preview_columns
    )
    scored_preview = materialize(
        preview_rows.select(
            lit("scored").alias("stage"), "line_number", *preview_columns
        )
    )
    truncated_columns = (
        truncate_cell(col(name)).alias(name) for name in ("tx_hash", "gas_price")
    )
    first_rows = scored_preview.where(col("line_number") <= RAW_PREVIEW_ROWS)
    raw_preview = first_rows.select(
        lit("raw").alias("stage"), "line_number", *truncated_columns
    )
    if not scored_preview.isEmpty():
        raw_preview.orderBy("line_number").show(RAW_PREVIEW_ROWS, truncate=False)
        scored_preview.orderBy("line_number").show(SCORED_PREVIEW_ROWS, truncate=False)
    return raw_preview.unionByName(scored_preview, allowMissingColumns=True)


def score_with_log_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with a log-log wait model, whose predictions are never negative."""
    archive = Archive(spark, data_dir)
    entries = training_entries(archive.snapshots).where(
        "gasprice >= 0 and expected_time > 0"
    )
    try:
        model = fit(
            entries.withColumns(
                {"gasprice": log1p("gasprice"), "expected_time": F.log("expected_time")}
            )
        )
    except NoTrainingDataError as exc:
        log.warning("%s Nothing is scored.", exc)
        schema = "topic_partition bigint, msg_offset bigint, tx_hash string, gwei bigint, expected_time double"
        return create_empty_df(spark, schema)
    expected_time = exp(model.predict(log1p("gwei"))).alias("expected_time")
    return decode_valid_messages(archive.messages).select(
        *POSITION_COLUMNS, "tx_hash", "gwei", expected_time
    )


def score_with_model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message with the model fitted on the latest gas-price table as of its send time."""
    archive = Archive(spark, data_dir)
    messages = decode_valid_messages(archive.messages).select(
        *SEND_ORDER, "tx_hash", "gwei"
    )
    expected_time = predict(col("line"), col("gwei")).alias("expected_time")
    joined = bucketed_as_of_join(
        messages,
        fit_snapshot_lines(archive.snapshots),
        "sent_at",
        FETCH_ORDER,
        archive.messages,
    )
    return joined.select(
        *POSITION_COLUMNS, "tx_hash", "gwei", "snapshot_id", expected_time
    )


def table_wait_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each message's wait in the latest gas-price table as of its send time, as a model-free baseline.

    Uses the entry with the highest price at or below the message's price.
    """
    archive = Archive(spark, data_dir)
    messages = decode_valid_messages(archive.messages).select(*SEND_ORDER, "gwei")
    return with_table_time(
        messages, archive.snapshots, "sent_at", archive.messages
    ).drop("sent_at")
