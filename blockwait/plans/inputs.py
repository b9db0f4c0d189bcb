"""Derived inputs shared across plans."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from blockwait.models.wait_model import WaitModel, fit
from blockwait.operators.gas_tables import training_entries
from blockwait.operators.messages import decode_valid_messages
from blockwait.operators.waits import filter_mined, outcomes
from blockwait.session import resolve_work_dir
from blockwait.sources.archive import Archive
from blockwait.sources.folders import BatchTable
from blockwait.sources.schemas import TABLE_SCHEMAS
from blockwait.streaming.job import Job
from blockwait.streaming.replay import replay_in_batches


def fit_archive_model(archive: Archive) -> WaitModel:
    """Fit the wait model on all of the archive's gas-price tables."""
    return fit(training_entries(archive.snapshots))


def load_scored_messages(archive: Archive) -> DataFrame:
    """Load all valid messages, including duplicates, with ``expected_time`` predicted by the archive's model."""
    return fit_archive_model(archive).score(decode_valid_messages(archive.messages))


def load_outcomes(archive: Archive) -> DataFrame:
    """Load all announced transactions with a valid price, whether or not they were mined."""
    return outcomes(archive.frames, archive.transactions, archive.blocks)


def load_waits(archive: Archive) -> DataFrame:
    """Load all announced transactions with a valid price and a known block."""
    return filter_mined(load_outcomes(archive))


def create_replay_job(spark: SparkSession, work_dir: str | None) -> Job:
    """Create a streaming job that processes all available data and stops. Reusing ``work_dir`` resumes the job."""
    return Job(resolve_work_dir(spark, work_dir), catch_up=True)


def replay_table_in_batches(
    archive: Archive, table: str, order_by: str, num_batches: int, job: Job
) -> Iterator[DataFrame]:
    """Replay a table in ``num_batches`` ascending ranges of the ``order_by`` column, yielding a stream per batch."""
    replay_table = BatchTable(job.folder / table / "delivered", TABLE_SCHEMAS[table])
    return replay_in_batches(
        archive.stream(table), order_by, num_batches, job.folder / table, replay_table
    )
