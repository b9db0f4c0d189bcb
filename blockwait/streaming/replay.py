"""Replay a recorded table to a streaming job in multiple batches, regardless of its file count."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blockwait.sources.folders import BatchTable
from blockwait.sources.storage import Location
from blockwait.streaming.job import Job


def replay_in_batches(
    source: DataFrame,
    column: str,
    num_batches: int,
    folder: Location,
    target: BatchTable,
) -> Iterator[DataFrame]:
    """Replay a file stream's new rows into ``target`` in ``num_batches`` ascending ranges of an integer ``column``.

    Yields the target as a stream for the job to process after each batch, or once if there is no new data.
    Each input file is copied once, when first discovered, and tracked by the checkpoint in ``folder``.
    """
    staging = BatchTable(folder / "staged", target.schema, compression="zstd")

    def stage_batch(batch: DataFrame, label: str) -> None:
        low, high = batch.agg(F.min(column), F.max(column)).first()
        for index in range(0 if low is None else num_batches):
            start, end = (
                low + (high - low + 1) * boundary // num_batches
                for boundary in (index, index + 1)
            )
            if start < end:
                staging.append(
                    batch.where(col(column).between(start, end - 1)),
                    f"{label}-{index:04d}",
                )

    Job(folder, catch_up=True).start(source, stage_batch).awaitTermination()
    # The job may have stopped before consuming the last batch of a previous run.
    if target.labels() or not staging.labels():
        yield target.stream()
    for label in staging.labels():
        staging.move([label], target)
        yield target.stream()
