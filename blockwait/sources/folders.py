"""File-based sinks with idempotent batch writes.

Each batch has a label, and labels sort in write order. A batch is written to a hidden staging folder and committed by
renaming it to ``batch=<label>``, so readers never see a partial batch and a retry is a no-op. Like Spark's own
streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from blockwait.sources.files import stream_files
from blockwait.sources.storage import Location

_LABEL_COLUMN = "batch"
_METADATA_FILE = "_note.json"


def generate_batch_label() -> str:
    """Generate a batch label that is unique across writers and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class BatchTable:
    """A table that supports atomic batch appends. It is created if it doesn't exist."""

    def __init__(
        self,
        location: Location,
        schema: str,
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        self.location = location
        self.columns = StructType.fromDDL(schema).names
        self.schema = schema
        self._format = file_format
        self._options = {"compression": compression} if compression else {}
        self._written: set[str] = set()
        location.create_folder()

    def _batch(self, label: str) -> Location:
        return self.location / f"{_LABEL_COLUMN}={label}"

    def labels(self) -> list[str]:
        """Return the labels of committed batches, oldest first."""
        return [
            name.partition("=")[2]
            for name in self.location.names()
            if name.startswith(f"{_LABEL_COLUMN}=")
        ]

    def append(self, df: DataFrame, label: str, note: Any = None) -> bool:
        """Write a batch with optional small JSON metadata (``note``). Return False if the batch already exists."""
        if self._batch(label).exists():
            return False
        staging_dir = self.location.draft()
        df.select(*self.columns).write.format(self._format).save(
            staging_dir.path, **self._options
        )
        if note is not None:
            staging_dir.write_json(_METADATA_FILE, note)
        staging_dir.rename_to(self._batch(label))
        self._written.add(label)
        return True

    def move(self, labels: Iterable[str], target: BatchTable) -> None:
        """Move batches to another table with the same schema, without copying data."""
        for label in labels:
            self._batch(label).rename_to(target._batch(label))

    def remove_own(self, labels: Iterable[str]) -> None:
        """Delete the given batches, skipping any that this instance didn't write."""
        for label in self._written.intersection(labels):
            self._batch(label).remove()
            self._written.remove(label)

    def note(self, label: str) -> Any:
        return self._batch(label).read_json(_METADATA_FILE)

    def read_labelled(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches (all by default), with their label in the ``batch`` column."""
        reader = self.location.spark.read.format(self._format).schema(
            f"{self.schema}, {_LABEL_COLUMN} string"
        )
        if labels:
            return reader.option("basePath", self.location.path).load(
                [self._batch(label).path for label in labels]
            )
        return reader.load(self.location.path).where(lit(labels is None))

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches (all by default)."""
        return self.read_labelled(labels).drop(_LABEL_COLUMN)

    def stream(self) -> DataFrame:
        """Read all existing and future batches as a stream."""
        return stream_files(
            self.location, f"{self.schema}, {_LABEL_COLUMN} string", self._format
        ).drop(_LABEL_COLUMN)


class VersionedTable:
    """A table that each batch fully replaces. If a write fails, the previous version remains current."""

    def __init__(
        self,
        location: Location,
        schema: str,
        file_format: str = "parquet",
        versions_kept: int = 10,
    ):
        self._versions = BatchTable(location, schema, file_format)
        self._versions_kept = versions_kept

    def latest(self, before: str | None = None) -> str | None:
        """Return the label of the latest version, or of the latest one older than ``before``."""
        return max(
            (
                label
                for label in self._versions.labels()
                if before is None or label < before
            ),
            default=None,
        )

    def replace(self, df: DataFrame, label: str, note: Any = None) -> None:
        """Write a new version, and delete versions beyond the retention limit that this instance wrote."""
        self._versions.append(df, label, note)
        self._versions.remove_own(self._versions.labels()[: -self._versions_kept])

    def note(self, label: str) -> Any:
        return self._versions.note(label)

    def read_version(self, label: str | None) -> DataFrame:
        return self._versions.read([label] if label else [])

    def read(self) -> DataFrame:
        return self.read_version(self.latest())


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch stores only its inserted or updated rows.

    Reads return the latest row per key. Compaction is tiered: every ``compact_every`` batches at one level are merged
    into one at the next, marked by an extra "+" label suffix. Each row is therefore rewritten only a few times.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        key: Sequence[str],
        compact_every: int = 30,
    ):
        self._changes = BatchTable(location, schema)
        self._key = list(key)
        self._compact_every = compact_every
        self._last_merged: list[str] = []

    def _labels_in_force(self) -> list[str]:
        """Return active batch labels, newest first. A compacted batch supersedes all earlier ones at lower levels."""
        labels: list[str] = []
        for label in reversed(self._changes.labels()):
            if not labels or label.count("+") >= labels[-1].count("+"):
                labels.append(label)
        return labels

    def latest(self) -> str | None:
        """Return the label of the last upserted batch."""
        labels = self._changes.labels()
        return labels[-1].rstrip("+") if labels else None

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert a batch, compacting as needed. Keys must be unique within the batch."""
        compacted: list[str] = []
        while self._changes.append(df, label):
            level_labels = [
                other
                for other in self._labels_in_force()
                if other.count("+") == label.count("+")
            ]
            if len(level_labels) < self._compact_every:
                break
            df, label, compacted = (
                self._newest(level_labels),
                label + "+",
                compacted + level_labels,
            )
        if compacted:
            # Readers may still need the batches that were just compacted, so defer deletion until the next compaction.
            self._changes.remove_own(self._last_merged)
            self._last_merged = compacted

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key, optionally applying ``key_filter`` to the stored rows first."""
        return self._newest(self._labels_in_force(), key_filter)

    def _newest(
        self,
        labels: list[str],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        df = key_filter(self._changes.read_labelled(labels))
        if len(labels) > 1:
            df = (
                df.groupBy(*self._key)
                .agg(max_by(struct("*"), _LABEL_COLUMN).alias("newest"))
                .select("newest.*")
            )
        return df.select(*self._changes.columns)
