"""An index that limits its growth by compacting batches into daily partitions and rolling up expired days by hour."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blockwait.functions.instants import HOUR, time_bucket_start, utc_date
from blockwait.sources.folders import BatchTable, generate_batch_label
from blockwait.sources.storage import Location

_INDEX_SCHEMA = (
    "row_kind string, hour_start timestamp, topic_partition bigint, msg_offset bigint, tx_hash string, "
    "documents bigint, ether double, gwei double, expected_time double"
)


def _roll_up_hourly(df: DataFrame) -> DataFrame:
    """Aggregate documents and existing summaries into one summary row per hour."""
    count = F.sum("documents")
    weighted_means = (
        (F.sum(col("documents") * col(name)) / count).alias(name)
        for name in ("gwei", "expected_time")
    )
    hourly_df = df.groupBy("hour_start").agg(
        count.alias("documents"), F.sum("ether").alias("ether"), *weighted_means
    )
    return hourly_df.withColumn("row_kind", lit("summary"))


class RetentionIndex:
    """Retains documents for the latest ``retention_days`` UTC dates, and hourly summaries for older dates.

    Maintenance writes the changed date partitions to a new directory, then commits a manifest that records each
    partition's directory and the last compacted batch. Readers see the previous state until that manifest exists, so
    an interrupted run is safe. Superseded data is then deleted if this instance wrote it; :meth:`leftovers` lists the
    rest.
    """

    def __init__(self, location: Location, retention_days: int = 2):
        if retention_days < 1:
            raise ValueError("At least one day must be retained.")
        self._retention_days = retention_days
        self._incoming = BatchTable(location / "incoming", _INDEX_SCHEMA)
        self._merged = location / "merged"
        self._notes = location / "notes"
        self._own_merges: set[str] = set()

    def append(self, scored: DataFrame, label: str) -> None:
        """Append a batch of scored messages. Labels must be increasing; replaying a batch is a no-op."""
        if label > self._note()["through"]:
            constants = {
                "row_kind": lit("document"),
                "documents": lit(1).cast("bigint"),
            }
            derived = {
                "hour_start": time_bucket_start("sent_at", HOUR),
                "gwei": col("gwei").cast("double"),
            }
            self._incoming.append(scored.withColumns(constants | derived), label)

    def read(self) -> DataFrame:
        """Return all documents and summaries. Documents awaiting maintenance are not yet rolled up."""
        manifest = self._note()
        return self._read_dates(manifest["dates"]).union(
            self._incoming.read(self._pending(manifest))
        )

    def maintain(self) -> None:
        """Compact new batches into date partitions and roll up expired dates. Other partitions are left unchanged."""
        manifest = self._note()
        pending_labels = self._pending(manifest)
        pending_df = self._incoming.read(pending_labels)
        sent_date = utc_date("hour_start").cast("string").alias("sent_date")
        affected_dates = {
            day for (day,) in pending_df.select(sent_date).distinct().collect()
        }
        if not affected_dates and not manifest["dates"]:
            return
        latest_date = date.fromisoformat(max(affected_dates | manifest["dates"].keys()))
        cutoff_date = max(
            manifest["first_kept"],
            str(latest_date - timedelta(days=self._retention_days - 1)),
        )
        affected_dates |= {
            day
            for day in manifest["dates"]
            if manifest["first_kept"] <= day < cutoff_date
        }
        if not affected_dates:
            return

        label = generate_batch_label()
        replaced_partitions = {
            day: version
            for day, version in manifest["dates"].items()
            if day in affected_dates
        }
        df = self._read_dates(replaced_partitions).union(pending_df)
        compacted_df = df.where(sent_date >= cutoff_date).unionByName(
            _roll_up_hourly(df.where(sent_date < cutoff_date)), True
        )
        writer = (
            compacted_df.select("*", sent_date).hint("rebalance", "sent_date").write
        )
        writer.partitionBy("sent_date").parquet((self._merged / label).path)
        self._own_merges.add(label)
        partitions = manifest["dates"] | dict.fromkeys(affected_dates, label)
        last_batch_label = max(pending_labels, default=manifest["through"])
        self._notes.write_json(
            f"{label}.json",
            {
                "through": last_batch_label,
                "first_kept": cutoff_date,
                "dates": partitions,
            },
        )

        self._incoming.remove_own(pending_labels)
        for day, version in replaced_partitions.items():
            if version in self._own_merges:
                self._folder(day, version).remove()

    def leftovers(self) -> list[Location]:
        """List orphaned directories from earlier runs, which an operator can safely delete between runs."""
        manifest = self._note()
        incoming_dir = self._incoming.location
        batch_dirs = [
            incoming_dir / f"batch={label}"
            for label in self._incoming.labels()
            if label <= manifest["through"]
        ]
        active_paths = {
            self._folder(day, version).path
            for day, version in manifest["dates"].items()
        }
        version_dirs = (self._merged / version for version in self._merged.names())
        partition_dirs = (
            version_dir / name
            for version_dir in version_dirs
            for name in version_dir.names()
            if name.startswith("sent_date=")
        )
        return batch_dirs + [
            partition_dir
            for partition_dir in partition_dirs
            if partition_dir.path not in active_paths
        ]

    def _note(self) -> dict:
        manifest_files = [
            name for name in self._notes.names() if name.endswith(".json")
        ]
        return (
            self._notes.read_json(manifest_files[-1])
            if manifest_files
            else {"through": "", "first_kept": "", "dates": {}}
        )

    def _pending(self, manifest: dict) -> list[str]:
        return [
            label for label in self._incoming.labels() if label > manifest["through"]
        ]

    def _folder(self, day: str, version: str) -> Location:
        return self._merged / version / f"sent_date={day}"

    def _read_dates(self, partitions: dict[str, str]) -> DataFrame:
        paths = [self._folder(day, version).path for day, version in partitions.items()]
        return (
            self._merged.spark.read.schema(_INDEX_SCHEMA).parquet(*paths)
            if paths
            else self._incoming.read([])
        )
