"""The archived feed: five Parquet tables in one folder, read in batch or replayed as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockwait.sources.files import stream_files
from blockwait.sources.schemas import TABLE_SCHEMAS
from blockwait.sources.storage import Location

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_SNAPSHOT_BYTES_PER_TASK = 64 * 1024


class Archive:
    """Reader for a folder containing one ``<table>.parquet`` per table, as a single file or a folder of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._root = Location(spark, data_dir)

    def location(self, table: str) -> Location:
        return self._root / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self._root.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self.location(table).path
        )

    @property
    def frames(self) -> DataFrame:
        """Every JSON-RPC text frame received from the node."""
        return self.read("rpc_frames")

    @property
    def messages(self) -> DataFrame:
        """The transaction topic, one JSON transaction per message."""
        return self.read("topic_messages")

    @property
    def transactions(self) -> DataFrame:
        """The node's latest record for each transaction hash. May contain duplicate rows."""
        return self.read("node_transactions")

    @property
    def snapshots(self) -> DataFrame:
        """Saved snapshots of the gas-price table.

        Payloads compress so well that a table with too few input splits to use all cores can still be slow to parse.
        Such a table is repartitioned for parallelism; a larger one keeps its input partitioning.
        """
        df = self.read("gas_snapshots")
        size_bytes = self.location("gas_snapshots").size()
        num_partitions = min(
            df.sparkSession.sparkContext.defaultParallelism,
            size_bytes // _MIN_SNAPSHOT_BYTES_PER_TASK,
        )
        return (
            df.repartition(num_partitions, "snapshot_id")
            if num_partitions >= 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
            else df
        )

    @property
    def blocks(self) -> DataFrame:
        """Block headers, including those of abandoned forks. May contain duplicate rows."""
        return self.read("block_heads")

    def stream(self, table: str) -> DataFrame:
        """Read a table in place as a stream, including files that are added later."""
        return stream_files(
            self.location(table),
            TABLE_SCHEMAS[table],
            all_at_once=table == "node_transactions",
        )
