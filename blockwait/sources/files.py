"""File I/O for Parquet and JSON Lines streams, recorded frames and downloaded gas-price snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from blockwait.sources.storage import Location

# The JSON writer truncates timestamps to milliseconds by default.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Config key and default for the input bytes per core in a backlog micro-batch, which should fit in executor caches.
BATCH_BYTES_PER_CORE = ("spark.blockwait.batchBytesPerCore", str(512 * 1024 * 1024))

# By default, Spark silently skips new files with timestamps a week older than the newest, which can affect copied files.
_MAX_FILE_AGE = "36500d"


def stream_files(
    source: Location,
    schema: str,
    file_format: str = "parquet",
    all_at_once: bool = False,
) -> DataFrame:
    """Read a folder or a single file as a stream with an explicit schema, regardless of file age.

    A backlog is split into micro-batches unless ``all_at_once`` is set, for lookup tables that must be loaded in full.
    """
    spark = source.spark
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(timeZone="UTC", maxFileAge=_MAX_FILE_AGE)
    )
    if not all_at_once:
        bytes_per_core = int(spark.conf.get(*BATCH_BYTES_PER_CORE))
        reader = reader.option(
            "maxBytesPerTrigger", bytes_per_core * spark.sparkContext.defaultParallelism
        )
    # The file stream source accepts only folders and globs, so match a single file with a glob.
    parent, slash, name = source.path.rpartition("/")
    path = (
        f"{parent}{slash}{{{name}}}"
        if source.exists() and not source.is_folder()
        else source.path
    )
    return reader.load(path).select(*StructType.fromDDL(schema).names)


def write_json_lines(df: DataFrame, target: Location) -> None:
    """Write a DataFrame to a new folder as JSON Lines, preserving microsecond precision."""
    df.write.options(**TIMESTAMP_OPTIONS).json(target.path)


def read_downloads(source: Location) -> DataFrame:
    """Read downloaded gas-price snapshots, one per file, into the ``gas_snapshots`` schema."""
    return source.spark.read.text(source.path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("snapshot_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("payload"),
    )
