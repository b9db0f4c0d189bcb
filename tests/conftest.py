from __future__ import annotations

import os
from pathlib import Path

import pytest

from blockwait.operators.joins import BROADCAST_BYTES, HOT_KEY_ROWS
from blockwait.session import build_session, overriding
from blockwait.sources.storage import Location
from blockwait.streaming.job import Job
from tests.feed import Feed

# Force small inputs through the large-scale code paths: many partitions, salted joins and no broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES[0]: "-1",
    HOT_KEY_ROWS[0]: "2",
}


@pytest.fixture(scope="session")
def spark():
    # Use a large, fractional-hour UTC offset to verify that results don't depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # Disable checksum files and use only the JVM's C1 compiler to speed up thousands of tiny jobs.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample archives."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with overriding(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def feed(tmp_path) -> Feed:
    return Feed(tmp_path / "archive")


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "work"))


@pytest.fixture
def job(folder) -> Job:
    return Job(folder / "job", catch_up=True)
