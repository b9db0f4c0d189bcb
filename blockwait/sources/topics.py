"""The transaction topic between ingest and scoring, backed by Kafka or by Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, get, lit

from blockwait.functions.nested import named_struct
from blockwait.sources.folders import BatchTable
from blockwait.sources.schemas import TOPIC_MESSAGES_SCHEMA
from blockwait.sources.storage import Location

_ORIGIN_HEADERS = ("batch", "frame_id")


def _get_header(key: str) -> Column:
    return get(F.filter("headers", lambda header: header["key"] == key), 0)[
        "value"
    ].cast("string")


class Topic(Protocol):
    def publish(self, transactions: DataFrame, label: str) -> None:
        """Publish keyless messages from rows with ``frame_id``, ``sent_at``, ``tx_hash`` and a string ``msg_value``."""

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame with the ``topic_messages`` columns."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing a batch is idempotent.

    The topic has a single partition and uses each message's source frame ID as its offset.
    """

    def __init__(self, location: Location):
        self._batches = BatchTable(location, f"{TOPIC_MESSAGES_SCHEMA}, tx_hash string")

    def publish(self, transactions: DataFrame, label: str) -> None:
        message_columns = {
            "topic_partition": lit(0).cast("bigint"),
            "msg_offset": col("frame_id"),
            "msg_key": lit(None).cast("binary"),
            "msg_value": col("msg_value").cast("binary"),
        }
        self._batches.append(transactions.withColumns(message_columns), label)

    def stream(self) -> DataFrame:
        return self._batches.stream().drop("tx_hash")

    def read(self) -> DataFrame:
        """Return all published messages, with key and value cast to strings."""
        return self._batches.read().select(
            col("msg_offset").alias("frame_id"),
            "sent_at",
            "tx_hash",
            col("msg_key").cast("string"),
            col("msg_value").cast("string"),
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. ``options`` are passed through to Spark's Kafka connector.

    A reader without a checkpoint starts at the latest offsets. Writes are at-least-once, so a retried batch may be
    duplicated. Each message therefore has batch label and frame ID headers, exposed to readers as ``origin``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, transactions: DataFrame, label: str) -> None:
        origin = zip(_ORIGIN_HEADERS, (lit(label), col("frame_id").cast("string")))
        headers = array(
            *(
                named_struct(key=lit(key), value=value.cast("binary"))
                for key, value in origin
            )
        )
        records = transactions.select(
            col("msg_value").alias("value"), headers.alias("headers")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format("kafka").options(**options).mode("append").save()

    def stream(self) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
        }
        reader = self.spark.readStream.format("kafka")
        records = reader.options(
            **{**options, **self.options, "includeHeaders": "true"}
        ).load()
        batch_label, frame_id = map(_get_header, _ORIGIN_HEADERS)
        return records.select(
            col("partition").cast("bigint").alias("topic_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("sent_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            concat(batch_label, lit("-"), frame_id).alias("origin"),
        )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name[?option=value]`` URL or a directory path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(Location(spark, address))
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(
            f"A broker topic is written kafka://host:port/name, not {address!r}."
        )
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
    )
