"""Batch jobs that validate topic messages and mark them as accepted or quarantined.

All messages are written with their ``status`` in a single pass and commit, so each one is parsed once and has exactly
one status.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from blockwait.functions.instants import utc_date
from blockwait.models.wait_model import WaitModel
from blockwait.operators.messages import decode_messages
from blockwait.sources.storage import Location

_MESSAGE_SCHEMA = (
    "topic_partition bigint, msg_offset bigint, sent_at timestamp, tx_hash string"
)
_QUARANTINE_SCHEMA = f"{_MESSAGE_SCHEMA}, msg_value binary, reason string"


class _ValidatedTable:
    _ACCEPTED: str

    def __init__(self, location: Location):
        self._location = location

    def accepted(self) -> DataFrame:
        return self._read("accepted", self._ACCEPTED)

    def quarantined(self) -> DataFrame:
        """Return the invalid messages with their raw bytes and rejection reason."""
        return self._read("quarantined", _QUARANTINE_SCHEMA)

    def _read(self, status: str, schema: str) -> DataFrame:
        df = self._location.spark.read.schema(f"{schema}, status string").parquet(
            self._location.path
        )
        return df.where(col("status") == status).select(
            *StructType.fromDDL(schema).names
        )

    def _with_status(self, decoded: DataFrame) -> DataFrame:
        columns = dict.fromkeys(
            StructType.fromDDL(f"{self._ACCEPTED}, {_QUARANTINE_SCHEMA}").names
        )
        status = when(col("reason").isNull(), "accepted").otherwise("quarantined")
        return decoded.select(*columns, status.alias("status"))


class ValidatedMessages(_ValidatedTable):
    """Raw messages partitioned by ``status``, which indicates whether they can be scored."""

    _ACCEPTED = f"{_MESSAGE_SCHEMA}, msg_value binary"

    def create(self, messages: DataFrame) -> None:
        """Validate and write the messages. The output directory must not already exist."""
        self._with_status(decode_messages(messages)).write.partitionBy(
            "status"
        ).parquet(self._location.path)


class DailyScores(_ValidatedTable):
    """Scored messages partitioned by ``sent_date``, the UTC date on which they were sent."""

    _ACCEPTED = (
        f"{_MESSAGE_SCHEMA}, from_address string, to_address string, "
        "ether double, gwei double, expected_time double, sent_date date"
    )

    def backfill(
        self,
        messages: DataFrame,
        model: WaitModel,
        first_date: date | None = None,
        last_date: date | None = None,
    ) -> None:
        """Score messages in an inclusive date range (all dates by default), overwriting only their partitions."""
        if first_date:
            messages = messages.where(
                col("sent_at") >= datetime.combine(first_date, time(), UTC)
            )
        if last_date:
            messages = messages.where(
                col("sent_at")
                < datetime.combine(last_date + timedelta(days=1), time(), UTC)
            )
        scored = model.score(decode_messages(messages)).withColumns(
            {
                "sent_date": utc_date("sent_at"),
                "gwei": col("gwei").cast("double"),
                "msg_value": when(col("reason").isNotNull(), col("msg_value")),
            }
        )
        writer = self._with_status(scored).write.partitionBy("sent_date")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._location.path
        )
