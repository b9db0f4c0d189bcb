"""Row-level views that show how the jobs parse their raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from blockwait.functions import quantities
from blockwait.jobs.validation import ValidatedMessages
from blockwait.operators.frames import (
    announcements,
    parse_frames,
    error_frames,
    lookup_request,
)
from blockwait.operators.gas_tables import element_rows, is_usable
from blockwait.operators.messages import (
    POSITION_COLUMNS,
    decode_valid_messages,
    with_raw_fields,
)
from blockwait.session import resolve_work_dir
from blockwait.sources.archive import Archive
from blockwait.sources.schemas import TRANSACTION_FIELDS


def classify_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's class (error, notification, result, other or malformed) and its payload's JSON type."""
    return parse_frames(Archive(spark, data_dir).frames).select(
        "frame_id", "frame_class", "payload_type"
    )


def rpc_error_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node's error frames with their error codes and messages."""
    return error_frames(Archive(spark, data_dir).frames)


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction lookup request for each announced hash."""
    request = lookup_request(col("tx_hash")).alias("request")
    return announcements(Archive(spark, data_dir).frames).select(
        "frame_id", "connection_id", "tx_hash", request
    )


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into the 14 raw transaction columns, which are all null for malformed messages."""
    return with_raw_fields(Archive(spark, data_dir).messages).select(
        *POSITION_COLUMNS, "malformed", *TRANSACTION_FIELDS
    )


def decode_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each known transaction's hex quantities to exact numbers, or null on invalid input or overflow."""
    decoded = Archive(spark, data_dir).transactions.select(
        "tx_hash",
        quantities.decode_long(col("gas_price")).alias("gas_price_wei"),
        quantities.decode_long(col("gas")).alias("gas_limit"),
        quantities.decode_long(col("nonce")).alias("nonce_number"),
        quantities.decode_decimal(col("tx_value")).alias("value_wei"),
    )
    gas_price, gas_limit = (
        col(name).cast("decimal(19,0)") for name in ("gas_price_wei", "gas_limit")
    )
    return decoded.distinct().withColumns(
        {
            "exact_gwei": quantities.exact_gwei(col("gas_price_wei")),
            "exact_ether": quantities.exact_ether(col("value_wei")),
            "max_fee_wei": gas_price * gas_limit,
        }
    )


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message's scoring fields, with whole and fractional gwei and correct and legacy ether."""
    return decode_valid_messages(Archive(spark, data_dir).messages).select(
        *POSITION_COLUMNS,
        "tx_hash",
        "from_address",
        "to_address",
        col("gwei").cast("double"),
        quantities.fractional_gwei(col("gas_price_wei")).alias("fractional_gwei"),
        "ether",
        quantities.legacy_ether(col("value_wei")).alias("legacy_ether"),
        quantities.legacy_ether_is_wrong(col("value_wei")).alias("legacy_wrong"),
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split messages into accepted and quarantined sets and return the latter with their rejection reasons."""
    work_folder = resolve_work_dir(spark, work_dir)
    with work_folder.export("messages") as staging_folder:
        ValidatedMessages(staging_folder).create(Archive(spark, data_dir).messages)
    return (
        ValidatedMessages(work_folder / "messages")
        .quarantined()
        .select(*POSITION_COLUMNS, "reason", "tx_hash")
    )


def gas_table_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gas-price table entry, flagged with whether it is usable for training."""
    usable = is_usable(struct("gasprice", "expected_time"))
    return element_rows(Archive(spark, data_dir).snapshots).withColumn("usable", usable)
