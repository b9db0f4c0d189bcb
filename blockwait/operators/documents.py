"""Convert scored transactions to and from the JSON documents in the prediction index."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    get,
    lit,
    struct,
    to_json,
)

from blockwait.functions.instants import format_utc_timestamp
from blockwait.session import built_once

# MLlib's type tag for a dense vector, the format in which documents store the gas price.
_DENSE_VECTOR_TYPE = 1


@built_once
def document_members(clock: datetime | None = None, /) -> tuple[Column, ...]:
    """Return a scored transaction's document fields in order, timestamped with ``clock`` or the current time."""
    gas_price_vector = struct(
        lit(_DENSE_VECTOR_TYPE).alias("type"),
        array(col("gwei").cast("double")).alias("values"),
    )
    return (
        col("from_address").alias("from"),
        col("to_address").alias("to"),
        col("tx_hash").alias("hash"),
        col("ether").alias("value"),
        gas_price_vector.alias("gas_price"),
        col("expected_time"),
        format_utc_timestamp(
            current_timestamp() if clock is None else lit(clock)
        ).alias("timestamp"),
    )


def document_id(messages: DataFrame, job_id: str) -> Column:
    """Build a deterministic ID per job and message. Different jobs and repeated messages get distinct IDs.

    Duplicates caused by resending a batch to the broker share an ``origin``, so they get the same ID.
    """
    origin = col("origin") if "origin" in messages.columns else lit(None)
    partition_offset = concat_ws("-", "topic_partition", "msg_offset")
    return concat_ws("/", lit(job_id), coalesce(origin, partition_offset)).alias(
        "document_id"
    )


def to_document_json(clock: datetime | None = None) -> Column:
    """Serialize a scored transaction as a single-line JSON document, omitting null fields."""
    return to_json(struct(*document_members(clock)), {"ignoreNullFields": "true"})


def stored_gwei() -> Column:
    """Extract the gas price from a stored document's feature vector."""
    return get(col("gas_price")["values"], 0)


def from_documents(documents: DataFrame) -> DataFrame:
    """Convert stored documents back into scored transactions. Additional fields keep their names."""
    column_mapping = {
        "from": "from_address",
        "to": "to_address",
        "hash": "tx_hash",
        "value": "ether",
    }
    derived_cols = {
        "gwei": stored_gwei(),
        "stamped_at": col("timestamp").cast("timestamp"),
    }
    return (
        documents.withColumnsRenamed(column_mapping)
        .withColumns(derived_cols)
        .drop("gas_price", "timestamp")
    )
