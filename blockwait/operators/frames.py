"""Parse JSON-RPC frames from a pending-transaction subscription.

An *announcement* is a notification from the node containing a pending transaction's hash. A later lookup of that
hash returns a *reply* with the transaction, or null if the node no longer has it. All transformations in this module
also support streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    is_variant_null,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)

from blockwait.functions.instants import add_seconds
from blockwait.functions.json_values import (
    int_value,
    is_object,
    json_type,
    may_contain_key,
    get_field,
    string_value,
)
from blockwait.operators.parsing import (
    UNLIMITED_LENGTH_OPTIONS,
    is_oversized,
    may_contain_floats,
    extract_fields_verbatim,
    with_computed_once,
    with_parsed_json,
)
from blockwait.session import built_once

# Delay before looking up a hash, so the node has time to receive the full transaction.
LOOKUP_DELAY_SECONDS = 30

# Top-level fields that determine a frame's class, in order of precedence.
_CLASS_BY_MEMBER = {"error": "error", "params": "notification", "result": "result"}

# Half of all frames are announcements in exactly this format, and a regex match is much cheaper than JSON parsing.
_STANDARD_ANNOUNCEMENT_PATTERN = r'\A\{"jsonrpc":"2\.0","method":"eth_subscription","params":\{"subscription":"\w*+","result":"(\w++)"\}\}\z'


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each ``frame`` and add the columns below. Unused columns are pruned and add no cost.

    * ``frame_class``: error, notification or result, based on the highest-precedence field present, even if null;
      other for any other JSON object; oversized if it exceeds the parser's limits; malformed for everything else.
    * ``payload_type``: the JSON type of that field.
    * ``announced_hash``: the hash, if the frame is an announcement.
    * ``is_reply``, ``reply_hash``, ``reply_block_hash``, ``reply_text``: whether the result is an object, and its
      hash, block hash and JSON text.
    * ``is_miss``: whether the result is null.
    * ``error_code``, ``error_message``: the error details, each null unless it has the expected type.
    """
    fields_ddl = ",".join(f"{name}:variant" for name in _CLASS_BY_MEMBER)
    extracted = with_computed_once(
        frames, "usual_hash", regexp_extract("frame", _STANDARD_ANNOUNCEMENT_PATTERN, 1)
    )
    parser_input = extracted.withColumn(
        "envelope", expr("if(usual_hash = '', frame, null)")
    )
    parsed = with_parsed_json(
        parser_input, "envelope", "envelope", f"struct<{fields_ddl}>"
    )
    return (
        parsed.withColumn("frame_class", _frame_class())
        .select("*", *_payload_columns())
        .drop("envelope", "usual_hash")
    )


@built_once
def _frame_class() -> Column:
    parse_failure_class = when(is_oversized("frame"), "oversized").otherwise(
        "malformed"
    )
    class_expr = when(col("usual_hash") != "", "notification").when(
        col("envelope").isNull(), parse_failure_class
    )
    for name, label in _CLASS_BY_MEMBER.items():
        class_expr = class_expr.when(col("envelope")[name].isNotNull(), label)
    return class_expr.otherwise("other")


@built_once
def _payload_columns() -> tuple[Column, ...]:
    error, params, result = (col("envelope")[name] for name in _CLASS_BY_MEMBER)
    is_notification = col("frame_class") == "notification"
    is_result = col("frame_class") == "result"
    is_reply = is_result & is_object(result)
    is_standard = col("usual_hash") != ""
    announced_hash = when(is_standard, col("usual_hash")).when(
        is_notification, string_value(get_field(params, "result"))
    )
    frame = col("frame")
    parsed_fields = from_json(frame, "result string", UNLIMITED_LENGTH_OPTIONS)
    raw_fields = when(
        may_contain_floats(frame), extract_fields_verbatim(frame, "result")
    ).otherwise(parsed_fields)
    return (
        when(is_standard, "object")
        .otherwise(json_type(coalesce(error, params, result)))
        .alias("payload_type"),
        announced_hash.alias("announced_hash"),
        is_reply.alias("is_reply"),
        when(is_result, string_value(get_field(result, "hash"))).alias("reply_hash"),
        when(is_result, string_value(get_field(result, "blockHash"))).alias(
            "reply_block_hash"
        ),
        when(is_reply, raw_fields["result"]).alias("reply_text"),
        (is_result & is_variant_null(result)).alias("is_miss"),
        int_value(get_field(error, "code")).alias("error_code"),
        string_value(get_field(error, "message")).alias("error_message"),
    )


def _prefilter_and_parse_frames(frames: DataFrame, json_key: str) -> DataFrame:
    return parse_frames(frames.where(may_contain_key(col("frame"), json_key)))


def _with_hash(
    parsed_frames: DataFrame, tx_hash: Column, *extra_cols: Column | str
) -> DataFrame:
    frames_with_hash = with_computed_once(parsed_frames, "tx_hash", tx_hash).where(
        col("tx_hash").isNotNull()
    )
    return frames_with_hash.select(
        "frame_id", "connection_id", "received_at", "tx_hash", *extra_cols
    )


def error_frames(frames: DataFrame) -> DataFrame:
    """Return the error frames with their codes and messages."""
    errors = _prefilter_and_parse_frames(frames, "error").where(
        col("frame_class") == "error"
    )
    return errors.select(
        "frame_id",
        "connection_id",
        "received_at",
        "error_code",
        "error_message",
        "frame",
    )


def announcements(frames: DataFrame) -> DataFrame:
    """Return ``frame_id``, ``connection_id``, ``received_at`` and ``tx_hash`` per announcement, keeping duplicates."""
    return _with_hash(
        _prefilter_and_parse_frames(frames, "params"), col("announced_hash")
    )


def sightings(frames: DataFrame) -> DataFrame:
    """Return :func:`announcements` plus replies that contain a hash, adding ``is_reply`` and ``block_hash``."""
    return _with_hash(
        parse_frames(frames),
        coalesce("announced_hash", "reply_hash"),
        (col("frame_class") == "result").alias("is_reply"),
        col("reply_block_hash").alias("block_hash"),
    )


def due_time(delay_seconds: int = LOOKUP_DELAY_SECONDS) -> Column:
    """Return the earliest time at which an announced hash may be looked up."""
    return add_seconds("received_at", delay_seconds)


def lookup_request(tx_hash: Column) -> Column:
    """Build the JSON-RPC request that fetches a transaction by hash."""
    return to_json(
        struct(
            lit("2.0").alias("jsonrpc"),
            lit("eth_getTransactionByHash").alias("method"),
            array(tx_hash).alias("params"),
            lit(1).alias("id"),
        )
    )
