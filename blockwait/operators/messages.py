"""Parse and validate topic messages, each containing one JSON transaction in ``msg_value``.

Fields are read by exact name, so parsing tolerates extra, missing and reordered fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    octet_length,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from blockwait.functions import quantities
from blockwait.operators.parsing import (
    UNLIMITED_LENGTH_OPTIONS,
    is_oversized,
    may_contain_floats,
    extract_fields_verbatim,
    with_computed_once,
    with_parsed_json,
)
from blockwait.session import built_once
from blockwait.sources.schemas import TRANSACTION_FIELDS

# The unique key of a message, and the sort key that defines send order.
POSITION_COLUMNS = ("topic_partition", "msg_offset")
SEND_ORDER = ("sent_at", *POSITION_COLUMNS)


def _with_json_fields(messages: DataFrame, columns: Iterable[str]) -> DataFrame:
    field_mapping = {column: TRANSACTION_FIELDS[column] for column in columns}
    fields_ddl = ",".join(f"`{name}`:string" for name in field_mapping.values())
    select_exprs = (
        f"body.`{name}` as {column}" for column, name in field_mapping.items()
    )
    parsed = with_parsed_json(messages, "body", "msg_value", f"struct<{fields_ddl}>")
    return parsed.selectExpr("*", "body is null as unreadable", *select_exprs).drop(
        "body"
    )


def with_raw_fields(messages: DataFrame) -> DataFrame:
    """Add the fourteen transaction columns without validation. Non-string fields are returned as JSON text.

    Also adds ``malformed``, which is null for a message that exceeds the parser's limits, since it may still be valid.
    """
    json_text = col("msg_value").cast("string")
    parse_failed = col("unreadable")
    verbatim_fields = when(
        ~parse_failed & may_contain_floats(json_text),
        extract_fields_verbatim(json_text, *TRANSACTION_FIELDS.values()),
    )
    parsed = with_computed_once(
        _with_json_fields(messages, TRANSACTION_FIELDS), "as_written", verbatim_fields
    )
    raw_cols = {
        column: coalesce(col("as_written")[name], column)
        for column, name in TRANSACTION_FIELDS.items()
    }
    is_malformed = when(~parse_failed, False).when(~is_oversized("msg_value"), True)
    return parsed.withColumns({**raw_cols, "malformed": is_malformed}).drop(
        "as_written", "unreadable"
    )


@built_once
def _only_if_string(column: str) -> Column:
    # A value starting with 0x must be a JSON string, so only other values need a second parse to check their type.
    raw = col(column)
    field_name = TRANSACTION_FIELDS[column]
    variant = from_json(
        col("msg_value").cast("string"),
        f"`{field_name}` variant",
        UNLIMITED_LENGTH_OPTIONS,
    )[field_name]
    return when(raw.isNull() | raw.startswith("0x"), raw).when(
        schema_of_variant(variant) == "STRING", raw
    )


def extract_message_hashes(messages: DataFrame) -> DataFrame:
    """Return ``tx_hash`` and ``sent_at`` for every message with a hash, whether or not it can be scored."""
    parsed = with_computed_once(
        _with_json_fields(messages, ["tx_hash"]), "tx_hash", _only_if_string("tx_hash")
    )
    return parsed.where(col("tx_hash").isNotNull()).select("tx_hash", "sent_at")


@built_once
def _rejection_reason() -> Column:
    price = col("gas_price")
    value = col("tx_value")
    price_error = when(quantities.is_quantity(price), "gas_price_too_large").otherwise(
        "bad_gas_price"
    )
    value_error = when(quantities.is_quantity(value), "value_too_large").otherwise(
        "bad_value"
    )
    body_error = when(is_oversized("msg_value"), "oversized").when(
        octet_length("msg_value") > 0, "malformed"
    )
    return (
        when(col("unreadable"), body_error.otherwise("no_body"))
        .when(col("tx_hash").isNull(), "bad_hash")
        .when(price.isNull() | ~quantities.fits_long(price), price_error)
        .when(value.isNull() | ~quantities.fits_decimal(value), value_error)
    )


@built_once
def _amount_columns() -> tuple[Column, ...]:
    price = quantities.decode_long(col("gas_price"))
    value = quantities.decode_decimal(col("tx_value"))
    return (
        price.alias("gas_price_wei"),
        quantities.whole_gwei(price).alias("gwei"),
        value.alias("value_wei"),
        quantities.ether(value).alias("ether"),
    )


def decode_messages(
    messages: DataFrame, strings: Iterable[str] = (), raw: Iterable[str] = ()
) -> DataFrame:
    """Add decoded transaction columns to a batch or streaming DataFrame of messages.

    ``reason`` is the rejection reason, or null if the message can be scored. ``tx_hash``, ``from_address``,
    ``to_address`` and any additional transaction columns in ``strings`` are null unless they are JSON strings.
    ``gas_price``, ``tx_value`` and the columns in ``raw`` are returned without type checks. The amount columns are
    ``gas_price_wei``, ``gwei`` (a whole number), ``value_wei`` and ``ether``.
    """
    strings = ["tx_hash", "from_address", "to_address", *strings]
    parsed = _with_json_fields(messages, [*strings, "gas_price", "tx_value", *raw])
    type_checked = parsed.withColumns(
        {column: _only_if_string(column) for column in strings}
    )
    return (
        with_computed_once(type_checked, "reason", _rejection_reason())
        .select("*", *_amount_columns())
        .drop("unreadable")
    )


def decode_valid_messages(
    messages: DataFrame, strings: Iterable[str] = (), raw: Iterable[str] = ()
) -> DataFrame:
    """Decode messages with :func:`decode_messages` and keep only those that can be scored."""
    return (
        decode_messages(messages, strings, raw).where("reason is null").drop("reason")
    )


def with_units(
    decoded: DataFrame, fractional_gwei: bool = False, legacy_ether: bool = False
) -> DataFrame:
    """Optionally recompute ``gwei`` with its fractional part, or ``ether`` in the format used by older indexes."""
    if fractional_gwei:
        decoded = decoded.withColumn(
            "gwei", quantities.fractional_gwei(col("gas_price_wei"))
        )
    if legacy_ether:
        decoded = decoded.withColumn("ether", quantities.legacy_ether(col("value_wei")))
    return decoded


def deduplicate_by_hash(valid_messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep the earliest message per ``tx_hash``, with its ``SEND_ORDER`` columns and the given ``columns``."""
    earliest_message = F.min(struct(*SEND_ORDER, *columns)).alias("first")
    return (
        valid_messages.groupBy("tx_hash")
        .agg(earliest_message)
        .select("tx_hash", "first.*")
    )


@built_once
def transaction_json() -> Column:
    """Serialize the fourteen transaction columns as a JSON message, with keys sorted alphabetically and nulls kept."""
    sorted_fields = sorted(
        (name, column) for column, name in TRANSACTION_FIELDS.items()
    )
    return to_json(
        struct(*(col(column).alias(name) for name, column in sorted_fields)),
        {"ignoreNullFields": "false"},
    )
