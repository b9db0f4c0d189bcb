"""Strict JSON type checks and accessors, for cases where Spark's lenient casts would hide a value's type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
    when,
)

_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def may_contain_key(text: Column, key: str) -> Column:
    """Cheaply prefilter JSON text before parsing: false only if it cannot contain ``key``, even in escaped form."""
    return text.contains(key) | text.contains("\\u")


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Unlike ``schema_of_variant``, this does not traverse nested values."""
    return value.try_cast("struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(
        *map(
            lit,
            [
                "STRING",
                "string",
                "VOID",
                "null",
                "BOOLEAN",
                "boolean",
                "ARRAY",
                "array",
            ],
        )
    )
    scalar_or_array = coalesce(try_element_at(type_map, spark_type), lit("number"))
    return when(is_object(value), "object").when(value.isNotNull(), scalar_or_array)


def string_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def int_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def get_field(value: Column, name: str) -> Column:
    """Return a field of a variant object as a variant, or null if it is missing or the value is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")


def parse_finite_number(text: Column) -> Column:
    """Parse the text as a double, returning null unless it is exactly one finite JSON number."""
    number = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return when(F.abs(text.try_cast("double")) < float("inf"), number)
