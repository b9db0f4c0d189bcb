"""Strict JSON parsing that runs once per row."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from blockwait.functions.nested import named_struct
from blockwait.session import built_once

# Spark's parser rejects long strings and numbers by default.
UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}

# Remaining parser limits: nesting depth, field name length in characters, and the input size in bytes that is
# guaranteed to fit in a variant.
MAX_DEPTH = 998
MAX_NAME_LENGTH = 50_000
MAX_VARIANT_BYTES = 16 * 1024 * 1024

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Randomly generated so that input data can't forge it.
_SENTINEL = f"seal{secrets.token_hex(12)}"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst pushes a filter through a projection by inlining the projected expression, once per reference.
    It doesn't do so for a generator, and a one-element generator stays within whole-stage code generation.
    """
    return df.withColumn(name, explode(array(expr)))


def with_parsed_json(
    df: DataFrame, name: str, source: str, data_type: str
) -> DataFrame:
    """Parse string or binary ``source`` into column ``name``; null unless it is exactly one ``data_type`` JSON value.

    Spark's parsers ignore trailing content after the first value. Wrapping the input in an envelope that ends with a
    sentinel exposes it: trailing content causes a syntax error, adds an extra field, or drops the sentinel.

    JSON allows duplicate keys. Spark's variants require a session setting to accept them, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_df = with_computed_once(df, name, _parse_in_envelope(source, data_type))
    return parsed_df.withColumn(name, _unwrap_envelope(name))


@built_once
def _parse_in_envelope(source: str, data_type: str) -> Column:
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":{{"found":'),
        col(source).cast("string"),
        lit(f',"{_SENTINEL}":null}}}}'),
    )
    return from_json(
        wrapped_json,
        f"{_SENTINEL} map<string,{data_type}>, damage string",
        {**_STRICT_JSON_OPTIONS, **UNLIMITED_LENGTH_OPTIONS},
    )


@built_once
def _unwrap_envelope(name: str) -> Column:
    fields = col(name)[_SENTINEL]
    is_valid = col(name)["damage"].isNull() & (
        map_keys(fields) == lit(["found", _SENTINEL])
    )
    return when(is_valid, get(map_values(fields), 0))


@built_once
def is_oversized(source: str) -> Column:
    """Check whether text that failed to parse has balanced brackets but exceeds parser limits, and so may be valid."""
    text = col(source).cast("string")
    brackets = regexp_extract_all(
        regexp_replace(text, _JSON_STRING_PATTERN, ""), lit(r"[\[\]{}]"), 0
    )

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["last"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return named_struct(last=depth, deepest=greatest(depth, acc["deepest"]))

    def exceeds_limits(acc: Column) -> Column:
        has_long_name = text.rlike(
            rf'[{{,]\s*+"(?:[^"\\]|\\.){{{MAX_NAME_LENGTH + 1},}}+"\s*+:'
        )
        too_large = (
            (acc["deepest"] > MAX_DEPTH)
            | has_long_name
            | (octet_length(text) > MAX_VARIANT_BYTES)
        )
        return (acc["last"] == 0) & (acc["deepest"] > 0) & too_large

    oversized = aggregate(
        brackets,
        named_struct(last=lit(0), deepest=lit(0)),
        update_depth,
        exceeds_limits,
    )
    return when(octet_length(text) > 2 * MAX_DEPTH, oversized).otherwise(False)


def may_contain_floats(text: Column) -> Column:
    """Check whether JSON may contain fractions or exponents, which Spark rounds to doubles when copying JSON text."""
    return text.rlike(r"[:,\[]\s*+-?[0-9]++[.eE]")


def extract_fields_verbatim(text: Column, *names: str) -> Column:
    """Extract fields of a valid JSON object into a struct: strings as their content, other values as JSON text.

    Numbers are parsed as sentinel-prefixed strings to preserve their exact representation.
    """
    tagged_json = regexp_replace(
        text,
        rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN})*+)([-+.0-9eE]++)',
        f'$1"{_SENTINEL}$2"',
    )
    parsed = from_json(
        tagged_json,
        ", ".join(f"`{name}` string" for name in names),
        UNLIMITED_LENGTH_OPTIONS,
    )

    def restore_numbers(fields: Column) -> Column:
        return named_struct(
            **{
                name: regexp_replace(fields[name], f'"?{_SENTINEL}([^"]++)"?', "$1")
                for name in names
            }
        )

    return transform(array(parsed), restore_numbers)[0]
