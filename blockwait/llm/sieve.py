"""A bounded-size Bloom filter that lets a scan skip expensive work on rows that can't match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Filter size in 64-bit words, which caps the number of broadcast rows.
_FILTER_WORDS = 1 << 19


def flag_possible_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that may match a row of ``keys`` on all of that table's columns.

    ``df`` isn't shuffled. The false positive rate grows with the number of keys, but there are no false negatives.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.select(
        *df.columns, bit_get("_bits", bit_index).eqNullSafe(1).alias(flag_col)
    )


def filter_possible_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return only the rows flagged by :func:`flag_possible_matches`."""
    return (
        flag_possible_matches(df, keys, "_possible")
        .where("_possible")
        .drop("_possible")
    )
