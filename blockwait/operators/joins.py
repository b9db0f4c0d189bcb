"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from blockwait.session import materialize, get_shuffle_partitions

# Session config keys and defaults: the maximum broadcast size and the minimum row threshold for salting a key.
BROADCAST_BYTES = ("spark.blockwait.broadcastBytes", str(32 * 1024 * 1024))
HOT_KEY_ROWS = ("spark.blockwait.hotKeyRows", "10000")

# Keys are counted in a bounded number of hash buckets. A bucket is hot above _SKEW_FACTOR times the mean row count.
_HASH_BUCKETS_PER_TASK = 64
_MAX_HASH_BUCKETS = 65_536
_SKEW_FACTOR = 8

_FIELD_BYTES = 8

_SALT_COLUMNS = ("_stored_salt", "_table_salt")


def _variable_length_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return coalesce(octet_length(to_json(field.name)), lit(0))
    return lit(0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. This scans ``df``, so it should be cheap to read.

    Every value takes at least eight bytes, so the row count alone rules out a large table before its values are read.
    """
    max_bytes = int(df.sparkSession.conf.get(*BROADCAST_BYTES))
    remaining_bytes = max_bytes - df.count() * _FIELD_BYTES * len(df.columns)
    if remaining_bytes < 0 or all(
        isinstance(field.dataType, NumericType | TimestampType) for field in df.schema
    ):
        return remaining_bytes >= 0
    column_sizes = df.agg(
        *(F.sum(_variable_length_bytes(field)) for field in df.schema)
    ).first()
    return sum(size or 0 for size in column_sizes) <= remaining_bytes


class LookupTable:
    """A materialized table with one row per join key. Its size is checked once and reused across joins."""

    def __init__(self, materialized_df: DataFrame, on: Sequence[str]):
        self._stored = materialized_df
        self._on = list(on)
        self.is_small = fits_broadcast(materialized_df)

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to this table, using a broadcast join if the table is small and :func:`salted_join` otherwise."""
        if self.is_small:
            return df.join(broadcast(self._stored), self._on, how)
        return salted_join(materialize(df), self._stored, self._on, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of any size with one row per key, handling key skew in ``df``."""
    return LookupTable(materialize(lookup_df), on).join_to(df, how)


def prefilter_by_keys(
    df: DataFrame, materialized_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to the keys of ``materialized_df``, if they can be broadcast, to avoid shuffling unmatched rows."""
    keys = materialized_df.select(*on)
    return (
        df.join(broadcast(keys), list(on), "left_semi") if fits_broadcast(keys) else df
    )


def _compute_salt_counts(df: DataFrame, on: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt values per key, or ``None`` if no key needs salting.

    Rows are counted per hash bucket, which avoids shuffling the keys and bounds the result size.
    """
    spark = df.sparkSession
    num_buckets = min(
        get_shuffle_partitions(spark) * _HASH_BUCKETS_PER_TASK, _MAX_HASH_BUCKETS
    )
    bucket = pmod(xxhash64(*on), lit(num_buckets)).cast("int")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        _SKEW_FACTOR * sum(bucket_counts.values()) / num_buckets,
        int(spark.conf.get(*HOT_KEY_ROWS)),
    )
    salt_counts = {
        bucket_id: math.ceil(count / threshold)
        for bucket_id, count in bucket_counts.items()
        if count > threshold
    }
    if not salt_counts:
        return None
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    return coalesce(try_element_at(salt_count_map, bucket), lit(1))


def _salt_and_replicate(
    skewed_df: DataFrame, other_df: DataFrame, salt_count: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Materialized rows keep their partition ID, so the salt is stable across task retries and still spreads duplicates.
    salt = pmod(
        F.hash(
            spark_partition_id(),
            *(name for name in skewed_df.columns if name not in _SALT_COLUMNS),
        ),
        salt_count,
    )
    return skewed_df.withColumn(salt_col, salt), other_df.withColumn(
        salt_col, explode(sequence(lit(0), salt_count - 1))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    many_to_many: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, spreading each hot key in ``left`` across several tasks.

    Only hot keys are salted, and only their rows in ``right`` are replicated. ``left`` is read twice and should be
    materialized. For inner joins, ``many_to_many`` also salts the hot keys in ``right``, which is then read twice too.
    """
    if many_to_many and how != "inner":
        raise ValueError("Only an inner join can be salted on both sides.")
    left_salt_count = _compute_salt_counts(left, on)
    right_salt_count = _compute_salt_counts(right, on) if many_to_many else None
    if left_salt_count is not None:
        left, right = _salt_and_replicate(
            left, right, left_salt_count, _SALT_COLUMNS[0]
        )
    if right_salt_count is not None:
        right, left = _salt_and_replicate(
            right, left, right_salt_count, _SALT_COLUMNS[1]
        )
    salt_cols = [name for name in left.columns if name in _SALT_COLUMNS]
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)
