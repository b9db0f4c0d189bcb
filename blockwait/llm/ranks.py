"""Distributed prefix sums in pseudo-random order, over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, xxhash64

from blockwait.session import get_shuffle_partitions


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    group_col: str,
    key_cols: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` within each group, ordered by a hash of ``key_cols``.

    Each group is split evenly into hash-range buckets, so even a fully skewed group is spread across all tasks.
    Rows are shuffled once; only bucket totals are combined per group. The result doesn't depend on the bucket count.
    ``df`` is read twice, and its ``group_col`` column must not be null.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    key_hash = xxhash64(*key_cols)
    bucketed = df.withColumn("_slice", shiftright(key_hash, 64 - bucket_bits))

    def sum_preceding(value: Column, window) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    bucket_totals = bucketed.groupBy(group_col, "_slice").agg(
        F.sum(weight).alias("_total")
    )
    bucket_offset = sum_preceding(
        col("_total"), Window.partitionBy(group_col).orderBy("_slice")
    ).alias("_carry")
    with_offsets = bucketed.join(
        bucket_totals.select(group_col, "_slice", bucket_offset),
        [group_col, "_slice"],
        "left",
    )
    sum_in_bucket = sum_preceding(
        weight, Window.partitionBy(group_col, "_slice").orderBy(key_hash, *key_cols)
    )
    return with_offsets.select(
        *df.columns, (col("_carry") + sum_in_bucket).alias(output_col)
    )
