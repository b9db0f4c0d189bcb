"""Skew-resistant running aggregates, as-of joins and exact percentiles.

A plain window sends each group to one task, which fails when one sender, hour or topic partition holds a large
share of the rows. These operators range-partition evenly on the full sort key, so that a large group spans many
tasks. Windows run within each partition, and a small table of partition totals carries results across boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    greatest,
    grouping,
    last,
    least,
    lit,
    max_by,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from blockwait.functions.instants import DAY, MICROS_PER_SECOND, floor_div
from blockwait.operators.joins import join_lookup
from blockwait.operators.parsing import with_computed_once
from blockwait.session import materialize, get_shuffle_partitions
from blockwait.sources.files import TIMESTAMP_OPTIONS

# Number of sort keys sampled per partition to choose range bounds, and the cap on the total sample size.
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLE_SIZE = 1_000_000

# Target number of versions per time bucket in a bucketed as-of join.
_VERSIONS_PER_BUCKET = 2


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` and a function that merges its partial results for consecutive row ranges.

    For order-dependent aggregates, ``by_key`` computes the result from unsorted rows using a value and a sort key.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    by_key: Callable[[Column, Column], Column] | None = None

    def total(self, sort_key: Column) -> Column:
        return (
            self.by_key(self.value, sort_key)
            if self.by_key
            else self.aggregate(self.value)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda earlier, later: coalesce(earlier, lit(0)) + coalesce(later, lit(0)),
    )


def running_count() -> RunningAggregate:
    """Define a count of the preceding rows."""
    return running_sum(lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Define a minimum over the preceding rows."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def running_last(value: Column) -> RunningAggregate:
    """Define an aggregate that takes the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        lambda column: last(column, True),
        lambda earlier, later: coalesce(later, earlier),
        lambda column, sort_key: max_by(column, when(column.isNotNull(), sort_key)),
    )


def _compute_range_bounds(
    materialized_df: DataFrame, sort_key: Column, num_partitions: int
) -> Column:
    """Return a constant array with the inclusive upper bound of every range partition except the last."""
    keys_df = materialized_df.select(sort_key.alias("key"))
    fraction = min(_SAMPLES_PER_RANGE * num_partitions, _MAX_SAMPLE_SIZE) / max(
        1, materialized_df.count()
    )
    sample_df = keys_df.sample(min(1.0, fraction), seed=0).agg(
        sort_array(collect_list("key")).alias("keys")
    )
    indices = F.slice(sequence(lit(1), lit(num_partitions)), 1, num_partitions - 1)
    bounds = transform(
        indices,
        lambda i: get("keys", floor(i / num_partitions * size("keys")).cast("int")),
    )
    # Round-trip through JSON to build a constant without Python type or time zone conversion.
    (bounds_json,) = sample_df.select(
        to_json(array_compact(bounds), TIMESTAMP_OPTIONS)
    ).first()
    return from_json(
        lit(bounds_json), sample_df.schema["keys"].dataType, TIMESTAMP_OPTIONS
    )


def _range_index(sort_key: Column, bounds: Column, num_partitions: int) -> Column:
    """Find a key's partition index, the number of bounds below it, by binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds, index + stride - 1) < sort_key, index + stride
        ).otherwise(index)

    return F.aggregate(
        lit([1 << power for power in reversed(range(num_partitions.bit_length()))]),
        lit(0),
        advance,
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the rows that come strictly before each row in its group.

    Rows sort by the ``order_by`` columns, ascending with nulls first; these should uniquely identify a row within
    its group. The input is computed once, materialized, and shuffled once.
    """
    materialized_df = materialize(df)
    sort_key = struct(*by, *order_by)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bounds = _compute_range_bounds(materialized_df, sort_key, num_partitions)
    indexed_df = with_computed_once(
        materialized_df, "_slice", _range_index(sort_key, bounds, num_partitions)
    ).withColumn("_group", struct(*by))

    window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs = {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggregates.items()
    }
    partial_df = indexed_df.repartitionById(num_partitions, "_slice").withColumns(
        partial_aggs
    )

    first_group, last_group = (
        struct(*(get(bounds, col("_slice") - offset)[name].alias(name) for name in by))
        for offset in (1, 0)
    )
    prefix_df = _compute_prefix_aggregates(
        indexed_df.where(
            (col("_group") == first_group) | (col("_group") == last_group)
        ),
        sort_key,
        aggregates,
    )
    merged_aggs = {
        name: agg.merge(col("_carry")[name], col(name))
        for name, agg in aggregates.items()
    }
    joined_df = partial_df.join(broadcast(prefix_df), ["_slice", "_group"], "left")
    return joined_df.withColumns(merged_aggs).select(*df.columns, *aggregates)


def _compute_prefix_aggregates(
    boundary_df: DataFrame, sort_key: Column, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate the preceding partitions for the groups at each partition's lower and upper bounds.

    The result has at most two rows per shuffle partition regardless of input size, so it is safe to sort
    and to broadcast.
    """
    total_aggs = (agg.total(sort_key).alias(name) for name, agg in aggregates.items())
    totals_df = boundary_df.groupBy("_slice", "_group").agg(*total_aggs)
    window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        agg.aggregate(col(name)).over(window).alias(name)
        for name, agg in aggregates.items()
    )
    return totals_df.select("_slice", "_group", struct(*prefix_aggs).alias("_carry"))


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    time_col: str,
    version_order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the version in effect at ``time_col``, with nulls if there is none yet.

    The first ``version_order`` column is a version's effective time; the remaining columns break ties, and the
    greatest wins. Both sides are unioned and sorted into one timeline, which avoids pairwise row comparisons.
    """
    start_col, *tiebreakers = version_order
    value_cols = [column for column in versions_df.columns if column not in by]
    version_events_df = versions_df.select(
        *by,
        col(start_col).alias("_at"),
        struct(*value_cols).alias("_version"),
        *(col(column).alias(f"_tie_{column}") for column in tiebreakers),
    )
    # Versions have a null hash and sort first. The hash salts the sort key so a hot timestamp can span partitions.
    row_events_df = df.withColumns(
        {"_at": col(time_col), "_row_hash": xxhash64(*df.columns)}
    )
    timeline_df = with_running_aggregates(
        row_events_df.unionByName(version_events_df, allowMissingColumns=True),
        by,
        ["_at", "_row_hash", *(f"_tie_{column}" for column in tiebreakers)],
        _in_force=running_last(col("_version")),
    )
    return timeline_df.where(col("_row_hash").isNotNull()).select(
        *df.columns, "_in_force.*"
    )


def bucketed_as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    time_col: str,
    version_order: Sequence[str],
    timestamps_df: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`as_of_join`, but optimized for timestamps and far fewer versions than rows.

    Rows join to a lookup table of the versions in effect during each non-empty time bucket. They aren't shuffled if
    that table is small, and are shuffled once otherwise. ``timestamps_df`` is an optional source that is cheaper to
    read than ``df`` and contains all of its ``time_col`` values; without it, ``df`` is materialized first.
    """
    if timestamps_df is None:
        df = timestamps_df = materialize(df)
    start_col = version_order[0]
    version_struct = struct(*dict.fromkeys([*version_order, *versions_df.columns]))
    deduplicated_df = materialize(
        versions_df.groupBy(start_col).agg(F.max(version_struct).alias("version"))
    )
    # Size the buckets from the interquartile range so that outlier timestamps can't widen them.
    q1, q3 = (
        percentile_approx(unix_micros(start_col), quantile) for quantile in (0.25, 0.75)
    )
    spacing = try_divide(2 * (q3 - q1), count(start_col))
    bucket_micros = (
        deduplicated_df.agg(ceil(_VERSIONS_PER_BUCKET * spacing)).first()[0]
        or DAY * MICROS_PER_SECOND
    )

    def to_bucket(column: str) -> Column:
        return floor_div(unix_micros(column), bucket_micros).alias("_slot")

    events_df = deduplicated_df.select(to_bucket(start_col), "version").unionByName(
        timestamps_df.select(to_bucket(time_col)).distinct(), True
    )
    bucket_versions = sort_array(collect_list("version"))
    has_rows = bool_or(col("version").isNull())
    buckets_df = events_df.groupBy("_slot").agg(
        bucket_versions.alias("own"), has_rows.alias("has_rows")
    )
    buckets_df = with_running_aggregates(
        buckets_df,
        [],
        ["_slot"],
        inherited=running_last(try_element_at("own", lit(-1))),
    )
    lookup_df = buckets_df.where("has_rows").select(
        "_slot", array_prepend("own", col("inherited")).alias("_listed")
    )
    candidates = F.filter(
        "_listed", lambda version: version[start_col] <= col(time_col)
    )
    joined_df = join_lookup(
        df.select("*", to_bucket(time_col)), lookup_df, ["_slot"], "left"
    )
    resolved_df = with_computed_once(
        joined_df, "_in_force", try_element_at(candidates, lit(-1))
    )
    return resolved_df.select(
        *df.columns, *(f"_in_force.{name}" for name in versions_df.columns)
    )


def compute_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    weight: Column | int = 1,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with exact percentiles of ``value`` and any additional aggregates.

    ``percentiles`` maps output column names to percentages. Percentile p is the smallest value with at least p% of
    the group's values at or below it. Each row counts ``weight`` times; null values are ignored.
    """
    # Each group's total row sorts before its values, so a running aggregate propagates it without a join.
    is_total = grouping(value) == 1
    counts_df = (
        df.groupingSets([[*by, value], list(by)], *by, value)
        .agg(
            is_total.alias("_is_total"),
            F.sum(when(col(value).isNotNull(), weight)).alias("_count"),
            *(when(is_total, agg).alias(name) for name, agg in extra_aggs.items()),
        )
        .where(col("_is_total") | col(value).isNotNull())
    )
    ranked_df = with_running_aggregates(
        counts_df,
        by,
        [value],
        _below=running_sum(when(~col("_is_total"), col("_count"))),
        _size=running_max(when(col("_is_total"), col("_count"))),
    )
    scaled_cumulative_count = (col("_below") + col("_count")) * 100
    return ranked_df.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in extra_aggs),
        *(
            F.min(
                when(scaled_cumulative_count >= col("_size") * pct, col(value))
            ).alias(name)
            for name, pct in percentiles.items()
        ),
    )


def with_training_flag(
    df: DataFrame, order_by: Sequence[str], percent: int = 80
) -> DataFrame:
    """Add ``is_training``, true for the first ``percent`` of the rows, rounded down, in the given order."""
    numbered_df = with_running_aggregates(df, [], order_by, _position=running_count())
    training_count = df.count() * percent // 100
    return numbered_df.withColumn(
        "is_training", col("_position") < training_count
    ).drop("_position")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``place``.

    Spark applies the window group limit in each task before the shuffle, so large groups shuffle only candidate rows.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        raise ValueError(
            f"Raise spark.sql.optimizer.windowGroupLimitThreshold to keep {n} rows per group."
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)
