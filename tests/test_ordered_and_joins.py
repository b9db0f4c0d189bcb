"""Tests for the skew-resistant operators against brute-force references, using data with hot keys."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from blockwait.operators import ordered
from blockwait.operators.joins import join_lookup, salted_join
from blockwait.session import materialize
from tests.feed import at
from tests.results import (
    assert_same_rows,
    job_group,
    collect_sorted_rows,
    table,
    get_job_metrics,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    keys = ["hot"] * 6 + [None, "a", "z"]
    return [
        (rng.choice([*keys, f"k{n}"]), n, rng.choice([None, 3, rng.randrange(-50, 50)]))
        for n in range(count)
    ]


def max_partition_share(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "count, by", [(0, ["key"]), (3, []), (300, []), (300, ["key"])]
)
def test_running_aggregates_accumulate_across_partitions(spark, count, by):
    rows = generate_skewed_rows(count)
    value_col = col("value")
    result = ordered.with_running_aggregates(
        table(spark, "key string, n int, value int", rows),
        by,
        ["n"],
        rows_before=ordered.running_count(),
        total=ordered.running_sum(value_col),
        low=ordered.running_min(value_col),
        high=ordered.running_max(value_col),
        last=ordered.running_last(value_col),
    )
    expected = []
    for key, n, current_value in rows:
        preceding = [
            value for other_key, _, value in rows[:n] if other_key == key or not by
        ]
        non_null = [value for value in preceding if value is not None]
        min_max_last = (
            (min(non_null), max(non_null), non_null[-1])
            if non_null
            else (None, None, None)
        )
        expected.append(
            (key, n, current_value, len(preceding), sum(non_null), *min_max_last)
        )
    assert_same_rows(collect_sorted_rows(result), expected)


def test_running_aggregates_distribute_hot_key_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    assert (
        max_partition_share(
            ordered.with_running_aggregates(
                df, ["key"], ["id"], before=ordered.running_count()
            )
        )
        < 0.2
    )


def test_percentiles_are_exact(spark):
    rows = generate_skewed_rows(400)
    percentiles = (0, 10, 12.5, 50, 95, 100)
    percentile_columns = {f"p{n}": pct for n, pct in enumerate(percentiles)}
    df = table(spark, "key string, n int, value int", rows)
    result = ordered.compute_percentiles(
        df,
        ["key"],
        "value",
        percentile_columns,
        size=F.count("*"),
        total=F.sum("value"),
    )
    expected = []
    for group in {key for key, _, _ in rows}:
        values = [value for key, _, value in rows if key == group]
        non_null = sorted(value for value in values if value is not None)
        ranks = (
            max(math.ceil(Fraction(pct) * len(non_null) / 100), 1)
            for pct in percentiles
        )
        percentile_values = [non_null[rank - 1] if non_null else None for rank in ranks]
        expected.append(
            (
                group,
                len(values),
                sum(non_null) if non_null else None,
                *percentile_values,
            )
        )
    assert_same_rows(collect_sorted_rows(result), expected)


def test_as_of_join_selects_latest_effective_version(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("abc"), n, rng.choice([5, 5, rng.randrange(12)]))
        for n in range(200)
    ]
    versions = [(rng.choice("ab"), rng.randrange(2, 9), number) for number in range(25)]
    result = ordered.as_of_join(
        table(spark, "key string, n int, time int", rows),
        table(spark, "key string, start int, number int", versions),
        "time",
        ["start", "number"],
        by=["key"],
    )
    expected = [
        (
            key,
            n,
            time,
            *max(
                (v[1:] for v in versions if v[0] == key and v[1] <= time),
                default=(None, None),
            ),
        )
        for key, n, time in rows
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


def test_bucketed_as_of_join_matches_as_of_join(spark):
    rng = random.Random(3)
    times = [
        at(seconds)
        for seconds in (
            -(10**9),
            5,
            5,
            5.000001,
            10**9,
            *(rng.uniform(0, 500) for _ in range(60)),
        )
    ]
    df = table(spark, "n int, time timestamp", enumerate([None, *times, *[at(5)] * 50]))
    for start_times in (times[:40], times[1:3], []):
        versions = table(spark, "number int, start timestamp", enumerate(start_times))
        join_args = df, versions, "time", ["start", "number"]
        assert collect_sorted_rows(
            ordered.bucketed_as_of_join(*join_args)
        ) == collect_sorted_rows(ordered.as_of_join(*join_args))


def test_running_aggregates_shuffle_each_row_once(spark):
    df = spark.range(20_000).withColumn("key", col("id") % 3)
    with job_group(spark) as group:
        ordered.with_running_aggregates(
            df, ["key"], ["id"], before=ordered.running_count()
        ).toArrow()
    assert 20_000 <= get_job_metrics(spark, group).shuffled < 21_000


def test_bucketed_as_of_join_shuffles_each_row_once_and_splits_hot_timestamp(spark):
    seconds = when(col("id") % 2 == 0, 77).otherwise(col("id"))
    df = spark.range(30_000).withColumn("time", timestamp_seconds(seconds))
    versions = spark.range(0, 30_000, 100).select(
        timestamp_seconds("id").alias("start")
    )
    with job_group(spark) as group:
        assert (
            max_partition_share(
                ordered.bucketed_as_of_join(df, versions, "time", ["start"]).dropna()
            )
            < 0.3
        )
    assert 30_000 <= get_job_metrics(spark, group).shuffled < 33_000


def test_training_split_size_is_rounded_down(spark):
    assert collect_sorted_rows(ordered.with_training_flag(spark.range(9), ["id"])) == [
        (n, n < 7) for n in range(9)
    ]


def test_top_n_rejects_n_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        ordered.top_n_per_group(spark.range(3), ["id"], ["id"], 10**6)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    df = table(spark, "key string, n int, value int", generate_skewed_rows(200))
    lookup_df = table(
        spark,
        "key string, name string",
        [("hot", "H"), ("a", "A"), (None, "nobody"), ("unused", "U")],
    )
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_many_to_many_salted_join_returns_each_pair_once(spark):
    left = table(spark, "key string, n int, value int", generate_skewed_rows(60))
    right = table(
        spark,
        "key string, m int, other int",
        generate_skewed_rows(50) + [("k7", 0, 0)] * 30,
    )
    assert collect_sorted_rows(
        salted_join(left, right, ["key"], many_to_many=True)
    ) == collect_sorted_rows(left.join(right, "key"))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    df = materialize(
        spark.range(0, 30_000, 1, 24).selectExpr("if(id % 2 = 0, 0, id) as id")
    )
    joined = salted_join(df, spark.range(30_000), ["id"])
    assert joined.count() == 30_000
    assert max_partition_share(joined) < 0.3
