"""Reconstruct the pending transaction pool over time from observed waits.

A transaction is pending from ``first_seen`` (inclusive) to ``mined_at`` (exclusive). These operators use sweep-line
algorithms over those two events, so the cost doesn't grow with the number of concurrently pending transactions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    timestamp_seconds,
    to_json,
    unix_micros,
    xxhash64,
)

from blockwait.functions.instants import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    seconds_between,
)
from blockwait.functions.nested import named_struct
from blockwait.operators.ordered import (
    running_count,
    top_n_per_group,
    with_running_aggregates,
)
from blockwait.session import materialize, runs_on_executors, get_shuffle_partitions

# Number of mined transactions used for each rebuilt gas-price table.
HISTORY_SIZE = 200

_WAITS_PER_TASK = 500_000
_MIN_TIMESTAMP = -(2**63)


def compute_pool_depth(waits_df: DataFrame) -> DataFrame:
    """Compute the number of ``waiting`` transactions and the age of the oldest, per whole minute and price band.

    The sweep runs in reverse time order, which makes the oldest pending transaction a running minimum.
    After the first aggregation a band has at most one row per minute, regardless of transaction volume.
    """
    minute_before_first, last_minute = (
        floor_div(unix_micros(column) - 1, MINUTE * MICROS_PER_SECOND)
        for column in ("first_seen", "mined_at")
    )
    deltas = array(
        named_struct(minute=last_minute, change=lit(1)),
        named_struct(minute=minute_before_first, change=lit(-1)),
    )
    deltas_df = (
        waits_df.where(minute_before_first < last_minute)
        .select("price_band", "first_seen", inline(deltas))
        .groupBy("price_band", "minute")
        .agg(F.sum("change").alias("change"), F.min("first_seen").alias("first_seen"))
    )
    reverse_window = Window.partitionBy("price_band").orderBy(desc("minute"))
    intervals_df = deltas_df.select(
        "price_band",
        (lead("minute").over(reverse_window) + 1).alias("first_minute"),
        col("minute").alias("last_minute"),
        F.sum("change").over(reverse_window).alias("waiting"),
        F.min("first_seen").over(reverse_window).alias("oldest"),
    ).where("waiting > 0")
    at_minute = timestamp_seconds(col("minute") * MINUTE)
    oldest_seconds = seconds_between("oldest", at_minute).alias("oldest_seconds")
    minutes_df = intervals_df.withColumn(
        "minute", explode(sequence("first_minute", "last_minute"))
    )
    return minutes_df.select(
        at_minute.alias("at_minute"), "price_band", "waiting", oldest_seconds
    )


@runs_on_executors
def _count_competing_transactions(events: pd.DataFrame) -> pd.DataFrame:
    """Count competing transactions at each query event in a time partition, from preceding arrivals and departures.

    Two price ranks are ordered by exactly one bit, the highest in which they differ. A grouped running sum per bit
    therefore counts all higher-priced transactions without pairwise comparisons.
    """
    events = events.iloc[np.lexsort((events["change"] == 0, events["at"]))]
    delta = events["change"].astype("int64")
    rank = np.unique(events["gwei"], return_inverse=True)[1]
    num_ahead = np.zeros(len(events), dtype="int64")
    for bit in range(int(rank.max()).bit_length()):
        has_bit = (rank >> bit) & 1
        num_ahead += (1 - has_bit) * (delta * has_bit).groupby(
            rank >> (bit + 1)
        ).cumsum().to_numpy()
    includes_self = events["wait_seconds"] > 0
    counts = events[["tx_hash", "gwei", "wait_seconds"]].assign(
        rivals=delta.cumsum() - includes_self,
        rivals_ahead=num_ahead,
        rivals_tied=delta.groupby(rank).cumsum() - includes_self,
    )
    return counts[delta == 0]


def compute_queue_positions(waits_df: DataFrame) -> DataFrame:
    """Count the other transactions pending when each one was first seen: total, higher-priced and equal-priced.

    Events are evenly range-partitioned by time. Each partition is seeded with the backlog from earlier partitions,
    one row per price, so that all partitions can be processed in parallel.
    """
    waits_df = materialize(
        waits_df.select("tx_hash", "gwei", "first_seen", "mined_at", "wait_seconds")
    )
    seen_micros = unix_micros("first_seen")
    mined_micros = unix_micros("mined_at")
    deltas = array(
        named_struct(at=seen_micros, change=lit(1)),
        named_struct(at=mined_micros, change=lit(-1)),
    )
    salt = xxhash64("tx_hash").alias("lot")
    queries_df = waits_df.select(
        "tx_hash",
        "wait_seconds",
        "gwei",
        salt,
        seen_micros.alias("at"),
        lit(0).alias("change"),
    )
    events_df = queries_df.unionByName(
        waits_df.where("wait_seconds > 0").select("gwei", salt, inline(deltas)), True
    )

    num_partitions = max(
        get_shuffle_partitions(waits_df.sparkSession),
        math.ceil(waits_df.count() / _WAITS_PER_TASK),
    )
    partitioned_df = events_df.repartitionByRange(
        num_partitions, "at", col("change") == 0, "lot"
    )
    indexed_df = materialize(
        partitioned_df.withColumn("slice", spark_partition_id()).drop("lot")
    )

    price_window = Window.partitionBy("gwei").orderBy("slice")
    backlog_df = (
        indexed_df.groupBy("gwei", "slice")
        .agg(F.sum("change").alias("net"))
        .withColumns(
            {
                "change": F.sum("net").over(price_window),
                "until": lead("slice").over(price_window),
            }
        )
        .where("change > 0")
        .select(
            "gwei",
            "change",
            explode(sequence(col("slice") + 1, "until")).alias("slice"),
        )
        .withColumn("at", lit(_MIN_TIMESTAMP))
    )
    schema = "tx_hash string, gwei bigint, wait_seconds double, rivals bigint, rivals_ahead bigint, rivals_tied bigint"
    seeded_df = indexed_df.unionByName(
        backlog_df, allowMissingColumns=True
    ).repartitionById(num_partitions, "slice")
    return seeded_df.groupBy("slice").applyInPandas(
        _count_competing_transactions, schema
    )


def recent_waits_by_price(
    waits_df: DataFrame, history_size: int = HISTORY_SIZE
) -> DataFrame:
    """Aggregate the last ``history_size`` mined transactions by ``gwei`` at each block time ``as_of``."""
    # Only the last ``history_size`` rows of each block time can contribute to any table.
    candidates_df = top_n_per_group(
        waits_df, ["mined_at"], [desc("tx_hash")], history_size
    )
    candidates_df = candidates_df.select(
        "mined_at", "gwei", "wait_seconds", (-col("place")).alias("place")
    )
    numbered_df = with_running_aggregates(
        candidates_df, [], ["mined_at", "place"], position=running_count()
    )

    # A lookback window spans at most two adjacent pages of ``history_size`` rows, so replicate each row to two pages.
    page = floor_div(col("position"), history_size)
    replicated_df = numbered_df.select(
        "gwei", "wait_seconds", "position", explode(array(page, page + 1)).alias("page")
    )
    window_ends_df = numbered_df.where("place = -1").select(
        page.alias("page"), col("mined_at").alias("as_of"), col("position").alias("end")
    )
    num_partitions = get_shuffle_partitions(waits_df.sparkSession)
    price_stats_df = (
        replicated_df.repartition(num_partitions, "page")
        .join(
            window_ends_df.repartition(num_partitions, "page").hint("shuffle_hash"),
            "page",
        )
        .where(col("position").between(col("end") - history_size + 1, col("end")))
        .groupBy("page", "as_of", "gwei")
        .agg(
            count("*").alias("transactions"),
            avg("wait_seconds").alias("mean_wait_seconds"),
        )
    )
    window = Window.partitionBy("page", "as_of").orderBy("gwei")
    total_count = F.sum("transactions").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return price_stats_df.withColumn(
        "share_at_or_below", F.sum("transactions").over(window) / total_count
    ).drop("page")


def to_gas_snapshots(recent_waits_df: DataFrame) -> DataFrame:
    """Convert rebuilt tables to the ``gas_snapshots`` schema, with times in seconds. History size bounds each table."""
    entry = named_struct(gasprice=col("gwei"), expectedTime=col("mean_wait_seconds"))
    tables_df = recent_waits_df.groupBy("as_of").agg(
        to_json(sort_array(collect_list(entry))).alias("payload")
    )
    return tables_df.select(
        unix_micros("as_of").alias("snapshot_id"),
        col("as_of").alias("fetched_at"),
        "payload",
    )
