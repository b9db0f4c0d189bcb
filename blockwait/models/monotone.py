"""Non-increasing isotonic regression, using the pool adjacent violators algorithm (PAVA)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blockwait.functions.instants import floor_div
from blockwait.operators.ordered import (
    as_of_join,
    running_last,
    running_count,
    with_running_aggregates,
)
from blockwait.session import materialize, runs_on_executors

POOLS_PER_TASK = 200_000


@runs_on_executors
def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools until their levels are non-increasing. Each merged pool keeps its first member's row."""
    pools = pools.sort_values("start")
    merged: list[tuple[int, int, float]] = []
    for start_index, (weight, level) in enumerate(zip(pools["weight"], pools["level"])):
        while merged and merged[-1][2] < level:
            start_index, prev_weight, prev_level = merged.pop()
            level = (prev_weight * prev_level + weight * level) / (prev_weight + weight)
            weight += prev_weight
        merged.append((start_index, weight, level))
    start_indices, weights, levels = map(list, zip(*merged))
    return pools.iloc[start_indices].assign(weight=weights, level=levels)


def with_decreasing_fit(
    points: DataFrame,
    group_cols: Sequence[str],
    x: str,
    y: str,
    weight: str,
    pools_per_task: int = POOLS_PER_TASK,
) -> DataFrame:
    """Add ``level``, the non-increasing least-squares fit of ``y`` per group. ``x`` must be unique within a group.

    Violators can be pooled in any order, so large groups are processed in chunks whose boundaries shift between
    passes, until no violations remain. Each task holds at most ``pools_per_task`` pools.
    """
    points = materialize(points)
    pools = points.select(
        *group_cols,
        col(x).alias("start"),
        col(weight).alias("weight"),
        col(y).alias("level"),
    )
    columns = pools.columns
    for offset in itertools.cycle([0, pools_per_task // 2]):
        ranked = with_running_aggregates(
            pools,
            group_cols,
            ["start"],
            position=running_count(),
            level_before=running_last(col("level")),
        )
        has_violations, max_position = ranked.selectExpr(
            "bool_or(level > level_before)", "max(position)"
        ).first()
        if not has_violations:
            break
        chunks = ranked.select(
            *columns,
            floor_div(col("position") + offset, pools_per_task).alias("stretch"),
        )
        pooled = chunks.groupBy(*group_cols, "stretch").applyInPandas(
            _pool_adjacent_violators, chunks.schema
        )
        pools = materialize(pooled.select(*columns))
        if max_position + offset < pools_per_task:
            break
    return as_of_join(points, pools.drop("weight"), x, ["start"], group_cols).drop(
        "start"
    )
