"""Assign exact block quotas to shards with a tree of multivariate hypergeometric draws, using DataFrame functions.

Each node holds a shard range and a block count per source. It samples its left child's blocks without replacement and
assigns the rest to its right child. The leaves have the same distribution as shuffling all blocks and splitting them
into equal shards, but only counts are processed (Sanders et al., 2018, "Efficient parallel random sampling").
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from blockwait.functions.nested import named_struct
from blockwait.session import get_shuffle_partitions

# A node stores all its sources in one row, so sources are split across several trees to limit row size.
_SOURCES_PER_TREE = 256

# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_STAGE = 8

# Sample only outcomes within this many standard deviations; the remaining probability is below double precision.
_SAMPLING_RADIUS = 12


def _sample_gumbel(*seed: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(*seed), 12) + 0.5) / float(1 << 52)
    return -log(-log(uniform))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, deterministically for a given ``seed``.

    Uses the Gumbel-max trick, with log-probabilities accumulated from the probability ratio of consecutive outcomes.
    """
    mean = draws.cast("double") * successes / greatest(population, lit(1))
    radius = _SAMPLING_RADIUS * (sqrt(mean) + 1)
    min_outcome = greatest(lit(0), draws + successes - population, floor(mean - radius))
    max_outcome = least(successes, draws, ceil(mean + radius))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        pmf_ratio = (
            (successes - outcome + 1)
            / outcome
            * (draws - outcome + 1)
            / (population - successes - draws + outcome)
        )
        log_weight = when(acc["outcome"].isNull(), 0.0).otherwise(
            acc["weight"] + log(pmf_ratio)
        )
        score = log_weight + _sample_gumbel(seed, outcome)
        best_outcome = when(score <= acc["score"], acc["outcome"]).otherwise(outcome)
        return named_struct(
            weight=log_weight, score=greatest(score, acc["score"]), outcome=best_outcome
        )

    initial = lit(None).cast("struct<weight: double, score: double, outcome: long>")
    return aggregate(sequence(min_outcome, max_outcome), initial, update_argmax)[
        "outcome"
    ]


def _sample_multivariate_hypergeometric(
    quotas: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Draw a multivariate hypergeometric sample, conditioning each source's count on the preceding counts."""

    def sample_source(acc: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            return named_struct(
                population=acc["population"] - quota["blocks"],
                draws=acc["draws"] - count,
                counts=array_append(acc["counts"], count),
            )

        count = sample_hypergeometric(
            acc["population"],
            quota["blocks"],
            acc["draws"],
            xxhash64(seed, quota["source_key"]),
        )
        return transform(array(count), update_state)[0]

    initial = named_struct(
        population=population, draws=draws, counts=array().cast("array<long>")
    )
    return aggregate(quotas, initial, sample_source)["counts"]


def _split_nodes(nodes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Replace each node with its two children, dropping any child that receives no blocks."""
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)

    def count_blocks_before(shard: Column) -> Column:
        return call_function("div", col("total") * shard, lit(shards))

    def get_left_quota(quota: Column, n_left: Column) -> Column:
        return quota.withField("blocks", n_left)

    def get_right_quota(quota: Column, n_left: Column) -> Column:
        return quota.withField("first_block", quota["first_block"] + n_left).withField(
            "blocks", quota["blocks"] - n_left
        )

    def build_child(
        start: Column, end: Column, quota_fn: Callable[[Column, Column], Column]
    ) -> Column:
        quotas = F.filter(
            zip_with("quotas", "drawn", quota_fn), lambda quota: quota["blocks"] > 0
        )
        return named_struct(low=start, high=end, quotas=quotas)

    population, draws = (
        count_blocks_before(end) - count_blocks_before(low) for end in (high, middle)
    )
    counts = _sample_multivariate_hypergeometric(
        col("quotas"), population, draws, xxhash64(lit(seed), "tree", low, high)
    )
    children = array(
        build_child(low, middle, get_left_quota),
        build_child(middle, high, get_right_quota),
    )
    non_empty_children = F.filter(children, lambda node: size(node["quotas"]) > 0)
    return nodes.withColumn("drawn", counts).select(
        "tree", "total", inline(non_empty_children)
    )


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign each source's blocks to shards, returning ``source_key``, ``shard``, ``first_block`` and ``blocks``.

    A source's block ranges are disjoint and cover its quota. Shard sizes differ by at most one block per tree.
    ``quotas`` is read twice.
    """
    quotas = quotas.where(col("blocks") > 0)
    n_trees = max(1, math.ceil(quotas.count() / _SOURCES_PER_TREE))
    quota = named_struct(
        source_key=col("source_key"),
        first_block=lit(0).cast("long"),
        blocks=col("blocks"),
    )
    nodes = (
        quotas.groupBy(pmod(xxhash64("source_key"), lit(n_trees)).alias("tree"))
        .agg(
            F.sum("blocks").alias("total"),
            sort_array(collect_list(quota)).alias("quotas"),
        )
        .withColumns({"low": lit(0), "high": lit(shards)})
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, shards, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "tree", "low"
            )
    # Offset each tree's starting shard so that remainder blocks don't accumulate in the same shards.
    shard = pmod(col("low") + col("tree"), lit(shards)).cast("int")
    return nodes.select(shard.alias("shard"), inline("quotas"))
