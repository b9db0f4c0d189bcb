"""Identify the main chain and its abandoned forks using pointer jumping.

Each iteration multiplies the distance spanned by every block's ancestor pointer, so the iteration count is
logarithmic in the chain length. Block heights aren't trusted, and parent links may be missing or cyclic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    when,
)

from blockwait.operators.joins import LookupTable, join_lookup
from blockwait.session import materialize

# Broadcast joins are cheap enough for many jumps per iteration. With shuffle joins, the distance only doubles.
_BROADCAST_JUMPS = 8


def _build_pointer_lookup(pointers: DataFrame, *columns: str) -> LookupTable:
    """Build a self-join lookup keyed on ``target`` (the block hash), with ``columns`` prefixed by ``next_``."""
    prefixed_cols = (col(column).alias(f"next_{column}") for column in columns)
    return LookupTable(
        pointers.select(col("block_hash").alias("target"), *prefixed_cols), ["target"]
    )


def _mark_main_chain(edges: DataFrame, block_count: int) -> DataFrame:
    """Add ``is_main``. Loop invariant: pointers span ``distance`` steps and the top ``distance`` blocks are marked."""
    tip = edges.orderBy(desc("block_number"), "block_hash").first()
    is_tip = col("block_hash") == lit(tip and tip.block_hash)
    blocks = edges.select(
        "block_hash",
        "parent_hash",
        col("parent_hash").alias("target"),
        is_tip.alias("is_main"),
    )
    distance = 1
    while distance < block_count:
        pointer_lookup = _build_pointer_lookup(blocks, "target")
        joined = blocks
        num_jumps = _BROADCAST_JUMPS if pointer_lookup.is_small else 2
        hop_cols = [f"stop_{jump}" for jump in range(1, num_jumps)]
        for hop_col in hop_cols:
            joined = pointer_lookup.join_to(joined, "left").withColumnsRenamed(
                {"target": hop_col, "next_target": "target"}
            )
        # Each block emits its own row. Main-chain blocks also propagate is_main to the intermediate ancestors visited.
        dst_hashes = when(col("is_main"), array("block_hash", *hop_cols)).otherwise(
            array("block_hash")
        )
        exploded_hashes = posexplode(dst_hashes).alias("stop", "block_hash")
        updates = joined.select("parent_hash", "target", "is_main", exploded_hashes)
        pointer_aggs = (
            F.max(when(col("stop") == 0, col(name))).alias(name)
            for name in ("parent_hash", "target")
        )
        merged = updates.groupBy("block_hash").agg(
            *pointer_aggs, bool_or("is_main").alias("is_main")
        )
        blocks = materialize(merged.where(col("parent_hash").isNotNull()))
        distance *= num_jumps
    return blocks.drop("target")


def _find_fork_points(abandoned_blocks: DataFrame, block_count: int) -> DataFrame:
    """Find each abandoned block's nearest non-abandoned ancestor (``target``) and the distance to it (``steps``)."""
    forks = abandoned_blocks.select(
        "block_hash",
        col("parent_hash").alias("target"),
        lit(1).cast("bigint").alias("steps"),
    )
    # A pointer that hasn't converged after this many doublings has entered a cycle.
    for _ in range(block_count.bit_length()):
        joined = materialize(
            _build_pointer_lookup(forks, "target", "steps").join_to(forks, "left")
        )
        if joined.where(col("next_steps").isNotNull()).isEmpty():
            break
        forks = joined.select(
            "block_hash",
            coalesce("next_target", "target").alias("target"),
            (col("steps") + coalesce("next_steps", lit(0))).alias("steps"),
        )
    return forks


def chain_positions(blocks: DataFrame) -> DataFrame:
    """Return one row per ``block_hash`` with ``is_main`` and, for abandoned blocks, ``fork_depth``.

    The main chain is the highest block (ties broken by lowest hash) and its ancestors. The fork depth is the number
    of parent links to the main chain, or null if the main chain is unreachable.
    """
    edges = materialize(
        blocks.select("block_hash", "parent_hash", "block_number").distinct()
    )
    block_count = edges.count()
    marked_blocks = _mark_main_chain(edges, block_count)
    main_chain = marked_blocks.where("is_main").select("block_hash", "is_main")
    forks = join_lookup(
        _find_fork_points(marked_blocks.where("not is_main"), block_count),
        main_chain.toDF("target", "joins"),
        ["target"],
        "left",
    )
    fork_depth = when(col("joins"), col("steps").cast("int"))
    abandoned_blocks = forks.select(
        "block_hash", lit(False).alias("is_main"), fork_depth.alias("fork_depth")
    )
    return abandoned_blocks.unionByName(main_chain, allowMissingColumns=True)
