"""Mix sources according to target weights, using only DataFrame functions.

Each source's documents are permuted and concatenated, over multiple epochs if the source is upsampled. The resulting
stream is split into blocks of equal word count, and the source's target determines its block quota. A splitting tree
distributes the quotas across the output shards, and each shard shuffles its own blocks locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    lit,
    regexp_count,
    row_number,
    sequence,
    when,
    xxhash64,
)

from blockwait.llm.corpus import (
    WORD,
    wrap_rows_in_struct,
    deduplicate_by_id,
    select_texts,
    version,
)
from blockwait.llm.ranks import with_prefix_sum
from blockwait.llm.splitting_tree import assign_blocks_to_shards
from blockwait.operators.joins import LookupTable
from blockwait.operators.ordered import running_count, with_running_aggregates
from blockwait.session import materialize

# The default shard count is at least MIN_SHARDS, and large enough to keep each shard below SHARD_WORDS words.
MIN_SHARDS = 64
SHARD_WORDS = 50_000_000

# A weighting adds a ``weight`` column to a DataFrame that has one row per ``source`` and a ``source_size`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sortable = sources.withColumn("unnamed", col("source").isNull())
        ranked = with_running_aggregates(
            sortable, [], ["unnamed", "source"], rank=running_count()
        )
        weight = lit([float(weight) for weight in weights])[col("rank") % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that specifies which documents a mix includes, how many times, and in which shards.

    ``sizes`` has one row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size`` and the source's
    ``target``. ``draws`` has one row per sampled occurrence: ``doc_id``, ``epoch``, ``shard`` and ``position``.
    """

    sizes: DataFrame
    draws: DataFrame
    shards: int

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one unchanged document row per draw and one sorted partition per shard."""
        sampled = deduplicate_by_id(wrap_rows_in_struct(documents)).join(
            self.draws, "doc_id"
        )
        return (
            sampled.repartitionById(self.shards, "shard")
            .sortWithinPartitions("position")
            .select("row.*")
        )


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Allocate the volume by weight, redistributing any excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    capped, prev_num_capped = lit(False), -1
    while True:
        total_size, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(capped, cap)),
            F.sum(when(~capped, weight)),
            count_if(capped),
        ).first()
        remaining_words = volume * (total_size or 0) - (capped_words or 0)
        allocation = (
            weight * remaining_words / uncapped_weight if uncapped_weight else lit(0.0)
        )
        if num_capped <= prev_num_capped:
            return sources.withColumn("target", when(capped, cap).otherwise(allocation))
        capped = capped | (allocation > cap)
        prev_num_capped = num_capped


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Compute each document's ``size`` in words and a non-null ``source_key`` to join on."""
    size = regexp_count("text", lit(WORD)).cast("long")
    sizes = (
        select_texts(documents, col("source").cast("string"), version())
        .withColumn("size", size)
        .drop("text")
    )
    source_key = coalesce(concat(lit("="), "source"), lit(""))
    return deduplicate_by_id(sizes, "source").select(
        "doc_id", "source", "size", source_key.alias("source_key")
    )


def _assign_blocks(offsets: DataFrame, block_words: int) -> DataFrame:
    """Return one row per document and epoch whose midpoint is below the target, with the midpoint's block."""
    epochs = sequence(lit(0), floor(col("target") / col("source_size")).cast("int"))
    doc_epochs = offsets.where(col("size") > 0).withColumn("epoch", explode(epochs))
    midpoint = col("epoch") * col("source_size") + col("words_before") + col("size") / 2
    sampled = doc_epochs.where(midpoint < col("target"))
    return sampled.select(
        "doc_id", "epoch", "source_key", floor(midpoint / block_words).alias("block")
    )


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    shards: int | None = None,
    block_words: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, allocated across ``source`` values by weight.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others. Documents are
    sampled whole, so a source deviates from its target by at most half a document. No document repeats until every
    document in its source has been sampled. Null is treated as a regular source, and documents without words are never
    sampled. Rows are deduplicated by ``doc_id``. The result depends on the seed and the data, not on partitioning.

    Texts are not truncated, and null text is treated as empty. Rows with a null ID are dropped, extra columns are
    ignored regardless of name, and empty input produces no rows.
    """
    doc_sizes = materialize(_compute_document_sizes(documents))
    source_sizes = materialize(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    sources = _with_targets(materialize(weighting(source_sizes)), volume, max_epochs)
    targets = LookupTable(
        sources.select("source_key", "source_size", "target"), ["source_key"]
    )
    if shards is None:
        shards = max(
            MIN_SHARDS,
            math.ceil((sources.agg(F.sum("target")).first()[0] or 0) / SHARD_WORDS),
        )

    quotas = sources.select(
        "source_key", ceil(col("target") / block_words).alias("blocks")
    )
    block_ids = sequence("first_block", col("first_block") + col("blocks") - 1)
    block_ranges = materialize(assign_blocks_to_shards(quotas, shards, seed))
    blocks = block_ranges.select(
        "source_key", "shard", explode(block_ids).alias("block")
    )

    sort_key = xxhash64(lit(seed), "doc_id")
    offsets = with_prefix_sum(
        doc_sizes, "words_before", "source_key", [sort_key], col("size")
    )
    draws = _assign_blocks(targets.join_to(offsets), block_words).join(
        blocks.hint("merge"), ["source_key", "block"]
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("doc_id", "epoch", lit(seed)), "doc_id", "epoch"
    )
    position = row_number().over(shard_window).cast("long") - 1
    return MixPlan(
        sizes=targets.join_to(doc_sizes).select(
            "doc_id", "source", "size", "source_size", "target"
        ),
        draws=materialize(
            draws.select("doc_id", "epoch", "shard", position.alias("position"))
        ),
        shards=shards,
    )
