"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents that share a signature band are candidates, and all bands with the same minimum ``doc_id`` form one *bucket*.
Every pair in a bucket is compared, already connected or proven dissimilar, but pairs are never materialized:

1. Documents with identical words are deduplicated to the one with the smallest ``doc_id``.
2. Each document is compared with one *pivot* from its buckets. This connects a cluster of any size in linear time.
3. If buckets remain large, as with templated pages, their members are rebucketed by their rarest shingles (prefix
   filtering). This never separates a similar pair, and is used only if it reduces the comparison cost.
4. In buckets that still span multiple components, members outside the largest (*main*) one are compared with all
   members.

Comparisons run in *tiles*, which hold a bounded number of shingles regardless of bucket size and emit only the edges
that merge two components.
"""

from __future__ import annotations

import itertools
import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from blockwait.llm.batches import get_string_buffers, map_texts
from blockwait.llm.corpus import (
    filter_documents_by_id,
    deduplicate_by_id,
    select_texts,
    version,
)
from blockwait.llm.minhash import SIGNATURE_BYTES, Similarity
from blockwait.llm.sieve import filter_possible_matches
from blockwait.operators.components import connected_components
from blockwait.operators.joins import join_lookup, salted_join
from blockwait.session import (
    materialize,
    materialize_columnar,
    create_empty_df,
    scratch_folder,
)
from blockwait.sources.storage import Location

# Minimum document weight in shingles, so that the number of documents per tile is also bounded.
_MIN_WEIGHT = 400

# More pivots are tried only while step 4 would replicate the average document to more than this many tiles.
_MAX_REPLICATION_FACTOR = 8


def _compute_signatures(
    documents: DataFrame, similarity: Similarity, scratch_dir: Location
) -> DataFrame:
    """Compute each document's ``n_shingles``, ``signature`` and ``node`` (the smallest ID with identical words)."""
    sketches = map_texts(
        select_texts(documents, version()),
        lambda chunk: list(
            zip(*map(similarity.sketch, chunk.cast(pa.binary()).to_pylist()))
        ),
        "n_shingles long, digest binary, signature binary",
    )
    sketches = materialize_columnar(deduplicate_by_id(sketches), scratch_dir)
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("digest").alias("copies")
    )
    joined = salted_join(
        sketches,
        materialize(digest_groups.where(col("copies") > 1)),
        ["digest"],
        "left",
    )
    node = coalesce("node", "doc_id").alias("node")
    return materialize_columnar(
        joined.select("doc_id", "n_shingles", "signature", node), scratch_dir
    )


def _bucket_members(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per ``bucket`` and member, with the member's ``weight`` and component ``label``."""
    width = similarity.band_bytes
    offsets = range(1, SIGNATURE_BYTES - width + 2, width)
    bands = array(
        *(
            xxhash64(lit(offset), substring("signature", offset, width))
            for offset in offsets
        )
    )
    weight = greatest("n_shingles", lit(_MIN_WEIGHT))
    banded = nodes.select(
        explode(bands).alias("band"), "doc_id", weight.alias("weight")
    )
    band_groups = banded.groupBy("band").agg(
        F.min("doc_id").alias("bucket"), F.count("*").alias("members")
    )
    shared_bands = materialize(band_groups.where(col("members") > 1).drop("members"))
    return (
        salted_join(banded, shared_bands, ["band"])
        .drop("band")
        .distinct()
        .withColumn("label", col("doc_id"))
    )


def _filter_unresolved_buckets(members: DataFrame, pivot_key: Column) -> DataFrame:
    """Return members of multi-component buckets, with each bucket's ``pivot``, ``load`` and ``main`` component.

    Buckets with identical members are deduplicated. The pivot is the member with the smallest ``pivot_key``.
    """
    members = materialize(members)
    component_stats = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("load"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
        F.min(pivot_key).alias("lot"),
        min_by("doc_id", pivot_key).alias("doc_id"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("load").alias("load"),
        bit_xor("roster").alias("roster"),
        F.min(struct("lot", "doc_id", "label")).alias("pivot"),
        F.max(struct("load", "label")).alias("main"),
    )
    buckets = buckets.withColumn("roster", struct("roster", "pivot.doc_id"))
    unresolved = (
        buckets.where(col("main.load") < col("load"))
        .dropDuplicates(["roster"])
        .drop("roster")
    )
    return materialize(salted_join(members, materialize(unresolved), ["bucket"]))


def _slice_count(load: Column, slice_shingles: int) -> Column:
    return ceil(load / slice_shingles)


def _build_pivot_tiles(members: DataFrame, slice_shingles: int) -> DataFrame:
    """Assign each document to a tile as a target, with the top-ranked pivot of its buckets as the probe."""
    best_pivot = F.min(struct("pivot", -col("load"), "bucket", "load")).alias("choice")
    doc_pivots = (
        members.where(col("label") != col("pivot.label"))
        .groupBy("doc_id", "label")
        .agg(best_pivot)
    )
    tile = xxhash64(
        "choice.bucket",
        pmod(xxhash64("doc_id"), _slice_count(col("choice.load"), slice_shingles)),
    )
    tile_rows = array(
        struct("doc_id", "label", lit(False).alias("probe")),
        struct("choice.pivot.doc_id", "choice.pivot.label", lit(True).alias("probe")),
    )
    return (
        doc_pivots.select(tile.alias("tile"), inline(tile_rows))
        .distinct()
        .withColumn("target", ~col("probe"))
    )


def _slice_index_and_count(slice_shingles: int) -> tuple[Column, Column]:
    """Return a member's slice index in its bucket (main component last) and the number of slices to compare with."""
    minor_slices = _slice_count(col("load") - col("main.load"), slice_shingles)
    main_slices = _slice_count(col("main.load"), slice_shingles)
    is_minor = col("label") != col("main.label")
    doc_hash = xxhash64("doc_id")
    index = when(is_minor, pmod(doc_hash, minor_slices)).otherwise(
        minor_slices + pmod(doc_hash, main_slices)
    )
    return index, when(is_minor, minor_slices + main_slices).otherwise(minor_slices)


def _stray_tiles(members: DataFrame, slice_shingles: int) -> DataFrame:
    """Build tiles pairing each slice outside the main component with itself and every later slice in its bucket."""
    index, count = _slice_index_and_count(slice_shingles)
    slice_pairs = members.withColumn("own", index).withColumn(
        "other", explode(sequence(lit(0), count - 1))
    )
    return slice_pairs.select(
        xxhash64("bucket", least("own", "other"), greatest("own", "other")).alias(
            "tile"
        ),
        "doc_id",
        "label",
        (col("own") <= col("other")).alias("probe"),
        (col("own") >= col("other")).alias("target"),
    )


def _estimate_replication_cost(
    members: DataFrame, slice_shingles: int
) -> tuple[int, int]:
    """Return the total document weight in these buckets before and after replication by :func:`_stray_tiles`."""
    replicas = members.groupBy("doc_id", "weight").agg(
        F.sum(_slice_index_and_count(slice_shingles)[1]).alias("seats")
    )
    return (
        replicas.agg(F.sum("weight"), F.sum(col("weight") * col("seats")))
        .fillna(0)
        .first()
    )


def _bucket_by_rare_shingles(
    members: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Regroup documents into unresolved buckets by shingle, using prefix filtering (Xiao et al., 2008).

    Similar texts still share the bucket of their rarest common shingle. Their intersection is at most the ``rest``
    count of either text, and their union includes the ``rarer`` shingles of both. A text can therefore skip a bucket if
    it has too many rarer shingles.
    """
    hashed = map_texts(
        contents.drop("signature").join(
            members.select("doc_id", "weight", "label").distinct(), "doc_id"
        ),
        lambda chunk: [
            list(map(similarity.hashed_shingles, chunk.cast(pa.binary()).to_pylist()))
        ],
        "shingles array<long>",
    )
    shingles = hashed.withColumns(
        {"size": size("shingles"), "bucket": explode("shingles")}
    ).drop("shingles")
    doc_freqs = (
        shingles.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    rank = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("holders"), "bucket"))
        .cast("long")
    )
    ranked = join_lookup(shingles, doc_freqs, ["bucket"]).withColumns(
        {"rest": rank, "rarer": col("size") - rank}
    )

    def can_meet_threshold(other_rarer_count: Column | int) -> Column:
        return 100 * col("rest") >= similarity.percent * (
            col("rest") + col("rarer") + other_rarer_count
        )

    prefixes = materialize(ranked.where(can_meet_threshold(0)))
    min_rarer_counts = prefixes.groupBy("bucket").agg(F.min("rarer").alias("fewest"))
    candidates = join_lookup(prefixes, min_rarer_counts, ["bucket"]).where(
        can_meet_threshold(col("fewest"))
    )
    return _filter_unresolved_buckets(
        candidates, struct(-col("holders"), "rarer", "doc_id")
    )


def _link_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare probes with targets in other components, and link each merged label to its component's minimum."""
    signatures = get_string_buffers(tile["signature"].combine_chunks())[0].reshape(
        -1, SIGNATURE_BYTES
    )
    initial_labels = tile["label"].to_numpy()
    untested = tile["target"].to_numpy().copy()
    labels = initial_labels.copy()
    get_shingles = cache(
        lambda row: similarity.shingles(tile["text"][row].as_buffer().to_pybytes())
    )
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        untested[probe] = False
        candidates = np.flatnonzero(untested & (labels != labels[probe]))
        for target in similarity.survivors(signatures[probe], signatures, candidates):
            min_label, max_label = sorted((labels[probe], labels[target]))
            if min_label != max_label and similarity.holds(
                get_shingles(probe), get_shingles(target)
            ):
                labels[labels == max_label] = min_label
    return pa.table(
        {
            "a": initial_labels[labels != initial_labels],
            "b": labels[labels != initial_labels],
        }
    )


def _find_components(
    documents: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    slice_shingles: int,
    scratch_dir: Location,
) -> DataFrame:
    """Return the connected component ``leader`` of each ``node`` that has a near duplicate."""
    members = _filter_unresolved_buckets(
        _bucket_members(nodes, similarity), col("doc_id")
    )
    doc_ids = members.select("doc_id")
    contents = deduplicate_by_id(
        filter_possible_matches(select_texts(documents, version()), doc_ids)
    ).drop("version")
    signatures = nodes.select("doc_id", "signature").join(doc_ids.distinct(), "doc_id")
    contents = materialize_columnar(contents.join(signatures, "doc_id"), scratch_dir)

    def merge_components(components: DataFrame, tiles: DataFrame) -> DataFrame:
        tile_groups = tiles.join(contents.hint("merge"), "doc_id").groupBy("tile")
        edges = materialize(
            tile_groups.applyInArrow(
                lambda tile: _link_tile(tile, similarity), "a long, b long"
            )
        )
        return connected_components(edges.union(components))

    def run_pivot_round(
        components: DataFrame, members: DataFrame, attempt: int
    ) -> tuple[DataFrame, DataFrame]:
        components = merge_components(
            components, _build_pivot_tiles(members, slice_shingles)
        )
        labelled = members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        label = coalesce("leader", "doc_id").alias("label")
        pivot_key = xxhash64("doc_id", lit(attempt))
        return components, _filter_unresolved_buckets(
            labelled.select("bucket", "doc_id", "weight", label), pivot_key
        )

    components, prev_cost = (
        create_empty_df(documents.sparkSession, "node long, leader long"),
        math.inf,
    )
    for attempt in itertools.count(1):
        components, members = run_pivot_round(components, members, attempt)
        weight, cost = _estimate_replication_cost(members, slice_shingles)
        if not weight:
            return components
        if cost <= _MAX_REPLICATION_FACTOR * weight:
            break
        if cost > prev_cost / 2:
            components, regrouped = run_pivot_round(
                components,
                _bucket_by_rare_shingles(members, contents, similarity),
                attempt,
            )
            if _estimate_replication_cost(regrouped, slice_shingles)[1] < cost:
                members = regrouped
            break
        prev_cost = cost
    return merge_components(components, _stray_tiles(members, slice_shingles))


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity | None = None,
    slice_shingles: int = 200_000,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are linked if they are similar, by default at 80% Jaccard similarity over five-word shingles. Every link
    is verified on the full shingle sets. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    that document is kept. A text without words matches nothing, not even another such text. Rows are deduplicated by
    ``doc_id``. ``slice_shingles`` bounds memory per task and does not affect the result.

    Texts are not truncated, and null text is treated as empty. Rows with a null ID are dropped, extra columns are
    ignored regardless of name, and empty input produces no rows.
    """
    similarity = similarity or Similarity()
    with scratch_folder(documents.sparkSession) as scratch_dir:
        sketches = _compute_signatures(documents, similarity, scratch_dir)
        nodes = sketches.where((col("doc_id") == col("node")) & (col("n_shingles") > 0))
        components = materialize(
            _find_components(documents, nodes, similarity, slice_shingles, scratch_dir)
        )
        joined = salted_join(sketches.drop("signature"), components, ["node"], "left")
        result = materialize(
            joined.select(
                "doc_id", "n_shingles", coalesce("leader", "node").alias("component_id")
            )
        )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with their columns unchanged."""
    return filter_documents_by_id(
        documents, find_near_duplicates(documents, similarity).where("kept")
    )
