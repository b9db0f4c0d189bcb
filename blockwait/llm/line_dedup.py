"""Remove exact and near-duplicate lines across a corpus using a deletion-neighbourhood join.

Each distinct line emits the hashes of all its variants within the maximum edit distance. Lines that share a variant are
joined, their edit distance is verified, and the earliest line is kept. Exact duplicates are collapsed first and few
distinct lines can share a variant, so the join has no hot keys.

A line has as many variants as characters, so lines that cannot have a near duplicate are filtered out first: k edits
leave at least one of k + 1 segments intact, so a line that shares no segment with another can be skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from blockwait.llm.batches import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    group_by_destination,
    find_run_offsets,
    split_text_batches,
    flatten_list_column,
)
from blockwait.llm.corpus import WORD, select_texts, version
from blockwait.llm.neighbourhoods import iter_variant_hashes, is_within_edit_distance
from blockwait.llm.sieve import filter_possible_matches
from blockwait.operators.joins import salted_join
from blockwait.session import materialize, materialize_columnar, get_shuffle_partitions

# Approximate number of variants per batch, for both hashing and joining.
_VARIANT_BATCH_SIZE = 1 << 19

_POSITION_COLUMNS = ["doc_id", "version", "line_no"]


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position columns."""
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    return (
        select_texts(documents, version())
        .select("doc_id", "version", exploded)
        .where(col("line").rlike(WORD))
    )


def _segment_keys(max_edits: int) -> Column:
    """Build segment hashes such that two lines within ``max_edits`` share at least one (Li et al., 2011, "Pass-Join").

    The shorter line is split evenly into segments. The longer line contributes its substrings at every shift allowed by
    the edits before and after each segment.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_len = col("length") - length_diff
        for left_edits in range(max_edits + 1):
            right_edits = max_edits - left_edits
            start, end = (
                floor(shorter_len / (max_edits + 1) * i).cast("int")
                for i in (left_edits, left_edits + 1)
            )
            for shift in range(
                max(-left_edits, length_diff - right_edits),
                min(left_edits, length_diff + right_edits) + 1,
            ):
                keys.append(
                    xxhash64(
                        shorter_len,
                        lit(left_edits),
                        substring("line", start + shift + 1, end - start),
                    )
                )
    return array(*keys)


def _build_occurrences(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Each line's ``place``, its ``digest``, and its ``segments`` if it is long enough to have near copies."""
    segments = when(
        col("length") >= max(min_chars, 2 * max_edits + 1), _segment_keys(max_edits)
    )
    digest = unhex(substring(sha2("line", 256), 1, 32))
    with_length = lines.withColumn("length", length("line"))
    return with_length.select(
        struct(*_POSITION_COLUMNS).alias("place"),
        digest.alias("digest"),
        segments.alias("segments"),
    )


def _find_candidates(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return distinct lines that share a segment with another: ``line_id``, first ``place``, ``digest``, ``line``."""
    segments = occurrences.select(
        "place", "digest", explode("segments").alias("segment")
    )
    is_shared = F.min(xxhash64("digest")) != F.max(xxhash64("digest"))
    shared = materialize(
        segments.groupBy("segment")
        .agg(is_shared.alias("mixed"))
        .where("mixed")
        .select("segment")
    )
    matched = salted_join(
        materialize(filter_possible_matches(segments, shared)),
        shared,
        ["segment"],
        "left_semi",
    )
    first_seen = materialize(
        matched.groupBy("digest")
        .agg(F.min("place").alias("place"))
        .select("*", "place.*")
    )
    candidates = (
        filter_possible_matches(lines, first_seen.select(*_POSITION_COLUMNS))
        .dropDuplicates(_POSITION_COLUMNS)
        .join(first_seen, _POSITION_COLUMNS)
    )
    # Partition and sort deterministically so a retried task assigns the same line ids.
    ordered = candidates.repartition(
        get_shuffle_partitions(lines.sparkSession), "digest"
    ).sortWithinPartitions("digest")
    return materialize(
        ordered.select(
            monotonically_increasing_id().alias("line_id"), "place", "digest", "line"
        )
    )


def _find_shared_variants(bucket: pa.Table) -> pa.Table:
    """Return the line ids for each variant shared by multiple lines in the bucket."""
    variants = flatten_list_column(bucket, "variants")
    line_ids = flatten_list_column(bucket, "line_ids")
    order = np.argsort(variants)
    sizes = np.diff(find_run_offsets(variants[order]))
    matched = order[np.repeat(sizes > 1, sizes)]
    matched = matched[np.lexsort((line_ids[matched], variants[matched]))]
    matched = matched[find_run_offsets(variants[matched], line_ids[matched])[:-1]]
    sizes = np.diff(find_run_offsets(variants[matched]))
    members = line_ids[matched[np.repeat(sizes > 1, sizes)]]
    return pa.table(
        {
            "line_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes[sizes > 1]).astype(np.int32), members
            )
        }
    )


def _group_by_variant(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct sets of ``line_ids`` that share a variant. Hash collisions may cause rare false positives."""
    estimated_variants = (
        candidates.agg(F.sum(F.pow(length("line") + 1, max_edits))).first()[0] or 0
    )
    num_buckets = max(
        get_shuffle_partitions(candidates.sparkSession),
        math.ceil(estimated_variants / _VARIANT_BATCH_SIZE),
    )

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in split_text_batches(batches)
            for row in zip(*chunk.to_pydict().values())
        )
        for line_ids, hashes in iter_variant_hashes(
            rows, max_edits, _VARIANT_BATCH_SIZE
        ):
            bucket_ids = (hashes >> 32) % num_buckets
            short_hashes = hashes.astype(np.int32)
            yield from group_by_destination(
                "bucket", bucket_ids, variants=short_hashes, line_ids=line_ids
            ).to_batches()

    bucketed = (
        limit_arrow_batch_size(candidates)
        .select("line_id", col("line").alias("text"))
        .mapInArrow(
            emit_variants, "bucket int, variants array<int>, line_ids array<long>"
        )
    )
    return (
        bucketed.groupBy("bucket")
        .applyInArrow(_find_shared_variants, "line_ids array<long>")
        .distinct()
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``digest`` of each line within ``max_edits`` edits of an earlier, different line."""

    @arrow_udf("array<binary>")
    def find_near_duplicates(groups: pa.Array) -> pa.Array:
        def verify_group(group: list[dict]) -> Iterator[bytes]:
            for index, member in enumerate(group):
                if any(
                    is_within_edit_distance(
                        group[prev]["line"], member["line"], max_edits
                    )
                    for prev in range(index)
                ):
                    yield member["digest"]

        return pa.array(
            [list(verify_group(group.as_py())) for group in groups],
            pa.list_(pa.binary()),
        )

    key = struct(xxhash64("line_ids"), array_min("line_ids"))
    members = _group_by_variant(candidates, max_edits).select(
        key.alias("key"), explode("line_ids").alias("line_id")
    )
    sorted_lines = sort_array(collect_list(struct("place", "digest", "line")))
    groups = (
        members.hint("merge")
        .join(candidates, "line_id")
        .groupBy("key")
        .agg(sorted_lines.alias("group"))
    )
    return groups.select(explode(find_near_duplicates("group")).alias("digest"))


def _find_lines_to_remove(
    documents: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """For each affected text, return the sorted line numbers to remove and how many have no earlier exact duplicate."""
    lines = _explode_lines(documents)
    occurrences = materialize_columnar(_build_occurrences(lines, max_edits, min_chars))
    flagged = occurrences.select("digest", "place", lit(False).alias("near"))
    if max_edits:
        near_duplicates = materialize(
            _find_near_duplicate_lines(_find_candidates(lines, occurrences), max_edits)
        )
        flagged = flagged.unionByName(
            near_duplicates.withColumn("near", lit(True)), allowMissingColumns=True
        )
    line_stats = flagged.groupBy("digest").agg(
        F.min("place").alias("first"),
        F.max("near").alias("near"),
        count("*").alias("rows"),
    )
    duplicates = materialize(line_stats.where(col("rows") > 1).drop("rows"))

    is_first = col("place") == col("first")
    removals = salted_join(occurrences.drop("segments"), duplicates, ["digest"]).where(
        col("near") | ~is_first
    )
    return removals.groupBy("place.doc_id", "place.version").agg(
        sort_array(collect_set("place.line_no")).alias("removed_lines"),
        size(collect_set(when(is_first, col("place.line_no")))).alias("n_near"),
    )


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove lines within ``max_edits`` character edits of an earlier line, ordered by ``doc_id`` and line number.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``, the zero-based
    ``removed_lines``, and ``n_near``, the number of removed lines with no earlier exact duplicate.

    Lines are split on line feeds and compared against the original input, so a removed line can still cause later lines
    to be removed. Blank lines are always kept. Lines shorter than ``min_chars`` must match exactly, since a single edit
    changes their meaning. Duplicate input rows are not deduplicated against each other.

    A line of n characters has about ``n ** max_edits`` variants, so values above 1 are only practical for short lines.

    Text is never truncated, and null text is treated as empty. Rows with a null id are dropped, extra columns are
    ignored regardless of their names, and empty input produces empty output.
    """
    removals = materialize(_find_lines_to_remove(documents, max_edits, min_chars))
    joined = select_texts(documents, version()).join(
        removals, ["doc_id", "version"], "left"
    )
    removed_indices = coalesce("removed_lines", array().cast("array<int>"))
    with_lines = joined.select(
        "doc_id",
        split("text", "\n").alias("lines"),
        removed_indices.alias("removed_lines"),
        "n_near",
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    return with_lines.select(
        "doc_id",
        array_join(
            transform(retained_indices, lambda index: col("lines")[index]), "\n"
        ).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        "removed_lines",
        coalesce("n_near", lit(0)).cast("long").alias("n_near"),
    )
