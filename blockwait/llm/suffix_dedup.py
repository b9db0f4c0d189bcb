"""Exact substring deduplication across documents (Lee et al., 2022), using a bucketed suffix array.

The texts are shuffled once, into *blocks* of a few megabytes. Suffixes are shuffled as excerpts to the *bucket* of
their anchor, which co-locates all suffixes that share a prefix.

1. Count anchors per block, then aggregate per bucket to find those that occur more than once. Only their suffixes can
   be duplicates, so most of the corpus is never shuffled again.
2. Deduplicate the excerpts with those anchors within each block and shuffle them to their buckets. To avoid skew,
   excerpts with a hot anchor are split into single windows, each partitioned by its own hash.
3. Deep-shallow sort the suffixes in each bucket, and emit those that match a suffix from an earlier document.
4. Remove the matched spans from each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from blockwait.llm.batches import (
    lengths_to_offsets,
    group_by_destination,
    repeat_per_element,
    find_run_offsets,
    spread,
    iter_chunk_slices,
    flatten_list_column,
)
from blockwait.llm.corpus import select_texts
from blockwait.llm.excerpts import ANCHOR_BYTES, Block, Excerpts
from blockwait.llm.suffix_sort import SuffixSorter
from blockwait.session import get_shuffle_partitions

# Approximate number of suffixes sorted per chunk.
_SLAB_SIZE = 1 << 16

# Only duplicate candidates reach the buckets, so fewer buckets than blocks are needed, and each gets larger batches.
_BLOCKS_PER_BUCKET = 4

# An anchor is a hot key if it has more than one excerpt per this many bytes of its bucket's share of the corpus.
_BYTES_PER_HOT_EXCERPT = 128

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_ANCHOR_COUNTS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "block": pa.int32(), "anchors": _INTS, "counts": _INTS}
)
_SHARED_ANCHORS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "bucket": pa.int32(),
        "anchors": _INTS,
        "crowded": pa.list_(pa.bool_()),
    }
)
# Runs of a block's windows. Runs without sources are duplicates; the others inherit the status of their source windows.
_MATCHES_SCHEMA = pa.schema(
    {"block": pa.int32(), "starts": _INTS, "counts": _INTS, "sources": _INTS}
)
# Excerpts with their compressed bytes. Rows with null bytes are block-local matches, passed through to the same block.
_EXCERPTS_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        *_MATCHES_SCHEMA,
        ("anchors", _INTS),
        ("doc_ids", _LONGS),
        ("bytes", pa.binary()),
    ]
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": _SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def _concat_with_schema(
    tables: list[pa.Table], schema: pa.Schema, **constants: pa.Scalar
) -> pa.Table:
    """Concatenate the tables, filling missing columns with nulls or the given constants."""
    table = pa.concat_tables([schema.empty_table(), *tables], promote_options="default")
    for name, value in constants.items():
        table = table.set_column(
            schema.get_field_index(name), name, pa.repeat(value, len(table))
        )
    return table.combine_chunks()


def _cast_to_int32(**columns: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in columns.items()}


@dataclass(frozen=True)
class _DedupTasks:
    """Grouped-map functions that each process one block or one bucket."""

    width: int
    buckets: int
    crowd: int

    def _keys(self, anchors: np.ndarray) -> np.ndarray:
        """Reduce each anchor to a bucket id plus 32 bits. Key collisions only cause extra sorting."""
        return (anchors % (self.buckets << 32)).astype(np.int64)

    def count_anchors(self, documents: pa.Table) -> pa.Table:
        """Count the excerpts per anchor in one block."""
        keys, counts = np.unique(
            self._keys(Block(documents, self.width).excerpts().anchors),
            return_counts=True,
        )
        anchor_counts = group_by_destination(
            "bucket", keys >> 32, **_cast_to_int32(anchors=keys, counts=counts)
        )
        return _concat_with_schema(
            [anchor_counts], _ANCHOR_COUNTS_SCHEMA, block=documents["block"][0]
        )

    def find_shared(self, anchor_counts: pa.Table) -> pa.Table:
        """Return one bucket's anchors that occur more than once in the corpus, grouped by block."""
        anchors = flatten_list_column(anchor_counts, "anchors")
        block_ids = repeat_per_element(anchor_counts, "block", "anchors")
        group_ids = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(group_ids, flatten_list_column(anchor_counts, "counts"))[
            group_ids
        ]
        is_shared = totals > 1
        shared_anchors = group_by_destination(
            "block",
            block_ids[is_shared],
            anchors=anchors[is_shared],
            crowded=totals[is_shared] > self.crowd,
        )
        return _concat_with_schema(
            [shared_anchors], _SHARED_ANCHORS_SCHEMA, bucket=anchor_counts["bucket"][0]
        )

    def send_excerpts(self, documents: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return one block's excerpts that have shared anchors, grouped by destination bucket."""
        block = Block(documents, self.width)
        block_id = documents["block"][0]
        bucket_ids = repeat_per_element(shared_anchors, "bucket", "anchors").astype(
            np.int64
        )
        keys = bucket_ids << 32 | flatten_list_column(shared_anchors, "anchors").view(
            np.uint32
        )
        excerpts = block.excerpts()
        distinct, local_matches = self._first_of_each(
            block, excerpts.where(np.isin(self._keys(excerpts.anchors), keys))
        )

        is_hot = np.isin(
            self._keys(distinct.anchors),
            keys[flatten_list_column(shared_anchors, "crowded")],
        )
        packed_tables = [self._pack(block, distinct.where(~is_hot))]
        for windows in block.single_windows(distinct.where(is_hot)):
            distinct_windows, window_matches = self._first_of_each(block, windows)
            packed_tables.append(self._pack(block, distinct_windows))
            local_matches += window_matches
        return _concat_with_schema(
            [
                _concat_with_schema(local_matches, _EXCERPTS_SCHEMA, bucket=block_id),
                *packed_tables,
            ],
            _EXCERPTS_SCHEMA,
            block=block_id,
        )

    @staticmethod
    def _first_of_each(
        block: Block, excerpts: Excerpts
    ) -> tuple[Excerpts, list[pa.Table]]:
        """Deduplicate excerpts before the shuffle. Return the first occurrences and match rows for the rest."""
        starts, counts, _ = excerpts
        sources = np.fromiter(
            map({}.setdefault, block.read(excerpts), starts.tolist()),
            np.int64,
            len(starts),
        )
        matches_earlier_doc = block.doc_id_at(sources) < block.doc_id_at(starts)
        matches_same_doc = ~matches_earlier_doc & (sources != starts)
        matches = (
            _cast_to_int32(
                starts=starts[matches_earlier_doc], counts=counts[matches_earlier_doc]
            ),
            _cast_to_int32(
                starts=starts[matches_same_doc],
                counts=counts[matches_same_doc],
                sources=sources[matches_same_doc],
            ),
        )
        match_tables = [
            pa.table({name: [values] for name, values in columns.items()})
            for columns in matches
        ]
        return excerpts.where(sources == starts), match_tables

    def _pack(self, block: Block, excerpts: Excerpts) -> pa.Table:
        excerpts = excerpts.where(
            np.argsort(self._keys(excerpts.anchors) >> 32, kind="stable")
        )
        keys = self._keys(excerpts.anchors)
        strings = block.read(excerpts)
        columns = _cast_to_int32(
            starts=excerpts.starts, counts=excerpts.counts, anchors=keys
        )
        table = group_by_destination(
            "bucket", keys >> 32, doc_ids=block.doc_id_at(excerpts.starts), **columns
        )
        offsets = find_run_offsets(keys >> 32).tolist()
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(b"".join(strings[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ]
        return table.append_column("bytes", pa.array(compressed, pa.binary()))

    def find_repeats(self, bucket_rows: pa.Table) -> pa.Table:
        """Return one bucket's runs of windows that also occur in an earlier document, grouped by block."""
        matches = [
            bucket_rows.filter(bucket_rows["bytes"].is_null())
            .select(_MATCHES_SCHEMA.names)
            .cast(_MATCHES_SCHEMA)
        ]
        if len(excerpts := bucket_rows.filter(bucket_rows["bytes"].is_valid())):
            block_ids, starts, counts = map(
                np.concatenate, zip(*self._repeated_runs(excerpts))
            )
            matches.append(
                group_by_destination(
                    "block", block_ids, **_cast_to_int32(starts=starts, counts=counts)
                )
            )
        return _concat_with_schema(matches, _MATCHES_SCHEMA)

    def _repeated_runs(
        self, excerpts: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the block id, start and length of each run of suffixes that match a suffix of an earlier document."""
        data = b"".join(
            map(zstandard.ZstdDecompressor().decompress, excerpts["bytes"].to_pylist())
        )
        sorter = SuffixSorter(np.frombuffer(data, np.uint8), self.width)
        starts = flatten_list_column(excerpts, "starts")
        counts = flatten_list_column(excerpts, "counts")
        anchors = flatten_list_column(excerpts, "anchors")
        doc_ids = flatten_list_column(excerpts, "doc_ids")
        block_ids = repeat_per_element(excerpts, "block", "starts")
        offsets = lengths_to_offsets(counts + self.width - 1)

        anchor_order = np.argsort(anchors)
        excerpt_bounds = find_run_offsets(anchors[anchor_order])
        suffix_bounds = lengths_to_offsets(counts[anchor_order])[excerpt_bounds]
        for chunk in iter_chunk_slices(suffix_bounds, _SLAB_SIZE):
            chunk_indices = anchor_order[
                excerpt_bounds[chunk.start] : excerpt_bounds[chunk.stop]
            ]
            excerpt_ids = np.repeat(chunk_indices, counts[chunk_indices])
            suffixes = spread(offsets[chunk_indices], counts[chunk_indices])
            order, ties = sorter.sort(
                suffixes, np.diff(suffix_bounds[chunk.start : chunk.stop + 1])
            )
            sorted_doc_ids = doc_ids[excerpt_ids[order]]
            min_doc_ids = np.minimum.reduceat(sorted_doc_ids, np.flatnonzero(~ties))[
                np.cumsum(~ties) - 1
            ]
            duplicates = np.sort(order[sorted_doc_ids > min_doc_ids])
            run_offsets = find_run_offsets(
                excerpt_ids[duplicates], duplicates - np.arange(len(duplicates))
            )
            run_starts = duplicates[run_offsets[:-1]]
            yield block_ids[excerpt_ids[run_starts]], starts[
                excerpt_ids[run_starts]
            ] + suffixes[run_starts] - offsets[excerpt_ids[run_starts]], np.diff(
                run_offsets
            )

    def cut_repeats(self, documents: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove the duplicate windows from one block's documents."""
        block = Block(documents, self.width)
        is_duplicate = np.zeros(len(block.data), bool)
        duplicates = matches.filter(matches["sources"].is_null())
        references = matches.filter(matches["sources"].is_valid())
        is_duplicate[
            spread(
                flatten_list_column(duplicates, "starts"),
                flatten_list_column(duplicates, "counts"),
            )
        ] = True
        targets, sources = (
            spread(
                flatten_list_column(references, name),
                flatten_list_column(references, "counts"),
            )
            for name in ("starts", "sources")
        )
        # Propagate twice, because an excerpt's source may be a hot excerpt whose windows have sources of their own.
        for _ in range(2):
            is_duplicate[targets] = is_duplicate[sources]
        return block.without(is_duplicate)


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as UTF-8 offsets, and the
    ``kept`` bytes, which may end mid-character. Substrings are matched against the original input and never span
    documents, so the earliest occurrence is always retained. Repetition within a single document is not removed, and
    empty and short texts are unchanged. Rows with the same id are not deduplicated against each other.
    ``block_bytes`` limits memory per task and does not affect the result.

    Texts are not truncated, and null text is treated as empty. Rows with a null id are dropped, extra columns are
    ignored regardless of name, and empty input returns no rows.
    """
    if min_bytes < ANCHOR_BYTES:
        raise ValueError(f"Repeats must be at least {ANCHOR_BYTES} bytes long.")
    texts = select_texts(documents)
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + lit(8).cast("long"))).first()[0] or 0
    )
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    num_blocks = max(num_partitions, math.ceil(total_bytes / block_bytes))
    num_buckets = max(num_partitions, num_blocks // _BLOCKS_PER_BUCKET)
    tasks = _DedupTasks(
        min_bytes,
        num_buckets,
        crowd=max(8, total_bytes // num_buckets // _BYTES_PER_HOT_EXCERPT),
    )
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks)).cast("int")
    ).groupBy("block")

    def apply_per_group(
        groups: GroupedData, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        return groups.applyInArrow(lambda group: func(group), from_arrow_schema(schema))

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # Assign buckets round-robin, since hash partitioning would give some tasks several buckets and others none.
        return df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    def cogroup_with_blocks(
        df: DataFrame, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        cogrouped = blocks.cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right), from_arrow_schema(schema)
        )

    anchor_counts = apply_per_group(blocks, tasks.count_anchors, _ANCHOR_COUNTS_SCHEMA)
    shared_anchors = apply_per_group(
        group_by_bucket(anchor_counts), tasks.find_shared, _SHARED_ANCHORS_SCHEMA
    )
    excerpts = cogroup_with_blocks(
        shared_anchors, tasks.send_excerpts, _EXCERPTS_SCHEMA
    )
    matches = apply_per_group(
        group_by_bucket(excerpts), tasks.find_repeats, _MATCHES_SCHEMA
    )
    return cogroup_with_blocks(matches, tasks.cut_repeats, _RESULT_SCHEMA)
