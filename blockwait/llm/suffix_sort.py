"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffix buckets within one task.

Multikey quicksort orders suffixes by a short prefix. Groups that are still tied tend to share a much longer prefix, so
they are sorted with blind tries, which skip the common prefix. Both phases are vectorized across all unresolved
groups, one level at a time.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from blockwait.llm.batches import (
    lengths_to_offsets,
    sliding_uint64,
    find_run_offsets,
    spread,
)

# Quicksort compares eight bytes at a time, up to this depth.
SHALLOW_DEPTH = 16


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. Every suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int):
        if depth <= SHALLOW_DEPTH:
            raise ValueError(f"The depth must exceed {SHALLOW_DEPTH}.")
        self._words = sliding_uint64(data, ">")
        self._tails = sliding_window_view(data[SHALLOW_DEPTH:], depth - SHALLOW_DEPTH)

    def sort(
        self, starts: np.ndarray, bucket_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes within each bucket, where a bucket is a contiguous range of ``starts``.

        Returns the suffix array as indices into ``starts``, and a mask of the entries that tie with their predecessor.
        """
        order = np.arange(len(starts))
        range_starts, sizes = self._multikey_quicksort(
            starts, order, lengths_to_offsets(bucket_sizes)[:-1], bucket_sizes
        )
        return order, self._blind_tries(starts, order, range_starts, sizes)

    def _multikey_quicksort(
        self,
        starts: np.ndarray,
        order: np.ndarray,
        range_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the given ranges of ``order`` in place to ``SHALLOW_DEPTH``, and return the ranges still tied."""
        rng = np.random.default_rng(0)
        depths = np.zeros_like(range_starts)
        deep_starts = [range_starts[:0]]
        deep_sizes = [sizes[:0]]
        while len(range_starts):
            suffix_ids = order[spread(range_starts, sizes)]
            offsets = lengths_to_offsets(sizes)[:-1]
            keys = self._words[starts[suffix_ids] + np.repeat(depths, sizes)].astype(
                np.uint64
            )
            pivots = np.repeat(keys[offsets + rng.integers(sizes)], sizes)
            partitions = []
            for mask, depth_step in (
                (keys < pivots, 0),
                (keys == pivots, 8),
                (keys > pivots, 0),
            ):
                counts = np.add.reduceat(mask, offsets, dtype=np.int64)
                order[spread(range_starts, counts)] = suffix_ids[np.flatnonzero(mask)]
                unresolved = np.flatnonzero(counts > 1)
                partitions.append(
                    (
                        range_starts[unresolved],
                        counts[unresolved],
                        depths[unresolved] + depth_step,
                    )
                )
                range_starts = range_starts + counts
            range_starts, sizes, depths = map(np.concatenate, zip(*partitions))
            is_deep = depths == SHALLOW_DEPTH
            deep_starts.append(range_starts[is_deep])
            deep_sizes.append(sizes[is_deep])
            range_starts = range_starts[~is_deep]
            sizes = sizes[~is_deep]
            depths = depths[~is_deep]
        return np.concatenate(deep_starts), np.concatenate(deep_sizes)

    def _blind_tries(
        self,
        starts: np.ndarray,
        order: np.ndarray,
        range_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Sort each range into the leaf order of its blind trie, built top-down, and return the tie mask.

        Each node is a range. It stores only the offset of its suffixes' first mismatch, and branches on that byte.
        """
        ties = np.zeros(len(order), bool)
        tail_length = self._tails.shape[1]
        while len(range_starts):
            positions = spread(range_starts, sizes)
            offsets = lengths_to_offsets(sizes)[:-1]
            tails = self._tails[starts[order[positions]]]
            mismatches = np.ones((len(positions), tail_length + 1), bool)
            np.not_equal(
                tails,
                np.repeat(tails[offsets], sizes, axis=0),
                out=mismatches[:, :tail_length],
            )
            lcp_lengths = np.minimum.reduceat(mismatches.argmax(axis=1), offsets)

            is_leaf = lcp_lengths == tail_length
            ties[spread(range_starts[is_leaf] + 1, sizes[is_leaf] - 1)] = True
            range_starts = range_starts[~is_leaf]
            sizes = sizes[~is_leaf]
            lcp_lengths = lcp_lengths[~is_leaf]
            positions = spread(range_starts, sizes)
            node_ids = np.repeat(np.arange(len(range_starts)), sizes)
            child_keys = (
                node_ids * 256
                + self._tails[starts[order[positions]], lcp_lengths[node_ids]]
            )
            child_order = np.argsort(child_keys, kind="stable")
            order[positions] = order[positions[child_order]]
            bounds = find_run_offsets(child_keys[child_order])
            is_unresolved = np.diff(bounds) > 1
            range_starts = positions[bounds[:-1][is_unresolved]]
            sizes = np.diff(bounds)[is_unresolved]
        return ties
