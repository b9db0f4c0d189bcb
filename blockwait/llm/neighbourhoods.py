"""Hashed deletion neighbourhoods (Bocek, Hunt and Stiller, 2007), with an edit distance check to verify matches.

Two strings within k edits of each other can be made equal by deleting at most k characters from each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np

from blockwait.llm.batches import lengths_to_offsets, splitmix64, spread

# Base of a polynomial hash modulo 2^64. It is odd, so it has a modular inverse that shifts a hashed suffix back by one.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def _iter_deletion_variants(
    line: str, max_deletions: int, start: int = 0
) -> Iterator[str]:
    """Yield every variant of the line with at most ``max_deletions`` characters deleted."""
    yield line
    for i in range(start, len(line) if max_deletions else 0):
        yield from _iter_deletion_variants(
            line[:i] + line[i + 1 :], max_deletions - 1, i
        )


def _hash_single_deletions(
    line_ids: list[int], strings: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each string and all of its single-character deletions in linear time, using prefix sums."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    offsets = lengths_to_offsets(lengths)
    positions = spread(np.zeros_like(lengths), lengths)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32) + 1
    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))
    sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[positions], out=sums[1:])
    start_sums = sums[offsets[:-1]]
    end_sums = sums[offsets[1:]]
    hashes = (
        sums[:-1]
        - np.repeat(start_sums, lengths)
        + (np.repeat(end_sums, lengths) - sums[1:]) * _HASH_BASE_INVERSE
    )
    # Deleting any character in a run of identical characters gives the same variant, so keep only the first.
    mask = (positions == 0) | (code_points != np.roll(code_points, 1))
    return np.append(line_ids, np.repeat(line_ids, lengths)[mask]), splitmix64(
        np.append(end_sums - start_sums, hashes[mask])
    )


def iter_variant_hashes(
    lines: Iterable[tuple[int, str]], max_edits: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of line IDs and deletion variant hashes, about ``batch_size`` entries at a time."""
    line_ids, variants, size = [], [], 0
    for line_id, line in lines:
        for variant in _iter_deletion_variants(line, max_edits - 1):
            line_ids.append(line_id)
            variants.append(variant)
            size += len(variant) + 1
            if size >= batch_size:
                yield _hash_single_deletions(line_ids, variants)
                line_ids, variants, size = [], [], 0
    if variants:
        yield _hash_single_deletions(line_ids, variants)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    if prefix_len == min(len(left), len(right)):
        return True
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
