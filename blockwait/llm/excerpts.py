"""Split a block of documents into excerpts so that identical windows always fall in excerpts with the same anchor.

A *window* is a fixed-width substring of one document. Its *anchor* is its minimizer (Roberts et al., 2004): the minimum
hash of its 24-byte substrings, which is independent of the surrounding text. Adjacent windows usually share an anchor.
An *excerpt* is a run of such windows, and stores many overlapping windows in little more space than one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from blockwait.llm.batches import (
    lengths_to_offsets,
    sliding_uint64,
    get_string_buffers,
    find_run_offsets,
    splitmix64,
    spread,
    iter_chunk_slices,
)

ANCHOR_BYTES = 24

# Periodic text has the same anchor throughout. Capping the window count splits it into a few repeating excerpts.
_MAX_WINDOWS = 64

# Number of windows hashed per chunk.
_STRIDE = 1 << 16


class Excerpts(NamedTuple):
    """Runs of windows, stored as parallel arrays of start offsets within the block, window counts and anchors."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def where(self, selector: np.ndarray | slice) -> Excerpts:
        return Excerpts(*(column[selector] for column in self))


def _window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    words = splitmix64(sliding_uint64(data).copy())
    hashes = (
        words[:-23] * 0x9E3779B97F4A7C15
        + words[8:-15] * 0xC2B2AE3D27D4EB4F
        + words[16:-7]
    )
    covered = 1
    hashes_per_window = width - ANCHOR_BYTES + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


class Block:
    """Documents concatenated in a deterministic order, so byte offsets are consistent across tasks."""

    def __init__(self, documents: pa.Table, width: int):
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.width = width
        self.doc_ids = documents["doc_id"].to_numpy()
        self.data, self.bounds = get_string_buffers(documents["text"].combine_chunks())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids[self.row_at(positions)]

    def excerpts(self) -> Excerpts:
        """Return excerpts that cover every window exactly once, in order."""
        num_windows = max(0, len(self.data) - self.width + 1)
        edges = np.sort(np.concatenate([self.bounds, self.bounds - self.width + 1]))
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, num_windows, _STRIDE):
            hashes = _window_anchors(
                self.data[offset : offset + _STRIDE + self.width - 1], self.width
            )
            is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            is_run_start[
                edges[slice(*np.searchsorted(edges, [offset, offset + len(hashes)]))]
                - offset
            ] = True
            starts.append(np.flatnonzero(is_run_start) + offset)
            anchors.append(splitmix64(hashes[starts[-1] - offset]))
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        ends = np.append(starts, num_windows)[1:]

        within_document = starts + self.width <= self.bounds[self.row_at(starts) + 1]
        num_splits = np.where(within_document, -((starts - ends) // _MAX_WINDOWS), 0)
        starts = np.repeat(starts, num_splits) + _MAX_WINDOWS * spread(
            np.zeros_like(num_splits), num_splits
        )
        return Excerpts(
            starts,
            np.minimum(np.repeat(ends, num_splits) - starts, _MAX_WINDOWS),
            np.repeat(anchors, num_splits),
        )

    def read(self, excerpts: Excerpts) -> list[bytes]:
        """Return the bytes of each excerpt."""
        text = self.data.tobytes()
        ends = excerpts.starts + excerpts.counts + self.width - 1
        return [
            text[start:end]
            for start, end in zip(excerpts.starts.tolist(), ends.tolist())
        ]

    def single_windows(self, excerpts: Excerpts) -> Iterator[Excerpts]:
        """Yield the excerpts' individual windows in chunks, using each window's content hash as its anchor."""
        for chunk in iter_chunk_slices(lengths_to_offsets(excerpts.counts), _STRIDE):
            starts = spread(excerpts.starts[chunk], excerpts.counts[chunk])
            windows = Excerpts(
                starts, np.ones_like(starts), np.empty(len(starts), np.uint64)
            )
            windows.anchors[:] = np.fromiter(
                map(xxhash.xxh3_64_intdigest, self.read(windows)), np.uint64
            )
            yield windows

    def without(self, removal_mask: np.ndarray) -> pa.Table:
        """Remove the masked windows and return each document's ``n_bytes``, ``removed`` spans and ``kept`` bytes."""
        run_offsets = find_run_offsets(removal_mask)
        is_removed = removal_mask[run_offsets[:-1]]
        starts = run_offsets[:-1][is_removed]
        ends = run_offsets[1:][is_removed] + self.width - 1
        rows = self.row_at(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        rows = rows[is_boundary[:-1]]

        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        retained_bytes = self.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        span_offsets = np.searchsorted(rows, np.arange(len(self.bounds))).astype(
            np.int32
        )
        retained_offsets = (
            self.bounds - lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[rows], ends - self.bounds[rows]], ["start", "end"]
        )
        buffers = [None, pa.py_buffer(retained_offsets), pa.py_buffer(retained_bytes)]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.bounds),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(self.doc_ids), buffers),
            }
        )
