"""Helpers for converting between Spark's Arrow batches and NumPy arrays within a task, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Process text in chunks of about this many bytes so NumPy's temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(6 << 20))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    Each batch is held both off-heap in the JVM and in Python, which costs hundreds of MB per core by default.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        df.sparkSession.conf.set(*_ARROW_BATCH_BYTES_CONF)
    return df


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            get_string_buffers(batch["text"])[1], max_bytes
        ):
            yield batch[row_slice]


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], result_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``result_ddl`` columns that ``func`` computes from each array of texts.

    This does not trigger a shuffle.
    """
    passthrough_schema = df.drop("text").schema
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType(passthrough_schema.fields + result_schema.fields)
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            yield pa.record_batch(
                [*chunk.select(passthrough_cols).columns, *func(chunk["text"])],
                schema=arrow_schema,
            )

    return limit_arrow_batch_size(df).mapInArrow(map_batches, schema)


def group_by_destination(
    key_col: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per distinct destination, with each column's values collected into a list.

    Shuffling small records in lists is much cheaper than shuffling one row per record.
    """
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    offsets = find_run_offsets(destinations[order]).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table(
        {key_col: destinations[order[offsets[:-1]]].astype(np.int32), **list_columns}
    )


def flatten_list_column(table: pa.Table, list_col: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return table[list_col].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def repeat_per_element(table: pa.Table, scalar_col: str, list_col: str) -> np.ndarray:
    """Repeat each row's ``scalar_col`` value once per element of its ``list_col``."""
    return np.repeat(
        table[scalar_col].to_numpy(),
        table[list_col].combine_chunks().value_lengths().to_numpy(),
    )
