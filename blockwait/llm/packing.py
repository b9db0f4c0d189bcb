"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The planner only sees the length histogram, so planning cost is independent of corpus size. Its patterns are joined back
to the pieces by rank: the n-th piece of a given length is assigned the n-th slot of that length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blockwait.llm.batches import limit_arrow_batch_size, split_text_batches
from blockwait.llm.corpus import select_texts
from blockwait.llm.ranks import with_prefix_sum
from blockwait.llm.tokens import ID_TYPE, Encoder
from blockwait.session import materialize_columnar

# Bytes of text tokenized per batch.
_TOKENIZE_BATCH_BYTES = 6 << 20

_PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64()),
        "ids": pa.binary(),
    }
)
_PLACEMENT_COLUMNS = (
    "length",
    "rank_bin",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Pack the histogram into (length pattern, sequence count) pairs, fullest pattern first.

    Lengths are placed longest first, each into the emptiest packs. If a length doesn't fit, new packs are opened with
    as many pieces of that length as fit. Each length adds at most two patterns, so there are at most ``2 * capacity``.
    """
    packs: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                used_tokens, pattern, count = heapq.heappop(packs)
                if count > remaining:
                    heapq.heappush(packs, (used_tokens, pattern, count - remaining))
                added_per_pack, count = 1, min(count, remaining)
            else:
                used_tokens, pattern, added_per_pack = (
                    0,
                    (),
                    min(capacity // length, remaining),
                )
                count = remaining // added_per_pack
            heapq.heappush(
                packs,
                (
                    used_tokens + added_per_pack * length,
                    pattern + added_per_pack * (length,),
                    count,
                ),
            )
            remaining -= added_per_pack * count
    return [(pattern, count) for _, pattern, count in sorted(packs, reverse=True)]


def _build_placements(
    spark: SparkSession, patterns: list[tuple[tuple[int, ...], int]], bin_size: int
) -> DataFrame:
    """Build a lookup table of the rank range for each run of equal lengths in a pattern, one row per overlapped bin."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            start, end = next_rank[length], next_rank[length] + count * per_sequence
            bins = range(start // bin_size, (end - 1) // bin_size + 1)
            rows += (
                (length, rank_bin, start, end, per_sequence, first_sequence, offset)
                for rank_bin in bins
            )
            next_rank[length], offset = end, offset + per_sequence * length
        first_sequence += count
    records = pa.array(
        rows, pa.struct([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    )
    return spark.createDataFrame(pa.Table.from_struct_array(records))


def tokenize_and_split(
    documents: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, its ``start`` offset in the document, ``length``, the document's ``doc_tokens``, and its
    ``ids`` as little-endian 32-bit integers. ``vocabulary`` is the contents of a ``tokenizers`` file.
    """
    # Each Python worker keeps its copy of a broadcast value between tasks, so the encoder and its cache are reused.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"vocabulary": vocabulary}
    )
    end_token = end_id.to_bytes(ID_TYPE.itemsize, "little")
    width = ID_TYPE.itemsize

    def split_document(doc_id: int, ids: bytes) -> Iterator[tuple]:
        ids += end_token
        num_tokens = len(ids) // width
        for start in range(0, num_tokens, capacity):
            yield doc_id, start, min(capacity, num_tokens - start), num_tokens, ids[
                start * width : (start + capacity) * width
            ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, _TOKENIZE_BATCH_BYTES):
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = Encoder(
                    worker_state.value["vocabulary"]
                )
            encoded = worker_state.value["encoder"].encode(chunk["text"])
            rows = chain.from_iterable(
                map(split_document, chunk["doc_id"].to_pylist(), encoded)
            )
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)
        # The worker outlives the task, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(select_texts(documents)).mapInArrow(
        tokenize_batches, from_arrow_schema(_PIECES_SCHEMA)
    )


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it. ``pieces`` is read three times and shuffled once."""
    histogram = dict(pieces.groupBy("length").count().collect())
    patterns = shortest_pack_first(histogram, capacity)
    # Pattern and bin counts are bounded by ``capacity`` rather than corpus size, so the placements can be broadcast.
    bin_size = max(1, sum(histogram.values()) // (4 * capacity))
    placements = _build_placements(pieces.sparkSession, patterns, bin_size)

    rank = col("rank")
    ranked = with_prefix_sum(pieces, "rank", "length", ["doc_id", "start"], lit(1))
    binned = ranked.withColumn("rank_bin", call_function("div", rank, lit(bin_size)))
    in_range = (col("first_rank") <= rank) & (rank < col("end_rank"))
    assigned = binned.join(broadcast(placements), ["length", "rank_bin"]).where(
        in_range
    )
    slot_index = rank - col("first_rank")
    return assigned.select(
        *pieces.columns,
        (
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def pack_documents(
    documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Return the :func:`tokenize_and_split` pieces with ``sequence_id`` and ``offset``, both contiguous from 0.

    Every token belongs to exactly one piece, and only documents longer than a sequence are split. An empty text yields
    just ``end_id``. Rows are not deduplicated, since a mix repeats documents on purpose. Pieces of equal length are
    assigned to slots in a deterministic pseudo-random order.

    Texts are not truncated, and null text is treated as empty. Rows with a null ID are dropped, extra columns are
    ignored regardless of name, and empty input produces no rows.
    """
    return assign_sequences(
        materialize_columnar(
            tokenize_and_split(documents, vocabulary, capacity, end_id)
        ),
        capacity,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the piece ``lengths`` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        token_ids,
        capacity * ID_TYPE.itemsize,
        lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return pieces.groupBy("sequence_id").agg(
        padded.alias("ids"), sorted_pieces["length"].alias("lengths")
    )
