"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in DataFrame functions.

The shard depends only on the key and the shard count, so there is no hash ring or lookup table to maintain. Each added
shard receives an equal share of rows from the others, and no rows move between existing shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from blockwait.functions.nested import named_struct
from blockwait.llm.corpus import select_texts, text_or_empty
from blockwait.llm.ranks import with_prefix_sum
from blockwait.session import materialize

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

# A key jumps about ln(shards) times. The probability of exceeding this limit is below 1e-50 even with 2^31 shards.
_MAX_JUMPS = 128

# A record's size includes a 64-bit id in addition to its text.
_ID_BYTES = 8


def _next_state(state: Column) -> Column:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2^64, multiplying 32-bit halves to avoid overflow."""
    multiplier_high = (_MULTIPLIER >> 32) + 1
    multiplier_low = (_MULTIPLIER & 0xFFFFFFFF) - (1 << 32)

    def low_bits(value: Column) -> Column:
        return value.bitwiseAND(0xFFFFFFFF)

    low_term = low_bits(state) * multiplier_low + 1
    cross_terms = low_bits(low_bits(state) * multiplier_high) + low_bits(
        shiftright(state, 32) * multiplier_low
    )
    return shiftleft(cross_terms + shiftright(low_term, 32), 32).bitwiseOR(
        low_bits(low_term)
    )


def jump_hash(key: Column, shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key. Matches the reference implementation bit for bit."""
    if shards < 1:
        raise ValueError("There must be at least one shard.")

    def jump(acc: Column, _: Column) -> Column:
        jump_factor = lit(float(1 << 31)) / (shiftrightunsigned(acc["state"], 33) + 1)
        next_shard = floor((acc["shard"] + 1) * jump_factor)
        return when(
            next_shard < shards,
            named_struct(shard=next_shard, state=_next_state(acc["state"])),
        ).otherwise(acc)

    initial = named_struct(
        shard=lit(0).cast("long"), state=_next_state(key.cast("long"))
    )
    return aggregate(array_repeat(lit(0), min(shards - 1, _MAX_JUMPS)), initial, jump)[
        "shard"
    ].cast("int")


def shard_id(shards: int) -> Column:
    """Return a document's shard, using only ``doc_id`` as the shard key."""
    return jump_hash(xxhash64(col("doc_id").cast("long")), shards)


def _with_slots(df: DataFrame) -> DataFrame:
    return with_prefix_sum(df, "slot", "shard", ["doc_id", "text_crc32"], lit(1))


def _checksum() -> Column:
    return crc32(text_or_empty().cast("binary")).alias("text_crc32")


def assign_shards(
    documents: DataFrame, shards: int, added_shards: int = 1
) -> DataFrame:
    """Build a manifest of ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` per input row.

    ``size`` is the byte size of the text plus the id. ``slot`` is the zero-based position within the shard, in a
    deterministic pseudo-random order. ``grown_shard`` is the row's shard after adding ``added_shards`` shards. Rows are
    sharded by id, so duplicate texts can't cause skew. Duplicate rows share a shard but get separate slots.

    Texts are not truncated, and null text is treated as empty. Rows with a null id are dropped, extra columns are
    ignored regardless of name, and empty input returns no rows.
    """
    size = octet_length("text").cast("long") + _ID_BYTES
    records = select_texts(documents).select(
        "doc_id", size.alias("size"), _checksum(), shard_id(shards).alias("shard")
    )
    return _with_slots(materialize(records)).withColumn(
        "grown_shard", shard_id(shards + added_shards)
    )


def write_shards(documents: DataFrame, shards: int, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with the manifest ``slot`` and full row as ``document``."""
    valid_documents = documents.where(col("doc_id").isNotNull())
    records = valid_documents.select(
        col("doc_id").cast("long"),
        _checksum(),
        shard_id(shards).alias("shard"),
        struct("*").alias("document"),
    )
    _with_slots(records).select("shard", "slot", "document").write.partitionBy(
        "shard"
    ).parquet(path)
