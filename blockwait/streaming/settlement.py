"""Track each prediction's status in the index: mined, replaced by a transaction with the same nonce, or pending.

Each message has two join keys, called *claims*: its transaction hash and its sender's nonce. A transaction included in
a known block settles both of its own claims. The pipeline is four streaming queries linked by narrow tables:

1. ``collect`` scores the messages, ingests the node's transactions, and salts the hot keys of both.
2. ``confirm`` joins the transactions to their blocks.
3. ``match`` joins the messages to the confirmed transactions on ``claim``.
4. ``index`` selects the highest-priority settlement for each message and upserts its document.

Both sides of each join stay in Spark state indefinitely, so arrival order doesn't matter and a new block only touches
the documents it settles. Hashes and addresses make up most of that state, so they are stored as binary.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    startswith,
    struct,
    substr,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from blockwait.functions.quantities import decode_long
from blockwait.models.wait_model import WaitModel
from blockwait.operators.messages import POSITION_COLUMNS, decode_valid_messages
from blockwait.sources.folders import BatchTable, UpsertTable
from blockwait.sources.storage import Location
from blockwait.streaming.job import BatchWriter, Job
from blockwait.streaming.pairing import (
    CHAINED_STATE_CONF,
    route_updates,
    join_routed_updates,
    salt_hot_keys,
)

# The first byte of an encoded key is a type tag that identifies the payload format.
_HEX, _TEXT, _NONCE = b"\x00", b"\x01", b"\x02"

_POSITION_SCHEMA = "topic_partition bigint, msg_offset bigint"
_TRANSACTION_SCHEMA = "tx_hash binary, sender_nonce binary"
_SCORED_SCHEMA = f"{_POSITION_SCHEMA}, {_TRANSACTION_SCHEMA}, expected_time double, sent_at timestamp, hash_salt bigint, nonce_salt bigint"
_BLOCK_INCLUSION_SCHEMA = f"{_TRANSACTION_SCHEMA}, block_hash binary, salt bigint"
_SETTLEMENT_SCHEMA = (
    f"{_POSITION_SCHEMA}, claim binary, salt bigint, settled_at timestamp, rival string"
)
_SETTLEMENT_DOCUMENT_SCHEMA = (
    f"{_POSITION_SCHEMA}, tx_hash string, expected_time double, "
    "fate string, settled_by string, settled_at timestamp, remaining_seconds double"
)


def _encode_key(text: Column) -> Column:
    """Losslessly encode a string as a binary key. Lowercase hashes and addresses shrink to half their length."""
    raw_bytes = unhex(substr(text, lit(3)))
    is_hex = text == concat(lit("0x"), lower(F.hex(raw_bytes)))
    return when(is_hex, concat(lit(_HEX), raw_bytes)).otherwise(
        concat(lit(_TEXT), text.cast("binary"))
    )


def _decode_key(encoded_key: Column) -> Column:
    """Decode a key produced by :func:`_encode_key` back to the original string."""
    payload = substr(encoded_key, lit(2))
    as_hex = concat(lit("0x"), lower(F.hex(payload)))
    return when(startswith(encoded_key, lit(_HEX)), as_hex).otherwise(
        payload.cast("string")
    )


def _sender_nonce_key() -> Column:
    """Build the composite sender and nonce join key. Null unless the row has both a sender and a valid nonce."""
    nonce = decode_long(col("nonce")).cast("string").cast("binary")
    return concat(
        lit(_NONCE), nonce, lit(b":"), _encode_key(lower("from_address"))
    ).alias("sender_nonce")


def _explode_claims(df: DataFrame) -> DataFrame:
    """Explode ``tx_hash`` and ``sender_nonce`` into one row per non-null ``claim``."""
    return df.withColumn("claim", explode(array("tx_hash", "sender_nonce"))).dropna(
        subset=["claim"]
    )


def _is_nonce_claim() -> Column:
    """Check whether ``claim`` is a nonce key. A message that matches only on this key was replaced."""
    return startswith("claim", lit(_NONCE))


class Settlement:
    """Maintains an index in the ``table`` directory with one document per valid message, updated as blocks arrive.

    Blocks on abandoned forks are included. A mined status takes precedence over a replaced one. If there are several
    replacements, the earliest is used, with ties broken by the lowest hash.
    """

    def __init__(self, table: Location, job: Job):
        self._job = job
        self._scored = BatchTable(job.folder / "scored", _SCORED_SCHEMA)
        self._placed = BatchTable(job.folder / "placed", _BLOCK_INCLUSION_SCHEMA)
        self._settled = BatchTable(
            job.folder / "settled", f"{_BLOCK_INCLUSION_SCHEMA}, mined_at timestamp"
        )
        self._verdicts = BatchTable(job.folder / "verdicts", _SETTLEMENT_SCHEMA)
        self._documents = UpsertTable(
            table, _SETTLEMENT_DOCUMENT_SCHEMA, POSITION_COLUMNS
        )

    def start(
        self,
        messages: DataFrame,
        transactions: DataFrame,
        blocks: DataFrame,
        model: WaitModel,
    ) -> list[StreamingQuery]:
        """Start the four streaming queries. In catch-up mode, each runs to completion before the next starts."""
        start_collect = partial(self._collect, messages, transactions, model)
        queries = []
        for start_stage in (
            start_collect,
            partial(self._confirm, blocks),
            self._match,
            self._index,
        ):
            queries.append(start_stage())
            if self._job.catch_up:
                queries[-1].awaitTermination()
        return queries

    def read(self) -> DataFrame:
        """Return the documents. ``settled_by``, ``settled_at`` and ``remaining_seconds`` are null while pending."""
        return self._documents.read()

    def _start(
        self, stage: str, stream: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        default_conf = {**self._job.compact_state(), **CHAINED_STATE_CONF}
        return self._job.stage(stage).start_stateful(
            stream, write_batch, "update", default_conf
        )

    def _collect(
        self, messages: DataFrame, transactions: DataFrame, model: WaitModel
    ) -> StreamingQuery:
        tx_hash, block_hash = (
            _encode_key(col(name)).alias(name) for name in ("tx_hash", "block_hash")
        )
        scored_df = model.score(decode_valid_messages(messages, raw=["nonce"]))
        scored_df = scored_df.select(
            *POSITION_COLUMNS, tx_hash, _sender_nonce_key(), "expected_time", "sent_at"
        )
        included_df = transactions.dropna(subset=["block_hash"]).select(
            tx_hash, _sender_nonce_key(), block_hash
        )

        def write_batch(batch_df: DataFrame, label: str) -> None:
            message_count, transaction_count = batch_df.agg(
                count("sent_at"), count("block_hash")
            ).first()
            if message_count:
                df = batch_df.dropna(subset=["sent_at"])
                hash_salt, nonce_salt = (
                    salt_hot_keys(df, message_count, key)
                    for key in ("tx_hash", "sender_nonce")
                )
                self._scored.append(
                    df.withColumns({"hash_salt": hash_salt, "nonce_salt": nonce_salt}),
                    label,
                )
            if transaction_count:
                df = batch_df.dropna(subset=["block_hash"])
                salt = salt_hot_keys(df, transaction_count, "block_hash")
                self._placed.append(df.withColumn("salt", salt), label)

        return self._start(
            "collect",
            scored_df.unionByName(included_df, allowMissingColumns=True),
            write_batch,
        )

    def _confirm(self, blocks: DataFrame) -> StreamingQuery:
        mined_df = blocks.select(
            _encode_key(col("block_hash")).alias("block_hash"), "mined_at"
        ).dropna()
        return self._start(
            "confirm",
            route_updates(self._placed.stream(), mined_df, "block_hash"),
            self._settled.append,
        )

    def _claims(self) -> DataFrame:
        salt = when(_is_nonce_claim(), col("nonce_salt")).otherwise(col("hash_salt"))
        return _explode_claims(self._scored.stream()).select(
            "claim", *POSITION_COLUMNS, salt.alias("salt")
        )

    def _match(self) -> StreamingQuery:
        confirmed_df = join_routed_updates(
            self._placed.stream(), self._settled.stream(), "block_hash"
        )
        # Ties between replacements are broken by hash string. Hash claims already identify their transaction.
        replacement_hash = when(_is_nonce_claim(), _decode_key(col("tx_hash"))).alias(
            "rival"
        )
        settled_df = _explode_claims(confirmed_df).select(
            "claim", col("mined_at").alias("settled_at"), replacement_hash
        )
        return self._start(
            "match",
            route_updates(self._claims(), settled_df, "claim"),
            self._verdicts.append,
        )

    def _index(self) -> StreamingQuery:
        position = struct(*POSITION_COLUMNS).alias("position")
        message = struct(
            _decode_key(col("tx_hash")).alias("tx_hash"), "expected_time", "sent_at"
        ).alias("message")
        status = when(_is_nonce_claim(), "replaced").otherwise("mined")
        settled_by = when(_is_nonce_claim(), col("rival")).otherwise(
            _decode_key(col("claim"))
        )
        settlement = struct(
            status.alias("fate"), "settled_at", settled_by.alias("settled_by")
        ).alias("verdict")
        matched_df = join_routed_updates(
            self._claims(), self._verdicts.stream(), "claim"
        )
        events = self._scored.stream().select(position, message)
        events = events.unionByName(
            matched_df.select(position, settlement), allowMissingColumns=True
        )
        # min() selects the highest-priority settlement because "mined" sorts before "replaced".
        resolved_df = events.groupBy("position").agg(
            F.min("message").alias("message"), F.min("verdict").alias("verdict")
        )
        documents = resolved_df.where(col("message").isNotNull()).select(
            "position.*", "message.*", "verdict.*"
        )
        remaining_seconds = (unix_micros("settled_at") - unix_micros("sent_at")) / 1e6
        documents = documents.withColumn("remaining_seconds", remaining_seconds).fillna(
            {"fate": "pending"}
        )
        return self._start("index", documents, self._documents.upsert)
