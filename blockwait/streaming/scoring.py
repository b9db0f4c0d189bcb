"""Streaming jobs that score messages from the transaction topic and write them to the index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from blockwait.models.wait_model import Scorer, WaitModel
from blockwait.operators.documents import document_id, document_members
from blockwait.operators.messages import (
    POSITION_COLUMNS,
    SEND_ORDER,
    decode_messages,
    decode_valid_messages,
    with_units,
)
from blockwait.session import cached
from blockwait.sources.folders import UpsertTable
from blockwait.sources.indexes import Index, SearchIndex
from blockwait.streaming.job import LARGE_STATE_CONF, Job
from blockwait.streaming.previews import Previews, raw_line
from blockwait.streaming.rejects import Quarantine


class InvalidBatchError(ValueError):
    """Raised in strict mode when a batch contains a message that can't be scored."""


@dataclass(frozen=True)
class ScoringOptions:
    """Options for the scoring job.

    * ``strict``: fail on an invalid message instead of quarantining it. Nothing from that batch is written.
    * ``preview``: print each batch's first messages in abbreviated form and its first documents in full.
    * ``fractional_gwei``, ``legacy_ether``: see :func:`blockwait.operators.messages.with_units`.
    * ``clock``: the document timestamp. Defaults to the time the batch was first attempted.
    * ``extra_members``: additional message columns to include in each document.
    """

    strict: bool = False
    preview: bool = False
    fractional_gwei: bool = False
    legacy_ether: bool = False
    clock: datetime | None = None
    extra_members: Sequence[str] = ()


def start_scoring(
    messages: DataFrame,
    model: Scorer,
    index: Index,
    job: Job,
    options: ScoringOptions = ScoringOptions(),
) -> StreamingQuery:
    """Append one document per valid message to the index. Batches with no valid messages skip indexing and preview."""
    decoded_df = with_units(
        decode_messages(messages), options.fractional_gwei, options.legacy_ether
    )
    # Fill null prices: invalid messages also pass through the model, and MLlib stages reject nulls.
    decoded_df = decoded_df.withColumns(
        {"gwei": coalesce("gwei", lit(0)), "raw_line": raw_line()}
    )
    document = struct(*document_members(options.clock), *options.extra_members).alias(
        "document"
    )
    columns = [*Quarantine.columns(), document, document_id(messages, job.identity())]
    scored_df = model.score(decoded_df).select(
        *columns, *(["raw_line"] if options.preview else [])
    )
    quarantine = Quarantine(job)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            total_count, invalid_count = batch_df.agg(
                count("*"), count("reason")
            ).first()
            if invalid_count and options.strict:
                raise InvalidBatchError(
                    _describe_invalid_batch(batch_df, invalid_count)
                )
            if invalid_count:
                quarantine.append(batch_df, label)
            if total_count > invalid_count:
                valid_df = batch_df.where(col("reason").isNull())
                if options.preview:
                    Previews(job).show(valid_df, label)
                index.append(valid_df.select("document.*", "document_id"), label)

    return job.start(scored_df, write_batch)


def _describe_invalid_batch(batch_df: DataFrame, invalid_count: int) -> str:
    first = (
        batch_df.where(col("reason").isNotNull())
        .select(*POSITION_COLUMNS, "reason")
        .orderBy(*POSITION_COLUMNS)
        .first()
    )
    position = f"offset {first.msg_offset} of partition {first.topic_partition}"
    return f"{invalid_count} message(s) of the batch can't be scored; the first is {first.reason} at {position}."


def start_deduplicated_scoring(
    messages: DataFrame, model: WaitModel, index: Index, job: Job
) -> StreamingQuery:
    """Deduplicate by hash and append a document, with partition and offset, for each hash's first valid message.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation combines them
    before the shuffle. A hash is new if and only if all its messages so far have the current batch's timestamp.
    """
    message = struct(*SEND_ORDER, "from_address", "to_address", "ether", "gwei")
    deduplicated_df = (
        decode_valid_messages(messages)
        .withColumn("batch_time", current_timestamp())
        .groupBy("tx_hash")
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            F.min(message).alias("first"),
        )
    )
    scored_df = model.score(
        deduplicated_df.where("is_new").select("tx_hash", "first.*")
    )
    documents = scored_df.select(
        *document_members(), *POSITION_COLUMNS, document_id(scored_df, job.identity())
    )
    return job.start_stateful(documents, index.append, "update", LARGE_STATE_CONF)


def start_upserting(
    messages: DataFrame, model: WaitModel, index: UpsertTable | SearchIndex, job: Job
) -> StreamingQuery:
    """Score the latest message for each hash and upsert it into the index, regardless of arrival order.

    The running aggregate is kept in Spark state, so a batch's cost depends only on the hashes it contains and the
    index is never read.
    """
    latest_df = (
        decode_valid_messages(messages)
        .groupBy("tx_hash")
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            count("*").alias("messages"),
            F.max(
                struct(*SEND_ORDER, "ether", col("gwei").cast("double").alias("gwei"))
            ).alias("latest"),
        )
        .select("tx_hash", "first_sent_at", "messages", "latest.*")
        .withColumnRenamed("sent_at", "last_sent_at")
    )
    return job.start_stateful(
        model.score(latest_df), index.upsert, "update", LARGE_STATE_CONF
    )
