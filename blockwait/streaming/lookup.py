"""Look up announced hashes in the node's transaction table, scanning the table only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from blockwait.operators.lookups import resolve_transactions
from blockwait.sources.topics import Topic
from blockwait.streaming.job import LARGE_STATE_CONF, Job


def start_lookups(
    due: DataFrame, transactions: DataFrame, topic: Topic, job: Job
) -> StreamingQuery:
    """Publish the transaction for each row of the ``due`` stream (``frame_id``, ``tx_hash``, ``due_at``).

    ``transactions`` is also a stream and must read all available files in one trigger. Each file is loaded into the
    state store on arrival, so a batch's cost depends only on its own hashes. Hashes unknown at lookup time are skipped.
    """
    batch_time = current_timestamp()
    records = transactions.select(
        "tx_hash", struct(batch_time.alias("read_at"), "*").alias("report")
    )
    requests = due.select("tx_hash", batch_time.alias("asked_at"))
    by_hash = records.unionByName(requests, allowMissingColumns=True).groupBy("tx_hash")
    latest = by_hash.agg(
        F.max("report").alias("report"), F.max("asked_at").alias("asked_at")
    )
    results = latest.where(
        col("report").isNotNull() & (col("asked_at") == batch_time)
    ).select("report")

    def publish(batch: DataFrame, label: str) -> None:
        is_result = col("report").isNotNull()
        resolved = resolve_transactions(
            batch.where(~is_result).drop("report"),
            batch.where(is_result).select("report.*"),
        )
        topic.publish(resolved.withColumnRenamed("due_at", "sent_at"), label)

    return job.start_stateful(
        results.unionByName(due, allowMissingColumns=True),
        publish,
        "update",
        LARGE_STATE_CONF,
    )
