"""Detect replacement transactions and classify pending transactions by nonce.

A sender's transactions are mined in nonce order, at most one per nonce. The data may be heavily skewed towards one
sender or even one nonce, so no window here processes an entire sender or nonce as a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from blockwait.functions.quantities import decode_long
from blockwait.operators.joins import join_lookup
from blockwait.operators.messages import (
    SEND_ORDER,
    deduplicate_by_hash,
    decode_valid_messages,
)
from blockwait.operators.ordered import (
    running_last,
    running_min,
    running_count,
    with_running_aggregates,
)
from blockwait.session import materialize


def find_replacements(messages: DataFrame) -> DataFrame:
    """Return the transactions on the topic that reuse the ``sender`` and ``nonce`` of an earlier transaction.

    Each row includes the ``attempt`` number, ``price`` in wei, ``previous_hash`` and ``previous_price``.
    """
    transactions = deduplicate_by_hash(
        decode_valid_messages(messages, raw=["nonce"]),
        lower("from_address").alias("sender"),
        decode_long(col("nonce")).alias("nonce"),
        col("gas_price_wei").alias("price"),
    )
    attempts = with_running_aggregates(
        transactions.dropna(subset=["sender", "nonce"]),
        ["sender", "nonce"],
        SEND_ORDER,
        earlier=running_count(),
        previous_hash=running_last(col("tx_hash")),
        previous_price=running_last(col("price")),
    )
    return (
        attempts.where("earlier > 0")
        .withColumn("attempt", (col("earlier") + 1).cast("int"))
        .drop("earlier")
    )


def classify_queue_states(transactions: DataFrame) -> DataFrame:
    """Assign a ``queue_state`` of next, blocked or superseded to each unmined transaction known to the node.

    For blocked transactions, ``nonces_ahead`` counts the sender's earlier pending nonces. ``bottleneck_wei`` is the
    minimum of the highest gas price offered for each of those nonces, which limits how soon the transaction is mined.
    """
    decoded = transactions.select(
        "tx_hash",
        lower("from_address").alias("sender"),
        decode_long(col("nonce")).alias("nonce"),
        decode_long(col("gas_price")).alias("price"),
        col("block_hash").isNotNull().alias("is_mined"),
    ).dropna()
    unmined = materialize(decoded.where("not is_mined").drop("is_mined").distinct())
    max_mined_nonces = (
        decoded.where("is_mined")
        .groupBy("sender")
        .agg(F.max("nonce").alias("mined_up_to"))
    )

    nonce_prices = unmined.groupBy("sender", "nonce").agg(
        F.max("price").alias("best_price")
    )
    pending_nonces = join_lookup(
        nonce_prices, max_mined_nonces, ["sender"], "left"
    ).where("mined_up_to is null or nonce > mined_up_to")
    queues = with_running_aggregates(
        pending_nonces,
        ["sender"],
        ["nonce"],
        ahead=running_count(),
        worst=running_min(col("best_price")),
    )

    nonces_ahead = col("ahead")
    queue_state = (
        when(nonces_ahead.isNull(), "superseded")
        .when(nonces_ahead > 0, "blocked")
        .otherwise("next")
    )
    return join_lookup(
        unmined,
        queues.select("sender", "nonce", nonces_ahead, "worst"),
        ["sender", "nonce"],
        "left",
    ).select(
        "tx_hash",
        "sender",
        "nonce",
        queue_state.alias("queue_state"),
        when(nonces_ahead > 0, nonces_ahead).alias("nonces_ahead"),
        col("worst").alias("bottleneck_wei"),
    )
