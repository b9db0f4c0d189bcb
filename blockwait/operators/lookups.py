"""Resolve announced hashes against the transactions reported by the node."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blockwait.operators.joins import salted_join
from blockwait.operators.messages import transaction_json


def resolve_transactions(
    materialized_df: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Join each row to its transaction on ``tx_hash``, adding the transaction's JSON as ``msg_value``.

    ``transactions`` must have one row per hash. Unmatched rows are dropped and duplicate lookups each produce a row.
    """
    return salted_join(materialized_df, transactions, ["tx_hash"]).select(
        *materialized_df.columns, transaction_json().alias("msg_value")
    )
