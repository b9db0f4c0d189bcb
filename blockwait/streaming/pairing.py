"""Join a stream of records to a stream of keyed updates, regardless of arrival order or lateness.

Spark's stream-stream join keeps four state entries that each repeat the key. Here each key has a single entry holding
its buffered records and minimum update. Only records with a hot key are stored separately, in one entry per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

# Maximum number of state entries that a hot key's rows are distributed across.
_NUM_SALTS = 1024

# Count keys by hash bucket to bound the size of the aggregation.
_NUM_HASH_BUCKETS = 16 * _NUM_SALTS

# Spark rejects chained aggregations unless its correctness check is disabled. That is safe here: no watermark drops
# late rows, and a re-emitted minimum can only have decreased, so no retractions are needed.
CHAINED_STATE_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def salt_hot_keys(batch: DataFrame, row_count: int, key: str) -> Column:
    """Return a salt for rows whose key occurs more than ``row_count / _NUM_SALTS`` times, and null for most others.

    This caps a key's unsalted rows at ``1 / _NUM_SALTS`` of all rows, regardless of the number or size of batches.
    """
    bucket_sql = f"pmod(xxhash64(`{key}`), {_NUM_HASH_BUCKETS})"
    counts = batch.dropna(subset=[key]).groupBy(expr(bucket_sql)).count()
    hot_ids = ", ".join(
        str(bucket)
        for bucket, _ in counts.where(col("count") * _NUM_SALTS > row_count).collect()
    )
    is_hot = expr(f"{bucket_sql} in ({hot_ids})") if hot_ids else lit(False)
    return when(is_hot, pmod(xxhash64(*batch.columns), lit(_NUM_SALTS)))


def _join_min_update(records: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    """Join each record to the minimum update for its key, re-emitting it whenever a smaller update arrives."""
    batch_time = current_timestamp()

    def pack_payload(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            struct(*df.drop(*keys).columns, batch_time.alias("arrival")).alias(name),
        )

    combined = pack_payload(records, "row").unionByName(
        pack_payload(updates, "news"), allowMissingColumns=True
    )
    state = combined.groupBy(*keys).agg(
        collect_list("row").alias("rows"), F.min("news").alias("news")
    )
    pairs = state.where(col("news").isNotNull()).select(
        *keys, explode("rows").alias("row"), "news"
    )
    is_new = (col("row.arrival") == batch_time) | (col("news.arrival") == batch_time)
    return pairs.where(is_new).select(*keys, "row.*", "news.*").drop("arrival")


def route_updates(records: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    """Fan out each key's minimum update to every record with a null ``salt``, and once to each salt in use.

    Write the result in update mode, then pass it to :func:`join_routed_updates` in a downstream query.
    """
    salts = records.where("salt is not null").select(*keys, "salt").dropDuplicates()
    return _join_min_update(
        records.where("salt is null").unionByName(salts, allowMissingColumns=True),
        updates,
        *keys,
    )


def join_routed_updates(
    records: DataFrame, routed_updates: DataFrame, *keys: str
) -> DataFrame:
    """Return salted and unsalted records with their key's minimum update, re-emitting when a smaller one arrives."""
    salted_updates = routed_updates.where("salt is not null").drop(
        *records.drop(*keys, "salt").columns
    )
    salted_matches = _join_min_update(
        records.where("salt is not null"), salted_updates, *keys, "salt"
    )
    return routed_updates.where("salt is null").unionByName(salted_matches).drop("salt")
