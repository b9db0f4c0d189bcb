"""Audit gas snapshots, the node feed and the topic for malformed, missing, duplicate or late records.

Audits that compare two sources union them and aggregate by hash. This combines duplicates before the shuffle and
avoids a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    sha2,
    struct,
    try_divide,
    when,
)

from blockwait.functions.instants import (
    HOUR,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from blockwait.functions.json_values import json_type
from blockwait.operators.frames import announcements, parse_frames, sightings
from blockwait.operators.gas_tables import FETCH_ORDER, health, is_usable, with_elements
from blockwait.operators.messages import extract_message_hashes
from blockwait.operators.ordered import (
    running_last,
    running_max,
    compute_percentiles,
    with_running_aggregates,
)
from blockwait.operators.parsing import with_parsed_json
from blockwait.sources.archive import Archive
from blockwait.sources.schemas import TRANSACTION_FIELDS


def gas_snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's health and size, and whether it is unchanged from the previous snapshot."""
    # Compare payloads by SHA-256 digest to keep rows small during the sort.
    checked_df = with_elements(Archive(spark, data_dir).snapshots).select(
        *FETCH_ORDER,
        health().alias("health"),
        array_size("elements").alias("size"),
        coalesce(array_size(F.filter("elements", is_usable)), lit(0)).alias(
            "valid_entries"
        ),
        coalesce(sha2("payload", 256), lit("")).alias("digest"),
    )
    lagged_df = with_running_aggregates(
        checked_df, [], FETCH_ORDER, digest_before=running_last(col("digest"))
    )
    unchanged = (col("health") != "missing") & col("digest").eqNullSafe(
        col("digest_before")
    )
    return lagged_df.select(
        "snapshot_id",
        "health",
        col("size").alias("elements"),
        "valid_entries",
        unchanged.alias("unchanged"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count and first and last send times for each top-level field and JSON type."""
    parsed_df = with_parsed_json(
        Archive(spark, data_dir).messages, "body", "msg_value", "map<string,variant>"
    )
    fields_df = parsed_df.select(
        "sent_at", explode("body").alias("member_name", "value")
    )
    report_df = fields_df.groupBy(
        "member_name", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("messages"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return report_df.withColumn(
        "expected", col("member_name").isin(*TRANSACTION_FIELDS.values())
    )


def connection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count announcements, transaction replies, lookup misses and errors per connection."""
    frames_df = parse_frames(Archive(spark, data_dir).frames)
    funnel_df = frames_df.groupBy("connection_id").agg(
        count("*").alias("frames"),
        count("announced_hash").alias("announcements"),
        count_distinct("announced_hash").alias("distinct_hashes"),
        count_if("is_reply").alias("transactions"),
        count_if("is_miss").alias("misses"),
        count_if(col("frame_class") == "error").alias("errors"),
        count_if(col("frame_class") == "malformed").alias("malformed"),
    )
    return funnel_df.withColumn(
        "miss_rate", try_divide("misses", col("misses") + col("transactions"))
    )


def unresolved_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find announced hashes with no reply, and flag those that a lookup retry would recover."""
    archive = Archive(spark, data_dir)
    known_df = archive.transactions.select("tx_hash", lit(True).alias("is_known"))
    announced_at = when(~col("is_reply"), col("received_at"))
    by_hash = (
        sightings(archive.frames)
        .unionByName(known_df, allowMissingColumns=True)
        .groupBy("tx_hash")
    )
    summary_df = by_hash.agg(
        count(announced_at).alias("announcements"),
        F.min(announced_at).alias("first_seen"),
        F.max(announced_at).alias("last_seen"),
        (count("is_known") > 0).alias("recoverable"),
        count_if("is_reply").alias("replies"),
    )
    return summary_df.where("announcements > 0 and replies = 0").drop("replies")


def repeated_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes announced (and therefore scored) more than once, with the connection that received each first."""
    first = F.min(struct("received_at", "frame_id", "connection_id"))
    by_hash = announcements(Archive(spark, data_dir).frames).groupBy("tx_hash")
    return by_hash.agg(
        count("*").alias("announcements"),
        count_distinct("connection_id").alias("connections"),
        first["connection_id"].alias("first_connection_id"),
        first["received_at"].alias("first_seen"),
        seconds_between(first["received_at"], F.max("received_at")).alias(
            "spread_seconds"
        ),
    ).where("announcements > 1")


def reconcile_replies_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashes whose topic message count differs from their node reply count."""
    archive = Archive(spark, data_dir)
    replies_df = sightings(archive.frames).where("is_reply")
    combined_df = replies_df.unionByName(
        extract_message_hashes(archive.messages), allowMissingColumns=True
    )
    counts_df = combined_df.groupBy("tx_hash").agg(
        count("received_at").alias("replies"), count("sent_at").alias("messages")
    )
    replies = col("replies")
    messages = col("messages")
    finding = (
        when(messages == 0, "lost")
        .when(replies == 0, "unexpected")
        .when(messages < replies, "short")
    )
    return counts_df.where(replies != messages).withColumn(
        "finding", finding.otherwise("duplicated")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets and messages with out-of-order timestamps per topic partition."""
    offset = col("msg_offset")
    running_max_df = with_running_aggregates(
        Archive(spark, data_dir).messages.select("topic_partition", offset, "sent_at"),
        ["topic_partition"],
        ["msg_offset"],
        offset_before=running_max(offset),
        latest_before=running_max(col("sent_at")),
    )
    lateness = greatest(seconds_between("sent_at", "latest_before"), lit(0.0))
    return running_max_df.groupBy("topic_partition").agg(
        count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) - count("*") + 1).alias("missing_offsets"),
        count_if(offset > col("offset_before") + 1).alias("gaps"),
        count_if(lateness > 0).alias("late_messages"),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many hashes were published to the topic and their latency in seconds, by hour of first announcement."""
    archive = Archive(spark, data_dir)
    combined_df = announcements(archive.frames).unionByName(
        extract_message_hashes(archive.messages), allowMissingColumns=True
    )
    first_seen_df = combined_df.groupBy("tx_hash").agg(
        F.min("received_at").alias("announced"), F.min("sent_at").alias("sent")
    )
    latencies_df = first_seen_df.where(col("announced").isNotNull()).select(
        time_bucket_start("announced", HOUR).alias("hour_start"),
        seconds_between("announced", "sent").alias("latency"),
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    return compute_percentiles(
        latencies_df,
        ["hour_start"],
        "latency",
        percentiles,
        hashes=count("*"),
        published=count("latency"),
    )


def feed_silences(
    spark: SparkSession, data_dir: str, longer_than_seconds: int = 60
) -> DataFrame:
    """Find gaps in the feed during which no connection received an announcement."""
    # A qualifying gap can't fit within one bucket, so only each bucket's first and last announcements are needed.
    by_bucket = announcements(Archive(spark, data_dir).frames).groupBy(
        time_bucket_index("received_at", longer_than_seconds)
    )
    bounds_df = by_bucket.agg(
        F.min("received_at").alias("silence_end"),
        F.max("received_at").alias("last_heard"),
    )
    gaps_df = with_running_aggregates(
        bounds_df.select("silence_end", "last_heard"),
        [],
        ["silence_end"],
        silence_start=running_max(col("last_heard")),
    )
    gap_seconds = seconds_between("silence_start", "silence_end")
    long_gaps_df = gaps_df.where(gap_seconds > longer_than_seconds)
    return long_gaps_df.select(
        "silence_start", "silence_end", gap_seconds.alias("silence_seconds")
    )
