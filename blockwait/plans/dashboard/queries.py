"""Dashboard aggregations and top-N rankings over the topic.

Index charts count *documents*, one per valid message. Market charts count *transactions*, deduplicated by hash to
the first valid message. Days and hours are derived from ``sent_at`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    substring_index,
    translate,
    when,
    xxhash64,
)

from blockwait.functions.instants import (
    HOUR,
    MINUTE,
    add_seconds,
    time_bucket_start,
    utc_date,
    format_utc_timestamp,
)
from blockwait.functions.quantities import price_band
from blockwait.jobs.activity import ActivitySketchStore
from blockwait.operators.components import connected_components
from blockwait.operators.joins import join_lookup
from blockwait.operators.messages import (
    POSITION_COLUMNS,
    deduplicate_by_hash,
    decode_valid_messages,
)
from blockwait.operators.ordered import compute_percentiles, top_n_per_group
from blockwait.plans.inputs import (
    fit_archive_model,
    create_replay_job,
    load_scored_messages,
)
from blockwait.session import materialize
from blockwait.sources.archive import Archive

# The sketch's error is at most (3.5 / this value) * total messages, well below the heavy-hitter threshold.
_MAX_TRACKED_RECIPIENTS = 8192
_HEAVY_HITTER_THRESHOLD = 0.0075


def wait_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate document count, gas price, ether, predicted wait and negative predictions per ten-minute bucket."""
    scored = load_scored_messages(Archive(spark, data_dir))
    return scored.groupBy(
        time_bucket_start("sent_at", 10 * MINUTE).alias("bucket_start")
    ).agg(
        count("*").alias("documents"),
        avg("gwei").alias("mean_gwei"),
        F.sum("ether").alias("total_ether"),
        avg("expected_time").alias("mean_expected_time"),
        F.min("expected_time").alias("min_expected_time"),
        F.max("expected_time").alias("max_expected_time"),
        count_if(col("expected_time") < 0).alias("negative_predictions"),
    )


def gas_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily distribution of documents by price band, with each band's mean predicted wait."""
    scored = load_scored_messages(Archive(spark, data_dir))
    histogram = scored.groupBy(
        utc_date("sent_at").alias("sent_date"),
        price_band(col("gwei")).alias("price_band"),
    ).agg(
        count("*").alias("documents"), avg("expected_time").alias("mean_expected_time")
    )
    day_window = Window.partitionBy("sent_date")
    day_total = F.sum("documents").over(day_window)
    return histogram.select(
        "sent_date",
        "price_band",
        "documents",
        (col("documents") / day_total).alias("day_share"),
        (F.sum("documents").over(day_window.orderBy("price_band")) / day_total).alias(
            "cumulative_share"
        ),
        "mean_expected_time",
    )


def hourly_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly gas-price percentiles and the hour-over-hour change in the median."""
    transactions = deduplicate_by_hash(
        decode_valid_messages(Archive(spark, data_dir).messages), "gas_price_wei"
    )
    transactions = transactions.withColumn(
        "hour_start", time_bucket_start("sent_at", HOUR)
    )
    percentiles = {f"p{percentile}_wei": percentile for percentile in (10, 50, 90, 99)}
    hourly = materialize(
        compute_percentiles(
            transactions,
            ["hour_start"],
            "gas_price_wei",
            percentiles,
            transactions=count("*"),
        )
    )
    previous_hour = hourly.select(
        add_seconds("hour_start", HOUR).alias("hour_start"),
        col("p50_wei").alias("p50_before"),
    )
    joined = hourly.join(previous_hour, "hour_start", "left")
    return joined.withColumn(
        "median_change_wei", col("p50_wei") - col("p50_before")
    ).drop("p50_before")


def top_addresses(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return each day's top senders and recipients by transaction count, with total ether and mean predicted wait."""
    archive = Archive(spark, data_dir)
    transactions = deduplicate_by_hash(
        decode_valid_messages(archive.messages),
        "from_address",
        "to_address",
        "ether",
        "gwei",
    )
    address_by_role = create_map(
        lit("sender"), lower("from_address"), lit("recipient"), lower("to_address")
    )
    exploded = transactions.select(
        utc_date("sent_at").alias("sent_date"),
        explode(address_by_role).alias("address_role", "address"),
        "ether",
        "gwei",
    )
    totals = (
        exploded.where(col("address").isNotNull())
        .groupBy("sent_date", "address_role", "address")
        .agg(
            count("*").alias("transactions"),
            F.sum("ether").alias("total_ether"),
            fit_archive_model(archive).predict(avg("gwei")).alias("mean_expected_time"),
        )
    )
    ranked = top_n_per_group(
        totals, ["sent_date", "address_role"], [desc("transactions"), "address"], top_n
    )
    return ranked.select(
        "sent_date",
        "address_role",
        "place",
        "address",
        "transactions",
        "total_ether",
        "mean_expected_time",
    )


def largest_pending_transfers(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each hour's largest pending transfers, with their predicted wait."""
    archive = Archive(spark, data_dir)
    is_pending = col("block_hash").isNull().alias("is_pending")
    transactions = deduplicate_by_hash(
        decode_valid_messages(archive.messages, raw=["block_hash"]),
        is_pending,
        "value_wei",
        "gwei",
    )
    transfers = transactions.where("is_pending and value_wei > 0").withColumn(
        "hour_start", time_bucket_start("sent_at", HOUR)
    )
    ranked = top_n_per_group(
        transfers, ["hour_start"], [desc("value_wei"), "tx_hash"], top_n
    )
    return fit_archive_model(archive).score(
        ranked.select("hour_start", "place", "tx_hash", "value_wei", "gwei")
    )


def _with_totals(df: DataFrame) -> DataFrame:
    for column in ("sent_day", "tx_kind"):
        df = df.withColumn(column, explode(array(column, lit("all"))))
    return df


def transaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfers, contract calls and contract creations per day, with totals labeled ``all``."""
    tx_kind = (
        when(col("to_address").isNull(), "creation")
        .when(length("tx_input") > 2, "call")
        .otherwise("transfer")
    )
    transactions = deduplicate_by_hash(
        decode_valid_messages(
            Archive(spark, data_dir).messages, strings=["tx_input", "block_hash"]
        ),
        tx_kind.alias("tx_kind"),
        lower("from_address").alias("sender"),
        col("block_hash").isNotNull().alias("is_mined"),
        "gwei",
    )
    sent_day = utc_date("sent_at").cast("string").alias("sent_day")
    transactions = materialize(
        transactions.select(sent_day, "tx_kind", "sender", "is_mined", "gwei")
    )

    group_keys = ["sent_day", "tx_kind"]
    sender_counts = (
        _with_totals(transactions)
        .groupBy(*group_keys)
        .agg(count_distinct("sender").alias("senders"))
    )
    price_counts = transactions.groupBy(*group_keys, "gwei").agg(
        count("*").alias("sent"), count_if("is_mined").alias("mined")
    )
    count_aggs = {"transactions": F.sum("sent"), "already_mined": F.sum("mined")}
    medians = compute_percentiles(
        _with_totals(price_counts),
        group_keys,
        "gwei",
        {"median_gwei": 50},
        col("sent"),
        **count_aggs,
    )
    return medians.join(sender_counts, group_keys).select(
        *group_keys, "transactions", "senders", "already_mined", "median_gwei"
    )


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address that sent or received ether to its connected component in the transfer graph."""
    transfers = decode_valid_messages(Archive(spark, data_dir).messages).where(
        "value_wei > 0"
    )
    edges = transfers.select(
        lower("from_address").alias("a"), lower("to_address").alias("b")
    ).dropna()
    components = connected_components(edges)
    with_sizes = join_lookup(
        components, components.groupBy("leader").count(), ["leader"]
    )
    return with_sizes.selectExpr(
        "node as address", "leader as cluster_address", "count as cluster_size"
    )


def approx_active_addresses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct transactions, senders and recipients per hour, per day and overall from hourly sketches."""
    job = create_replay_job(spark, work_dir)
    sketch_store = ActivitySketchStore(job.folder / "activity")
    valid_messages = decode_valid_messages(
        Archive(spark, data_dir).stream("topic_messages")
    )
    job.start(
        valid_messages.select("sent_at", "tx_hash", "from_address", "to_address"),
        sketch_store.add,
    ).awaitTermination()
    hour = translate(
        substring_index(format_utc_timestamp("hour_start"), ":", 1), "T", " "
    )
    day = utc_date("hour_start").cast("string")
    hourly, daily = (
        sketch_store.estimate(period.alias("time_range")) for period in (hour, day)
    )
    return hourly.unionByName(daily).unionByName(
        sketch_store.estimate().withColumn("time_range", lit("all"))
    )


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients of roughly 1% or more of all messages, using a frequent-items sketch to avoid a shuffle."""
    recipients = decode_valid_messages(Archive(spark, data_dir).messages).select(
        lower("to_address").alias("recipient")
    )
    top_k = call_function(
        "approx_top_k",
        "recipient",
        lit(int(2 / _HEAVY_HITTER_THRESHOLD)),
        lit(_MAX_TRACKED_RECIPIENTS),
    )
    summary = recipients.dropna().agg(
        top_k.alias("top"), count("*").alias("total_messages")
    )
    candidates = summary.select(
        inline("top").alias("recipient", "estimated_messages"), "total_messages"
    )
    return candidates.where(
        col("estimated_messages") >= _HEAVY_HITTER_THRESHOLD * col("total_messages")
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, samples_per_band: int = 100
) -> DataFrame:
    """Return a deterministic sample of documents, uniform within each price band and weighted by inverse sample rate."""
    archive = Archive(spark, data_dir)
    band = price_band(col("gwei")).alias("price_band")
    documents = materialize(
        decode_valid_messages(archive.messages).select(*POSITION_COLUMNS, band, "gwei")
    )
    sampled = top_n_per_group(
        documents,
        ["price_band"],
        [xxhash64(*POSITION_COLUMNS), *POSITION_COLUMNS],
        samples_per_band,
    )
    weights = documents.groupBy("price_band").agg(
        greatest(count("*") / samples_per_band, lit(1.0)).alias("weight")
    )
    scored = fit_archive_model(archive).score(sampled.join(weights, "price_band"))
    return scored.select(
        *POSITION_COLUMNS, "price_band", "gwei", "expected_time", "weight"
    )
