-- Uses: announced, bodies
WITH latencies AS (
    SELECT first_seen, (epoch_us(first_sent) - epoch_us(first_seen)) / 1e6 AS latency
    FROM (SELECT tx_hash, min(received_at) AS first_seen FROM announced GROUP BY tx_hash)
    LEFT JOIN (SELECT tx_hash, min(sent_at) AS first_sent FROM bodies GROUP BY tx_hash) USING (tx_hash)
)
SELECT date_trunc('hour', first_seen) AS hour_start, count(*) AS hashes, count(latency) AS published,
    quantile_disc(latency, 0.5) AS p50_seconds, quantile_disc(latency, 0.95) AS p95_seconds, max(latency) AS max_seconds
FROM latencies
GROUP BY hour_start
