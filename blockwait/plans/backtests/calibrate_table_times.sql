-- Uses: waits, entries, timeline
WITH current_tables AS (
    SELECT w.*, snapshot_id FROM waits w ASOF JOIN timeline ON first_seen >= fetched_at
), prices AS (
    SELECT snapshot_id, x, avg(y) AS mean_y FROM entries GROUP BY ALL
), listed AS (
    SELECT tx_hash, price_band, wait_seconds, arg_max(mean_y, x) AS table_time
    FROM current_tables c
    JOIN prices p ON p.snapshot_id = c.snapshot_id AND x <= gwei
    GROUP BY ALL
)
SELECT price_band, count(*) AS transactions,
    quantile_disc(wait_seconds / table_time, 0.25) AS p25_seconds_per_unit,
    quantile_disc(wait_seconds / table_time, 0.5) AS p50_seconds_per_unit,
    quantile_disc(wait_seconds / table_time, 0.75) AS p75_seconds_per_unit
FROM listed
WHERE table_time > 0
GROUP BY price_band
