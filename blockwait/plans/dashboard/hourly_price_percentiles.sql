-- Uses: firsts
WITH hours AS (
    SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS transactions,
        quantile_disc(gas_price_wei, 0.1) AS p10_wei, quantile_disc(gas_price_wei, 0.5) AS p50_wei,
        quantile_disc(gas_price_wei, 0.9) AS p90_wei, quantile_disc(gas_price_wei, 0.99) AS p99_wei
    FROM firsts
    GROUP BY hour_start
)
SELECT h.*, h.p50_wei - previous.p50_wei AS median_change_wei
FROM hours h
LEFT JOIN hours previous ON previous.hour_start + INTERVAL 1 HOUR = h.hour_start
