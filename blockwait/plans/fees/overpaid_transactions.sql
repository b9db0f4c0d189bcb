-- Uses: firsts, model
SELECT tx_hash, date_trunc('hour', sent_at) AS hour_start, gwei,
    quantile_disc(gwei, 0.5) OVER (PARTITION BY hour_start) AS median_gwei,
    (SELECT intercept FROM model) + (SELECT slope FROM model) * gwei AS expected_time
FROM firsts
QUALIFY gwei > 5 * median_gwei
