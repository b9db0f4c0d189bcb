-- Uses: predicted_waits
SELECT seen_date, price_band,
    count(*) AS transactions,
    avg(expected_time) AS mean_expected_time,
    count(*) FILTER (expected_time < 0) AS negative_predictions,
    avg(wait_seconds) AS mean_wait_seconds,
    quantile_disc(wait_seconds, 0.5) AS p50_wait_seconds,
    quantile_disc(wait_seconds, 0.9) AS p90_wait_seconds
FROM predicted_waits
GROUP BY ALL
