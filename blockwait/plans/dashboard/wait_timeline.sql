-- Uses: scored
SELECT time_bucket(INTERVAL 10 MINUTES, sent_at) AS bucket_start,
    count(*) AS documents,
    avg(gwei) AS mean_gwei,
    sum(ether) AS total_ether,
    avg(expected_time) AS mean_expected_time,
    min(expected_time) AS min_expected_time,
    max(expected_time) AS max_expected_time,
    count(*) FILTER (expected_time < 0) AS negative_predictions
FROM scored
GROUP BY bucket_start
