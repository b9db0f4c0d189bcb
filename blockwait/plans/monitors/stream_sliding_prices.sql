-- Uses: scored
SELECT time_bucket(INTERVAL 2 MINUTES, sent_at) - to_minutes(back) AS window_start,
    count(*) AS messages, min(gwei) AS min_gwei, max(gwei) AS max_gwei, avg(gwei) AS mean_gwei,
    avg(expected_time) AS mean_expected_time
FROM (SELECT sent_at, gwei, expected_time, unnest([0, 2, 4, 6, 8]) AS back FROM scored)
GROUP BY window_start
